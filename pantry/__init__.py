"""pantry: ingest, clean and analyse recipe records with Spark.

The package is organised by what each piece does:

* ``pantry.functions``  column expressions (durations, dates, text, urls, JSON checks)
* ``pantry.operators``  DataFrame transforms built from those expressions
* ``pantry.sources``    table readers and writers (Parquet, CSV, landing folders)
* ``pantry.streaming``  Structured Streaming jobs (ingest, running reports, upserts)
* ``pantry.plans``      ready-to-run jobs that take a session and a data folder
"""

__version__ = "0.1.0"
