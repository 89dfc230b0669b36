"""Ready-to-run jobs.

Each job takes a ``SparkSession`` and the folder that holds the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that write tables
put them in a fresh folder under the session's shared checkpoint folder and
return what they read back.
"""
