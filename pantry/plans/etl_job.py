"""The recipe ETL job: ingest delivered files, then export the difficulty report.

Stage 1 ingests every new JSON Lines file under the landing folder into the
validated and quarantine tables (see ``pantry.streaming.ingest``).  Stage 2
reads the whole validated table and replaces the CSV report for one
ingredient.  Each stage can run alone; run together, a failure in stage 1
raises before stage 2 starts, so the previous report stays as it was.

Run from the command line::

    spark-submit pantry/plans/etl_job.py --landing L --checkpoint C \\
        --validated V --quarantine Q --report R [--run-date 2022-01-01] [--term beef]
"""

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pantry.plans.reports import report_from_validated_table
from pantry.streaming.ingest import run_ingest


def ingest_stage(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    validated: str,
    quarantine: str,
    run_date: dt.date | str | None = None,
    max_files_per_trigger: int | None = None,
    summary: str | None = None,
) -> None:
    run_ingest(spark, landing, checkpoint, validated, quarantine, run_date, max_files_per_trigger, summary)


def report_stage(spark: SparkSession, validated: str, report: str, term: str = "beef") -> DataFrame:
    return report_from_validated_table(spark, validated, report, term)


def run_recipe_etl(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    validated: str,
    quarantine: str,
    report: str,
    run_date: dt.date | str | None = None,
    term: str = "beef",
    max_files_per_trigger: int | None = None,
    summary: str | None = None,
) -> DataFrame:
    """Both stages in order; returns the CSV report as read back."""
    ingest_stage(spark, landing, checkpoint, validated, quarantine, run_date, max_files_per_trigger, summary)
    return report_stage(spark, validated, report, term)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    for name in ("landing", "checkpoint", "validated", "quarantine", "report"):
        parser.add_argument(f"--{name}", required=True)
    parser.add_argument("--run-date", default=None)
    parser.add_argument("--term", default="beef")
    parser.add_argument("--max-files-per-trigger", type=int, default=None, help="split a large run into batches")
    parser.add_argument("--summary", default=None, help="table that each run extends with its counts")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("recipe-etl").config("spark.ui.enabled", "false").getOrCreate()
    )
    report = run_recipe_etl(
        spark, args.landing, args.checkpoint, args.validated, args.quarantine,
        args.report, args.run_date, args.term, args.max_files_per_trigger, args.summary,
    )
    report.show(truncate=False)


if __name__ == "__main__":
    main()
