import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from pantry.operators.cleaning import clean_recipes
from pantry.operators.difficulty import difficulty_report
from pantry.sources import recipe_tables
from tests.conftest import data_dir


def _cleaned(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/recipe_feed.parquet")
    return clean_recipes(feed, "2022-01-01")


def test_writes_are_idempotent_per_batch(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tables-"), "validated")
    rows = _cleaned(spark)
    n = rows.count()
    recipe_tables.write_recipe_rows(rows, path, 0)
    recipe_tables.write_recipe_rows(rows, path, 0)
    recipe_tables.write_recipe_rows(rows.withColumn("executionDate", F.lit(dt.date(2023, 1, 1))), path, 1)
    table = recipe_tables.read_recipe_table(spark, path)
    assert table.count() == 2 * n
    only = recipe_tables.read_recipe_table(spark, path, ["2023-01-01"])
    assert only.count() == n
    assert recipe_tables.read_recipe_table(spark, path, []).count() == 0
    plan = only._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2023-01-01" in plan


def test_missing_table_reads_as_empty(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tables-"), "nothing-here")
    table = recipe_tables.read_recipe_table(spark, path)
    assert table.count() == 0
    assert [f.name for f in table.schema.fields][-2:] == ["executionDate", "_corrupt_record"]


def test_report_csv_round_trip_and_empty_report(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    cleaned = _cleaned(spark)
    report = difficulty_report(cleaned, "beef")
    recipe_tables.write_csv_report(report, f"{folder}/r.csv")
    back = recipe_tables.read_csv_report(spark, f"{folder}/r.csv")
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in report.collect()]
    parts = [p for p in os.listdir(f"{folder}/r.csv") if p.startswith("part-")]
    assert len(parts) == 1
    recipe_tables.write_csv_report(difficulty_report(cleaned, "no such term"), f"{folder}/r.csv")
    assert recipe_tables.read_csv_report(spark, f"{folder}/r.csv").count() == 0
    parts = [p for p in os.listdir(f"{folder}/r.csv") if p.startswith("part-")]
    with open(f"{folder}/r.csv/{parts[0]}") as f:
        assert f.read().strip() == "difficulty,avg_total_cooking_time"


def test_report_scan_reads_two_columns_with_pushed_filters(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tables-"), "validated")
    recipe_tables.write_recipe_rows(_cleaned(spark), path, 0)
    report = difficulty_report(recipe_tables.read_recipe_table(spark, path), "beef")
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ingredients:string,totalCookTime:double>" in plan
    assert "PushedFilters: [IsNotNull(ingredients), IsNotNull(totalCookTime)" in plan
    assert "StringContains(ingredients,beef)" in plan
