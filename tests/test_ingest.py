import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pantry.plans.etl_job import run_recipe_etl
from pantry.sources.recipe_tables import read_csv_report, read_recipe_table
from pantry.streaming.ingest import route_lines, run_ingest, write_routed_batch

# Delivered lines made up for the test: valid records, malformed JSON, empty
# objects, blank lines, wrong-cased keys and a number where a string belongs.
LINES = [
    '{"name": "Beef  Stew", "cookTime": "PT1H", "prepTime": "PT20M", "ingredients": "BEEF, salt"}',
    "{broken",
    "{}",
    '{"other": 1}',
    '{"name": ""}',
    '{"name":"x"}',
    '{"recipeYield": 5, "image": {"a": 1}}',
    "",
    "   ",
    '{"CookTime": "PT5M", "name": "y"}',
    '{"name": "z"} trailing',
    '  {"url": "https://r.test/1", "datePublished": "2011-6-7"}  ',
]


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _tables(spark, root):
    v = read_recipe_table(spark, f"{root}/validated").withColumn("destination", F.lit("validated"))
    q = read_recipe_table(spark, f"{root}/quarantine").withColumn("destination", F.lit("quarantine"))
    return v.unionByName(q)


def _run(spark, root, run_date):
    run_ingest(spark, f"{root}/landing", f"{root}/ck", f"{root}/validated", f"{root}/quarantine", run_date)


def test_ingest_routes_reruns_and_picks_up_new_files(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    _write(f"{root}/landing/2019/01/01", "a.jsonl", LINES)
    _run(spark, root, "2024-01-01")
    rows = _tables(spark, root).collect()
    assert len(rows) == 10  # two blank lines give no row
    quarantined = sorted(r._corrupt_record for r in rows if r.destination == "quarantine")
    assert quarantined == sorted(["{broken", "{}", '{"other": 1}', '{"name": ""}', '{"name": "z"} trailing'])
    valid = {r.name: r for r in rows if r.destination == "validated"}
    assert valid["beefstew"].totalCookTime == 80.0
    assert valid["x"].totalCookTime == 0.0
    assert valid["y"].cookTime == 0.0
    yielded = [r for r in rows if r.recipeYield == "5"]
    assert len(yielded) == 1 and yielded[0].image == '{"a":1}'
    dated = [r for r in rows if r.url == "https://r.test/1"]
    assert dated[0].datePublished == dt.date(2011, 6, 7)
    assert all(r._corrupt_record is None for r in valid.values())
    assert {r.executionDate for r in rows} == {dt.date(2024, 1, 1)}

    _run(spark, root, "2024-01-02")
    assert _tables(spark, root).count() == 10

    _write(f"{root}/landing/2019/01/02", "b.jsonl", ['{"name": "new one"}', "{}"])
    _run(spark, root, "2024-01-03")
    after = _tables(spark, root)
    assert after.count() == 12
    assert after.where(F.col("executionDate") == "2024-01-03").count() == 2


def test_replayed_batch_adds_no_rows(spark):
    root = tempfile.mkdtemp(prefix="replay-")
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    # The same checkpoint, however its path is spelled.
    for run_date, checkpoint in (("2024-01-01", root), ("2024-01-01", f"file:{root}"), ("2024-01-02", f"{root}/")):
        batch = route_lines(lines, run_date)
        write_routed_batch(batch, 7, f"{root}/validated", f"{root}/quarantine", f"{checkpoint}/ck", run_date)
    rows = _tables(spark, root).collect()
    assert len(rows) == 10
    assert {r.executionDate for r in rows} == {dt.date(2024, 1, 1)}


def test_old_files_are_read_however_late_they_arrive(spark):
    root = tempfile.mkdtemp(prefix="late-")
    _write(f"{root}/landing", "a.jsonl", ['{"name": "a"}'])
    _run(spark, root, "2024-01-01")
    _write(f"{root}/landing", "b.jsonl", ['{"name": "b"}'])
    long_ago = os.path.getmtime(f"{root}/landing/a.jsonl") - 60 * 86400
    os.utime(f"{root}/landing/b.jsonl", (long_ago, long_ago))
    _run(spark, root, "2024-01-02")
    assert {r.name for r in _tables(spark, root).collect()} == {"a", "b"}


def test_two_feeds_share_a_table(spark):
    root = tempfile.mkdtemp(prefix="feeds-")
    for feed in ("one", "two"):
        _write(f"{root}/{feed}", "a.jsonl", ['{"name": "%s"}' % feed, "{broken"])
        run_ingest(spark, f"{root}/{feed}", f"{root}/ck-{feed}", f"{root}/validated", f"{root}/quarantine", "2024-01-01")
    rows = _tables(spark, root).collect()
    assert sorted(r.name or "" for r in rows) == ["", "", "one", "two"]


def test_failed_ingest_raises_and_keeps_old_report(spark):
    root = tempfile.mkdtemp(prefix="fail-")
    _write(f"{root}/landing", "a.jsonl", LINES)
    report = f"{root}/report.csv"
    first = run_recipe_etl(
        spark, f"{root}/landing", f"{root}/ck", f"{root}/validated", f"{root}/quarantine", report, "2024-01-01"
    ).collect()
    assert [tuple(r) for r in first] == [("hard", 80.0)]
    _write(f"{root}/landing", "b.jsonl", ['{"name": "b", "ingredients": "beef", "cookTime": "PT5M"}'])
    # A file where the quarantine table should be makes the stage fail.
    bad = f"{root}/not-a-folder"
    with open(bad, "w") as f:
        f.write("x")
    with pytest.raises(Exception):
        run_recipe_etl(spark, f"{root}/landing", f"{root}/ck", f"{root}/validated", bad, report, "2024-01-02")
    assert [tuple(r) for r in read_csv_report(spark, report).collect()] == [("hard", 80.0)]


def test_command_line_job(spark):
    from pantry.plans.etl_job import main

    root = tempfile.mkdtemp(prefix="cli-")
    _write(f"{root}/landing", "a.jsonl", LINES)
    args = []
    for name in ("landing", "checkpoint", "validated", "quarantine", "report"):
        args += [f"--{name}", f"{root}/{name}"]
    main(args + ["--run-date", "2024-03-01", "--term", "BEEF"])
    assert [tuple(r) for r in read_csv_report(spark, f"{root}/report").collect()] == [("hard", 80.0)]
    dates = {r.executionDate for r in read_recipe_table(spark, f"{root}/validated").collect()}
    assert dates == {dt.date(2024, 3, 1)}
