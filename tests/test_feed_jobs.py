import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from pantry.functions.json_lines import is_json_object, json_object
from pantry.operators.feed_checks import json_type_mismatches
from pantry.plans import landing
from pantry.schema import RAW_SCHEMA
from pantry.sources.recipe_tables import read_run_summary
from pantry.sources.storage import new_work_dir
from pantry.streaming.feed_streams import read_feed_stream
from pantry.streaming.ingest import run_ingest
from pantry.streaming.quarantine_alerts import read_quarantine_alerts, run_quarantine_alerts
from tests.conftest import data_dir

# Made-up lines, many of them deliberately broken.
LINES = [
    "{}", ' {"name":"x"} \t', '{"name":"x"} junk', '{"name":5}', "5", "null", '""', "[]", "[{}]", '{"name":"x"}]',
    '{"name":"x"},{"name":"y"}', '{"name":"x"},', "{broken", "{'name':'x'}", '{"name":NaN}', '{"a":01}',
    '{"name":"x","name":7}', '{"name":{"a":1,"a":2}}', '{"q":{"z":tru}}', '{"name":"a\tb"}', '{"a":"\\x"}', "", None,
]


def _is_object(line):
    def refuse(name):
        raise ValueError(name)

    try:
        return isinstance(json.loads(line or "", parse_constant=refuse), dict)
    except ValueError:
        return False


def test_only_whole_objects_are_read(spark):
    lines = spark.createDataFrame([(line,) for line in LINES], "line string")
    rows = lines.select("line", is_json_object("line").alias("ok"), json_object("line", RAW_SCHEMA).alias("read")).collect()
    for row in rows:
        assert row.ok == (row.read is not None) == _is_object(row.line), row.line


def test_repeated_keys_have_a_type(spark):
    lines = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "line_id long, line string")
    got = {(LINES[r.line_id], r.json_type, r.value_text) for r in json_type_mismatches(lines).collect()}
    assert got == {
        ('{"name":5}', "number", "5"),
        ('{"name":"x","name":7}', "number", "7"),
        ('{"name":{"a":1,"a":2}}', "object", '{"a":1,"a":2}'),
    }


def test_repair_removes_repeats_of_its_days_only(spark):
    first, last = dt.date(2020, 1, 1), dt.date(2020, 3, 31)
    feed = spark.read.parquet(f"{data_dir('odd')}/recipe_feed.parquet")
    want, seen = Counter(), set()
    raw = ("cookTime", "datePublished", "description", "image", "ingredients", "name", "prepTime", "recipeYield", "url")
    for r in feed.collect():
        day = r.arrived_at.date()
        if any(r[c] for c in raw) and not (first <= day <= last and r.record_id in seen):
            want[r.record_id, day] += 1
            seen.add(r.record_id)
    got = landing.repair_arrival_days(spark, data_dir("odd"), first, last).collect()
    assert Counter((r.record_id, r.executionDate) for r in got) == want


def test_each_run_extends_the_summary(spark, tmp_path):
    land = tmp_path / "landing"
    land.mkdir()
    (land / "a.jsonl").write_text('{"name":"soup"}\n\n{broken\n')
    (land / "b.jsonl").write_text("\n")
    paths = [str(land), *(str(tmp_path / p) for p in ("checkpoint", "validated", "quarantine"))]
    summary = str(tmp_path / "summary")
    run_ingest(spark, *paths, "2024-01-01", 1, summary)
    (land / "c.jsonl").write_text('{"name":"stew"}\n')
    run_ingest(spark, *paths, "2024-01-02", summary=summary)
    run_ingest(spark, *paths, "2024-01-03", summary=summary)
    rows = {(str(r[0]), *r[1:]) for r in read_run_summary(spark, summary).collect()}
    assert rows == {("2024-01-01", 2, 1, 1), ("2024-01-02", 1, 1, 0), ("2024-01-03", 0, 0, 0)}


def test_alerts_follow_the_counts_across_a_restart(spark):
    work = new_work_dir(spark, "test-alerts")
    schema = "source_file string, line string"
    first = [("a", "{}")] + [("a", '{"name":"x"}')] * 8 + [("b", " ")]
    for part, rows in enumerate([first, [("a", '{"name":"x"}')], [("a", "{broken"), ("c", "5")]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{work}/lines/{part}")
        stream = read_feed_stream(spark, f"{work}/lines", spark.createDataFrame([], schema).schema)
        run_quarantine_alerts(stream, f"{work}/alerts", f"{work}/checkpoint")
        got = {tuple(r) for r in read_quarantine_alerts(spark, f"{work}/alerts").collect()}
        if part == 1:
            assert got == {("a", 10, 1, 10.0, False), ("b", 0, 0, None, False)}
    assert got == {("a", 11, 2, 18.18, True), ("b", 0, 0, None, False), ("c", 1, 1, 100.0, True)}
