import datetime as dt

import pytest
from pyspark.sql import functions as F

from pantry.functions import clean_text, duration_minutes, is_iso_duration, published_date
from pantry.operators.cleaning import clean_recipes
from pantry.operators.difficulty import difficulty_label
from pantry.schema import RAW_FIELDS, TEXT_FIELDS
from tests import brute
from tests.conftest import data_dir


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


DURATIONS = {
    "PT1H30M": 90.0, "PT5M30S": 5.5, None: 0.0, "": 0.0, "PT": 0.0, "pt5m": 0.0,
    "PT99999999999M": 0.0, "P1DT2H": 120.0, "P1M": 1.0, "PT1.5H": 300.0, "-PT5M": 5.0,
    " PT20M ": 20.0, "20 minutes": 0.0, "PT0M": 0.0, "PT2147483647M": 2147483647.0,
    "PT4H30M45S": 270.75, "PT80M0S": 80.0, "PT1H5M": 65.0,
}


def test_duration_minutes_edge_cases(spark):
    got = one_col(spark, list(DURATIONS), duration_minutes)
    assert got == list(DURATIONS.values())


WELL_FORMED = {
    "PT45M": True, "PT2H": True, "P1DT2H": True, "P1D": True, "PT20M30S": True, "PT0M": True,
    "PT": False, "P": False, "P1DT": False, "PT1.5H": False, "-PT5M": False, "pt15m": False,
    " PT20M ": False, "P1M": False, "": False, "PT5": False, "PT30S5M": False,
}


def test_iso_duration_shape(spark):
    assert one_col(spark, list(WELL_FORMED), is_iso_duration) == list(WELL_FORMED.values())


DATES = {
    "2011-06-17": dt.date(2011, 6, 17), "2011-06-17T10:00:00": dt.date(2011, 6, 17),
    "2012-03-14T09:30:00+02:00": dt.date(2012, 3, 14), "2011-06-17 junk": dt.date(2011, 6, 17),
    " 2011-06-17": dt.date(2011, 6, 17), "2011-6-7": dt.date(2011, 6, 7), "2011-02-30": None,
    "2011-13-01": None, "2011-06-175": None, "2011": None, "17/06/2011": None, "unknown": None,
    "n/a": None, "": None, None: None, "0000-01-01": None, "2012-02-29": dt.date(2012, 2, 29),
}


def test_published_date_edge_cases(spark):
    assert one_col(spark, list(DATES), published_date) == list(DATES.values())


TEXTS = {
    " Salt  Beef ": "saltbeef", "Caf&Eacute;": "café", "&#66;eef": "Beef", "&amp;amp;": "&amp;",
    None: None, "   ": None, "": None, "a  b c": "ab c", "\tTab ": "\ttab", "&Dagger;": "†",
    "x&nbsp;y": "x\u00a0y", "&amp": "&", "&am": "&am", "ΣΑΣ": "σας",
}


def test_clean_text_edge_cases(spark):
    assert one_col(spark, list(TEXTS), clean_text) == list(TEXTS.values())


def test_difficulty_label_bounds(spark):
    values = [29.5, 30.0, 60.0, 60.5, None, 0.0]
    got = one_col(spark, values, difficulty_label, "double")
    assert got == ["easy", "medium", "medium", "hard", None, "easy"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cleaning_matches_python_rules(spark, folder):
    feed = spark.read.parquet(f"{data_dir(folder)}/recipe_feed.parquet")
    cols = [
        duration_minutes("cookTime").alias("cook"),
        duration_minutes("prepTime").alias("prep"),
        published_date("datePublished").alias("date"),
        *[clean_text(c).alias(f"clean_{c}") for c in TEXT_FIELDS],
    ]
    rows = feed.select("*", *cols).collect()
    assert rows
    for r in rows:
        assert r.cook == brute.minutes(r.cookTime)
        assert r.prep == brute.minutes(r.prepTime)
        assert r.date == brute.published(r.datePublished)
        for c in TEXT_FIELDS:
            assert r[f"clean_{c}"] == brute.clean(r[c]), (c, r[c])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jvm_text_predicates_agree_with_cleaning(spark, folder):
    from pantry.functions.text import cleans_to_null, may_contain_after_cleaning

    feed = spark.read.parquet(f"{data_dir(folder)}/recipe_feed.parquet")
    cols = []
    for c in TEXT_FIELDS:
        cols += [
            clean_text(c).alias(f"clean_{c}"),
            cleans_to_null(c).alias(f"null_{c}"),
            may_contain_after_cleaning(c, "beef").alias(f"may_{c}"),
        ]
    for r in feed.select(*cols).collect():
        for c in TEXT_FIELDS:
            cleaned = r[f"clean_{c}"]
            assert r[f"null_{c}"] == (cleaned is None)
            if cleaned is not None and "beef" in cleaned:
                assert r[f"may_{c}"]


def test_single_evaluation_cleaning_is_the_same_function(spark):
    from pantry.functions.text import clean_text_once

    feed = spark.read.parquet(f"{data_dir('odd')}/recipe_feed.parquet")
    rows = feed.select(clean_text("ingredients").alias("a"), clean_text_once("ingredients").alias("b")).collect()
    assert rows and all(r.a == r.b for r in rows)


def test_cleaning_squeezes_each_text_once(spark):
    raw = spark.range(2).select(*[F.concat(F.lit("Salt  &amp; "), F.col("id").cast("string")).alias(c) for c in RAW_FIELDS])
    cleaned = clean_recipes(raw, "2022-01-01")
    assert [r.name for r in cleaned.collect()] == ["salt& 0", "salt& 1"]
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == len(TEXT_FIELDS)
