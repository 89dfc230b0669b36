"""The seven-row example the report was first specified with."""

import datetime as dt

from pantry.operators.cleaning import clean_recipes
from pantry.operators.difficulty import difficulty_report
from pantry.schema import CLEANED_SCHEMA, RAW_SCHEMA

URL = "https://www.example.test/recipe"
ROWS = [
    ("PT90M", "Beef", "5"),
    ("", "Beef", "8"),
    ("PT10M", "Chicken", ""),
    ("PT90H", "beef", "1 -2 persons"),
    ("PT10M", "Beef", ""),
    ("PT20M", "beef and chicken", "3"),
    ("PT20M", "Beef", ""),
]


def raw_rows(spark):
    data = [
        (t, "2011-06-17", f"Test description{i}", "", ing, f"Test name{i}", t, y, URL)
        for i, (t, ing, y) in enumerate(ROWS, start=1)
    ]
    return spark.createDataFrame(data, RAW_SCHEMA)


def test_cleaning_example(spark):
    run_date = dt.date(2024, 5, 1)
    cleaned = clean_recipes(raw_rows(spark), run_date)
    assert [f.name for f in cleaned.schema.fields] == [f.name for f in CLEANED_SCHEMA.fields]
    assert [f.dataType for f in cleaned.schema.fields] == [f.dataType for f in CLEANED_SCHEMA.fields]
    assert not cleaned.schema["executionDate"].nullable
    got = cleaned.collect()
    minutes = [90.0, 0.0, 10.0, 5400.0, 10.0, 20.0, 20.0]
    for i, (r, m) in enumerate(zip(got, minutes), start=1):
        assert (r.cookTime, r.prepTime, r.totalCookTime) == (m, m, 2 * m)
        assert r.datePublished == dt.date(2011, 6, 17)
        assert r.image is None and r.url == URL
        assert r.description == f"test description{i}" and r.name == f"test name{i}"
        assert r.executionDate == run_date
    assert [r.recipeYield for r in got] == ["5", "8", None, "1 -2 persons", None, "3", None]


def test_report_example(spark):
    report = difficulty_report(clean_recipes(raw_rows(spark), "2024-05-01"), "beef")
    assert [tuple(r) for r in report.collect()] == [("hard", 5490.0), ("medium", 40.0), ("easy", 20.0)]


def test_term_matching_nothing_gives_no_rows(spark):
    report = difficulty_report(clean_recipes(raw_rows(spark)), "truffle")
    assert report.count() == 0
