import pytest
from pyspark.sql import functions as F

from pantry.operators import terms
from pantry.operators.cleaning import clean_recipes
from pantry.operators.difficulty import difficulty_report
from tests.conftest import data_dir


def _inputs(spark, folder):
    feed = spark.read.parquet(f"{data_dir(folder)}/recipe_feed.parquet")
    cleaned = clean_recipes(feed, "2022-01-01").cache()
    search = spark.read.parquet(f"{data_dir(folder)}/search_terms.parquet")
    return cleaned, search


def _per_term_brute(cleaned, search):
    out = set()
    for t in search.where(F.col("term").isNotNull()).collect():
        for r in difficulty_report(cleaned, t.term, with_counts=True).collect():
            out.add((t.term_id, t.term, r.difficulty, r.avg_total_cooking_time, r.recipes))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_per_term_matches_one_report_per_term(spark, folder):
    cleaned, search = _inputs(spark, folder)
    want = _per_term_brute(cleaned, search)
    assert {tuple(r) for r in terms.report_per_term(cleaned, search).collect()} == want


def test_many_terms_and_none(spark):
    cleaned = spark.createDataFrame([("salt, beef 1999",), (None,), ("",)], "ingredients string")
    search = spark.range(3000).selectExpr("id as term_id", "string(id) as term")
    got = {r.term_id: (r.matches, r.match_pct) for r in terms.term_match_counts(cleaned, search).collect()}
    assert len(got) == 3000
    assert {t for t, (n, _) in got.items() if n} == {1, 9, 19, 99, 199, 999, 1999}
    assert got[1999] == (1, 33.33) and got[2] == (0, 0.0)
    assert terms.term_match_counts(cleaned, search.limit(0)).count() == 0


def test_term_match_counts(spark):
    cleaned, search = _inputs(spark, "odd")
    rows = cleaned.select("ingredients").collect()
    total = len(rows)
    got = {r.term_id: (r.matches, r.match_pct) for r in terms.term_match_counts(cleaned, search).collect()}
    for t in search.where(F.col("term").isNotNull()).collect():
        needle = t.term.lower()
        n = sum(1 for r in rows if r.ingredients is not None and needle in r.ingredients)
        assert got[t.term_id][0] == n, t.term
        assert got[t.term_id][1] == pytest.approx(round(100.0 * n / total, 2))
    assert len(got) == search.where(F.col("term").isNotNull()).count()


@pytest.mark.parametrize("limit", [terms.AUTOMATON_CHARS, 0])
def test_terms_inside_each_other(spark, monkeypatch, limit):
    monkeypatch.setattr(terms, "AUTOMATON_CHARS", limit)
    texts = ["corned beef, beefsteak", "salt", "", None, "crème \U0001f382", "salt"]
    cleaned = spark.createDataFrame([(t,) for t in texts], "ingredients string")
    asked = ["Beef", "beefsteak", "ee", "", "salt", "SALT", "\U0001f382", "è", "salty", "a very long term that no text can hold"]
    search = spark.createDataFrame(list(enumerate(asked)), "term_id long, term string")
    got = {r.term_id: r.matches for r in terms.term_match_counts(cleaned, search).collect()}
    assert got == {i: sum(t is not None and term.lower() in t for t in texts) for i, term in enumerate(asked)}
