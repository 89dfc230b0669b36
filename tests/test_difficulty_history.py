from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pantry.operators.cleaning import clean_recipes
from pantry.operators.difficulty_history import catalogue_by_month
from pantry.operators.model import prediction_shares
from pantry.plans import versions as jobs
from tests.conftest import data_dir


def _level(minutes):
    return "easy" if minutes < 30 else "medium" if minutes <= 60 else "hard"


def _versions(spark, folder):
    feed = spark.read.parquet(f"{data_dir(folder)}/recipe_feed.parquet")
    rows = clean_recipes(feed).where("trim(url) <> ''").select("url", "arrived_at", "record_id", "totalCookTime")
    by_url = defaultdict(list)
    for row in sorted({tuple(r) for r in rows.collect()}):
        by_url[row[0]].append(row)
    return by_url


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_transitions_match_a_plain_walk(spark, folder):
    steps = defaultdict(list)
    for url, rows in _versions(spark, folder).items():
        times = [r[3] for r in rows if r[3]]
        for before, after in zip(times, times[1:]):
            steps[_level(before), _level(after)].append((url, before, after))
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.difficulty_transitions(spark, data_dir(folder)).collect()}
    assert set(got) == set(steps)
    for key, found in steps.items():
        n = len(found)
        want = (n, len({u for u, _, _ in found}), sum(b for _, b, _ in found) / n, sum(a for _, _, a in found) / n)
        assert got[key] == pytest.approx(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalogue_matches_a_plain_walk(spark, folder):
    by_url = _versions(spark, folder)
    month_of = lambda t: t.year * 12 + t.month - 1
    months = [month_of(r[1]) for rows in by_url.values() for r in rows]
    want = defaultdict(list)
    for month in range(min(months), max(months) + 1):
        for rows in by_url.values():
            known = [r for r in rows if month_of(r[1]) <= month]
            if known and known[-1][3]:
                want[month, _level(known[-1][3])].append(known[-1][3])
    rows = jobs.recipe_catalogue_by_month(spark, data_dir(folder)).collect()
    got = {(month_of(r.month), r.difficulty): (r.recipes, r.avg_total_cooking_time) for r in rows}
    assert len(rows) == len(got) and set(got) == set(want)
    for key, times in want.items():
        assert got[key] == pytest.approx((len(times), sum(times) / len(times)))


def test_catalogue_of_an_empty_feed_is_empty(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/recipe_feed.parquet").limit(0)
    assert catalogue_by_month(clean_recipes(feed)).count() == 0


def test_unseen_cards_are_predicted_well(spark, tmp_path):
    predictions = jobs.difficulty_model_evaluation(spark, data_dir("sf0.01"), f"{tmp_path}/model").cache()
    assert predictions.where("predicted is null").count() == 0
    written = spark.read.parquet(f"{tmp_path}/model/shares").collect()
    assert sorted(map(str, written)) == sorted(map(str, prediction_shares(predictions).collect()))
    shares = {r.difficulty: r for r in written}
    commonest = max(r.share_of_rows for level, r in shares.items() if level)
    assert shares[None].share_right >= 0.75 > commonest


def test_index_lists_the_words_of_current_recipes(spark):
    index = jobs.ingredient_index(spark, data_dir("sf0.001"))
    state = jobs.recipe_current_upsert(spark, data_dir("sf0.001")).select("url", "ingredients").collect()
    want = Counter()
    for url, ingredients in state:
        letters = "".join(c if c.isalpha() else " " for c in ingredients or "")
        want.update((word.lower(), url) for word in letters.split())
    assert {(r.word, r.url): r.occurrences for r in index.collect()} == dict(want)
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,beef)" in index.where(F.col("word") == "beef")._jdf.queryExecution().toString()
