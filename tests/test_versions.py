import datetime as dt
import itertools
import unicodedata

import pytest
from pyspark.sql import functions as F

from pantry.functions.times import wall_clock_literal
from pantry.operators import components, current, similarity, versions
from pantry.operators.cleaning import clean_recipes
from pantry.operators.sequencing import number_within_key
from pantry.plans import versions as version_jobs
from pantry.sources import state_table
from pantry.sources.state_table import CurrentStateTable
from pantry.sources.storage import new_work_dir
from tests.conftest import data_dir


def _cleaned(spark, folder):
    feed = spark.read.parquet(f"{data_dir(folder)}/recipe_feed.parquet")
    return clean_recipes(feed, "2022-01-01")


@pytest.fixture
def three_versions(spark, tmp_path):
    """A made-up recipe in three versions, in a session that sets no number of shuffle partitions."""
    rows = [(i, f"2020-01-0{i}", f"PT{i * 20}M", "PT0M", f"Soup {i // 2}", "http://x/soup") for i in (1, 2, 3)]
    feed = spark.createDataFrame(rows, "record_id long, day string, cookTime string, prepTime string, name string, url string")
    rest = [F.lit(None).cast("string").alias(c) for c in ("datePublished", "description", "image", "ingredients", "recipeYield")]
    feed.select("*", F.col("day").cast("timestamp_ntz").alias("arrived_at"), *rest).write.parquet(f"{tmp_path}/recipe_feed.parquet")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.unset("spark.sql.shuffle.partitions")
    yield str(tmp_path)
    spark.conf.set("spark.sql.shuffle.partitions", old)


def test_changed_fields_with_default_settings(spark, three_versions):
    got = version_jobs.changed_fields(spark, three_versions).collect()
    assert {r.version: r.changed for r in got} == {2: ["cookTime", "name"], 3: ["cookTime"]}


def test_difficulty_transitions_with_default_settings(spark, three_versions):
    got = version_jobs.difficulty_transitions(spark, three_versions).collect()
    assert sum(r.changes for r in got) == 2


def test_change_history_with_default_settings(spark, three_versions):
    got = version_jobs.recipe_change_history(spark, three_versions, dt.datetime(2020, 1, 3)).collect()
    assert {r.version: (r.record_id, r.is_current) for r in got} == {1: (1, False), 2: (2, False), 3: (3, True)}


def test_numbering_splits_a_hot_key(spark):
    # One key holds most rows; numbering must still follow the order exactly.
    rows = [("hot", i, 1000 - i) for i in range(600)] + [(f"k{i % 7}", i, i) for i in range(70)]
    df = spark.createDataFrame(rows, "key string, t long, id long")
    got = number_within_key(df, "key", ["t", "id"], partitions=6).collect()
    by_key = {}
    for r in sorted(rows, key=lambda x: (x[0], x[1], x[2])):
        by_key.setdefault(r[0], []).append(r)
    want = {(k, r[1]): i + 1 for k, rs in by_key.items() for i, r in enumerate(rs)}
    assert {(r.key, r.t): r.version for r in got} == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_and_changes_match_python(spark, folder):
    cleaned = _cleaned(spark, folder)
    numbered = versions.numbered_versions(cleaned).cache()
    rows = cleaned.where(F.col("url").isNotNull() & (F.trim("url") != "")).collect()
    records = {}
    for r in rows:
        records[r.record_id] = r
    by_url = {}
    for r in records.values():
        by_url.setdefault(r.url, []).append(r)
    want_hist, want_changes = set(), set()
    for url, rs in by_url.items():
        rs.sort(key=lambda r: (r.arrived_at, r.record_id))
        for i, r in enumerate(rs):
            nxt = rs[i + 1].arrived_at if i + 1 < len(rs) else None
            want_hist.add((url, i + 1, r.record_id, r.arrived_at, nxt, nxt is None, r.name, r.totalCookTime))
            if i:
                prev = rs[i - 1]
                changed = [c for c in versions.COMPARED_FIELDS if prev[c] != r[c]]
                want_changes.add((url, i + 1, r.record_id, tuple(changed)))
    got_hist = {tuple(r) for r in versions.change_history(numbered).collect()}
    assert got_hist == want_hist
    got_changes = {(r.url, r.version, r.record_id, tuple(r.changed)) for r in versions.changed_fields(numbered).collect()}
    assert got_changes == want_changes


def test_extended_history_equals_full_history(spark):
    full = versions.change_history(versions.numbered_versions(_cleaned(spark, "sf0.001")))
    extended = version_jobs.recipe_change_history(spark, data_dir("sf0.001"))
    assert {tuple(r) for r in extended.collect()} == {tuple(r) for r in full.collect()}


def test_current_state_merges_are_order_free_and_idempotent(spark):
    cleaned = _cleaned(spark, "sf0.001").cache()
    direct = {tuple(r) for r in current.current_state(cleaned).select(*current.STATE_COLUMNS).collect()}
    cut = dt.datetime(2020, 7, 1)
    before = F.col("arrived_at") < wall_clock_literal(cut)
    early, late = cleaned.where(before), cleaned.where(~before)
    table = CurrentStateTable(spark, new_work_dir(spark, "test-current"))
    table.merge(late)
    table.merge(early)
    once = {tuple(r) for r in table.read().collect()}
    table.merge(late)
    twice = {tuple(r) for r in table.read().collect()}
    assert once == direct
    assert twice == direct


def _letter_runs(text):
    runs, cur = [], []
    for ch in text:
        if unicodedata.category(ch).startswith("L"):
            cur.append(ch)
        elif cur:
            runs.append("".join(cur))
            cur = []
    if cur:
        runs.append("".join(cur))
    return runs


def _letter_sets(rows):
    out = {}
    for r in rows:
        if r.ingredients is None:
            continue
        t = set(_letter_runs(r.ingredients))
        if len(t) >= 3:
            out[r.url] = t
    return out


def test_near_duplicates_against_all_pairs(spark):
    state = current.current_state(_cleaned(spark, "sf0.01")).cache()
    sets = _letter_sets(state.select("url", "ingredients").collect())
    threshold = 0.5
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            want[(a, b)] = j
    got = {(r.url_a, r.url_b): r.jaccard for r in similarity.near_duplicate_recipes(state, threshold).collect()}
    assert want, "the check needs pairs above the threshold"
    for pair, j in got.items():
        assert pair in want and j == pytest.approx(want[pair])
    assert len(got) >= 0.95 * len(want)
    got_loose = similarity.near_duplicate_recipes(state, threshold, bands=40, rows=2).collect()
    found = {(r.url_a, r.url_b) for r in got_loose}
    assert len(found & set(want)) >= 0.95 * len(want)


def test_identical_sets_are_paired(spark):
    # Made-up urls and ingredient lists, built for the test.
    rows = [
        ("u1", "beef, onion, salt, pepper"),
        ("u2", "Beef onion salt pepper"),
        ("u3", "beef onion salt pepper"),
        ("u4", "beef onion salt pepper garlic"),
        ("u5", "tofu rice soy"),
    ]
    state = spark.createDataFrame(rows, "url string, ingredients string")
    got = {(r.url_a, r.url_b): r.jaccard for r in similarity.near_duplicate_recipes(state, 0.8).collect()}
    assert got == {("u1", "u3"): 1.0, ("u1", "u4"): 0.8, ("u3", "u4"): 0.8}


def test_sets_that_only_share_some_words_are_no_candidates(spark):
    # Made-up lists: one alike pair, and many that share two common words and so every bucket of "salt" or "oil".
    words = [["salt", "oil", f"a{i}", f"b{i}", f"c{i}", f"d{i}"] for i in range(40)]
    alike = [f"w{i}" for i in range(10)]
    rows = [(str(i), tokens) for i, tokens in enumerate([alike, alike[1:], *words])]
    signed = similarity._signed(spark.createDataFrame(rows, "set_id string, tokens array<string>"), 30, 1).cache()
    names = {r.number: r.set_id for r in signed.select("number", "set_id").collect()}
    found = {frozenset((names[r.a], names[r.b])) for r in similarity._candidates(signed, 0.8).collect()}
    assert frozenset(("0", "1")) in found
    assert len(found) < 20


def _union_find(records, keys):
    parent = {r: r for r in records}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in keys.values():
        first = members[0]
        for m in members[1:]:
            a, b = find(first), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {r: find(r) for r in records}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_clusters_match_union_find(spark, folder):
    got = {r.record_id: r.cluster_id for r in version_jobs.recipe_identity_clusters(spark, data_dir(folder)).collect()}
    feed = spark.read.parquet(f"{data_dir(folder)}/recipe_feed.parquet").select("record_id", "url", "image").collect()
    keys = {}
    for r in feed:
        if r.url is not None and r.url.strip(" \t\r\n\u00a0"):
            keys.setdefault(("url", r.url.strip(" ").lower().removesuffix("/")), set()).add(r.record_id)
        if r.image is not None and r.image.strip(" \t\r\n "):
            keys.setdefault(("image", r.image), set()).add(r.record_id)
    want = _union_find({r.record_id for r in feed}, {k: sorted(v) for k, v in keys.items()})
    assert got == want


def test_chain_needs_several_rounds(spark):
    # A path a-b-c-d-e-f through alternating url and image links.
    rows = [(i, f"https://x.test/{i // 2}", f"img{(i + 1) // 2}") for i in range(1, 12)]
    records = spark.createDataFrame(rows, "record_id long, url string, image string")
    keys = {"url": F.col("url"), "image": F.col("image")}
    edges = components.star_edges(components.linked_memberships(records, keys))
    got = {r.record_id: r.cluster_id for r in components.connected_components(records.select("record_id"), edges).collect()}
    assert set(got.values()) == {1}


def test_merge_rewrites_only_touched_buckets(spark):
    # Made-up recipe versions: three urls, then a newer version of one of them.
    schema = "url string, record_id long, arrived_at timestamp_ntz, name string, ingredients string, datePublished date, totalCookTime double"
    first = spark.createDataFrame(
        [(f"https://r.test/{i}", i, dt.datetime(2020, 1, i + 1), f"n{i}", "beef", None, 40.0) for i in range(3)],
        schema,
    )
    newer = spark.createDataFrame([("https://r.test/1", 10, dt.datetime(2021, 1, 1), "n1b", "pork", None, 90.0)], schema)
    table = CurrentStateTable(spark, new_work_dir(spark, "test-buckets"), buckets=8)
    table.merge(first)
    before = table._generations(table.committed_version())
    table.merge(newer)
    after = table._generations(table.committed_version())
    changed = [b for b in after if after[b] != before.get(b)]
    assert len(changed) == 1
    rows = {r.url: (r.record_id, r.versions) for r in table.read().collect()}
    assert rows == {"https://r.test/0": (0, 1), "https://r.test/1": (10, 2), "https://r.test/2": (2, 1)}
    table.merge(newer)
    assert {r.url: (r.record_id, r.versions) for r in table.read().collect()} == rows


def test_long_chain_is_one_component(spark):
    """Links run from record to record, with the smallest id at the far end."""
    n = 700
    edges = spark.createDataFrame([(n - i, n - i - 1) for i in range(n)], "src long, dst long")
    nodes = spark.range(n + 3).withColumnRenamed("id", "record_id")
    rows = components.connected_components(nodes, edges).collect()
    assert {r.record_id: r.cluster_id for r in rows} == {i: 0 if i <= n else i for i in range(n + 3)}


def test_a_reopened_state_table_keeps_its_buckets(spark):
    state = _cleaned(spark, "sf0.001").where("url is not null")
    path = new_work_dir(spark, "state")
    CurrentStateTable(spark, path, buckets=8).merge(state)
    reopened = CurrentStateTable(spark, path, buckets=16)
    urls = reopened.read().count()
    reopened.merge(state)
    assert reopened.buckets == 8
    assert CurrentStateTable(spark, path).read().count() == urls == reopened.read().select("url").distinct().count()


def test_a_state_table_grows_with_its_urls_and_merges(spark, monkeypatch):
    """Many small merges: few folders of seen pairs for each bucket, and more buckets for more urls."""
    monkeypatch.setattr(state_table, "SEEN_FOLDERS", 2)
    monkeypatch.setattr(state_table, "BUCKET_URLS", 20)
    cleaned = _cleaned(spark, "sf0.001").where("url is not null").cache()
    table = CurrentStateTable(spark, new_work_dir(spark, "test-growth"), buckets=2)
    for part in (0, 1, 2, 3, 4, 1):
        version = table.merge(cleaned.where(F.pmod(F.col("record_id"), F.lit(5)) == part))
        assert all(len(e.seen) <= 2 for e in table._entries(version))
    urls = {r.url: r for r in table.read().collect()}
    assert version == 6 and table.buckets * 20 >= len(urls) > table.buckets * 10
    direct = current.current_state(cleaned).select(*current.STATE_COLUMNS).collect()
    assert {tuple(r) for r in urls.values()} == {tuple(r) for r in direct}
    assert 0 < table.read(version=1).count() < len(urls)
