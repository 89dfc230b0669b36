import random

import numpy as np
import pytest

from pantry.llm import minhash


def shingles(text, words):
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def groups(docs, words=4):
    """Brute force: {doc_id: smallest doc_id reachable}."""
    sets = {i: shingles(t, words) for i, t in docs}
    reach = {i: i for i in sets}

    def top(i):
        while reach[i] != i:
            i = reach[i]
        return i

    for a in sets:
        for b in sets:
            if b < a and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                one, other = sorted((top(a), top(b)))
                reach[other] = one
    return {i: top(i) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def made_up_documents(copies=60):
    """Copies of a few texts with no to many edits, so that similarities lie on both sides of the threshold."""
    rng = random.Random(9)
    docs = [None, "", " \t\n", "One", "one", "one two three", "ONE two\tthree", "one two three four"]
    for size in (60, 150, 400):
        base = [f"w{rng.randrange(3000)}" for _ in range(size)]
        docs += [" ".join(edited(rng, base, rng.randrange(size // 12))) for _ in range(copies)]
    docs += [" ".join(f"w{rng.randrange(3000)}" for _ in range(100)) for _ in range(50)]
    ids = rng.sample(range(-50, 1000), len(docs))
    return list(zip(ids, docs, strict=True))


@pytest.mark.parametrize("block", [minhash.BLOCK_SETS, 7])
def test_groups_match_brute_force(spark, monkeypatch, block):
    """Also where a pivot's sets are compared across many small blocks."""
    monkeypatch.setattr(minhash, "BLOCK_SETS", block)
    docs = made_up_documents()
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, component_id string")
    got = {r.doc_id: r for r in minhash.near_duplicate_sets(rows.repartition(3), words=4).collect()}
    assert {i: r.component_id for i, r in got.items()} == groups(docs)
    assert all(got[i].n_shingles == len(shingles(t, 4)) for i, t in docs)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(5, "a b c d e f"), (5, "a b c d e f"), (None, "A b c d e f"), (None, "alone"), (None, None), (7, None)],
        "doc_id long, text string",
    )
    got = [tuple(r) for r in minhash.near_duplicate_sets(docs).collect()]
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(got, key=key) == sorted([(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 1, None), (None, 0, None), (7, 0, 7)], key=key)
    assert minhash.near_duplicate_sets(docs.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    """Pairs of random sets with a Jaccard index of exactly 0.8 pass every batch."""
    rng = np.random.default_rng(2)
    least = minhash.least_agreement(80)
    for _ in range(300):
        values = rng.integers(0, 2**63, 500, np.uint64)
        agree = minhash.signature(values[:450]) == minhash.signature(values[50:])
        assert all(agree[: (k + 1) * minhash.BATCH_HASHES].sum() >= enough for k, enough in enumerate(least))
    assert least[-1] > 90


def test_query_marks_the_document_to_keep(spark, tmp_path):
    docs = made_up_documents(10)
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = groups(docs)
    for row in minhash.near_duplicate_documents(spark, str(tmp_path)).collect():
        assert (row.component_id, row.kept) == (expected[row.doc_id], expected[row.doc_id] == row.doc_id)
