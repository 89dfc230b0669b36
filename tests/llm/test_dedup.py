"""Passage and string removal against brute force on small made-up texts."""

import hashlib
import random

import pytest

from pantry.llm import chunks, substring_dedup, suffix_dedup


def brute_words(docs, window):
    """{row: kept words} by comparing every window with all earlier ones."""
    seen, out = set(), []
    for _, text in sorted(docs, key=lambda d: d[0]):
        words = [w.decode() for w in (text or "").encode().split()]
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone[i : i + window] = [True] * window
            seen.add(key)
        out.append([w for w, g in zip(words, gone) if not g])
    return out


def brute_bytes(docs, width):
    counts = {}
    texts = [(i, (t or "").encode()) for i, t in docs]
    for _, t in texts:
        for k in range(len(t) - width + 1):
            counts[t[k : k + width]] = counts.get(t[k : k + width], 0) + 1
    out = {}
    for i, t in texts:
        gone = [False] * len(t)
        for k in range(len(t) - width + 1):
            if counts[t[k : k + width]] > 1:
                gone[k : k + width] = [True] * width
        out[i] = bytes(b for b, g in zip(t, gone) if not g)
    return out


@pytest.fixture(scope="module")
def made_up_docs():
    """Random words with shared passages of many lengths, copies, and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(300)]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    shared = [draw(n) for n in (19, 20, 21, 33, 80, 200)]
    docs = []
    for i in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            parts += draw(rng.randint(0, 60)) + (rng.choice(shared) if rng.random() < 0.6 else [])
        docs.append((i, rng.choice([" ", "\n", "\t "]).join(parts)))
    long_text = " ".join(draw(150))
    docs += [(60, None), (61, ""), (62, "  \n"), (63, "one"), (64, long_text), (65, long_text), (66, "x " * 90)]
    docs += [(68, long_text), (69, long_text[:-3] + " end"), (70, docs[0][1])]
    docs.append((67, "a b c " + " ".join(shared[4]) + " " + " ".join(shared[4])))
    rng.shuffle(docs)
    return docs


def test_repeated_passages_match_brute_force(spark, made_up_docs):
    df = spark.createDataFrame(made_up_docs, "doc_id long, text string").repartition(5)
    rows = substring_dedup.remove_repeated_passages(df).orderBy("doc_id").collect()
    expected = brute_words(made_up_docs, 20)
    assert [[w.decode() for w in r.text.encode().split()] for r in rows] == expected
    assert sum(r.n_removed for r in rows) > 500
    assert all(r.n_removed == sum(s.end - s.start for s in r.removed) for r in rows)


def test_repeated_strings_match_brute_force(spark, made_up_docs):
    df = spark.createDataFrame(made_up_docs, "doc_id long, text string").repartition(5)
    got = {r.doc_id: bytes(r.text) for r in suffix_dedup.remove_repeated_strings(df).collect()}
    assert got == brute_bytes(made_up_docs, 400)


def test_odd_rows_and_clashing_columns(spark):
    text = " ".join(f"t{i}" for i in range(120))
    rows = [(None, text, "a", 1), (None, None, None, None), (5, text, "b", 2), (5, text, "b", 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, rest string, n_words int")
    out = substring_dedup.remove_repeated_passages(df)
    assert out.columns[:4] == ["doc_id", "text", "rest", "n_words"]
    got = out.select("doc_id", "text", "rest").collect()
    assert sorted((r.doc_id or 0, r.text != "", r.rest or "") for r in got) == [
        (0, False, ""), (0, False, "a"), (5, False, "b"), (5, True, "b"),
    ]
    assert suffix_dedup.remove_repeated_strings(df.limit(0)).count() == 0


def test_negative_ids_come_first(spark, monkeypatch):
    """Each document is a chunk of its own, so that their order is decided between chunks."""
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 1)
    text = " ".join(f"t{i}" for i in range(40))
    docs = spark.createDataFrame([(3, text), (-5, text), (0, text)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert got == {-5: 0, 0: 40, 3: 40}


def test_digests_over_the_table(spark, tmp_path):
    docs = [(1, " a \n\tb\r"), (2, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    words = {r.doc_id: r for r in substring_dedup.repeated_passages(spark, str(tmp_path)).collect()}
    assert words[1].kept_sha256 == hashlib.sha256(b"a b").hexdigest()
    assert (words[2].n_words, words[2].kept_sha256) == (0, hashlib.sha256(b"").hexdigest())
    strings = {r.doc_id: r for r in suffix_dedup.repeated_strings(spark, str(tmp_path)).collect()}
    assert (strings[1].n_bytes, strings[1].n_spans) == (7, 0)
