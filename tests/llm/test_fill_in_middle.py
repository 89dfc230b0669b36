import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from pantry.llm import fill_in_middle as fim


def plainly(doc_id, text):
    """The same rearrangement on decoded strings."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    text = text or ""
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def some_texts():
    rng = random.Random(4)
    shared = "".join(rng.choice("abc é漢😀\n") for _ in range(5000))
    texts = [None, "", "x", "<P", "a<M>b", "<P<S", "\U0001f600" * 3, "same " * 20000, shared, shared[7:], " " * 40000]
    return texts + ["".join(rng.choice("ab é漢😀<PSM>") for _ in range(rng.randint(1, 3000))) for _ in range(120)]


def test_equals_cutting_decoded_text(spark):
    rows = [(i, t, "kept", 5) for i, t in enumerate(some_texts())] + [(None, "no id", None, None), (3, "repeated", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, n int")
    got = fim.fill_in_middle(docs).withColumn("back", fim.original_text(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    key = lambda r: (str(r[0]), str(r[1]))
    for row, got_row in zip(sorted(rows, key=key), sorted(got, key=key), strict=True):
        assert got_row[:3] == row[:3]
        assert tuple(got_row[3:8]) == plainly(*row[:2])
        assert got_row.back == (row[1] or "")
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_marks_across_chunks_are_seen(monkeypatch):
    """Each text is cut into chunks of one or two bytes."""
    monkeypatch.setattr(fim, "LONGEST_CHUNK", 2)
    for text in (b"a<P>", b"<S>a", b"ab<M>cd", b"<P<M"):
        assert fim.MeasuredText(text, fim.ChunkSummaries()).marked == any(m in text for m in fim.MARKS)


def test_shared_passages_have_the_same_chunks():
    """Chunks follow the content, also across the segments in which a text is hashed."""
    rng = np.random.default_rng(1)
    shared = rng.integers(97, 123, 2_500_000, np.uint8).tobytes()
    one, two = fim.chunk_ends(shared), fim.chunk_ends(b"other beginning" + shared) - 15
    assert set(one[2:].tolist()) == set(two[two >= one[2]].tolist())
    assert len(one) > 1500 and one[-1] == len(shared)


def test_summaries_stay_within_their_memory():
    summaries = fim.ChunkSummaries(most=1000)
    for k in range(300):
        assert summaries.of(b"%05d" % k) == (5, False)
        assert summaries.held <= 1000


def test_query_digests(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(some_texts()[:40])), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in fim.rearranged_documents(spark, str(tmp_path)).collect():
        text = some_texts()[row.doc_id]
        *head, output = plainly(row.doc_id, text)
        assert tuple(row) == (row.doc_id, *head, digest(output), digest(text or ""))
