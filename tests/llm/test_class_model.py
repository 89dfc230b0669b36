import math
import os
import random
import zlib
from collections import Counter

import pytest

from pantry.llm import class_model


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def test_counts_and_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(t for i, text in texts.items() if i not in held for t in tokens_of(text))
    total = sum(counts.values())
    rows = class_model.document_probabilities(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = [counts[t] for t in tokens_of(texts[r.doc_id])]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(found), sum(map(bool, found)), total)
        assert r.base_score == pytest.approx(sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in found))
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > 0.97 * sum(r.base_score for r in unseen)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "a b a b", 3), (2, "a c", 4)], "doc_id long, text string, learn int")
    rows = class_model.score_documents(docs, docs.doc_id < 2).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 3, 5]
    assert all(r.score < 0 and r.train_tokens == 7 for r in rows)
    assert class_model.score_documents(docs.limit(0), docs.doc_id < 2).count() == 0


def plain_scores(texts, held):
    """The scores by loops over all tokens in one place."""
    n, end, rare = class_model.CLASSES, class_model.END, class_model.RARE
    docs = [tokens_of(t) for t in texts]
    learned = [d for k, d in enumerate(docs) if k not in held]
    seen = Counter(t for d in learned for t in d)
    group = {t: end if t is None else zlib.crc32(t[:3]) % (n - 2) + 2 for d in docs for t in d}

    def chances():
        pairs = Counter((group[a], group[b]) for d in learned for a, b in zip([None, *d], d))
        into = [sum(pairs[a, b] for a in range(n)) for b in range(n)]
        out = [sum(pairs[a, b] for b in range(n)) for a in range(n)]
        share = [(x + 1e-3) / (sum(into) + n * 1e-3) for x in into]
        prior = class_model.PRIOR
        return into, [[math.log10((pairs[a, b] + prior * share[b]) / (out[a] + prior)) for b in range(n)] for a in range(n)]

    for _ in range(class_model.SWEEPS):
        into, chance = chances()
        near = Counter()
        for d in learned:
            for a, t, b in zip([None, *d], d, [*d[1:], None]):
                near[t, "before", group[a]] += 1
                near[t, "after", group[b]] += 1
        moved = {}
        for t in group:
            def gain(c, t=t):
                before = sum(near[t, "before", o] * chance[o][c] for o in range(n))
                after = sum(near[t, "after", o] * chance[c][o] for o in range(n))
                return round(before + after - seen[t] * math.log10(into[c] + 1), 9)

            moved[t] = end if t is None else rare if seen[t] <= 1 else max(range(rare + 1, n), key=gain)
        group = moved
    into, chance = chances()
    once = sum(c == 1 for c in seen.values())

    def word(t):
        if group[t] == end:
            return 0
        return -math.log10(once + 1) if group[t] == rare else math.log10(seen[t] / into[group[t]])

    return [sum(chance[group[a]][group[t]] + word(t) for a, t in zip([None, *d], d)) for d in docs]


def test_scores_equal_a_plain_version(spark):
    draw = random.Random(5)
    words = [a + b for a in "klmnprst" for b in ("a", "en", "ior", "u")]
    texts = [" ".join(draw.choices(words, range(1, 33), k=draw.randrange(60))) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in class_model.score_documents(docs, docs.doc_id % 5 != 0).collect()}
    assert [got[k] for k in range(80)] == pytest.approx(plain_scores(texts, set(range(0, 80, 5))))


def test_sweeps_bring_down_the_perplexity(spark, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    totals = []
    for sweeps in (1, 3):
        monkeypatch.setattr(class_model, "SWEEPS", sweeps)
        rows = class_model.document_probabilities(spark, folder)
        totals.append(rows.where("held_out").groupBy().sum("score").first()[0])
    assert totals[1] > totals[0]
