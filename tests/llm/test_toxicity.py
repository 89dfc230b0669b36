import itertools
import math
import os
import random

import numpy as np

from pantry.llm import toxicity


def test_marginals_equal_enumeration():
    """Every labelling of a short made-up text, weighed one by one."""
    field = toxicity.Field({"bad": 3.0, "ill*": 1.5}, -2.0, np.array([[0.2, -0.5], [-0.3, 0.9]]))
    text = "so bad! a b illness BAD end"
    scores = [-2.0 + sum(field.cues.get(c, 0) for c in toxicity.cues_of(t)) for t in text.split()]
    total, toxic = 0.0, np.zeros(len(scores))
    for labels in itertools.product((0, 1), repeat=len(scores)):
        weight = math.exp(
            sum(s for s, y in zip(scores, labels) if y) + sum(field.pairs[a, b] for a, b in itertools.pairwise(labels))
        )
        total += weight
        toxic += weight * np.array(labels)
    chance = toxic / total
    score, spans = toxicity.Tagger(field).tag(text)
    assert math.isclose(score, 1 - math.prod(1 - chance[k] for k in (1, 4, 5)), rel_tol=1e-9)
    assert [text[s["start"] : s["end"]] for s in spans] == [t for t, c in zip(text.split(), chance) if c >= 0.5]
    padded = np.array([scores + [0.0] * 3, scores[:1] + [9.0] * (len(scores) + 2)])
    batch, pairs = toxicity.marginals(padded, field.pairs, np.array([len(scores), 1]))
    assert np.allclose(batch[0], [*chance, 0, 0, 0])
    assert np.allclose(batch[1], [1 / (1 + math.exp(-scores[0]))] + [0] * (len(scores) + 2))
    assert np.allclose(pairs.sum((1, 2)), [len(scores) - 1, 0])


def test_short_toxic_texts_beside_long_clean_ones():
    """Made-up comments of a few words, and clean texts that fill many sequences."""
    rng = random.Random(4)
    plain, bad = [f"word{k}" for k in range(300)], [f"{c}{c}vile" for c in "abcdefgh"]

    def comment():
        return " ".join(rng.sample([*rng.choices(plain, k=9), rng.choice(bad)], 10))

    clean = [" ".join(rng.choices(plain, k=700)) for _ in range(300)]
    tagger = toxicity.Tagger(toxicity.fit([comment() for _ in range(200)] + clean, [1] * 200 + [0] * 300))
    assert all(tagger.tag(comment())[0] >= toxicity.THRESHOLD for _ in range(100))
    assert all(tagger.tag(text)[0] < toxicity.THRESHOLD for text in clean)


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = [r for r in rows if r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.85 * len(toxic) > 0
    assert sum(r.predicted for r in rows if not r.toxic) <= 0.01 * len(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, "x"), (1, "", "y"), (1, "x " * 90_000 + "bad", "z")], "doc_id long, text string, score string")
    field = toxicity.Field({"bad": 9.0}, -3.0, np.zeros((2, 2)))
    assert [round(r.score) for r in toxicity.score_toxicity(docs, field).collect()] == [0, 0, 1]
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.fit_on_labels(docs, labels).cues == {}
