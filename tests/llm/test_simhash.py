import random

import numpy as np
import pandas as pd
import xxhash

from pantry.llm import simhash


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints):
    group = list(range(len(prints)))

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 3:
                a, b = sorted((find(i), find(j)))
                group[b] = a
    return [find(i) for i in range(len(prints))]


def test_every_link_is_found(spark):
    """Random fingerprints with neighbours at one to five bits, chained to others."""
    rng = random.Random(11)
    prints = [0, 2**64 - 1]
    for _ in range(60):
        start = rng.getrandbits(64)
        for _ in range(rng.randint(1, 5)):
            prints.append(start)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                start ^= 1 << bit
    prints = sorted(set(prints))
    df = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long").repartition(3)
    links = [(r.src % 2**64, r.dst % 2**64) for r in simhash.fingerprint_links(df).collect()]
    assert all(bin(a ^ b).count("1") <= 3 for a, b in links)
    labels = {r.node % 2**64: r.component % 2**64 for r in simhash.component_labels(simhash.fingerprint_links(df)).collect()}
    groups = {}
    for p, c in zip(prints, components(prints)):
        groups.setdefault(c, set()).add(labels.get(p, p))
    assert all(len(g) == 1 for g in groups.values())
    assert len(set().union(*groups.values())) == len(groups)


def test_alike_fingerprints_fill_all_buckets():
    """Made-up documents that are mostly one shared passage."""
    rng = random.Random(5)
    shared = " ".join(f"w{rng.randint(0, 5000)}" for _ in range(600))
    texts = [f"{shared} {' '.join(f'x{rng.randint(0, 10**6)}' for _ in range(60))}" for _ in range(1000)]
    prints = sorted({simhash.fingerprint(t.encode()) for t in texts})
    rows = pd.concat(simhash._emit([pd.DataFrame({"fingerprint": np.array(prints, np.int64)})], 256))
    sizes = rows["masks"].map(len)
    assert len(prints) > 500 and sizes.max() < 0.02 * sizes.sum()


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choice("the of And to X1 é ß run".split()) + str(rng.randint(0, 40)) for _ in range(300)) for _ in range(8)]
    texts = [None, "", "One two", "one  TWO", "one two three"] + base + [b + " more" for b in base] + [base[0]]
    docs = list(enumerate(texts, 10))
    rng.shuffle(docs)
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    docs.sort()
    prints = [slow_fingerprint(t) for _, t in docs]
    assert [rows[i].fingerprint % 2**64 for i, _ in docs] == prints
    assert [rows[i].component_id for i, _ in docs] == [docs[c][0] for c in components(prints)]


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame(
        [(3, "a b c d", "x"), (1, "A b c d", "y"), (2, "quite another text", "z"), (None, None, None)],
        "doc_id long, text string, fingerprint string",
    )
    assert sorted(r.doc_id or 0 for r in simhash.drop_near_duplicates(docs).collect()) == [0, 1, 2]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
