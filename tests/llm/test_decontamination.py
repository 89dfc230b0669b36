import random
import re

from pantry.llm import decontamination


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(docs, items, window):
    """{doc_id: (n_words, hit positions, item ids)} by comparing every window."""
    out = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, passage in items:
            theirs = words_of(passage)
            size = min(window, len(theirs))
            for s in range(len(theirs) - size + 1 if size else 0):
                for k in range(len(words) - size + 1):
                    if words[k : k + size] == theirs[s : s + size]:
                        hit |= set(range(k, k + size))
                        found.add(str(item_id))
        out[doc_id] = (len(words), hit, found)
    return out


def test_matches_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = ["The", "of", "año", "x1", "Straße", "a", "b", "42", "end", "so"]
    draw = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passages = [draw(n) for n in (4, 9, 12, 12, 25, 30)]
    items = [(i, " ".join(p)) for i, p in enumerate(passages)] + [(6, None), (7, ""), (8, "--"), (9, "only-two")]
    items.append((10, items[4][1]))
    docs = [(0, None), (1, ""), (2, "Only  TWO"), (3, "only one two")]
    for i in range(4, 50):
        middle = rng.choice(passages)
        docs.append((i, " ".join(draw(rng.randint(0, 40))) + "\n" + ", ".join(middle[rng.randint(0, 3) :]) + " " + " ".join(draw(5))))
    expected = brute(docs, items, 10)
    frames = [spark.createDataFrame(rows, schema) for rows, schema in ((docs, "doc_id long, text string"), (items, "item_id long, text string"))]
    for block_words in (1 << 20, 30):  # the second needs several passes
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
        got = decontamination.find_matches(*frames).collect()
        for r in got:
            hit = {w for m in r.matches for w in range(m.start, m.start + m.length)}
            assert (r.n_words, hit, {m.item_id for m in r.matches}) == expected[r.doc_id]
    clean = {d for d, (_, hit, _) in expected.items() if not hit}
    assert {r.doc_id for r in decontamination.remove_contaminated(*frames).collect()} == clean
    assert 0 < len(clean) < len(docs)


def test_longest_match_and_clashing_columns(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"so {passage} end", 7, "x"), (2, "clean", 8, None)], "doc_id long, text string, n_words int, matches string")
    items = spark.createDataFrame([("q", passage), (None, "nowhere to be found")], "item_id string, text string")
    (match,) = decontamination.find_matches(docs, items).where("doc_id = 1").first().matches
    assert match.asDict() == {"item_id": "q", "start": 1, "item_start": 0, "length": 30}
    assert [tuple(r) for r in decontamination.remove_contaminated(docs, items).collect()] == [(2, "clean", 8, None)]
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == 2
