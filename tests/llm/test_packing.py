import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pantry.llm import packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("seed", range(20))
def test_every_token_lies_in_one_piece(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, rng.randint(1, 60), rng.randint(1, 5000), 1024, 2048]) for _ in range(rng.randint(0, 80))]
    seen = defaultdict(list)
    padding = 0
    for sequence in packing.pack_lengths(lengths):
        filled = sum(length for _, _, length in sequence)
        assert 0 < filled <= 1024
        padding += 0 if filled & (filled - 1) == 0 else 1024 - filled
        for doc, start, length in sequence:
            seen[doc] += range(start, start + length)
    assert {d: sorted(p) for d, p in seen.items()} == {d: list(range(n)) for d, n in enumerate(lengths)}
    assert padding <= 0.01 * sum(lengths) + packing.SMALLEST_CUT


def test_tightest_window_is_found():
    tree = packing.CapacityTree(1024)
    for window, capacity in enumerate([700, 12, 300, 301, 1023]):
        tree.put(window, capacity)
    assert tree.take_tightest(300) == (2, 300)
    assert tree.take_tightest(300) == (3, 301)
    assert tree.take_tightest(800) == (4, 1023)
    assert tree.take_tightest(800) is None


def test_pieces_restore_the_documents(spark):
    texts = ["Hello world", None, "", "a<|endoftext|>b", "ünï 漢字 \n\n  x" * 700, "word " * 3000, "Hello world"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rows = packing.pack_documents(docs, VOCABULARY).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY.replace("tiktoken", "json"))
    by_doc, by_sequence = defaultdict(dict), defaultdict(dict)
    for r in rows:
        by_doc[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        by_sequence[r.sequence_id][r.offset] = r.length
    for doc_id, text in enumerate(texts):
        ids = [i for _, part in sorted(by_doc[doc_id].items()) for i in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in by_sequence.values():
        assert list(parts_sorted := dict(sorted(parts.items()))) == [
            sum(list(parts_sorted.values())[:k]) for k in range(len(parts))
        ]
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("space", [" ", "\n", "\t \u2003"])
def test_long_white_space(space):
    """More than a pattern can match at once, before words, marks and the end, and beside a character that is none."""
    run = space * (1_500_000 // len(space))
    text = f"a b{run}word{run}!{run}\x1c{run}<|endoftext|>{run}"
    tokenizer = Tokenizer.from_file(VOCABULARY.replace("tiktoken", "json"))
    assert packing.Vocabulary(VOCABULARY).encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
