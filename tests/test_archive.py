"""The recipe archive: versions, complete files, merging and recovery.

All delivered lines are made up for the tests.
"""

import datetime as dt
import json
import os
import random

import pytest

from pantry.functions.cut_json import repair
from pantry.operators.profile import dataset_profile

DELIVERED = "source_file string, file_id long, delivered_at timestamp, lines_declared long"


class Stopped(Exception):
    pass


def land(root, name, lines, end="\n"):
    path = os.path.join(root, "landing", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + end * bool(lines))


def names(archive, table="validated", version=None):
    return sorted(r.name or "" for r in archive.read(table, version).collect())


def recipe(name):
    return json.dumps({"name": name, "cookTime": "PT5M"})


@pytest.fixture
def root(tmp_path):
    return str(tmp_path)


def test_repair_of_every_beginning():
    """Each proper beginning of an object is repaired to some of its pairs; other text isn't."""
    rng = random.Random(3)

    def value(depth=0):
        kind = rng.randrange(7 if depth < 3 else 4)
        if kind < 4:
            return [rng.choice(['x"\\\n', "é ", ""]), rng.choice([0, -1.5e-7, 12345]), rng.choice([True, False, None]), "plain"][kind]
        return {f"k{n}": value(depth + 1) for n in range(rng.randrange(3))} if kind < 6 else [value(depth + 1) for _ in range(rng.randrange(3))]

    for _ in range(60):
        whole = {f"top{n}": value() for n in range(rng.randrange(1, 5))}
        text = " " + json.dumps(whole, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1]))
        sizes = []
        for end in range(2, len(text)):
            part = json.loads(repair(text[:end]))
            assert part.items() <= whole.items() if not any(isinstance(v, (dict, list)) for v in whole.values()) else all(whole[k] == v for k, v in part.items())
            sizes.append(len(part))
        assert sizes == sorted(sizes) and sizes[0] == 0 and sizes[-1] >= len(whole) - 1
        assert repair(text) is repair(text + " x") is repair(text[2:]) is None
    for line in (None, "", "text", "{broken", '{"a" 1', '{"a": 01', '{"a": "\t', '{"a": 1,}', "[1", '{"a": tru3', "{'a"):
        assert repair(line) is None
