"""Shingle near duplicates against comparing all pairs of made-up texts."""

import random

import numpy as np
import pytest

from tabflow.llm import minhash
from tabflow.llm.minhash import near_duplicate_documents


def shingles(text):
    words = (text or "").lower().split()
    n = min(5, len(words))
    return {" ".join(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def expected(rows):
    ids = sorted({i for i, _ in rows})
    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i in ids}
    for _ in ids:
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    return {(i, len(s), group[i], group[i] == i) for i, s in sets}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randint(60, 160))] for _ in range(6)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "two  WORDS", "one two three four five"]
    for text in base:
        texts.append(" ".join(text))
        for _ in range(12):  # copies with up to six words changed lie on both sides of the limit
            copy = list(text)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return [(i + 5, t) for i, t in enumerate(texts)] + [(5, texts[0]), (9, "another text of the same id")]


SCHEMA = "doc_id long, text string, set_key string, group string, blocks int"


def answers(spark, rows):
    table = spark.createDataFrame([(*r, "clash", "clash", 1) for r in rows], SCHEMA)
    return [tuple(r) for r in near_duplicate_documents(table).collect()]


def test_groups_match_comparing_all_pairs(spark, rows):
    # Without the id of two texts, which ties them to one name.
    single = [r for r in rows if r[1] != "another text of the same id"]
    got = answers(spark, single)
    assert len(got) == len(single)
    assert set(got) == expected(single)


def test_small_blocks_lose_no_link(spark, rows, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SETS", 3)
    single = [r for r in rows if r[1] != "another text of the same id"]
    assert set(answers(spark, single)) == expected(single)


def test_null_and_repeated_ids_and_no_rows(spark):
    got = answers(spark, [(None, "a b c d e f"), (None, "x y"), (3, "A b c d e f"), (3, "other text here"), (4, None)])
    assert sorted(got, key=str) == sorted(
        [(None, 2, 3, False), (None, 1, None, False), (3, 2, 3, True), (3, 1, 3, True), (4, 0, 4, True)], key=str)
    assert answers(spark, []) == []


def test_links_of_long_sets():
    long = np.arange(30_000, dtype=np.uint64)
    linked = minhash.links_between([long, long[:26_000], long[:25_000], long + np.uint64(10**6)], 85)
    assert linked.tolist() == [[True, True, False, False], [True, True, True, False], [False, True, True, False], [False] * 3 + [True]]
