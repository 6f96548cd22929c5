"""MinHash groups against a comparison of all pairs, on small made-up texts with odd ones among them."""

import re

import numpy as np
import pytest

from tidepool.llm import minhash

random = np.random.default_rng(8)
SCHEMA = "doc_id long, text string, lang string, node string, key long, place string"


def family(copies, n_words=300, changed=9):
    """A made-up text and copies of it with some words changed."""
    base = ["w%d" % k for k in random.integers(0, 10**6, n_words)]
    for _ in range(copies):
        words = list(base)
        for k in random.integers(0, n_words, random.integers(0, changed)):
            words[k] = "x%d" % random.integers(0, 10**6)
        yield " ".join(words)


def components(rows, similarity=85):
    """Components over all pairs of sets."""
    sets = []
    for _, text in rows:
        words = (text or "").translate(str.maketrans({c: chr(ord(c) + 32) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}))
        words = [w for w in re.split("[\x20\x09-\x0d]+", words) if w]
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= similarity * len(a | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc_id, _) in enumerate(rows):
        groups.setdefault(find(i), []).append(doc_id)
    least = {g: min((d for d in ids if d is not None), default=None) for g, ids in groups.items()}
    return [(d, len(s), least[find(i)], d == least[find(i)]) for i, ((d, _), s) in enumerate(zip(rows, sets))]


TEXTS = [
    *family(40), *family(12, 60, 3), *family(30, 200, 25), None, None, "", " \n", "one two", "ONE\ttwo ", "one two three", "a b c d e", "A b c d e",
    "É b c d e", "é b c d e", "same " * 3000, "same " * 9, "x" * 50_000,
]


@pytest.mark.parametrize("block", [minhash.BLOCK_BYTES, 2000], ids=["whole", "split"])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_BYTES", block)
    order = random.permutation(len(TEXTS)).tolist()
    rows = [(n if n % 11 else None, TEXTS[i]) for n, i in enumerate(order)]
    rows += rows[:4] + [(1000 + n, t) for n, t in enumerate(TEXTS[:3] * 5)]
    docs = spark.createDataFrame([(i, t, "en", "n", 1, "p") for i, t in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=str) == sorted(components(rows), key=str)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_minima_agree_as_often_as_shingles():
    a = np.unique(random.integers(0, 1 << 63, 5000).astype(np.uint64))
    b = np.append(a[500:], random.integers(0, 1 << 63, 500).astype(np.uint64))
    share = (minhash.signature(a) == minhash.signature(b)).mean()
    assert abs(share - 4500 / 5500) < 0.12
