"""Similar documents against a comparison of every pair."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from carepath.llm import jaccard


def shingles(text, k):
    words = [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + k]) for i in range(max(len(words) - k + 1, min(len(words), 1)))}


def plain(rows, k, percent):
    sets = [shingles(t, k) for _, t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    names = {r: min((rows[i][0] for i, x in enumerate(root) if x == r and rows[i][0] is not None), default=None) for r in set(root)}
    return Counter((key, len(s), names[r]) for (key, _), s, r in zip(rows, sets, root))


def variants(rng):
    """Made-up texts around the limit: copies with ever more words changed, chains of changes, and one form with different names."""
    words = [f"w{i}" for i in range(400)]
    found, drift = [], rng.choices(words, k=90)
    for base in (rng.choices(words, k=n) for n in (4, 12, 40, 41, 120, 300)):
        for n in (0, 0, 1, 1, 1, 2, 2, 3, 5):
            text = list(base)
            for at in rng.sample(range(len(text)), min(n, len(text))):
                text[at] = rng.choice(words)
            found.append(" ".join(text[:len(text) - rng.choice([0, 0, 1, 4])]))
    for _ in range(12):
        drift[rng.randrange(90)] = rng.choice(words)
        found.append(" ".join(drift))
    form = [rng.choices(words, k=7) for _ in range(8)]
    found += [" ".join(" ".join(part) + f" name{i}" for part in form[:rng.choice([7, 8])]) for i in range(15)]
    return found


@pytest.mark.parametrize("k, percent", [(4, 85), (1, 60), (2, 75)])
def test_components_equal_those_of_all_pairs(spark, docs, texts, k, percent):
    rng = random.Random(k)
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(1000 + i, t) for i, t in enumerate(variants(rng))]
    rng.shuffle(rows)
    table = spark.createDataFrame([(*r, "own", 1) for r in rows], "doc_id long, text string, key string, n int").repartition(5)
    found = jaccard.similar_documents(table, shingle_words=k, percent=percent).collect()
    assert Counter(map(tuple, found)) == plain(rows, k, percent)


def test_no_documents(docs):
    assert jaccard.similar_documents(docs.limit(0)).count() == 0


def test_spreads_never_overstate_a_difference():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2 ** 64, 5000, np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (1, 2, 7, 9, 300, 310, 420, 2000, 2100, 4000)] + [pool[:0], np.arange(2000, dtype=np.uint64)]
    n = np.array([len(s) for s in sets])
    held = jaccard.spreads(np.concatenate(sets), np.repeat(np.arange(len(sets)), n), n).to_pylist()
    for x, a in zip(held, sets):
        assert jaccard.least_apart(x, x) == 0
        for y, b in zip(held, sets):
            assert jaccard.least_apart(x, y) <= len(np.setxor1d(a, b))
    assert jaccard.least_apart(held[4], held[5]) > 100
