"""The source comparison against a plain version with dictionaries and exact integers."""

import re
from collections import Counter, defaultdict

import numpy as np

from carepath.llm import divergence


def plain(rows, least_docs, top):
    """Every (lang, source, part, item, value, rank), from (lang, source, text)."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    groups = defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least_docs]

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10 ** 9 * (n[t] + 2) // (total + 2 * len(kept)) for t in kept}
        own = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(sum((counts[lang, s] for s in sources), Counter()))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            parts = {"pair": [(sum(f(own[s][t], own[o][t]) for t in kept), o) for o in sources - {s}],
                     "term": [(f(own[s][t], usual[t]), t) for t in kept if counts[lang, s][t] and own[s][t] > usual[t]]}
            for part, items in parts.items():
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:None if part == "pair" else top]
                found |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return found


def test_equal_runs_put_equal_words_together():
    words = ["a", "abcdefgh", "abcdefghi", "abcdefgh", "b", "abcdefghabcdefghx", "a", "é" * 9, "abcdefghabcdefghx", "abcdefghabcdefgh", "é" * 9]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) + 1 for w in words]) - 1
    starts = ends - [len(w.encode()) for w in words]
    order, first = divergence.equal_runs(data, starts, ends)
    runs = [sorted(x.tolist()) for x in np.split(order, np.flatnonzero(first)[1:])]
    assert sorted(runs) == sorted([i for i, w in enumerate(words) if w == v] for v in set(words))


def test_source_divergence_equals_the_plain_version(spark, docs, texts, monkeypatch):
    rows = [(r.lang, r.source, r.text) for r in docs.collect()]
    rows += [("xx", f"s{i % 7}", t) for i, (_, t) in enumerate(texts)] + [("zz", "only", "12"), ("zz", "other", None), ("one", "alone", "word " * 5)]
    table = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", divergence.F.lit("own"))
    want = plain(rows, 3, 4)
    assert {r[2] for r in want} == {"pair", "term"}
    assert {tuple(r) for r in divergence.source_divergence(table, least_docs=3, top_terms=4).collect()} == want
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 40)
    found = divergence.source_divergence(table, least_docs=3, top_terms=4).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert divergence.source_divergence(table.limit(0)).count() == 0
