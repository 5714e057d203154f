"""Collocations against a plain version that counts every phrase by itself."""

import random
import re
from collections import Counter

from carepath.llm import collocations
from pyspark.sql import functions as F


def plain(rows, least, top, longest=5, covered=100):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = [(1000 * a * total[lang] // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang, tuple(words)] = (a, counts[(lang, *words[:k])], counts[(lang, *words[k:])], total[lang], score)
    inside = Counter()
    for (lang, words), (a, *_) in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inside[lang, words[i:i + k]] = max(inside[lang, words[i:i + k]], a)
    kept = sorted((lang, -v[4], -v[0], " ".join(words).encode(), v) for (lang, words), v in found.items() if 100 * inside[lang, words] < covered * v[0])
    ranks, rows = Counter(), set()
    for lang, _, _, phrase, v in kept:
        ranks[lang] += 1
        if ranks[lang] <= top:
            rows.add((lang, ranks[lang], phrase.decode(), *v))
    return rows


def test_collocations_equal_the_plain_version(spark, docs, texts):
    rng = random.Random(3)
    few = ["a", "b", "É", "new", "York", "c\x00d", "of", "the"]
    rows = [(r.lang, r.text) for r in docs.collect()]
    rows += [(rng.choice(["xx", None, "q"]), "".join(rng.choice(few) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", " New York city "]) for _ in range(60))) for _ in range(30)]
    table = spark.createDataFrame([(*r, "own", 1) for r in rows], "lang string, text string, words string, n int").repartition(4)
    for least, top, covered in ((5, 1000, 100), (3, 7, 60)):
        want = plain(rows, least, top, covered=covered)
        found = collocations.collocations(table, least_count=least, top=top, covered_percent=covered).collect()
        assert len(found) == len(want) > 20 and {tuple(r) for r in found} == want
    assert collocations.collocations(table.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, n, left, right = 9_000_000_000_001, 16_000_000_000_003, 9_100_000_000_007, 9_000_000_000_011
    found = spark.range(1).select(F.expr(collocations._score(*(f"{x}L" for x in (a, n, left, right))))).first()[0]
    assert found == 1000 * a * n // (left * right)
