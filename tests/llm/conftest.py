import random

import pytest

WORDS = [a + b for a in ("ba", "co", "di", "fu", "ge", "hä", "jo") for b in ("la", "mi", "no", "ré", "su", "to")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, key string, kept string"


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS).title() if rng.random() < 0.1 else rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """Made-up documents: copies, near copies, a shared passage, a very long text, and odd rows."""
    rng = random.Random(5)
    passage, base = prose(rng, 60), prose(rng, 120)
    near = base.split()
    near[7] = "changed"
    found = [(i, prose(rng, 30) + "\n" + prose(rng, 25)) for i in range(12)]
    found += [(20, base), (21, base), (22, " ".join(near)), (23, prose(rng, 20) + "\n" + passage + "\n" + prose(rng, 9)),
              (24, passage), (25, prose(rng, 20_000)), (26, None), (27, ""), (28, " \n\t"), (29, "x"), (30, "12 !! 34"),
              (31, "la la la la la la la la la la la la la la"), (20, base), (None, prose(rng, 30)), (None, None), (40, "tab\x00 nul \U0001F600 </s>")]
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts, with columns whose names the operators use themselves."""
    rows = [(i, t, ("xx", "yy", None)[n % 3], "site" if n % 4 else None, None, "own", "own", "own") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
