"""Texts are read again for repeated passages without being shuffled."""

from carepath.llm import paragraphs


def test_second_pass_joins_no_texts(spark, monkeypatch):
    plans = []

    def keep(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df)
    stored = paragraphs.stored
    monkeypatch.setattr(paragraphs, "stored", keep)
    passage = " ".join(f"w{i}" for i in range(30))  # made up, as are the texts around it
    other = " ".join(f"x{i}" for i in range(15))
    rows = spark.createDataFrame([(1, f"a b {passage} c"), (2, f"{other} {passage} e f"), (3, "short")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.kept_in) for r in paragraphs.repeated_paragraphs(rows).select("row.doc_id", "text", "kept_in").collect()}
    assert got == {1: (f"a b {passage} c", []), 2: (f"{other} e f", [1]), 3: ("short", [])}
    second = [p for p in plans if "shingles" in p and "MapInArrow" in p]
    assert second and not any("Join" in p for p in second)
