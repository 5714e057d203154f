"""Splits and codes read the stored timeline instead of storing its rows again."""

import pytest

from carepath.operators import ranking
from carepath.plans import datasets
from carepath.session import cut_lineage
from folders import scale_dir


@pytest.mark.parametrize("name", ["holdout_split", "ordinal_dictionary"])
def test_whole_rows_are_not_stored_again(spark, monkeypatch, name):
    datasets.timeline(spark, scale_dir("0.001"))
    stored = []

    def cut(df):
        stored.append(df.columns)
        return cut_lineage(df)
    monkeypatch.setattr(datasets, "cut_lineage", cut)
    monkeypatch.setattr(ranking, "cut_lineage", cut)
    assert getattr(datasets, name)(spark, scale_dir("0.001")).count()
    assert stored and not [c for c in stored if "department" in c]
