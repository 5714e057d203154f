"""Rates as known at every turn of the year: against reference SQL, and against the timeline."""

import datetime as dt

import duckdb
import pytest

from carepath.plans import etl, restated
from carepath.sources.tables import read_table
from folders import data_root
from test_timeline import _same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW episode_rows AS SELECT * FROM '{data_root()}/{folder}/episode_rows.parquet'")
    got = restated.restated_readmission_rates(spark, f"{data_root()}/{folder}").toPandas()
    want = con.sql(restated.RESTATED_RATES_SQL).df()[list(got.columns)]
    assert len(got)
    got["as_of"], want["as_of"] = got["as_of"].astype(str), want["as_of"].astype(str)
    _same(got, want, ["as_of", "start_year"])


def test_last_report_equals_the_timeline_and_late_rows_change_no_earlier_one(spark):
    folder = f"{data_root()}/sf0.001"
    rows = read_table(spark, folder, "episode_rows")
    found = {(r.as_of, r.start_year): (r.episodes, r.readmissions) for r in restated.restated_rates(rows).collect()}
    last = max(as_of for as_of, _ in found)
    whole = etl.timeline(spark, folder).selectExpr("year(start) as y", "readmission").groupBy("y").agg({"*": "count", "readmission": "sum"})
    assert {y: v for (as_of, y), v in found.items() if as_of == last} == {r[0]: (r["count(1)"], r["sum(readmission)"]) for r in whole.collect()}
    turn = dt.date(last.year - 1, 1, 1)
    early = restated.restated_rates(rows.where(f"loaded_at < '{turn}'")).collect()
    assert {(r.as_of, r.start_year): (r.episodes, r.readmissions) for r in early} == {k: v for k, v in found.items() if k[0] <= turn}
    assert restated.restated_rates(rows.limit(0)).count() == 0
