"""How figures of past years change while late extract rows arrive.

A row loaded late can add an episode, give an earlier one an end, or turn up between two others, so a
year's readmission rate isn't final when the year is over.  Here each rate is given as it was known at every turn of the year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import micros_between, parse_timestamp
from carepath.operators.timeline import READMISSION_DAYS, number_within, readmission_flag
from carepath.plans.timeline_sql import _ts
from carepath.sources.tables import read_table

RESTATED_RATES_SQL = f"""
WITH dates AS (SELECT make_date(y, 1, 1) AS as_of FROM (
  SELECT unnest(range(year(min(loaded_at)) + 1, year(max(loaded_at)) + 2)) AS y FROM episode_rows)),
known AS (SELECT as_of, person_id, row_key, {_ts('start_text')} AS start, {_ts('end_text')} AS until
          FROM episode_rows JOIN dates ON loaded_at < as_of WHERE person_id IS NOT NULL),
merged AS (SELECT as_of, person_id, start, arg_min(until, row_key) FILTER (until IS NOT NULL) AS until
           FROM known WHERE start IS NOT NULL GROUP BY as_of, person_id, start),
gaps AS (SELECT as_of, start, epoch_us(start) - lag(epoch_us(start)) OVER w AS gap, lag(coalesce(epoch_us(until) - epoch_us(start), 0)) OVER w AS stay
         FROM merged WINDOW w AS (PARTITION BY as_of, person_id ORDER BY start))
SELECT as_of, year(start)::INT AS start_year, count(*) AS episodes,
       count(*) FILTER (least(gap, gap - stay) < {READMISSION_DAYS * 86_400_000_000}) AS readmissions,
       count(*) FILTER (least(gap, gap - stay) < {READMISSION_DAYS * 86_400_000_000}) / count(*) AS rate
FROM gaps GROUP BY ALL"""


def restated_rates(rows: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """(as_of, start_year, episodes, readmissions, rate) for every 1 January since the first extract row was loaded.

    Each report date knows only ``rows`` loaded before it: their merged ends, previous episodes and flags.  Rows are
    merged once per year of loading, and only starts and ends are then repeated per report date.  Episodes are numbered
    per person and report date, and persons with very many episodes are split over tasks."""
    last = rows.agg(F.max(F.year("loaded_at"))).first()[0] or 0
    end = parse_timestamp("end_text")
    loads = (rows.where("person_id is not null")
             .select("person_id", parse_timestamp("start_text").alias("start"), (F.year("loaded_at") + 1).alias("known"),
                     F.when(end.isNotNull(), F.struct("row_key", end.alias("end"))).alias("end"))
             .where("start is not null").groupBy("person_id", "start", "known").agg(F.min("end").alias("end"))
             .groupBy("person_id", "start").agg(F.min("known").alias("first"), F.collect_list(F.struct("known", "end")).alias("loads")))
    dated = loads.select("person_id", "start", "loads", F.explode(F.sequence("first", F.lit(last + 1))).alias("year"))
    ends = F.transform(F.filter("loads", lambda x: x["known"] <= F.col("year")), lambda x: x["end"])
    episodes = dated.select(F.struct("year", "person_id").alias("person"), "start", F.array_min(ends)["end"].alias("end"))
    stay = F.coalesce(micros_between("start", "end"), F.lit(0)).alias("stay_micros")
    flagged = number_within(episodes.select("person", "start", stay), "person", "start", ["start", "stay_micros"])
    return (flagged.groupBy(F.make_date("person.year", F.lit(1), F.lit(1)).alias("as_of"), F.year("start").alias("start_year"))
            .agg(F.count("*").alias("episodes"), F.sum(readmission_flag(days)).alias("readmissions"))
            .withColumn("rate", F.col("readmissions") / F.col("episodes")))


def restated_readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's readmission rate as the extract showed it at every turn of the year."""
    return restated_rates(read_table(spark, data_dir, "episode_rows"))
