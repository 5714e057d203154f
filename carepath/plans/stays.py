"""Hospital stays: episodes of one patient that overlap or adjoin, joined.

An extract has one episode per department, so a patient who is moved starts a new one without
having left.  Readmissions counted by stay leave such moves out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import micros_between
from carepath.operators.running import last_before, max_before
from carepath.operators.timeline import OUTPATIENT_CARE, READMISSION_DAYS, number_within
from carepath.plans.etl import timeline, without_outpatients
from carepath.plans.timeline_sql import on_timeline

DAY_MICROS = 86_400_000_000

HOSPITAL_STAYS_SQL = on_timeline(f"""
, kept AS (
  SELECT person_id, start, greatest(start, coalesce("end", start)) AS until, department
  FROM timeline WHERE care IS DISTINCT FROM '{OUTPATIENT_CARE}'),
marked AS (
  SELECT *, coalesce(start > max(until) OVER (PARTITION BY person_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
  FROM kept),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY person_id ORDER BY start) AS stay FROM marked),
stays AS (
  SELECT person_id, min(start) AS start, max(until) AS "end", count(*) AS episodes, count(DISTINCT department) AS departments
  FROM numbered GROUP BY person_id, stay),
spaced AS (SELECT *, (epoch_us(start) - epoch_us(lag("end") OVER (PARTITION BY person_id ORDER BY start))) / {DAY_MICROS}.0 AS days_out FROM stays)
SELECT *, coalesce(days_out < {READMISSION_DAYS}, false)::INT AS readmission FROM spaced""")


def stays_of(episodes: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """One row per stay of a person: its span, episodes and departments, and the days since the last discharge.

    An episode joins the stay before it if it starts no later than that stay's latest end so far.  An end that is
    missing or before its start counts as equal to the start.  ``readmission`` is 1 if fewer than ``days`` days
    passed since the person's previous stay.  A person with very many episodes is split over tasks."""
    kept = episodes.select("person_id", "start", F.greatest("start", "end").alias("end"), "department")
    seen = max_before(kept, "person_id", ["start"], "end", "latest")
    opened = seen.withColumn("opened", F.when(F.col("latest").isNull() | (F.col("start") > F.col("latest")), F.col("start")))
    stays = (last_before(opened, "person_id", ["start"], "opened").groupBy("person_id", "opened")
             .agg(F.max("end").alias("end"), F.count("*").alias("episodes"), F.count_distinct("department").alias("departments"))
             .withColumnRenamed("opened", "start"))
    days_out = micros_between("prev_end", "start") / float(DAY_MICROS)
    return (number_within(stays, "person_id", "start", ["end"]).withColumn("days_out", days_out)
            .select("person_id", "start", "end", "episodes", "departments", "days_out",
                    F.coalesce((F.col("days_out") < days).cast("int"), F.lit(0)).alias("readmission")))


def hospital_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of the extract's patients, outpatient care left out."""
    return stays_of(without_outpatients(timeline(spark, data_dir)))
