"""Each patient's earlier use of care, as known when an episode starts.

"In the last 365 days" is a frame that slides with every episode.  It is kept as running sums over
events: an episode adds its part when it starts, changes it when it ends, and takes it back when
it has become too old.  So one pass in time order gives all features, and a patient with very many
episodes is split over tasks like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.functions.text import micros_between
from carepath.operators.codes import MISSING_DIAGNOSIS
from carepath.operators.running import sums_before
from carepath.plans.etl import timeline
from carepath.plans.timeline_sql import on_timeline

RECENT_DAYS = 365
ACUTE = "Akutt"
DAY = 86_400
#: Times are whole seconds since this day, so sums of them stay small and exact.
EPOCH = "2000-01-01 00:00:00"

COUNTS = ["visits", "acute", "chapters", "readmissions"]
#: Hours of earlier stays by time t are ``fixed + open * t``: ended stays are fixed, open ones grow.
SUMS = [*COUNTS, "fixed", "open"]

PRIOR_USE_SQL = on_timeline(f"""
SELECT a.person_id, a.start,
       count(b.start) FILTER (b.start >= a.start - INTERVAL {RECENT_DAYS} DAY) AS visits_365,
       count(b.start) FILTER (b.start >= a.start - INTERVAL {RECENT_DAYS} DAY AND b.urgency = '{ACUTE}') AS acute_365,
       coalesce(sum(greatest(epoch(least(b."end", a.start)) - epoch(b.start), 0))
                FILTER (b.start >= a.start - INTERVAL {RECENT_DAYS} DAY AND b."end" IS NOT NULL), 0) / 3600.0 AS hours_365,
       count(DISTINCT b.main_chapter) FILTER (b.main_chapter <> '{MISSING_DIAGNOSIS}') AS chapters_before,
       count(b.start) FILTER (b.readmission = 1) AS readmissions_before,
       (epoch(a.start) - epoch(max(b.start))) / {DAY}.0 AS days_since_start
FROM timeline a LEFT JOIN timeline b ON a.person_id = b.person_id AND b.start < a.start
GROUP BY a.person_id, a.start""")


def prior_use(episodes: DataFrame, recent_days: int = RECENT_DAYS) -> DataFrame:
    """One row per episode (person_id, start) of a timeline: what the person's earlier episodes were.

    ``visits_365``, ``acute_365`` and ``hours_365`` look back ``recent_days`` days of 24 hours, the day at
    their end included; hours are counted up to this start, and an end that is missing or before its start
    gives none.  ``chapters_before`` counts distinct known chapters, ``readmissions_before`` readmissions over
    all earlier episodes.  Later episodes never change a row."""
    seconds = lambda c: (micros_between(F.lit(EPOCH).cast("timestamp_ntz"), c) / 1_000_000).cast("long")
    kept = episodes.select("person_id", "start", "prev_start", "main_chapter", seconds("start").alias("at"), seconds("end").alias("until"),
                           (F.col("urgency") == ACUTE).cast("long").alias("acute"), F.col("readmission").cast("long").alias("readmissions"))
    # A chapter counts from its first episode on.
    firsts = (kept.where(F.col("main_chapter") != MISSING_DIAGNOSIS).groupBy("person_id", "main_chapter").agg(F.min("start").alias("start"))
              .select("person_id", "start", F.lit(1).cast("long").alias("chapters")))
    old = F.col("at") + recent_days * DAY
    stays = F.col("until") > F.col("at")
    ends = stays & (F.col("until") <= old)

    def event(at, kind: int, **parts):
        return F.struct(at.alias("at"), F.lit(kind).alias("kind"), *((parts[c] if c in parts else F.lit(0)).cast("long").alias(c) for c in SUMS))

    acute = F.coalesce("acute", F.lit(0))
    begun = event(F.col("at"), 0, visits=F.lit(1), acute=acute, chapters=F.coalesce("chapters", F.lit(0)), readmissions=F.col("readmissions"),
                  fixed=F.when(stays, -F.col("at")).otherwise(0), open=F.when(stays, 1).otherwise(0))
    ended = F.when(ends, event(F.col("until"), 1, fixed=F.col("until"), open=F.lit(-1)))
    aged = event(old, 2, visits=F.lit(-1), acute=-acute, fixed=F.when(ends, F.col("at") - F.col("until")).when(stays, F.col("at")).otherwise(0),
                 open=F.when(stays & ~ends, -1).otherwise(0))
    events = (kept.join(firsts, ["person_id", "start"], "left")
              .select("person_id", "start", "prev_start", F.explode(F.array_compact(F.array(begun, ended, aged))).alias("event"))
              .select("person_id", "start", "prev_start", "event.*"))
    # A start stands before all else that happens at its time, so an episode exactly so old still counts.
    summed = sums_before(events, "person_id", ["at", "kind", "start"], SUMS).where("kind = 0")
    return summed.select("person_id", "start", F.col("visits").alias("visits_365"), F.col("acute").alias("acute_365"),
                         ((F.col("fixed") + F.col("open") * F.col("at")) / 3600.0).alias("hours_365"),
                         F.col("chapters").alias("chapters_before"), F.col("readmissions").alias("readmissions_before"),
                         (micros_between("prev_start", "start") / (DAY * 1_000_000.0)).alias("days_since_start"))


def prior_use_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier use of care at the start of every episode of the extract."""
    return prior_use(timeline(spark, data_dir))
