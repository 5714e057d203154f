"""From raw extract rows to a per-patient episode timeline.

Plan shape: scan -> row cleaning (projections) -> mapping of secondary codes -> merge
of the rows of one episode (aggregation keyed by person and start) -> mapping of main
codes -> patient id, numbering and lags -> flag.  Codes are mapped by broadcast joins.
All steps per patient share one shuffle, so whole rows cross the network once.

A patient's rows meet in one task.  Extracts carry placeholder pseudonyms that hold a
large share of all rows, so patients with very many rows are cut into slices by time:
each slice is numbered by its own window, and a summary per slice (episode count, last
episode) gives every slice its offset and the episode before its first row.  Results
are identical to one window per patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions.text import (age_band_code, micros_between, parse_timestamp,
                                     strip_marker_prefix)
from carepath.operators.codes import annotate_codes, code_dimension
from carepath.operators.ranking import global_row_number
from carepath.session import cut_lineage

OUTPATIENT_CARE = "Poliklinisk omsorg"
READMISSION_DAYS = 30
#: Patients with more rows than this are cut into so many slices, which different tasks handle.
SLICED_ROWS, SLICES = 100_000, 100

MERGED_COLUMNS = ["end", "care", "department", "location", "urgency", "sex", "age_band",
                  "age_group", "year", "patients", "main_code", "secondary_text"]

TIMELINE_COLUMNS = [
    "person_id", "start", "patient_id", "row_key", "end", "care", "department", "location",
    "urgency", "sex", "age_band", "age_group", "year", "patients", "main_code", "main_chapter",
    "main_block", "secondary_text", "secondary_chapters", "stay_hours", "visit", "readmission",
    "prev_start", "prev_stay_hours", "prev_main_code",
]


def patient_ids(rows: DataFrame) -> DataFrame:
    """(person_id, patient_id, _n): the dense rank (from 1) of every non-null ``person_id``, and its number of rows."""
    sizes = rows.where(F.col("person_id").isNotNull()).groupBy("person_id").agg(F.count(F.lit(1)).alias("_n"))
    return global_row_number(sizes, ["person_id"], "patient_id").select("person_id", F.col("patient_id").cast("long"), "_n")


def with_patient_ids(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Add ``patient_id``: dense rank (from 1) of ``person_id`` over all non-null ids.

    ``rows`` may have slices already (``_part``); else the rows of large patients are dealt out here."""
    if ids is None:
        ids = patient_ids(rows)
    elif "_n" not in ids.columns:
        ids = ids.join(rows.groupBy("person_id").agg(F.count(F.lit(1)).alias("_n")), "person_id")
    large, columns = F.col("_n") > SLICED_ROWS, rows.columns
    if "_part" not in columns:
        dealt = F.pmod(F.xxhash64(*columns), F.lit(SLICES)).cast("int") + 1
        rows = (rows.join(F.broadcast(ids.where(large).select("person_id", F.lit(True).alias("_large"))), "person_id", "left")
                .withColumn("_part", F.when(F.col("_large"), dealt).otherwise(0)).drop("_large"))
    parts = F.when(large, F.sequence(F.lit(1), F.lit(SLICES))).otherwise(F.array(F.lit(0)))
    return rows.join(ids.select("person_id", "patient_id", F.explode(parts).alias("_part")), ["person_id", "_part"], "left").select(*columns, "patient_id")


def ingest(rows: DataFrame) -> DataFrame:
    """Rows with a pseudonym, plus ``patient_id`` and ``age_group`` (-1 when unknown)."""
    kept = rows.where(F.col("person_id").isNotNull())
    out = with_patient_ids(kept).withColumn("age_group", age_band_code("age_band"))
    return out.select(*rows.columns, "patient_id", "age_group")


def prepared_rows(rows: DataFrame) -> DataFrame:
    """Per-row cleaning: parsed times, stripped department and location markers."""
    return rows.where(F.col("person_id").isNotNull()).select(
        "row_key", "person_id",
        parse_timestamp("start_text").alias("start"),
        parse_timestamp("end_text").alias("end"),
        "care",
        strip_marker_prefix("department").alias("department"),
        strip_marker_prefix("location").alias("location"),
        "urgency", "sex", "age_band",
        age_band_code("age_band").alias("age_group"),
        "year", "patients", "main_code", "secondary_text")


def with_secondary_chapters(prepared: DataFrame, dim: DataFrame) -> DataFrame:
    """A row per secondary-diagnosis token, with the chapter name it adds to the episode's set.

    Only a row's first token keeps the other columns, so that they are not shuffled several times."""
    keys = [c for c in ("person_id", "_part", "start") if c in prepared.columns]
    tokens = prepared.select("*", F.posexplode_outer(F.split("secondary_text", " ", -1)).alias("_place", "_token"))
    first = F.coalesce(F.col("_place"), F.lit(0)) == 0
    tokens = tokens.select(*keys, "_token", *(F.when(first, F.col(c)).alias(c) for c in prepared.columns if c not in keys))
    return annotate_codes(tokens, "_token", dim, "secondary_", want=("kept_as",)).drop("_token")


def merge_episodes(rows: DataFrame, columns: list[str] = MERGED_COLUMNS) -> DataFrame:
    """One row per (person_id, start): lowest row_key, per column the value of the lowest-row_key
    row where it is not null, and the sorted distinct names in ``secondary_kept_as``."""
    def first_present(c: str):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("row_key"))).alias(c)

    # Nearly every row is an episode of its own, so pre-aggregation saves nothing.  Dealing
    # the rows out first means that each one is cleaned once, and all later steps per patient find them in place.
    return (rows.repartition("person_id", "_part").groupBy("person_id", "_part", "start")
            .agg(F.min("row_key").alias("row_key"), *[first_present(c) for c in columns],
                 F.array_sort(F.collect_set("secondary_kept_as")).alias("secondary_chapters")))


def sliced(df: DataFrame, key: str, order: str, sizes: DataFrame | None = None) -> DataFrame:
    """Add ``_part``: for keys with very many rows a slice in the order of ``order``, from 1, else 0.

    ``sizes`` has the number of rows ``_n`` of each key, if known."""
    if sizes is None:
        sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    large = sizes.where(F.col("_n") > SLICED_ROWS).select(key)
    ends = F.percentile_approx(order, F.array(*[F.lit(i / SLICES) for i in range(1, SLICES)]), 10_000)
    bounds = cut_lineage(df.select(key, order).join(F.broadcast(large), key).groupBy(key).agg(F.array_distinct(ends).alias("_ends")))
    part = F.size(F.filter("_ends", lambda end: end < F.col(order))) + 1
    return (df.join(F.broadcast(bounds), key, "left")
            .withColumn("_part", F.when(F.col("_ends").isNotNull(), part).otherwise(0)).drop("_ends"))


def number_within(df: DataFrame, key: str, order: str, carry: list[str], out_col: str = "visit") -> DataFrame:
    """Add ``visit`` (1-based position within ``key`` by ``order``) and
    ``prev_<c>`` for every ``c`` in ``carry`` (null on the first row).

    ``order`` is unique within a key.  Rows without a key are left out.  A key with very
    many rows spans several slices, and so several tasks."""
    return number_slices(sliced(df.where(F.col(key).isNotNull()), key, order), key, order, carry, out_col)


def number_slices(df: DataFrame, key: str, order: str, carry: list[str], out_col: str = "visit") -> DataFrame:
    """``number_within`` for rows that have their slices (``_part``).  The result is stored."""
    w = Window.partitionBy(key, "_part").orderBy(order)
    numbered = cut_lineage(df.withColumns({"_rn": F.row_number().over(w), **{f"prev_{c}": F.lag(c).over(w) for c in carry}}))
    before = Window.partitionBy(key).orderBy("_part")
    summary = (numbered.where("_part > 0").groupBy(key, "_part")
               .agg(F.count(F.lit(1)).alias("_n"), F.max_by(F.struct(F.lit(1), *carry), F.col(order)).alias("_last"))
               .select(key, "_part", F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("_off"),
                       F.lag("_last").over(before).alias("_prev")))
    out = numbered.join(F.broadcast(summary), [key, "_part"], "left")
    carried = {f"prev_{c}": F.when(F.col("_rn") == 1, F.col(f"_prev.{c}")).otherwise(F.col(f"prev_{c}")) for c in carry}
    return (out.withColumns({out_col: (F.coalesce("_off", F.lit(0)) + F.col("_rn")).cast("int"), **carried})
            .drop("_part", "_rn", "_off", "_prev"))


def readmission_flag(days: int = READMISSION_DAYS):
    """1 when a previous episode exists and this start is less than ``days``
    after its start, or after its start plus its stay; else 0."""
    gap = F.lit(days * 86_400 * 1_000_000)
    d = micros_between(F.col("prev_start"), F.col("start"))
    hit = F.col("prev_start").isNotNull() & ((d < gap) | ((d - F.col("prev_stay_micros")) < gap))
    return F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("int")


def build_timeline(rows: DataFrame, tree: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """The labelled episode timeline, one row per (person_id, start).

    The rows are read twice: to rank and count the pseudonyms, and to merge rows into
    episodes.  Those of patients with very many rows are also read for the times that cut them into slices."""
    dim = code_dimension(tree)
    ids = patient_ids(rows)
    prepared = sliced(prepared_rows(rows).where(F.col("start").isNotNull()), "person_id", "start", ids)
    episodes = merge_episodes(with_secondary_chapters(prepared, dim))
    episodes = annotate_codes(episodes, "main_code", dim, "main_", want=("chapter", "block"))
    stay_micros = F.coalesce(micros_between(F.col("start"), F.col("end")), F.lit(0))
    episodes = with_patient_ids(episodes.withColumn("stay_micros", stay_micros), ids)
    numbered = number_slices(episodes, "person_id", "start", ["start", "stay_micros", "main_code"])
    return (numbered.withColumn("readmission", readmission_flag(days))
            .withColumn("stay_hours", F.col("stay_micros") / F.lit(3_600_000_000.0))
            .withColumn("prev_stay_hours", F.col("prev_stay_micros") / F.lit(3_600_000_000.0)).select(*TIMELINE_COLUMNS))


def timeline_counts(rows: DataFrame, timeline: DataFrame) -> dict:
    """Input rows, rows dropped for a missing person or unreadable start, episodes."""
    stats = rows.select(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("person_id").isNull()).alias("missing_person"),
        F.count_if(F.col("person_id").isNotNull() & parse_timestamp("start_text").isNull())
        .alias("missing_start")).first().asDict()
    stats["episodes"] = timeline.count()
    return stats
