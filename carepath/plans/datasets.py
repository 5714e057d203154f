"""Encoded model inputs built from the timeline.

Category codes are 0-based ranks of a value among the distinct values of its
column, in the value's own type (numbers by value, strings by code point,
arrays element by element), so 10 hours ranks above 2 hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.functions.text import AGE_BANDS, age_band_code, sex_code
from carepath.operators import balance as B
from carepath.operators.codes import MISSING_DIAGNOSIS
from carepath.operators.dims import BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT
from carepath.operators.ranking import dense_rank_values, rank_within
from carepath.operators.splits import holdout_split as split_rows
from carepath.operators.timeline import number_within
from carepath.plans.etl import readmission_rows, timeline
from carepath.session import cut_lineage

REQUIRED = ["sex", "readmission", "care", "department", "year", "urgency", "patients", "age_band",
            "main_chapter", "secondary_chapters", "stay_hours"]

READMISSION_STEP = ["sex", "care", "department", "year", "urgency", "patients", "age", "chapter",
                    "secondary", "stay"]
CHAPTER_STEP = ["sex", "readmission", "care", "department", "year", "urgency", "patients", "age",
                "secondary", "stay"]


def complete_episodes(tl: DataFrame) -> DataFrame:
    """Timeline episodes with every encoded column present (lags not checked)."""
    return tl.na.drop(how="any", subset=REQUIRED)


def _typed(df: DataFrame, column: str) -> Column:
    """A value as (number, text, texts), so values of any column sort in one table by their own type."""
    kind = df.schema[column].dataType
    is_text, is_list = isinstance(kind, T.StringType), isinstance(kind, T.ArrayType)
    return F.struct(F.col(column).cast("double").alias("number") if not (is_text or is_list) else F.lit(None).cast("double").alias("number"),
                    (F.col(column) if is_text else F.lit(None).cast("string")).alias("text"),
                    (F.col(column) if is_list else F.lit(None).cast("array<string>")).alias("texts"))


def value_ranks(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, rank): the 0-based rank of every distinct non-null value among those of its column.

    Columns hold numbers, texts or lists of texts.  All are sorted together, once."""
    values = F.array(*(F.when(F.col(c).isNotNull(), F.struct(F.lit(c).alias("column"), _typed(df, c).alias("value"))) for c in columns))
    distinct = df.select(F.explode(F.array_compact(values)).alias("v")).select("v.*").distinct()
    return rank_within(distinct, ["column"], ["value"], "rank").select("column", "value", (F.col("rank") - 1).cast("int").alias("rank"))


def encode_ranks(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each ``source`` column by the 0-based rank ``name`` of its value."""
    ranks = cut_lineage(value_ranks(df, list(columns.values())))
    sizes = {r["column"]: r for r in ranks.groupBy("column").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length(F.to_json("value"))).alias("bytes")).collect()}
    out = df
    for name, source in columns.items():
        codes = ranks.where(F.col("column") == source).select(F.col("value").alias("_value"), F.col("rank").alias(name))
        size = sizes.get(source)
        if size is None or (size["rows"] <= BROADCAST_ROW_LIMIT and size["bytes"] <= BROADCAST_BYTE_LIMIT):
            codes = F.broadcast(codes)
        out = out.join(codes, _typed(df, source) == F.col("_value"), "left").drop("_value")
    return out


def _encoded(kept: DataFrame, rank_cols: dict[str, str]) -> DataFrame:
    base = kept.withColumn("sex_code", sex_code("sex")).withColumn("age", age_band_code("age_band"))
    return encode_ranks(base, rank_cols)


def readmission_inputs(tl: DataFrame) -> DataFrame:
    """Ten integer features and the 0/1 readmission label per complete episode."""
    # Every rank column re-reads the kept episodes: materialize them once.
    kept = cut_lineage(complete_episodes(tl))
    enc = _encoded(kept, {"care_c": "care", "department_c": "department", "year_c": "year",
                          "urgency_c": "urgency", "patients_c": "patients", "chapter": "main_chapter",
                          "secondary": "secondary_chapters", "stay": "stay_hours"})
    return enc.select("patient_id", "visit", F.col("sex_code").alias("sex"), F.col("care_c").alias("care"),
                      F.col("department_c").alias("department"), F.col("year_c").alias("year"),
                      F.col("urgency_c").alias("urgency"), F.col("patients_c").alias("patients"),
                      F.col("age").cast("int"), "chapter", "secondary", "stay",
                      F.col("readmission").alias("label"))


def chapter_inputs(tl: DataFrame, min_count: int = 30000) -> DataFrame:
    """Ten integer features and the chapter label for frequent, known chapters.

    Feature ranks are taken over all complete episodes, before the chapter filters."""
    kept = cut_lineage(complete_episodes(tl))
    enc = _encoded(kept, {"readmission_c": "readmission", "care_c": "care", "department_c": "department",
                          "year_c": "year", "urgency_c": "urgency", "patients_c": "patients",
                          "secondary": "secondary_chapters", "stay": "stay_hours"})
    known = enc.where(F.col("main_chapter") != MISSING_DIAGNOSIS)
    sizes = known.groupBy("main_chapter").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_count)
    names = dense_rank_values(sizes, "main_chapter", "label", base=0)
    out = known.join(names, "main_chapter")
    return out.select("patient_id", "visit", F.col("sex_code").alias("sex"),
                      F.col("readmission_c").alias("readmission"), F.col("care_c").alias("care"),
                      F.col("department_c").alias("department"), F.col("year_c").alias("year"),
                      F.col("urgency_c").alias("urgency"), F.col("patients_c").alias("patients"),
                      F.col("age").cast("int"), "secondary", "stay", F.col("label").cast("int"),
                      F.col("main_chapter").alias("label_name"))


def readmission_sequence_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded episodes of the sequence readmission task."""
    return readmission_inputs(timeline(spark, data_dir))


def chapter_sequence_inputs(spark: SparkSession, data_dir: str, min_count: int = 30000) -> DataFrame:
    """Encoded episodes of the next-chapter task, frequent chapters only."""
    return chapter_inputs(timeline(spark, data_dir), min_count)


def visits_report(inputs: DataFrame, z: float = 1.96) -> DataFrame:
    """Rows per patient: count, mean, deviation, percentiles and a confidence interval."""
    v = inputs.groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits"))
    ps = F.percentile("visits", F.array(*[F.lit(p) for p in (0.25, 0.5, 0.75, 0.95, 0.99)]))
    r = v.agg(F.count(F.lit(1)).alias("patients"), F.avg("visits").alias("mean"),
              F.stddev_samp("visits").alias("std"), ps.alias("p"))
    half = F.lit(z) * F.col("std") / F.sqrt(F.col("patients"))
    return r.select("*", (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"))


# ---------------------------------------------------------------- history windows

WINDOW_BUCKET_ROWS = 100_000


def history_windows(inputs: DataFrame, features: list[str], task: str, length: int = 15,
                    bucket_rows: int = WINDOW_BUCKET_ROWS) -> DataFrame:
    """For every row with an earlier row of its patient: the preceding ``length``
    rows' features (oldest first, zero steps in front), its label and true length.

    Rows are numbered per patient (hot patients split, see ``number_within``)
    and cut into buckets of ``bucket_rows`` consecutive rows; the last
    ``length`` rows of a bucket are also copied into the next one as context,
    so each window is computed inside one bucket and no patient lands whole in
    one task.
    """
    step = F.array(*[F.coalesce(F.col(f), F.lit(0)).cast("double") for f in features])
    rows = inputs.select("patient_id", "visit", "label", step.alias("_step"))
    rows = number_within(rows, "patient_id", "visit", [], out_col="_pos")
    rows = rows.withColumn("_bucket", F.floor((F.col("_pos") - 1) / bucket_rows))
    tail = (rows.where((F.col("_pos") - 1) % bucket_rows >= bucket_rows - length)
            .withColumn("_bucket", F.col("_bucket") + 1).withColumn("_context", F.lit(True)))
    both = rows.withColumn("_context", F.lit(False)).unionByName(tail)
    w = Window.partitionBy("patient_id", "_bucket").orderBy("_pos").rowsBetween(-length, -1)
    hist = both.withColumn("_h", F.collect_list("_step").over(w)).where(~F.col("_context"))
    hist = hist.where(F.size("_h") > 0)
    zeros = F.array_repeat(F.array_repeat(F.lit(0.0), len(features)), F.lit(length) - F.size("_h"))
    return hist.select(F.lit(task).alias("task"), "patient_id", "visit", F.concat(zeros, F.col("_h")).alias("seq"),
                       F.size("_h").cast("int").alias("length"), "label")


def episode_history_samples(spark: SparkSession, data_dir: str, task: str = "readmission",
                            length: int = 15) -> DataFrame:
    """History windows of one task from the encoded timeline."""
    tl = timeline(spark, data_dir)
    if task == "readmission":
        return history_windows(readmission_inputs(tl), READMISSION_STEP, task, length)
    return history_windows(chapter_inputs(tl).drop("label_name"), CHAPTER_STEP, task, length)


# ---------------------------------------------------------------- tabular splits and codes

def holdout_split(spark: SparkSession, data_dir: str, test: float = 0.3, seed: int = 42) -> DataFrame:
    """70/30 row split of the tabular readmission dataset (rows, not patients)."""
    return split_rows(readmission_rows(timeline(spark, data_dir)), "row_key", test, seed)


ORDINAL_COLUMNS = ["care", "department", "urgency", "sex", "age_band", "main_chapter"]


def ordinal_codes(rows: DataFrame, sides: DataFrame, columns: list[str] = ORDINAL_COLUMNS) -> DataFrame:
    """Category codes fitted on training rows and applied to all rows.

    ``sides`` is (row_key, is_test).  A value's code is its 0-based rank among
    the column's training values (age bands in band order); values never seen
    in training get -1.
    """
    tagged = rows.join(sides, "row_key")
    long = tagged.select("is_test", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]))
        .alias("cv")).select("is_test", "cv.column", "cv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count_if(~F.col("is_test")).alias("train_rows"),
                                                 F.count_if(F.col("is_test")).alias("test_rows"))
    band = F.when(F.col("column") == "age_band",
                  F.coalesce(F.array_position(F.array(*[F.lit(b) for b in AGE_BANDS]), F.col("value")) - 1,
                             F.lit(-1))).otherwise(F.lit(0))
    seen = counts.where(F.col("train_rows") > 0).withColumn("_band", band.cast("int"))
    ranked = rank_within(seen.select("column", "value", "_band"), ["column"], ["_band", "value"], "_r")
    out = counts.join(ranked.select("column", "value", "_r"), ["column", "value"], "left")
    return out.select("column", "value", F.coalesce(F.col("_r") - 1, F.lit(-1)).cast("int").alias("code"),
                      "train_rows", "test_rows")


def ordinal_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of the readmission dataset's categorical columns, fitted on training rows."""
    rows = readmission_rows(timeline(spark, data_dir))
    sides = split_rows(rows, "row_key", 0.3, 42)
    return ordinal_codes(rows, sides)


# ---------------------------------------------------------------- tabular rebalancing

def _tabular_rows(spark: SparkSession, data_dir: str, min_count: int) -> DataFrame:
    inputs = chapter_sequence_inputs(spark, data_dir, min_count)
    feats = F.array(*[F.coalesce(F.col(f), F.lit(0)).cast("double") for f in CHAPTER_STEP])
    return inputs.select("label", "patient_id", "visit", feats.alias("features"))


def tabular_smote(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                  min_count: int = 30000) -> DataFrame:
    """Encoded chapter rows with every class grown to the largest by interpolation."""
    return B.tabular_smote(_tabular_rows(spark, data_dir, min_count), k, seed)


def balance_to_mean(spark: SparkSession, data_dir: str, smote: bool = True, undersample: bool = False,
                    seed: int = 42, min_count: int = 30000) -> DataFrame:
    """Encoded chapter rows rebalanced toward the mean class size."""
    return B.balance_to_mean(_tabular_rows(spark, data_dir, min_count), smote, undersample, seed=seed)
