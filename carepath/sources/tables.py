"""Declared schemas of the workload's tables and the readers that use them.

Every scan uses an explicit schema, so a file with drifted types fails loudly
instead of being re-inferred, and column pruning / filter pushdown reach the
Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EPISODE_ROWS = T.StructType([
    T.StructField("row_key", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet", T.IntegerType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("person_id", T.StringType()),
    T.StructField("start_text", T.StringType()),
    T.StructField("end_text", T.StringType()),
    T.StructField("main_code", T.StringType()),
    T.StructField("main_text", T.StringType()),
    T.StructField("secondary_text", T.StringType()),
    T.StructField("care", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("urgency", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age_band", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.StringType()),
    T.StructField("patients", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CODE_TREE = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("parent", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("title", T.StringType()),
])

BINARY_SCORES = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

CLASS_SCORES = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("probs", T.ArrayType(T.DoubleType())),
])

HISTORY_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("patient", T.LongType()),
    T.StructField("visit", T.IntegerType()),
    T.StructField("task", T.StringType()),
    T.StructField("seq", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("length", T.IntegerType()),
    T.StructField("label", T.IntegerType()),
])

TUNING_TRIALS = T.StructType([
    T.StructField("study_id", T.LongType()),
    T.StructField("learner", T.StringType()),
    T.StructField("trial", T.IntegerType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("metric", T.DoubleType()),
    T.StructField("params", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "episode_rows": EPISODE_ROWS,
    "code_tree": CODE_TREE,
    "binary_scores": BINARY_SCORES,
    "class_scores": CLASS_SCORES,
    "history_samples": HISTORY_SAMPLES,
    "tuning_trials": TUNING_TRIALS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Plain or gzip CSV with a header; empty fields read as null."""
    return (spark.read.schema(schema)
            .option("header", "true").option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(path))
