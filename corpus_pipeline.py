"""From raw documents to packed training sequences, in five stages.

Each stage reads all that the one before kept, and is written to the shared checkpoint
folder before the next begins, so a lost executor costs one stage's tasks at most:

1. reject documents of low quality,
2. keep one document of each group of near-duplicates,
3. remove passages that an earlier document has already,
4. reject documents that quote a benchmark item,
5. tokenize what is left and pack it into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm import packing, paragraphs, phrases, quality, simhash
from carepath.session import work_path
from carepath.sources.tables import scan_parquet, table_path


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.judged(docs).where("kept").select("row.*")


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with a key of their own even where ids are null or repeated; equal rows share it."""
    return docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"), "text")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    rows = _keyed(docs)
    first = simhash.near_duplicates(rows, id_col="key").where("key = component_id").select("key")
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which nothing is left go too."""
    found = paragraphs.repeated_paragraphs(docs).where(r"n_removed = 0 or text rlike '\\S'")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return found.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    rows = _keyed(docs)
    found = phrases.phrase_overlap(rows, scan_parquet(spark, table_path(folder, "benchmark")), id_col="key")
    return rows.join(found.where(F.size("spans") > 0).select("key"), "key", "left_anti").select("row.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the pieces of the packed sequences."""
    docs = scan_parquet(spark, table_path(folder, "documents"))
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
