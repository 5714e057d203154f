"""Near-duplicate documents by SimHash fingerprints and Hamming balls."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carepath.llm.components import components
from carepath.llm.texts import slices
from carepath.session import cut_lineage
from carepath.sources.tables import scan_parquet, table_path

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16
#: Fingerprints under one value of a segment that are compared pair by pair.
CROWD = 1000


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.split()  # bytes split on the six ASCII white-space characters only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        block = hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint long) per row, over the whole text.

    A bit is set if more than half of the shingles' XXH64 hashes have it; repeated
    shingles count each time.  A text shorter than a shingle is one shingle, and a
    null text or one without words has fingerprint zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lowered = pc.ascii_lower(pc.fill_null(batch.column("text"), "")).cast(pa.binary())
            prints = [_fingerprint(text.as_py(), shingle_words) for text in lowered]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _balls(value: Column, bits: int, radius: int) -> Column:
    """All values at most ``radius`` bits from ``value``, itself first, as an array; ``value`` has ``bits`` bits."""
    flips = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]
    signed = [x - (1 << 64) if x >> 63 else x for x in flips]
    return F.transform(F.array(*(F.lit(x).cast("long") for x in signed)), lambda flip: value.bitwiseXOR(flip))


def _segments(radii: list[int]) -> Column:
    """Per half of the fingerprint: its number and the values within that half's radius."""
    halves = [F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(F.lit((1 << 32) - 1))]
    return F.array(*(F.struct(F.lit(i).alias("segment"), _balls(half, 32, r).alias("values")) for i, (half, r) in enumerate(zip(halves, radii))))


def _filed(prints: DataFrame, radii: list[int]) -> DataFrame:
    """(fingerprint, segment, value): each fingerprint under every value of its segments' balls."""
    return (prints.select("fingerprint", F.explode(_segments(radii)).alias("s"))
            .select("fingerprint", "s.segment", F.explode("s.values").alias("value")))


def _whole_value_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the same fingerprints as all pairs at most ``max_bits`` bits apart do, for crowded segments.

    Two values at most 2r bits apart have a common value within r bits of both.  Those that meet under one
    value are true neighbours, so each is linked to the smallest of them; there are never more than the ball has members."""
    met = (prints.select("fingerprint", F.explode(_balls(F.col("fingerprint"), 64, max_bits // 2)).alias("key"))
           .groupBy("key").agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1))
    return met.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a <> b")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` bits apart.

    Multi-index hashing: a fingerprint has two segments of 32 bits, and each segment a table of
    the fingerprints by its value.  If two fingerprints are at most 2r bits apart, their first segments
    differ in r bits at most, or their second ones in fewer than r.  So each fingerprint asks the tables
    for the small Hamming balls around its segments, and the whole distance of every match is verified.

    Where more than ``crowd`` fingerprints share a segment, as those of one much-varied form may, comparing
    all of them would take quadratic time.  All fingerprints that ask for such a segment are compared
    by balls around their whole values instead, which finds the same neighbours.
    """
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    if not max_bits:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    spread = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # each row becomes as many as the balls have values
    prints = prints.select("fingerprint").repartition(spread)
    table, asked = _filed(prints, [0, 0]), _filed(prints, [max_bits // 2, max_bits // 2 - 1])
    place = ["segment", "value"]
    crowded = cut_lineage(table.groupBy(*place).agg(F.count("*").alias("n")).where(F.col("n") > crowd).select(*place))
    matches = (asked.withColumnRenamed("fingerprint", "a")
               .join(table.join(crowded, place, "left_anti").withColumnRenamed("fingerprint", "b"), place).where("a <> b"))
    rest = asked.join(crowded, place, "left_semi").select("fingerprint").distinct()
    pairs = matches.select("a", "b").union(_whole_value_links(rest, max_bits))
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id_col, fingerprint, component_id) per row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints at most
    ``max_bits`` bits apart, the row's own included.  Ids are read as long; a null id
    is never a component's name unless all ids of the component are null.  Empty and
    null texts have fingerprint zero and link to each other like any others."""
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    classes = cut_lineage(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    roots = components(fingerprint_links(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(scan_parquet(spark, table_path(folder, "documents")))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
