"""Documents that share most of their word shingles, by a join on their rarest ones.

All shingles have one order, rare ones first.  Two similar sets then have a shingle in common
among the first few of both, so only those prefixes are joined.  The sizes of two sets, the places of
the common shingle and what stands behind it rule most candidates out, and the spread of their hashes
nearly all others, before the sets themselves are compared, once per pair.

Only links that connect a group are needed, not all pairs within it.  So the sets under one shingle are
first compared with a single one of them, and after that only with sets of other components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.bits import bit_filter, holds
from carepath.llm.components import components
from carepath.llm.texts import base_powers, mixed, prefix_hashes, slices, span_bytes, span_hashes, utf8, word_hashes
from carepath.operators.dims import bounded_broadcast
from carepath.session import cut_lineage
from carepath.sources.tables import scan_parquet, table_path

SHINGLE_WORDS = 4
#: Linked are two sets with at least this percentage of their union in common.
PERCENT = 85
#: Shingles are counted under so many bits of their hash, to tell common ones from rare ones.
RARITY_BITS = 18
#: Steps of the rarity scale for each doubling of a count.
STEPS = 8

# Words end at white space; A-Z count as a-z.  NUL is a letter like others, and stands as 255, which UTF-8 never uses.
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[0x41:0x5B] += 32
WORD_BYTES[0] = 255
WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = 0

PLACE = "key long, n int, token long, at int, rest long"


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, and the text of each.  A text of fewer words is one shingle."""
    hashes, counts = word_hashes(*utf8(texts), WORD_BYTES)
    n = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), n)
    begin = np.arange(len(text)) - (np.cumsum(n) - n - np.cumsum(counts) + counts)[text]
    end = np.minimum(begin + shingle_words, np.cumsum(counts)[text])
    powers = base_powers(len(hashes) + 1)
    shingles = mixed(span_hashes(prefix_hashes(hashes, powers), begin, end, powers))
    by = np.lexsort((shingles, text))
    shingles, text = shingles[by], text[by]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1]))[:len(text)]
    return shingles[new], text[new]


def _set_keys(shingles: np.ndarray, text: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each text's whole set, and its size."""
    n = np.bincount(text, minlength=n_texts)
    sums = np.append(np.uint64(0), np.cumsum(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D))))
    ends = np.cumsum(n)
    return mixed(sums[ends] - sums[ends - n] + n.astype(np.uint64)).view(np.int64), n


def document_sets(rows: DataFrame, shingle_words: int) -> DataFrame:
    """(id, key, n): a hash of the shingle set of each row (id, text), and its size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, n = _set_keys(*shingle_sets(batch.column("text"), shingle_words), batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(keys), pa.array(n.astype(np.int32))], ["id", "key", "n"])

    return rows.mapInArrow(run, "id long, key long, n int")


def rarities(rows: DataFrame, shingle_words: int) -> np.ndarray:
    """How common the shingles with each leading hash bits are, on a scale of 0 to 255.

    A table of fixed size: a shingle that more than about one document in 2**RARITY_BITS has stands
    out from the rare ones that share its place.  It only sets the order, never what is compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in slices(batches):
            shingles, _ = shingle_sets(batch.column("text"), shingle_words)
            counts += np.bincount((shingles >> np.uint64(64 - RARITY_BITS)).astype(np.int64), minlength=len(counts))
        place = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(counts[place])], ["place", "n"])

    found = rows.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(1 << RARITY_BITS, np.uint8)
    levels[found["place"].to_numpy()] = np.minimum(STEPS * np.log2(found["n"].to_numpy() + 1.0), 255)
    return levels


def prefixes(rows: DataFrame, levels: np.ndarray, shingle_words: int, percent: int, only: np.ndarray | None = None) -> DataFrame:
    """The rarest shingles of each set, as many as two similar sets must share one of; of these, those in the filter ``only``.

    (key, n, token, at, rest): the set, its size, the shingle and its place in the order, and how many of
    the later shingles fall in each of eight ranges of hashes, modulo 256, in a byte each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, text = shingle_sets(batch.column("text"), shingle_words)
            keys, n = _set_keys(shingles, text, batch.num_rows)
            ranges = np.uint64(1) << (shingles >> np.uint64(8) & np.uint64(7)) * np.uint64(8)
            by = np.lexsort((shingles, levels[(shingles >> np.uint64(64 - RARITY_BITS)).astype(np.int64)], text))
            shingles, ranges = shingles[by], ranges[by]
            ends = np.cumsum(n)
            at = np.arange(len(text)) - (ends - n)[text]
            chosen = np.flatnonzero(100 * (n[text] - at) >= percent * n[text])
            if only is not None:
                chosen = chosen[holds(only, shingles[chosen].view(np.int64))]
            who = text[chosen]
            # Bytes are summed apart, so that none carries over into the next.
            rest = np.zeros(len(chosen), np.uint64)
            for i in range(8):
                count = np.append(0, np.cumsum(ranges == np.uint64(1 << 8 * i)))
                rest |= ((count[ends[who]] - count[chosen + 1]) % 256).astype(np.uint64) << np.uint64(8 * i)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[who]), pa.array(n[who].astype(np.int32)), pa.array(shingles[chosen].view(np.int64)),
                 pa.array(at[chosen].astype(np.int32)), pa.array(rest.view(np.int64))], ["key", "n", "token", "at", "rest"])

    return rows.mapInArrow(run, PLACE)


def _may_link(a: str, b: str, percent: int) -> str:
    """Whether sets ``a`` and ``b``, with their first common shingle here, can be similar enough.

    By their sizes; by what is left from this place on; and by the later shingles, whose counts per range of
    hashes differ at most as much as the sets may."""
    gaps = [f"abs((shiftright({a}.rest, {s}) & 255) - (shiftright({b}.rest, {s}) & 255))" for s in range(0, 64, 8)]
    apart = " + ".join(f"least({gap}, 256 - {gap})" for gap in gaps)
    needed = f"({percent}L * ({a}.n + {b}.n) + {99 + percent}) div {100 + percent}"
    return (f"100L * least({a}.n, {b}.n) >= {percent}L * greatest({a}.n, {b}.n)"
            f" and least({a}.n - {a}.at, {b}.n - {b}.at) >= {needed}"
            f" and {apart} <= {a}.n + {b}.n - 2 * ({needed}) - {a}.at - {b}.at")


def _candidates(some: DataFrame, others: DataFrame, percent: int, apart: str) -> DataFrame:
    """Pairs (a, b) of sets under one shingle that differ in column ``apart`` and may be similar."""
    met = some.alias("x").join(others.alias("y"), F.expr(f"x.token = y.token and x.{apart} <> y.{apart} and {_may_link('x', 'y', percent)}"))
    return met.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()


def _of_sets(rows: DataFrame, sets: DataFrame, pairs: DataFrame, made: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
             kind: str) -> DataFrame:
    """(key, held): what ``made`` makes of each set in ``pairs``.  Only the first text of each such set is read again."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = sets.join(named, "key", "left_semi").select(F.col("first").alias("id")).distinct()
    return (rows.join(bounded_broadcast(wanted), "id", "left_semi").mapInArrow(made, f"key long, held {kind}")
            .groupBy("key").agg(F.first("held").alias("held")))


def spreads(shingles: np.ndarray, text: np.ndarray, n: np.ndarray) -> pa.Array:
    """How many shingles of each set fall in each equal range of hashes, modulo 256, in a byte each.

    There are two ranges or more, and about one for every four shingles."""
    bits = np.maximum(np.ceil(np.log2(np.maximum(n, 1) / 4)), 1).astype(np.int64)
    ends = np.cumsum(1 << bits)
    begins = ends - (1 << bits)
    place = begins[text] + (shingles >> (64 - bits[text]).astype(np.uint64)).astype(np.int64)
    counts = np.bincount(place, minlength=int(ends[-1]) if len(ends) else 0).astype(np.uint8)
    return span_bytes(counts, begins, ends).cast(pa.binary())


def least_apart(x: bytes, y: bytes) -> int:
    """A number of shingles that only one of two sets has, by their ``spreads``: at most the true one."""
    a, b = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    while len(a) != len(b):  # merge neighbouring ranges of the finer one
        if len(a) > len(b):
            a = a[::2] + a[1::2]
        else:
            b = b[::2] + b[1::2]
    gaps = a - b
    return int(np.minimum(gaps, 0 - gaps).sum(dtype=np.int64))


def _near(rows: DataFrame, sets: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose hashes are spread alike enough for ``percent`` of their union to be common.

    A set's spread takes a thirtieth of the room of the set itself, and rules nearly all pairs out that only
    have some passage in common."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, text = shingle_sets(batch.column("text"), shingle_words)
            keys, n = _set_keys(shingles, text, batch.num_rows)
            held = pa.StructArray.from_arrays([pa.array(n.astype(np.int32)), spreads(shingles, text, n)], ["n", "spread"])
            yield pa.RecordBatch.from_arrays([pa.array(keys), held], ["key", "held"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = [least_apart(x, y) for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist())]
            both = batch.column("n").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * (both - np.array(apart, np.int64)) >= 2 * percent * both))

    held = _of_sets(rows, sets, pairs, spread, "struct<n: int, spread: binary>").hint("merge")
    return (pairs.join(held.toDF("a", "x"), "a").join(held.toDF("b", "y"), "b")
            .select("a", "b", F.col("x.spread").alias("x"), F.col("y.spread").alias("y"), (F.col("x.n").cast("long") + F.col("y.n")).alias("n"))
            .mapInArrow(compare, "a long, b long"))


def _verified(rows: DataFrame, sets: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose sets have ``percent`` of their union in common."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, text = shingle_sets(batch.column("text"), shingle_words)
            keys, n = _set_keys(shingles, text, batch.num_rows)
            held = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)).astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(keys), held], ["key", "held"])

    pairs = cut_lineage(_near(rows, sets, pairs, shingle_words, percent))
    both = F.size(F.array_intersect("x", "y"))
    held = _of_sets(rows, sets, pairs, whole, "array<long>").hint("merge")  # sets are large, however few they are
    return (pairs.join(held.toDF("a", "x"), "a").join(held.toDF("b", "y"), "b")
            .where(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b"))


def similar_sets(rows: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(node, root): sets (key, first) of rows (id, text) that similar ones connect, by the smallest of them."""
    levels = rarities(rows, shingle_words)
    shared = (prefixes(rows, levels, shingle_words, percent)
              .groupBy("token").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high").select("token"))
    places = cut_lineage(prefixes(rows, levels, shingle_words, percent, bit_filter(shared)).distinct())

    # The set with the fewest rarer shingles of its own is the likeliest to resemble all others.
    centre = F.min(F.struct("at", "key", "n", "rest")).alias("centre")
    centres = places.groupBy("token").agg(centre).select("token", "centre.*")
    first = cut_lineage(_candidates(centres, places, percent, "key"))
    links = cut_lineage(_verified(rows, sets, first, shingle_words, percent))
    roots = components(links)

    rooted = cut_lineage(places.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key")))
    several = (rooted.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min(F.struct("at", "key", "root")).alias("centre"))
               .where("low <> high").select("token", F.col("centre.root").alias("main")))
    left = cut_lineage(rooted.join(several, "token"))
    more = _candidates(left.where("root <> main"), left, percent, "root").join(first, ["a", "b"], "left_anti")
    again = cut_lineage(_verified(rows, sets, cut_lineage(more), shingle_words, percent))
    return roots if again.isEmpty() else components(links.union(again))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """(id_col, n_shingles, component_id) per row of ``docs``.

    Two documents are linked if their sets of distinct word shingles have ``percent`` of their union in
    common; ``component_id`` is the smallest id that links reach, the row's own included.  A text of fewer words
    than a shingle is one shingle.  A null text and one without words have an empty set and no link, and are their
    own component.  Ids are read as long; a null id is never a component's name unless all ids of the component are
    null.  Repeated rows are linked like any others.  64-bit hashes stand for shingles and sets."""
    last = F.lit(2 ** 63 - 1).cast("long")
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), last).alias("id"), F.col(text_col).alias("text"))
    held = cut_lineage(document_sets(rows, shingle_words))
    sets = cut_lineage(held.where("n > 0").groupBy("key").agg(F.min("id").alias("first")))
    roots = similar_sets(rows, sets, shingle_words, percent).withColumnRenamed("node", "key")
    placed = sets.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    named = placed.join(placed.groupBy("root").agg(F.min("first").alias("name")), "root").select("key", "name")
    name = F.when(F.col("n") > 0, F.col("name")).otherwise(F.col("id"))
    return held.join(named, "key", "left").select(F.nullif("id", last).alias(id_col), F.col("n").cast("long").alias("n_shingles"),
                                                  F.nullif(name, last).alias("component_id"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The component of each document among those that share most of their shingles."""
    return similar_documents(scan_parquet(spark, table_path(folder, "documents")))
