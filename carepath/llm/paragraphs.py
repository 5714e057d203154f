"""Removal of passages that other documents repeat, wherever their lines break.

Two kinds are found.  Every run of 20 words or more that stands earlier in the corpus is
removed in its full length, be it part of a line or several lines.  Paragraphs, lines of at
least 20 words, are also removed if they are only similar: MinHash bands bring them
together, the exact Jaccard similarity of their five-word shingles decides, and of each
connected class of paragraphs the first occurrence stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.bits import bit_filter, holds
from carepath.llm.components import components
from carepath.llm.suffixes import string_runs
from carepath.llm.texts import base_powers, mixed, prefix_hashes, slices, span_hashes, utf8, word_hashes
from carepath.session import free_shuffles, stored
from carepath.sources.tables import scan_parquet, table_path

SIMILARITY = 0.8
SHINGLE_WORDS = 5
#: Shorter passages are left alone: they recur by chance or custom.
LEAST_WORDS = 20
#: Runs of words are filed under one of their grams of so many words.
GRAM_WORDS = 8
#: Five bands of two rows: two paragraphs of similarity 0.8 meet with probability 0.994.
BANDS, ROWS = 5, 2
#: Paragraphs of one bucket that are compared in one go; larger buckets are compared block by block.
BLOCK = 1000
#: Paragraphs that one task compares, about.
TASK_ROWS = 20_000

# Words end at white space; A-Z count as a-z.
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[0x41:0x5B] += 32
WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = 0
WORD = re.compile(rb"[^\x00\x09-\x0D\x20]+")


class Paragraphs:
    """The paragraphs of some texts: whose they are, their first words' places, lengths, hashes and shingles."""

    def __init__(self, texts: pa.Array, least_words: int):
        data, at = utf8(texts)
        breaks = np.flatnonzero(data == 0x0A) + 1
        lines = np.unique(np.concatenate([at, breaks]))
        hashes, counts = word_hashes(data, lines, WORD_BYTES)
        ends = np.cumsum(counts)
        chosen = np.flatnonzero(counts >= max(least_words, SHINGLE_WORDS))
        # An empty text shares its offset with the next one, which is the last to begin there.
        self.text = np.searchsorted(at, lines[chosen], side="right") - 1
        powers = base_powers(len(hashes) + 1)
        sums = prefix_hashes(hashes, powers)
        before = np.append(0, ends)[np.searchsorted(lines, at)]  # words before each text
        starts, ends = ends[chosen] - counts[chosen], ends[chosen]
        self.start, self.n = starts - before[self.text], ends - starts
        self.hash = mixed(span_hashes(sums, starts, ends, powers)).view(np.int64)
        every = np.arange(max(len(hashes) - SHINGLE_WORDS + 1, 0))
        self.shingles = mixed(span_hashes(sums, every, every + SHINGLE_WORDS, powers))
        self.starts, self.ends = starts, ends - SHINGLE_WORDS + 1

    def band_keys(self) -> np.ndarray:
        """Paragraphs x bands: equal keys in a band mean equal minima under its hash functions."""
        keys = np.empty((len(self.starts), BANDS), np.uint64)
        if not len(keys):
            return keys.view(np.int64)
        bounds = np.stack([self.starts, self.ends], axis=1).ravel()
        for band in range(BANDS):
            key = np.full(len(keys), band + 1, np.uint64)
            for row in range(ROWS):
                seed = np.uint64((2 * (band * ROWS + row) + 1) * 0xA0761D6478BD642F % 2 ** 64)
                ranked = np.append(mixed(self.shingles ^ seed), np.uint64(0))
                key = mixed(key + np.minimum.reduceat(ranked, bounds)[::2])
            keys[:, band] = key
        return keys.view(np.int64)


def _occurrences(rows: DataFrame, least_words: int) -> DataFrame:
    """(id, doc, start, n, paragraph, keys) of every paragraph of rows (id, doc, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = Paragraphs(batch.column("text"), least_words)
            who = pa.array(found.text)
            keys = pa.FixedSizeListArray.from_arrays(pa.array(found.band_keys().ravel()), BANDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(who), batch.column("doc").take(who), pa.array(found.start), pa.array(found.n), pa.array(found.hash), keys],
                ["id", "doc", "start", "n", "paragraph", "keys"])

    return rows.mapInArrow(run, "id long, doc long, start long, n long, paragraph long, keys array<long>")


def _filed_runs(rows: DataFrame, least_words: int) -> DataFrame:
    """Runs of word strings, each with its gram and a hash of all its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, counts = word_hashes(*utf8(batch.column("text")), WORD_BYTES)
            found = string_runs(hashes, np.append(0, np.cumsum(counts)), least_words, min(GRAM_WORDS, least_words))
            who = pa.array(found["text"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["gram"]), pa.array(found["bytes"]), batch.column("id").take(who), batch.column("doc").take(who),
                 pa.array(found["start"]), pa.array(found["n"])], ["gram", "words", "id", "doc", "start", "n"])

    return rows.mapInArrow(run, "gram long, words long, id long, doc long, start long, n long")


def _repeats(first: Column, least_words: int) -> Column:
    """Whether a string is a copy of the ``first`` one; one that overlaps it is not."""
    return ~((F.col("doc") == first["doc"]) & (F.col("start") - first["start"] < least_words))


#: What a paragraph or run is called in a bit filter: a number that tells its places in different documents apart.
PLACE_NAME = "{} ^ doc ^ shiftleft(start, 10)"


def shared_runs(rows: DataFrame, least_words: int) -> DataFrame:
    """(id, doc, start, n, first, later, name): runs whose gram stands elsewhere too.

    Those marked ``later`` equal the run at ``first``; the strings of the others have yet to be compared."""
    gram = Window.partitionBy("gram")
    equal = Window.partitionBy("gram", "words").orderBy("id", "doc", "start")
    filed = (_filed_runs(rows, least_words)
             .withColumns({"low": F.min("words").over(gram), "high": F.max("words").over(gram)})
             .withColumn("first", F.first(F.struct("id", "doc", "start")).over(equal))
             .withColumn("later", _repeats(F.col("first"), least_words)).where("later or low <> high"))
    return stored(filed.select("id", "doc", "start", "n", "first", "later", F.expr(PLACE_NAME.format("words")).alias("name")))


def _read_again(rows: DataFrame, paragraphs: np.ndarray, runs: np.ndarray, least_words: int) -> DataFrame:
    """(name, shingles) of the paragraphs in one bit filter, and (name, id, doc, run, start) of each
    string of the runs in the other, which begin at ``run``, from one more pass over the texts.

    The filters let a few others through."""
    def chosen(held: np.ndarray, hashes: np.ndarray, docs: np.ndarray, start: np.ndarray) -> np.ndarray:
        return np.flatnonzero(holds(held, hashes ^ docs ^ start << 10))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, docs = batch.column("text"), batch.column("doc").to_numpy()
            found = Paragraphs(texts, least_words)
            lines = chosen(paragraphs, found.hash, docs[found.text], found.start)
            sets = [np.unique(found.shingles[found.starts[i]:found.ends[i]]).tobytes() for i in lines.tolist()]
            none = pa.nulls(len(lines), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(found.hash[lines]), pa.array(sets, pa.binary()), none, none, none, none], names)

            hashes, counts = word_hashes(*utf8(texts), WORD_BYTES)
            powers, at = base_powers(len(hashes) + 1), np.append(0, np.cumsum(counts))
            filed = string_runs(hashes, at, least_words, min(GRAM_WORDS, least_words))
            held = chosen(runs, filed["bytes"], docs[filed["text"]], filed["start"])
            text, start, n = (filed[c][held] for c in ("text", "start", "n"))
            row = np.repeat(np.arange(len(n)), n)
            first, start = start[row], start[row] + np.arange(len(row)) - (np.cumsum(n) - n)[row]
            begin = start + at[text[row]]
            strings = mixed(span_hashes(prefix_hashes(hashes, powers), begin, begin + least_words, powers)).view(np.int64)
            who = pa.array(text[row])
            yield pa.RecordBatch.from_arrays([pa.array(strings), pa.nulls(len(row), pa.binary()), batch.column("id").take(who),
                                              batch.column("doc").take(who), pa.array(first), pa.array(start)], names)

    names = ["name", "shingles", "id", "doc", "run", "start"]
    return stored(rows.mapInArrow(run, "name long, shingles binary, id long, doc long, run long, start long"))


def _linked(names: list[int], sets: list[np.ndarray], similarity: float) -> Iterator[tuple[int, int]]:
    """Links that connect all similar members of a bucket.

    A member is held against each class found so far until one of the class is similar, so
    a large class of near copies takes one comparison per member, and no link is missed."""
    classes: list[list[int]] = []
    held = [frozenset(s.tolist()) for s in sets]

    def similar(i: int, j: int) -> bool:
        a, b = held[i], held[j]
        if min(len(a), len(b)) < similarity * max(len(a), len(b)):
            return False
        both = len(a & b)
        return both >= similarity * (len(a) + len(b) - both)

    for i in range(len(names)):
        near = [(c, j) for c in classes if (j := next((j for j in c if similar(i, j)), None)) is not None]
        yield from ((names[i], names[j]) for _, j in near)
        joined = [i] + [j for c, _ in near for j in c]
        classes = [c for c in classes if not any(c is n for n, _ in near)] + [joined[1:] + [i]]


def shared_buckets(distinct: DataFrame) -> DataFrame:
    """(paragraph, bucket): the paragraphs (paragraph, keys) that share a band with others."""
    banded = distinct.select("paragraph", F.explode("keys").alias("key"))
    buckets = banded.groupBy("key").agg(F.count("*").alias("n"), F.min("paragraph").alias("low"),
                                        F.bit_xor("paragraph").alias("sum")).where("n > 1")
    once = buckets.groupBy("n", "low", "sum").agg(F.min("key").alias("key"))  # other bands with the same members add nothing
    blocks = F.ceil(F.col("n") / BLOCK)
    members = banded.join(once, "key").select(
        "paragraph", "key", F.pmod(F.xxhash64("paragraph"), blocks).alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
    return stored(members.select("paragraph", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))


def paragraph_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(a, b): links that connect all similar paragraphs of a bucket, by their (paragraph, shingles)."""
    tasks = 1 + members.count() // TASK_ROWS

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("bucket", "ascending"), ("paragraph", "ascending")])
        bucket, names = group["bucket"].to_numpy(), group["paragraph"].to_pylist()
        sets = [np.frombuffer(s, np.int64) for s in group["shingles"].to_pylist()]
        edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(names)]
        links = [x for i, j in zip(edges, edges[1:]) for x in _linked(names[i:j], sets[i:j], similarity)]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return (members.join(sets, "paragraph").withColumn("task", F.pmod("bucket", F.lit(tasks)))
            .groupBy("task").applyInArrow(compare, "a long, b long"))


def without_words(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the words from each start up to each end, and the number of gaps.

    Of the white space around a gap, the side with more line breaks stays."""
    data, merged = text.encode(), []
    for low, high in sorted(spans):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    words = [m.span() for m in WORD.finditer(data)]
    kept, done = [], 0
    for low, high in merged:
        before = data[words[low - 1][1] if low else 0:words[low][0]]
        resume = words[high][0] if high < len(words) else len(data)
        after = data[words[high - 1][1]:resume]
        space = before if not low else after if high == len(words) else max(before, after, key=lambda s: s.count(b"\n"))
        kept += [data[done:words[low][0] - len(before)], space]
        done = resume
    return b"".join([*kept, data[done:]]).decode(), len(merged)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    found = [(None, 0) if text is None else without_words(text, [(s["start"], s["end"]) for s in held])
             for text, held in zip(texts.to_pylist(), spans.to_pylist())]
    return pa.StructArray.from_arrays([pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["text", "n"])


def repeated_paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        similarity: float = SIMILARITY, least_words: int = LEAST_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``row`` (its columns, whatever their names), ``text`` without
    repeated passages, ``n_paragraphs`` (lines of ``least_words`` or more), ``n_removed`` (passages
    cut out), and ``kept_in``: the ids of the documents that have the first copies.

    The first occurrence is that in the smallest id, then place.  Repeated rows (same id and
    text) are one document and get the same result.  A null text stays null."""
    doc = F.xxhash64(id_col, text_col).alias("doc")
    least_id = F.lit(-2 ** 63).cast("long")
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), least_id).alias("id"), doc, F.col(text_col).alias("text"))
    found = stored(_occurrences(rows, least_words))
    place = F.struct("id", "doc", "start")
    distinct = stored(found.groupBy("paragraph").agg(F.min(place).alias("first"), F.count("*").alias("n"), F.first("keys").alias("keys")))
    members = shared_buckets(distinct)
    runs = shared_runs(rows, least_words)
    wanted = (distinct.join(members.select("paragraph").distinct(), "paragraph", "left_semi").select("paragraph", "first.doc", "first.start")
              .select(F.expr(PLACE_NAME.format("paragraph")).alias("name")))
    free_shuffles(docs.sparkSession)
    again = _read_again(rows, bit_filter(wanted), bit_filter(runs.where("not later").select("name")), least_words)
    free_shuffles(docs.sparkSession)

    sets = again.where("shingles is not null").select(F.col("name").alias("paragraph"), "shingles").dropDuplicates(["paragraph"])
    roots = components(paragraph_links(members, sets, similarity)).withColumnRenamed("node", "paragraph")
    named = distinct.join(roots, "paragraph", "left").select("paragraph", "first", "n", F.coalesce("root", "paragraph").alias("root"))
    keepers = named.groupBy("root").agg(F.min("first").alias("keeper"), F.sum("n").alias("total")).where("total > 1")
    repeated = stored(named.join(keepers, "root").select("paragraph", "keeper"))
    lines = found.join(repeated, "paragraph").where(place != F.col("keeper")).select("doc", "start", "n", "keeper.id")

    strings = again.where("shingles is null").select("name", "id", "doc", "run", "start")
    firsts = stored(strings.groupBy("name").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    wanted = runs.where("not later").select("doc", F.col("start").alias("run"))
    copies = (strings.join(firsts, "name").where(_repeats(F.col("first"), least_words)).join(wanted, ["doc", "run"], "left_semi")
              .select("doc", "start", F.lit(1), "first.id")
              .union(runs.where("later").select("doc", "start", "n", "first.id")))
    spans = lines.union(copies.toDF("doc", "start", "n", "id").withColumn("n", F.col("n") + least_words - 1))
    removed = spans.groupBy("doc").agg(F.collect_set(F.struct("start", (F.col("start") + F.col("n")).alias("end"))).alias("spans"),
                                       F.sort_array(F.collect_set(F.nullif("id", least_id))).alias("kept_in"))
    counted = found.groupBy("doc").agg(F.countDistinct("start").alias("n_paragraphs"))
    text = F.col(f"row.`{text_col}`")
    cut = F.arrow_udf(_cut, "text string, n long")(F.when(F.col("spans").isNotNull(), text), "spans")
    return (docs.select(F.struct("*").alias("row"), doc).join(counted.join(removed, "doc", "full"), "doc", "left")
            .withColumn("cut", cut)
            .select("row", F.when(F.col("spans").isNull(), text).otherwise(F.col("cut.text")).alias("text"),
                    F.coalesce("n_paragraphs", F.lit(0)).alias("n_paragraphs"), F.col("cut.n").alias("n_removed"),
                    F.coalesce("kept_in", F.array().cast("array<long>")).alias("kept_in")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has already."""
    found = repeated_paragraphs(scan_parquet(spark, table_path(folder, "documents")))
    return found.select("row.doc_id", "n_paragraphs", "n_removed", "kept_in", "text")
