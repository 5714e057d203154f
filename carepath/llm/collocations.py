"""Phrases whose words stand together more often than chance.

Only the longest windows are counted: each word leads one row of columns, itself and the
words that follow it, padded with nulls at the end of its piece of text.  A phrase of any
length is a prefix of such windows, so ROLLUP over the columns sums them to the counts of
all phrases, all words and all languages at once.

Most windows of a corpus are unique, and none that holds a rare word, pair or triple can be part of a
frequent phrase.  Hashed counts of these are taken first, and a window ends before the first rare one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carepath.llm.bits import bit_filter, holds
from carepath.llm.texts import base_powers, mixed, prefix_hashes, slices, span_hashes, take_spans, utf8, word_spans
from carepath.session import cut_lineage
from carepath.sources.tables import scan_parquet, table_path

LONGEST = 5
LEAST_COUNT = 100
TOP_PHRASES = 2000
#: A phrase gives way to a longer one with this percentage of its occurrences.
COVERED_PERCENT = 100
UNKNOWN_LANGUAGE = "und"
#: Words, pairs and triples are counted by so many bits of a hash.
CELL_BITS = 40

# Pieces end at punctuation and line breaks, words at blanks and tabs; A-Z count as a-z.  NUL is a letter like
# others, and stands as 255, which UTF-8 never uses, because 0 means "between words".
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_BYTES = np.arange(256, dtype=np.uint8)
WORD_BYTES[0x41:0x5B] += 32
WORD_BYTES[0] = 255
WORD_BYTES[BREAKS] = WORD_BYTES[[0x20, 0x09]] = 0


class Words:
    """The words of some texts in order: spans, hashes that also tell languages apart, and whether the next word follows."""

    def __init__(self, batch: pa.RecordBatch):
        data, at = utf8(batch.column("text"))
        self.letters = WORD_BYTES[data]
        pieces = np.unique(np.concatenate([at, np.flatnonzero(BREAKS[data])]))
        self.starts, self.ends = word_spans(self.letters, pieces)
        piece = np.searchsorted(pieces, self.starts, side="right")
        self.follows = np.append(piece[1:] == piece[:-1], np.zeros(min(len(piece), 1), bool))
        self.text = np.searchsorted(at, self.starts, side="right") - 1
        langs = batch.column("lang").dictionary_encode()
        seeds = np.array([xxh64_intdigest(x) for x in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
        powers = base_powers(len(data) + 1)
        hashes = span_hashes(prefix_hashes(self.letters, powers), self.starts, self.ends, powers)
        self.hashes = mixed(hashes ^ seeds[self.text])

    def cells(self, size: int) -> np.ndarray:
        """The counting cell of the ``size`` words from each place on; at the end the words begin anew."""
        return (mixed(sum(np.roll(self.hashes, -i) * np.uint64(2 * i + size) for i in range(size))) >> np.uint64(64 - CELL_BITS)).astype(np.int64)

    def lengths(self, longest: int, held: np.ndarray | None, sizes: int = 3) -> np.ndarray:
        """How many words from each place on belong to one piece, up to ``longest``, and hold no rare word, pair or triple.

        Rare is what isn't in the filter ``held``, for up to ``sizes`` words."""
        known = [holds(held, self.cells(size + 1)) if held is not None and size < sizes else np.ones(len(self.hashes), bool) for size in range(3)]
        more = known[0]
        length = more.astype(np.int64)
        for last in range(1, longest):
            # The word at ``last`` must follow the one before, and so must the pair and the triple that end there.
            more = more & np.roll(self.follows & known[1], 1 - last) & np.roll(known[0], -last)
            if last > 1:
                more = more & np.roll(known[2], 2 - last)
            length += more
        return length


def frequent_units(rows: DataFrame, least_count: int) -> np.ndarray:
    """A bit filter of the words, pairs and triples of rows (lang, text) with ``least_count`` occurrences."""
    def count(sizes: list[int], held: np.ndarray | None) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                words = Words(batch)
                length = words.lengths(sizes[-1], held, sizes[-1] - 1)
                cells, n = np.unique(np.concatenate([words.cells(size)[length >= size] for size in sizes]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(n)], ["cell", "n"])

        counts = rows.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
        return bit_filter(counts.select("cell"))

    held = count([1, 2], None)
    return held | count([3], held)


def longest_windows(rows: DataFrame, held: np.ndarray, longest: int) -> DataFrame:
    """(lang, w1, w2, ..., n): how often each padded window occurs in rows (lang, text).

    Every word leads one window.  Its columns are null from the end of the piece on, or from
    where a word, pair or triple is not in the filter ``held``."""
    columns = [f"w{i + 1}" for i in range(longest)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch)
            length = words.lengths(longest, held)
            powers = base_powers(len(length) + 1)
            places = np.arange(len(length))
            windows = mixed(span_hashes(prefix_hashes(words.hashes, powers), places, places + length, powers))
            lang = batch.column("lang").dictionary_encode()
            windows = np.where(length > 0, windows, lang.indices.to_numpy()[words.text].astype(np.uint64))
            _, first, n = np.unique(windows, return_index=True, return_counts=True)
            texts, letters = [], np.where(words.letters == 255, 0, words.letters).astype(np.uint8)
            for i in range(longest):
                held_here = length[first] > i
                at = np.where(held_here, np.minimum(first + i, len(length) - 1), 0)
                texts.append(pc.if_else(pa.array(held_here), take_spans(letters, words.starts[at], np.where(held_here, words.ends[at], words.starts[at])), None)
                             if len(first) else pa.nulls(0, pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(words.text[first])), *texts, pa.array(n)], ["lang", *columns, "n"])

    counted = rows.mapInArrow(run, "lang string, " + ", ".join(f"{c} string" for c in columns) + ", n long")
    return counted.groupBy("lang", *columns).agg(F.sum("n").alias("n"))


def phrase_counts(windows: DataFrame, longest: int) -> DataFrame:
    """(lang, words array, n) of every phrase that begins a window; no words: all words of the language."""
    columns = [f"w{i + 1}" for i in range(longest)]
    summed = windows.rollup("lang", *columns).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    words = F.array_compact(F.array(*columns)).alias("words")
    # A prefix of k columns is a phrase if no pad is among them.
    return (summed.where(f"level < {1 << longest}").select("lang", words, "n", (longest - F.bit_count("level")).alias("k"))
            .where(F.size("words") == F.col("k")).select("lang", "words", "n"))


def _score(a: str, n: str, left: str, right: str) -> str:
    """floor(1000 * a * n / (left * right)) without rounding: products may need more than 64 bits."""
    return (f"(cast({a} as decimal(17,0)) * cast({n} as decimal(17,0)) * cast(1000 as decimal(4,0)))"
            f" div (cast({left} as decimal(18,0)) * cast({right} as decimal(18,0)))")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = LONGEST,
                 least_count: int = LEAST_COUNT, top: int = TOP_PHRASES, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    A phrase has 2 to ``longest`` words and ``a`` >= ``least_count`` occurrences.  Cut in two parts that
    occur ``l`` and ``r`` times among the language's ``n`` words, it scores 1000 * a * n / (l * r), rounded
    down; of its cuts the one with the lowest score counts, the first of equal ones.  A phrase goes if
    a longer one around it has ``covered_percent`` of its occurrences.  Equal scores rank by occurrences, then bytes.

    A null language is ``und``, a null text empty.  Repeated rows count each time.  An empty
    table, and a language without frequent phrases, give no rows."""
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    counts = cut_lineage(phrase_counts(longest_windows(rows, frequent_units(rows, least_count), longest), longest)
                         .where((F.col("n") >= least_count) | (F.size("words") == 0)))
    totals = counts.where(F.size("words") == 0).select("lang", F.col("n").alias("all"))
    phrase = F.array_join("words", " ")
    parts = counts.where(F.size("words") > 0).select("lang", phrase.alias("part"), F.col("n").alias("part_n"))
    candidates = counts.where(F.size("words") > 1).select("lang", "words", phrase.alias("phrase"), F.col("n").alias("a"))

    size = F.size("words")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("first"),
                       F.array_join(F.slice("words", F.col("cut") + 1, size - F.col("cut")), " ").alias("rest"))
    scored = (cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
              .join(totals, "lang").withColumn("score", F.expr(_score("a", "all", "l", "r")))
              .groupBy("lang", "phrase", "a", F.col("all").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))

    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), k ->
                      transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))""")
    covers = (candidates.where(size > 2).select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(covers, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a")))
            .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of the documents that stand together most, per language."""
    return collocations(scan_parquet(spark, table_path(folder, "documents")))
