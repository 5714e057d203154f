"""Exact phrase and proximity search of a corpus by a positional inverted index.

The index is split by documents: each row covers a run of whole documents and holds
their words as posting lists.  A phrase is looked up in every row by itself, so
nothing is shuffled, and a very frequent word is spread over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.texts import slices, utf8, word_hashes
from carepath.session import cut_lineage
from carepath.sources.tables import scan_parquet, table_path

PHRASE_WORDS = 10
#: Free positions between two documents, so that no phrase crosses from one to the next.
GAP = 64
#: Text bytes of the phrases that are sent to the executors at once; more go in further blocks.
BLOCK_BYTES = 16 << 20
#: Posting entries that are intersected at once.
STEP = 1 << 20

# Words are runs of digits, letters a-z and bytes of non-ASCII characters; A-Z count as a-z.
WORD_BYTES = np.zeros(256, np.uint8)
for _low, _high, _shift in ((0x30, 0x39, 0), (0x41, 0x5A, 32), (0x61, 0x7A, 0), (0x80, 0xFF, 0)):
    WORD_BYTES[_low:_high + 1] = np.arange(_low, _high + 1) + _shift

INDEX_SCHEMA = ("ids array<bigint>, n_words array<int>, terms binary, list_starts binary, postings binary, "
                "spans array<array<array<int>>>, items array<array<bigint>>")
ROW = pa.schema([
    ("ids", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int32())), ("terms", pa.binary()), ("list_starts", pa.binary()),
    ("postings", pa.binary()), ("spans", pa.list_(pa.list_(pa.list_(pa.int32())))), ("items", pa.list_(pa.list_(pa.int64())))])


def positional_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Posting lists of every word of every text, in rows of about 2 MB of text.

    Per row: the documents' ids and word counts, the sorted word hashes (``terms``),
    where each one's list begins (``list_starts``), and the lists' positions; no matches
    yet.  Write it as a table to search the same corpus again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, counts = word_hashes(*utf8(batch.column("text")), WORD_BYTES)
            order = np.argsort(hashes, kind="stable")
            terms, list_starts = np.unique(hashes[order], return_index=True)
            places = order + GAP * np.repeat(np.arange(len(counts)), counts)[order]
            row = {"ids": batch.column("id").to_pylist(), "n_words": counts, "terms": terms.tobytes(),
                   "list_starts": list_starts.astype(np.int32).tobytes(), "postings": places.astype(np.int32).tobytes(),
                   "spans": [[]] * len(counts), "items": [[]] * len(counts)}
            yield pa.RecordBatch.from_pylist([row], schema=ROW)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, INDEX_SCHEMA)


class Phrases:
    """Distinct phrases of one length, and the items that hold each."""

    def __init__(self, words: np.ndarray, items: list[np.ndarray]):
        self.words, self.items = words, items

    @staticmethod
    def of(items: pd.DataFrame, phrase_words: int) -> list[Phrases]:
        """All runs of ``phrase_words`` words of the items; a shorter item is one phrase."""
        found: dict[int, dict[tuple, set]] = {}
        for item, text in zip(items["id"], items["text"]):
            hashes, _ = word_hashes(*utf8(pa.array([text], pa.string())), WORD_BYTES)
            size = min(phrase_words, len(hashes))
            for i in range(len(hashes) - size + 1 if size else 0):
                found.setdefault(size, {}).setdefault(tuple(hashes[i:i + size].tolist()), set()).add(int(item))
        return [Phrases(np.array(list(held), np.uint64), [np.array(sorted(x)) for x in held.values()])
                for held in found.values()]

    def matches(self, terms: np.ndarray, list_starts: np.ndarray, postings: np.ndarray,
                slack: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(phrase number, position of its first word) of all matches.

        The list of a phrase's rarest word is taken first, and every other word's
        list, moved by its distance in the phrase, is intersected with it."""
        if not len(terms):
            return
        which = np.searchsorted(terms, self.words)
        known = (terms[np.minimum(which, len(terms) - 1)] == self.words).all(axis=1)
        phrase, which = np.flatnonzero(known), which[known]
        if not len(phrase):
            return
        bounds = np.append(list_starts, len(postings)).astype(np.int64)
        sizes = bounds[which + 1] - bounds[which]
        rarest = sizes.argmin(axis=1)
        rows = np.arange(len(phrase))
        lists, lengths = which[rows, rarest], sizes[rows, rarest]
        span = int(postings.max()) + 2 * GAP
        keys = np.repeat(np.arange(len(terms)), np.diff(bounds)) * span + postings + GAP
        low, total = 0, np.append(0, np.cumsum(lengths))
        while low < len(phrase):
            high = max(low + 1, int(np.searchsorted(total, total[low] + STEP, side="right")) - 1)
            row = np.repeat(np.arange(low, high), lengths[low:high])
            entry = np.arange(total[high] - total[low]) - (total[row] - total[low]) + bounds[lists[row]]
            start = postings[entry].astype(np.int64) - rarest[row]
            for offset in range(self.words.shape[1]):
                wanted = which[row, offset] * span + start + offset + GAP
                there = np.searchsorted(keys, wanted - slack)
                fits = keys[np.minimum(there, len(keys) - 1)] - wanted
                keep = (there < len(keys)) & (fits <= slack) & (fits >= -slack)
                row, start = row[keep], start[keep]
            yield phrase[row], start
            low = high


def _merged(spans: list[list[int]]) -> list[list[int]]:
    runs: list[list[int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def find_phrases(index: DataFrame, phrases: list[Phrases], slack: int = 0, keep_index: bool = False) -> DataFrame:
    """Add the matches of ``phrases`` to every row of the index.

    ``spans`` gets, per document, the runs of words that lie in any match (first word, and
    the word after the last), ``items`` the items matched.  ``slack`` 0 finds exact phrases.
    With more, every word may stand up to that many words before or after its place in
    the phrase (proximity match).  The posting lists are left out unless ``keep_index``."""
    if any(p.words.shape[1] + slack >= GAP for p in phrases):
        raise ValueError(f"phrases and slack together must stay under {GAP} words")
    sent = index.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            counts = np.array(row["n_words"], np.int64)
            begins = np.cumsum(counts + GAP) - counts - GAP
            lists = [np.frombuffer(row[k], t) for k, t in (("terms", np.uint64), ("list_starts", np.int32), ("postings", np.int32))]
            spans, items = row["spans"], [set(x) for x in row["items"]]
            for held in sent.value:
                for phrase, start in held.matches(*lists, slack):
                    doc = np.searchsorted(begins, start, side="right") - 1
                    first = start - begins[doc]
                    ends = np.minimum(first + held.words.shape[1] + slack, counts[doc])
                    for d, p, s, e in zip(doc.tolist(), phrase.tolist(), np.maximum(first - slack, 0).tolist(), ends.tolist()):
                        items[d].update(held.items[p])
                        if not spans[d] or spans[d][-1] != [s, e]:
                            spans[d].append([s, e])
            row |= {"spans": [_merged(x) for x in spans], "items": [sorted(x) for x in items]}
            if not keep_index:
                row |= {"terms": None, "list_starts": None, "postings": None}
            yield pa.RecordBatch.from_pylist([row], schema=ROW)

    return index.mapInArrow(run, INDEX_SCHEMA)


def phrase_overlap(docs: DataFrame, items: DataFrame, phrase_words: int = PHRASE_WORDS, slack: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """(id_col, n_words, spans, items) per row of ``docs``: what it shares with the items' texts.

    Items go to the executors in blocks of about ``BLOCK_BYTES`` of text, one search of the
    index after the other.  Null and wordless texts have no words and match nothing; items
    with a null id are left out, and repeated ones count once."""
    items = items.select(F.col(item_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    found = cut_lineage(positional_index(docs, id_col, text_col))
    for i in range(blocks):
        held = Phrases.of(items.where(block == i).toPandas(), phrase_words)
        found = find_phrases(found, held, slack, keep_index=i + 1 < blocks)
        found = cut_lineage(found) if i + 1 < blocks else found
    return (found.select(F.inline(F.arrays_zip("ids", "n_words", "spans", "items")))
            .select(F.col("ids").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "spans", "items"))


def document_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in a benchmark item, and in which."""
    found = phrase_overlap(scan_parquet(spark, table_path(folder, "documents")),
                           scan_parquet(spark, table_path(folder, "benchmark")))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return (found.withColumns({"n_hit": hit, "n_items": F.size("items").cast("long"), "items_sha256": F.sha2(names, 256)})
            .select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", (F.col("n_hit") > 0).alias("contaminated")))
