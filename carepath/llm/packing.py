"""Packing of tokenized documents into training sequences of equal length."""

from __future__ import annotations

import heapq
import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carepath.llm.texts import slices
from carepath.session import cut_lineage
from carepath.sources.tables import scan_parquet, table_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
#: No document is cut into smaller pieces, but for its last one.
LEAST_PIECE = 64
#: Pieces that are balanced together, about.
GROUP_PIECES = 3000
TOKENIZER_FILE = "byte_bpe_50k.json"
#: The split of a byte-level BPE into words, before any merge.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_level_bpe(path: str) -> tiktoken.Encoding:
    """A tokenizer file with a byte-level BPE vocabulary, as an encoder that gives the same
    ids several times faster."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in held["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, word)): i for word, i in held["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of ``text`` by the tokenizer file.

    The fast encoder gives up on runs of about a million blanks; such a text goes through the tokenizer itself."""
    try:
        return byte_level_bpe(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)


def cuts(n_tokens: int, window: int = SEQUENCE_TOKENS, least: int = LEAST_PIECE) -> list[int]:
    """Where a document's pieces begin: full windows, then always half of what is left.

    So there are pieces of all sizes, and the small ones even out what the large ones leave."""
    at = [*range(0, n_tokens, window)]
    while (rest := n_tokens - at[-1]) > least and rest < window:
        at.append(at[-1] + max(least, -(-rest // 2)))
    return at


def pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
           window: int = SEQUENCE_TOKENS) -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens) for every piece of every document.

    A document is its text's token ids and the end-of-document id; a null or empty
    text is that id alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows: list[tuple] = []
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(token_ids(text or "", tokenizer), END_OF_DOCUMENT).astype("<u4")
                at = [*cuts(len(ids), window), len(ids)]
                rows += [(key, a, b - a, zlib.crc32(ids[a:b].tobytes()), len(ids)) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, ", ".join(f"{n} long" for n in names))


def balanced(lengths: np.ndarray, ways: int) -> np.ndarray:
    """The window (0 to ways - 1) of each piece, by Karmarkar-Karp differencing.

    Each piece starts as a partition with one filled window.  The two partitions with
    the largest imbalance are merged again and again, the fullest window of one with
    the emptiest of the other, so that their imbalances cancel."""
    joined: list[tuple[int, int]] = []  # nodes over the pieces: which two parts share a window
    heap = []
    for i, length in enumerate(lengths.tolist()):
        sums, nodes = np.zeros(ways, np.int64), np.full(ways, -1)
        sums[0], nodes[0] = length, i
        heap.append((-length if ways > 1 else 0, i, sums, nodes))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, nodes = heapq.heappop(heap)
        _, _, other_sums, other_nodes = heap[0]
        other_nodes = other_nodes[::-1]
        both = np.flatnonzero((nodes >= 0) & (other_nodes >= 0))
        merged = np.maximum(nodes, other_nodes)
        merged[both] = len(lengths) + len(joined) + np.arange(len(both))
        joined += zip(nodes[both].tolist(), other_nodes[both].tolist())
        sums = sums + other_sums[::-1]
        down = np.argsort(-sums, kind="stable")
        heapq.heapreplace(heap, (int(sums[down[-1]] - sums[down[0]]), order, sums[down], merged[down]))
    window = np.full(len(lengths) + len(joined), -1)
    nodes = heap[0][3]
    window[nodes[nodes >= 0]] = np.flatnonzero(nodes >= 0)
    for i in range(len(joined) - 1, -1, -1):
        window[list(joined[i])] = window[len(lengths) + i]
    return window[:len(lengths)]


def windows(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The window of each piece: as few near-equal windows as differencing fits under ``capacity``."""
    ways = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        found = balanced(lengths, ways)
        over = int(np.bincount(found, lengths).max()) - capacity
        if over <= 0:
            return found
        ways += max(1, over * ways // capacity)


def packed(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
           window: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset`` there.

    Pieces are spread at random over groups of about ``GROUP_PIECES``; each group is one
    task's work and fills its own sequences.  Only sizes and checksums are shuffled, not
    the tokens.  A piece as long as a sequence fills one alone."""
    def fill(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        short = lengths < window
        place = np.empty(len(lengths), np.int64)
        place[short] = windows(lengths[short], window) if short.any() else 0
        place[~short] = place[short].max(initial=-1) + 1 + np.arange((~short).sum())
        order = np.argsort(place, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.searchsorted(place[order], place[order])
        offset = ends - lengths[order] - (ends - lengths[order])[first]
        group = group.take(pa.array(order))
        sequence = (group["bucket"].to_numpy() << 32) + place[order]
        return (group.select(kept).append_column("sequence_id", pa.array(sequence))
                .append_column("offset", pa.array(offset)))

    cut = cut_lineage(pieces(docs, tokenizer, id_col, text_col, window))
    kept = cut.columns
    groups = 1 + cut.count() // GROUP_PIECES
    dealt = cut.withColumn("bucket", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = ", ".join(f"{n} long" for n in [*kept, "sequence_id", "offset"])
    return dealt.groupBy("bucket").applyInArrow(fill, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; the tokenizer files' folder
    defaults to the environment variable TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packed(scan_parquet(spark, table_path(folder, "documents")), tokenizer)
