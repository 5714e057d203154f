"""Removal of every string of 100 bytes that the corpus has already, by sorting suffixes.

Sorting the suffixes at all bytes of a corpus is out of reach, and most of them are unique.
So every 100-byte string is filed under one of its 24-byte grams, the one with the smallest
hash.  Equal strings share it, and consecutive strings share it as well: they form a
run, which is compared as a whole.  Only where runs with the same gram differ are their
suffixes sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.bits import bit_filter, holds
from carepath.llm.texts import base_powers, mixed, prefix_hashes, slices, span_bytes, span_hashes, utf8
from carepath.session import free_shuffles, stored
from carepath.sources.tables import scan_parquet, table_path

LENGTH = 100
GRAM = 24
#: Leading bytes that are sorted word by word, before tries take over.
SHALLOW = 32
#: Differing runs under one gram that are sorted together; the strings of more are told apart by hashes.
GROUP_RUNS = 5_000
#: Suffixes that one task sorts, about, and that it holds at once, but for those of one gram.
TASK_SUFFIXES, HELD_SUFFIXES = 400_000, 100_000
#: Bytes of text searched for runs at once where each run is handled by itself: few, so that they stay in a processor's cache.
RUN_BYTES = 128 << 10
#: Size of the filter of grams that several runs share: 2 to this power, in bits.
GRAM_BITS = 28


def string_runs(data: np.ndarray, at: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> dict[str, np.ndarray]:
    """Runs of consecutive strings of ``length`` bytes, or other units, with the same smallest gram.

    Per run: its text, the first string's place in it, the number of strings, and hashes of
    the gram and of all the run's bytes.  Equal bytes make equal runs, but at a text's ends."""
    empty = np.empty(0, np.int64)
    if len(data) < length:
        return {"text": empty, "start": empty, "n": empty, "gram": empty, "bytes": empty}
    powers = base_powers(len(data) + 1)
    sums = prefix_hashes(data + np.uint8(1), powers)  # no byte of UTF-8 is 255
    places = np.arange(len(data) - gram + 1)
    grams = mixed(span_hashes(sums, places, places + gram, powers))
    least = grams & np.uint64(0xFFFFFFFF00000000) | places.astype(np.uint64)  # of equal hashes, the first
    width, reach = length - gram + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:len(data) - length + 1], least[width - reach:][:len(data) - length + 1])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    crossing = np.zeros(len(anchor) + 1, np.int64)  # strings that would reach into the next text
    np.add.at(crossing, np.clip(np.maximum(at[1:-1] - length + 1, at[:-2]), 0, len(anchor)), 1)
    np.add.at(crossing, np.clip(at[1:-1], 0, len(anchor)), -1)
    anchor[np.cumsum(crossing[:-1]) > 0] = -1
    first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    n = np.diff(np.append(first, len(anchor)))
    whole = anchor[first] >= 0
    first, n = first[whole], n[whole]
    text = np.searchsorted(at, first, side="right") - 1
    return {"text": text, "start": first - at[text], "n": n, "gram": grams[anchor[first]].view(np.int64),
            "bytes": mixed(span_hashes(sums, first, first + n + length - 1, powers)).view(np.int64)}


def _short(grams: np.ndarray) -> np.ndarray:
    """The leading half of the grams' hashes, which is enough to rule out most that stand alone."""
    return grams >> 32


def _shared_grams(rows: DataFrame) -> np.ndarray:
    """A filter of the grams that several runs share.

    Most runs have theirs alone, and nothing can equal them.  To find out, only half a hash of each is shuffled."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=RUN_BYTES):
            grams, n = np.unique(_short(string_runs(*utf8(batch.column("text")))["gram"]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(grams, np.minimum(n, 2)).astype(np.int32))], ["gram"])

    # Few repeat within a task, so they are dealt out before they are counted.
    counts = rows.select("text").mapInArrow(run, "gram int").repartition("gram").groupBy("gram").count()
    return bit_filter(counts.where("count > 1").select(F.col("gram").cast("long")), GRAM_BITS)


def _filed_runs(rows: DataFrame, shared: np.ndarray) -> DataFrame:
    """The runs whose gram is in ``shared``; of equal ones in a slice of texts, all but the first are ``gone`` at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, docs = batch.column("id").to_numpy(), batch.column("doc").to_numpy()
            found = string_runs(*utf8(batch.column("text")))
            chosen = holds(shared, _short(found["gram"]))
            found = {name: values[chosen] for name, values in found.items()}
            rank = np.empty(len(ids), np.int64)
            rank[np.lexsort((docs, ids))] = np.arange(len(ids))
            both = found["gram"] * 3 + found["bytes"]
            order = np.lexsort((found["start"], rank[found["text"]], both))
            head = np.flatnonzero(np.append(True, both[order][1:] != both[order][:-1]))[:len(order)]
            first = order[np.repeat(head, np.diff(np.append(head, len(order))))]
            text, start = found["text"][order], found["start"][order]
            gone = np.empty(len(order), bool)
            gone[order] = (docs[text] != docs[found["text"][first]]) | (start != found["start"][first])
            gram = np.where(gone, found["bytes"] ^ np.arange(len(gone)), found["gram"])  # nothing is looked up for these
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram), pa.array(found["bytes"]), pa.array(ids[found["text"]]), pa.array(docs[found["text"]]),
                 pa.array(found["start"] << 8 | found["n"] << 1 | gone)],
                ["gram", "bytes", "id", "doc", "place"])

    # place packs the first string's start, the number of strings (77 at most) and whether they are gone
    return rows.mapInArrow(run, "gram long, bytes long, id long, doc int, place long")


def _first_difference(a: bytes, b: bytes) -> int:
    return len(a) - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


def trie_repeats(strings: list[bytes]) -> list[bool]:
    """Whether each of the strings, all of one length, equals an earlier one, by a blind trie.

    An inner node holds the place where its strings first differ, and a branch per byte
    there.  A string follows the branches unseen down to one leaf, is compared with that
    leaf alone, and branches off where the two differ."""
    root: int | list | None = None
    repeats = []
    for i, string in enumerate(strings):
        node = i if root is None else root
        while isinstance(node, list):
            node = node[1].get(string[node[0]], node[2])
        repeats.append(node != i and strings[node] == string)
        if root is None:
            root = i
        elif not repeats[-1]:
            at = _first_difference(string, strings[node])
            above, here = None, root
            while isinstance(here, list) and here[0] < at:
                above, here = here, here[1][string[here[0]]]
            if isinstance(here, list) and here[0] == at:
                here[1][string[at]] = i
            else:
                branch = [at, {strings[node][at]: here, string[at]: i}, here]
                if above:
                    above[1][string[above[0]]] = branch
                    above[2] = branch
                else:
                    root = branch
    return repeats


def repeated_suffixes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether the 100 bytes from each start equal those from an earlier entry of ``starts``.

    Deep-shallow sorting: quicksort on one 8-byte key after the other splits the suffixes
    into groups, all groups of a depth at once, and single ones are done.  What still
    agrees after ``SHALLOW`` bytes has a long common prefix, and goes into tries."""
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, 8):
        key = data[starts[order][:, None] + np.arange(depth, depth + 8)].view(">u8").ravel().astype(np.uint64)
        by = np.lexsort((order, key, group))
        order, key, group = order[by], key[by], group[by]
        new = np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1]))[:len(order)]
        group = np.cumsum(new)
        several = np.bincount(group, minlength=1)[group] > 1
        order, group = order[several], group[several]
    repeated = np.zeros(len(starts), bool)
    text = data.tobytes()
    edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))[:len(order)].tolist() + [len(order)]
    tails = [text[s + SHALLOW:s + LENGTH] for s in starts[order].tolist()]
    for low, high in zip(edges, edges[1:]):
        repeated[order[low:high]] = trie_repeats(tails[low:high])
    return repeated


#: What a run is called in a bit filter: a number that tells equal runs of different documents apart.
RUN_NAME = "bytes ^ id ^ shiftleft(place >> 8, 10)"


def _named_runs(batch: pa.RecordBatch, held: np.ndarray) -> dict[str, np.ndarray]:
    """The runs of the batch's texts that are in the filter ``held``."""
    found = string_runs(*utf8(batch.column("text")))
    chosen = holds(held, found["bytes"] ^ batch.column("id").to_numpy()[found["text"]] ^ found["start"] << 10)
    return {name: values[chosen] for name, values in found.items()}


def _differing_runs(rows: DataFrame, held: np.ndarray) -> DataFrame:
    """The bytes of runs that share a gram but are not equal, from one more pass over the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=RUN_BYTES):
            found, (data, at) = _named_runs(batch, held), utf8(batch.column("text"))
            begin, who = at[found["text"]] + found["start"], pa.array(found["text"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["gram"]), batch.column("id").take(who), batch.column("doc").take(who), pa.array(found["start"]), pa.array(found["n"]),
                 span_bytes(data, begin, begin + found["n"] + LENGTH - 1).cast(pa.binary())], ["gram", "id", "doc", "start", "n", "bytes"])

    return rows.mapInArrow(run, "gram long, id long, doc int, start long, n long, bytes binary")


def _single_strings(rows: DataFrame, held: np.ndarray, only: np.ndarray | None = None) -> DataFrame:
    """(string, id, doc, start): hashes of the strings of the runs in ``held``; of these, those in ``only``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=RUN_BYTES):
            found, (data, at) = _named_runs(batch, held), utf8(batch.column("text"))
            row = np.repeat(np.arange(len(found["n"])), found["n"])
            start = found["start"][row] + np.arange(len(row)) - (np.cumsum(found["n"]) - found["n"])[row]
            begin, powers = at[found["text"][row]] + start, base_powers(len(data) + 1)
            strings = mixed(span_hashes(prefix_hashes(data + np.uint8(1), powers), begin, begin + LENGTH, powers)).view(np.int64)
            chosen = np.flatnonzero(holds(only, strings)) if only is not None else np.arange(len(strings))
            who = pa.array(found["text"][row[chosen]])
            yield pa.RecordBatch.from_arrays([pa.array(strings[chosen]), batch.column("id").take(who), batch.column("doc").take(who), pa.array(start[chosen])],
                                             ["string", "id", "doc", "start"])

    return rows.mapInArrow(run, "string long, id long, doc int, start long")


def _common_strings(rows: DataFrame, held: np.ndarray) -> DataFrame:
    """(id, doc, start, n): the strings of runs that an earlier place has, for grams that very many runs share.

    Equal strings are reduced to their first place before they are shuffled, and the others
    are found by a join, so a string that stands in most texts is no single task's work."""
    place = F.struct("id", "doc", "start")
    firsts = stored(_single_strings(rows, held).groupBy("string").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                         .where("first <> last").select("string", "first"))
    repeated = _single_strings(rows, held, bit_filter(firsts.select("string")))
    return repeated.join(firsts, "string").where(place != F.col("first")).select("id", "doc", "start", F.lit(1).cast("long").alias("n"))


def _sorted_group(group: pa.Table) -> pa.Table:
    """Runs of strings (id, doc, start, n) that an earlier string of the group equals."""
    names = ("gram", "id", "doc", "start")
    group = group.sort_by([(c, "ascending") for c in names])
    keys = np.stack([group[c].to_numpy() for c in names])
    group = group.filter(pa.array(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))[:len(group)]))  # repeated rows count once
    gram, ends = group["gram"].to_numpy(), np.cumsum(group["n"].to_numpy())
    edges = np.append(np.flatnonzero(gram[1:] != gram[:-1]) + 1, len(gram))
    found, low = [], 0
    while low < len(gram):
        room = np.searchsorted(ends, HELD_SUFFIXES + (ends[low - 1] if low else 0))
        high = int(edges[max(np.searchsorted(edges, low, side="right"), np.searchsorted(edges, room, side="right") - 1)])
        found.append(_later_strings(group.slice(low, high - low)))
        low = high
    return pa.concat_tables(found)


def _later_strings(group: pa.Table) -> pa.Table:
    data, n = group["bytes"].to_pylist(), group["n"].to_numpy()
    begins = np.cumsum([0, *map(len, data)])[:-1]
    row = np.repeat(np.arange(len(n)), n)
    within = np.arange(len(row)) - (np.cumsum(n) - n)[row]
    repeated = repeated_suffixes(np.frombuffer(b"".join(data), np.uint8), begins[row] + within)
    row, within = row[repeated], within[repeated]
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (within[1:] != within[:-1] + 1)))[:len(row)]
    return pa.table({"id": group["id"].to_numpy()[row[new]], "doc": group["doc"].to_numpy().astype(np.int32)[row[new]],
                     "start": group["start"].to_numpy()[row[new]] + within[new], "n": np.diff(np.append(new, len(row)))})


def repeated_strings(rows: DataFrame) -> DataFrame:
    """(id, doc, start, n): all 100-byte strings of rows (id, doc, text) that an earlier place has."""
    gram, equal = Window.partitionBy("gram"), Window.partitionBy("gram", "bytes").orderBy("id", "doc", "place")
    own = F.struct("id", "doc", "place")
    filed = (_filed_runs(rows, _shared_grams(rows))
             .withColumn("later", F.expr("place & 1 = 1") | (F.first(own).over(equal) != own))
             .withColumns({"low": F.min("bytes").over(gram), "high": F.max("bytes").over(gram), "runs": F.count("*").over(gram)})
             .where("later or low <> high"))
    filed = stored(filed.select("id", "doc", F.expr("place >> 8").alias("start"), F.expr("place >> 1 & 127").alias("n"), "later",
                                     F.expr(RUN_NAME).alias("name"), (F.col("runs") > GROUP_RUNS).alias("common")))
    free_shuffles(rows.sparkSession)
    differing = filed.where("not later and not common")
    tasks = 1 + (differing.agg(F.sum("n")).first()[0] or 0) // TASK_SUFFIXES
    found = (_differing_runs(rows, bit_filter(differing.select("name"))).withColumn("task", F.pmod(F.xxhash64("gram"), F.lit(tasks)))
             .groupBy("task").applyInArrow(_sorted_group, "id long, doc int, start long, n long"))
    common = filed.where("not later and common").select("name")
    if not common.isEmpty():
        found = found.union(_common_strings(rows, bit_filter(common)))
    return filed.where("later").select("id", "doc", "start", "n").union(found)


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_bytes, n_removed, n_spans, kept binary) per row of ``docs``.

    Removed is each byte inside a 100-byte string that also begins earlier: in a smaller id,
    or before in the same text.  Matches end at a text's ends.  A null text is empty, a null
    id the smallest.  Repeated rows (same id and text) are one document and get the same
    result; different texts with one id are ordered by a hash."""
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-2 ** 63).cast("long"))
    rows = docs.select(F.col(id_col).alias("own"), key.alias("id"), F.hash(text_col).alias("doc"),
                       F.coalesce(text_col, F.lit("")).alias("text"))
    found = repeated_strings(rows.select("id", "doc", "text"))
    spans = stored(found.groupBy("id", "doc").agg(F.sort_array(F.collect_list(F.struct("start", "n"))).alias("spans")))
    del found
    free_shuffles(docs.sparkSession)
    name = F.xxhash64("id", "doc")
    held = bit_filter(spans.select(name.alias("name")))

    @F.pandas_udf("boolean")
    def repeats(names: pd.Series) -> pd.Series:
        return pd.Series(holds(held, names.to_numpy()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, held in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, kept, end, n_spans = text.encode(), [], 0, 0
                for s in held or ():
                    n_spans += s["start"] > end or not end
                    kept.append(data[end:s["start"]])
                    end = max(end, s["start"] + s["n"] + LENGTH - 1)
                kept = b"".join([*kept, data[end:]])
                out.append((len(data), len(data) - len(kept), n_spans, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("own"), *columns], ["own", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = rows.select("own").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    # Only texts that may have repeats are shuffled to meet their spans; the others stay whole, and where they are.
    rows = rows.withColumn("repeats", repeats(name))
    changed = rows.where("repeats").join(spans, ["id", "doc"], "left").select("own", "text", "spans").mapInArrow(cut, schema)
    whole = rows.where("not repeats").select("own", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                                             F.lit(0).cast("long").alias("n_spans"), F.col("text").cast("binary").alias("kept"))
    return changed.union(whole).withColumnRenamed("own", id_col)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that stand earlier in the corpus."""
    found = without_repeated_strings(scan_parquet(spark, table_path(folder, "documents")))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
