"""How far the sources of a corpus differ in the words they use.

Terms are counted by sorting pointers.  Each slice of texts keeps its bytes in one Arrow
buffer; pointers to the first byte of every word are sorted by what they point to, and each
run of equal words yields, per language and source, its occurrences and its documents.
Only these runs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.llm.texts import slices, take_spans, utf8, word_spans
from carepath.session import cut_lineage
from carepath.sources.tables import scan_parquet, table_path

#: Documents of a language that a term must stand in.
LEAST_DOCS = 10
TOP_TERMS = 10
#: Shares of a source's words are whole numbers of this unit.
UNIT = 1_000_000_000
#: Text whose words are sorted together.
SORTED_BYTES = 8 << 20
#: Sources of a block, and (source, term) cells that one task compares at once.
BLOCK_SOURCES, BLOCK_CELLS = 128, 1 << 18

# Terms are runs of letters: A-Z, which count as a-z, a-z, and everything beyond ASCII.
TERM_BYTES = np.arange(256, dtype=np.uint8)
TERM_BYTES[0x41:0x5B] += 32
TERM_BYTES[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0


def equal_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word pointers in an order that puts equal words side by side, and which of them begin a run.

    A multikey quicksort on eight bytes at a time, all groups of one depth at once.  A group
    whose words end within the eight bytes is a finished run; only longer words go deeper.
    Equal words keep the order they came in."""
    eight = np.ndarray(len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,))
    order, group, depth = np.arange(len(starts)), np.zeros(len(starts), np.int64), 0
    orders, firsts = [np.empty(0, np.int64)], [np.empty(0, bool)]
    while len(order):
        left = np.clip(ends[order] - starts[order] - depth, 0, 8)
        key = eight[np.minimum(starts[order] + depth, len(data) - 1)].byteswap()
        key = np.where(left > 0, key >> (64 - 8 * np.maximum(left, 1)).astype(np.uint64), 0) << (64 - 8 * np.maximum(left, 1)).astype(np.uint64)
        by = np.lexsort((key, group)) if depth else np.argsort(key, kind="stable")
        order, key, group, left = order[by], key[by], group[by], left[by]
        new = np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1]))
        group, done = np.cumsum(new), left < 8
        orders.append(order[done])
        firsts.append(new[done])
        order, group, depth = order[~done], group[~done], depth + 8
    return np.concatenate(orders), np.concatenate(firsts)


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, docs, n) of rows (lang, source, text), one row per slice of texts, group and term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SORTED_BYTES):
            data, at = utf8(batch.column("text"))
            letters = TERM_BYTES[data]
            starts, ends = word_spans(letters, at)
            langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            own = langs.indices.to_numpy() * len(sources.dictionary) + sources.indices.to_numpy()
            _, own = np.unique(own, return_inverse=True)
            doc = np.searchsorted(at, starts, side="right") - 1
            by = np.argsort(own.astype(np.min_scalar_type(own.max()))[doc], kind="stable")  # a group's words side by side
            starts, ends, doc = starts[by], ends[by], doc[by]
            order, first = equal_runs(letters, starts, ends)
            doc = doc[order]
            row = np.flatnonzero(first | np.append(True, own[doc[1:]] != own[doc[:-1]])[:len(doc)])
            new_doc = np.append(True, doc[1:] != doc[:-1])[:len(doc)]
            new_doc[row] = True
            n = np.diff(np.append(row, len(doc)))
            held = np.add.reduceat(new_doc, row, dtype=np.int64) if len(row) else np.empty(0, np.int64)
            who = pa.array(doc[row])
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(who), batch.column("source").take(who), take_spans(letters, starts[order[row]], ends[order[row]]),
                 pa.array(held), pa.array(n)], ["lang", "source", "term", "docs", "n"])

    return docs.mapInArrow(run, "lang string, source string, term string, docs long, n long")


def _share(n: str, total: str, terms: str) -> Column:
    """The part that a term with ``n`` occurrences has in ``total`` words of ``terms`` terms, smoothed by 2, in units."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10,0)) * cast({n} + 2 as decimal(20,0))) div cast(greatest({total} + 2 * {terms}, 1) as decimal(20,0))")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _source_pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the difference of each two sources of a language, summed over its terms.

    The sources of a language are cut into blocks, its terms into parts that fit in memory, and
    a task sums one part for the sources of two blocks.  Terms that neither source has differ alike,
    and are added as a product."""
    blocks = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.max("terms").alias("terms")).select(
        "lang", F.ceil(F.col("sources") / BLOCK_SOURCES).alias("blocks"),
        F.ceil(F.greatest(F.least("sources", F.lit(2 * BLOCK_SOURCES)) * F.col("terms"), F.lit(1)) / BLOCK_CELLS).alias("parts"))
    own = F.pmod(F.xxhash64("source"), "blocks")
    rows = (shares.select("lang", "source", "term", "share", "absent").join(blocks, "lang")
            .withColumn("part", F.pmod(F.xxhash64("term"), "parts")))
    # Each source stands in every part, be it without terms.
    none = (groups.join(blocks, "lang")
            .select("lang", "source", F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("share"), "absent",
                    "blocks", "parts", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
    placed = (rows.unionByName(none).withColumn("block", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("block", "ascending"), ("source", "ascending")])
        names, source = np.unique(group["source"].to_numpy(), return_inverse=True)
        terms = group["term"].combine_chunks().dictionary_encode()
        block = np.zeros(len(names), np.int64)
        block[source] = group["block"].to_numpy()
        share = np.zeros((len(names), len(terms.dictionary)), np.int64)
        absent = np.zeros(len(names), np.int64)
        absent[source] = group["absent"].to_numpy()
        share[:] = absent[:, None]
        known = terms.is_valid().to_numpy(zero_copy_only=False)
        share[source[known], terms.indices.drop_null().to_numpy()] = group["share"].combine_chunks().drop_null().to_numpy()
        within = group["low"][0] == group["high"][0]
        a, b, value = [], [], []
        for i in range(len(names) - 1):
            others = i + 1 + np.flatnonzero((block[i + 1:] != block[i]) | within)
            p, q = share[i], share[others]
            a.append(np.full(len(others), i))
            b.append(others)
            value.append(((p - q) ** 2 // (p + q)).sum(axis=1, dtype=np.int64) if len(terms.dictionary) else np.zeros(len(others), np.int64))
        a, b, value = (np.concatenate([np.empty(0, np.int64), *x]) for x in (a, b, value))
        return pa.table({"lang": pa.array([group["lang"][0].as_py()] * len(a), pa.string()), "a": pa.array(names[a], pa.string()),
                         "b": pa.array(names[b], pa.string()), "value": value, "seen": np.full(len(a), len(terms.dictionary)),
                         "p": absent[a], "q": absent[b]})

    sums = (placed.where("low <> high or block = other").groupBy("lang", "part", "low", "high")
            .applyInArrow(compare, "lang string, a string, b string, value long, seen long, p long, q long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"), F.max("p").alias("p"), F.max("q").alias("q")))
    terms = groups.groupBy("lang").agg(F.max("terms").alias("terms"))
    whole = sums.join(terms, "lang").withColumn("value", F.col("value") + (F.col("terms") - F.col("seen")) * _difference("p", "q"))
    sides = F.explode(F.array(*(F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")))).alias("side")
    return whole.select("lang", sides, "value").select("lang", "side.source", "side.item", "value")


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Compared are the shares that the language's terms, those in at least ``least_docs`` of its
    documents, have in the words of a source.  Part ``pair`` ranks the other sources by how far they
    differ, part ``term`` the ``top_terms`` terms that the source uses more than its language does.

    Null texts, languages and sources count as empty ones, which are values like others.  A source without
    terms is compared as well; a language without terms gives differences of 0.  Each row is a
    document, repeated ones included.  Ties go by the item's bytes.  An empty table gives no rows."""
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    of_term = Window.partitionBy("lang", "term")
    kept = (term_counts(rows).repartition("lang", "term")  # slices have added up what they could
            .groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
            .withColumns({"lang_docs": F.sum("docs").over(of_term), "lang_n": F.sum("n").over(of_term), "least": F.min("source").over(of_term)})
            .where(F.col("lang_docs") >= least_docs))
    kept = cut_lineage(kept.select("lang", "source", "term", "n", "lang_n", F.col("least").eqNullSafe(F.col("source")).cast("long").alias("one")))
    langs = kept.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.sum("one").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["total", "lang_total", "terms"]).withColumn("absent", _share("0", "total", "terms")))
    groups = cut_lineage(groups)
    shares = (kept.join(groups, ["lang", "source"])
              .withColumns({"share": _share("n", "total", "terms"), "usual": _share("lang_n", "lang_total", "terms")}))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _source_pairs(shares, groups).withColumn("rank", F.row_number().over(order))
    terms = (shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), _difference("share", "usual").alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    columns = ("item", "value", "rank")
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), *columns)
            .union(terms.select("lang", "source", F.lit("term").alias("part"), *columns)))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """What sets each source of the documents apart from the others of its language."""
    return source_divergence(scan_parquet(spark, table_path(folder, "documents")))
