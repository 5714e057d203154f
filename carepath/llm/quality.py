"""Quality rules whose limits follow the data of each language and source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators.dims import bounded_broadcast
from carepath.session import cut_lineage
from carepath.sources.tables import scan_parquet, table_path

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Quantiles from which a group's limit is set.  Junk has high shares, so up to three quarters of it don't move them.
LOW, USUAL = 0.05, 0.25
#: A share is out of line this many times their distance above the usual one.
FENCE_RANGES = 6
#: Where nearly all texts of a group are alike, the distance counts as this much.
LEAST_RANGE = 0.005
#: Groups with fewer documents take the limits of their language, small languages those of all.
LEAST_GROUP = 200
SHARES = ("symbol_share", "capital_share")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """Words that lie in a run of ``window`` words found twice or more in the text.

    The runs' hashes are sorted with their places: equal ones are then neighbours."""
    def runs(w: Column) -> Column:
        run = lambda i: F.struct(F.xxhash64(*(F.get(w, i + k) for k in range(window))).alias("hash"), i.alias("at"))
        return F.when(F.size(w) >= window, F.transform(F.sequence(F.lit(0), F.size(w) - window), run))

    def places(s: Column) -> Column:
        same = lambda x, i: (F.get(s, i + 1)["hash"] == x["hash"]) | ((i > 0) & (F.get(s, i - 1)["hash"] == x["hash"]))
        return F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["at"]))

    def covered(p: Column) -> Column:
        to_next = F.transform(p, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - x, F.lit(window))))
        return F.aggregate(to_next, F.lit(0), lambda total, n: total + n)

    return F.coalesce(_let(_let(F.sort_array(_let(words, runs)), places), covered), F.lit(0))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda held: F.size(held) - F.size(F.array_distinct(held)))


def _matched_chars(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _shares(text: Column) -> dict[str, Column]:
    size = F.nullif(F.length(text), F.lit(0))
    return {"symbol_share": _matched_chars(text, SYMBOLS) / size, "capital_share": _matched_chars(text, r"\p{Lu}+") / size}


def _limits(sketches: Column | str, name: str) -> Column:
    low, usual = (F.kll_sketch_get_quantile_double(sketches, F.lit(q)) for q in (LOW, USUAL))
    return (usual + FENCE_RANGES * F.greatest(usual - low, F.lit(LEAST_RANGE))).alias(name)


def adaptive_limits(texts: DataFrame) -> DataFrame:
    """(lang, source, one limit per share): the highest usual share of each group.

    One quantile sketch per group summarises its texts; sketches merge, so those of a
    language, and of all, come from the sources' sketches and not from the texts."""
    shares = texts.select("lang", "source", *(c.alias(k) for k, c in _shares(F.col("text")).items()))
    held = shares.groupBy("lang", "source").agg(
        F.count("symbol_share").alias("n"), *(F.kll_sketch_agg_double(k).alias(k) for k in SHARES))

    def merged(keys: list[str], tag: str) -> DataFrame:
        return (held.where("n > 0").groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(k).alias(k) for k in SHARES))
                .select(*keys, F.col("n").alias(f"n_{tag}"), *(_limits(k, f"{k}_{tag}") for k in SHARES)))

    found = merged(["lang", "source"], "own").join(merged(["lang"], "lang"), "lang").crossJoin(F.broadcast(merged([], "all")))
    pick = lambda k: (F.when(F.col("n_own") >= LEAST_GROUP, F.col(f"{k}_own"))
                      .when(F.col("n_lang") >= LEAST_GROUP, F.col(f"{k}_lang")).otherwise(F.col(f"{k}_all")))
    return found.select("lang", "source", *(pick(k).alias(f"{k}_limit") for k in SHARES))


def judged(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: ``row`` (its columns, whatever their names), the counts,
    ``base_failed`` and ``kept``.

    Base rules: at least 10 words, and at most 20 % of them in repeated runs.  Beyond those, a
    text is rejected if its share of symbols or capitals lies above the limit of its
    language and source by more than chance in a text of its length explains.  A null
    text has no words and fails; null languages and sources form groups of their own."""
    group = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias
    texts = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"),
                        group(lang_col)("lang"), group(source_col)("source"))
    limits = bounded_broadcast(cut_lineage(adaptive_limits(texts.select("text", "lang", "source"))))
    words = words_of(F.col("text"))
    counts = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    measured = texts.select(
        "row", "lang", "source", counts.alias("counts"), F.length("text").alias("chars"),
        F.coalesce(_matched_chars(F.col("text"), SYMBOLS), F.lit(0)).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        *(c.alias(k) for k, c in _shares(F.col("text")).items()))
    failed = ((F.col("counts.n_words") < MIN_WORDS)
              | (100 * F.col("counts.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("counts.n_words")))
    beyond = lambda k: F.coalesce(
        F.col(k) - 2 * F.sqrt(F.col(k) * (1 - F.col(k)) / F.col("chars")) > F.col(f"{k}_limit"), F.lit(False))
    return (measured.join(limits, ["lang", "source"], "left")
            .select("row", "counts.*", "n_symbols", "n_dup_lines", failed.alias("base_failed"),
                    (~failed & ~beyond(SHARES[0]) & ~beyond(SHARES[1])).alias("kept")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judged(scan_parquet(spark, table_path(folder, "documents"))).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
