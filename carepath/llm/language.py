"""Language identification by n-gram filters that answer for all languages at once.

For each language the model holds a Bloom filter of the letter n-grams that are typical
of it.  The filters are stored bit-sliced: one machine word per filter position, with a
bit per language.  Ands of a few words then give the set of languages that know an n-gram.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm.texts import slices
from carepath.sources.tables import scan_parquet, table_path

#: Languages that fit into one machine word.
MAX_LANGUAGES = 64
#: Labelled texts that are learnt from, about, per language.
TRAIN_TEXTS = 4000
#: N-grams that the model knows, the most frequent ones.
MODEL_GRAMS = 20_000
#: An n-gram is typical of a language if its share there is at least this part of its highest share.
TYPICAL = 0.3
POSITION_BITS = 18
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
UNKNOWN = "und"
_SPACE = 0x20


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All letter bigrams and trigrams of the texts, each text's number of them, and whether it has a letter.

    A word's edge counts as a letter of its own; no n-gram crosses it.  An n-gram is a
    number that holds its characters, so different ones never meet."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = " ".join(["", *texts.to_pylist(), ""])
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = np.cumsum(sizes + 1) - sizes
    is_letter = _letters()[chars]
    at = np.flatnonzero(is_letter | np.append(True, is_letter[:-1]))  # of several gaps in a row, the first
    solid, code = is_letter[at], np.where(is_letter, chars, _SPACE)[at].astype(np.uint64)
    pair = code[:-1] | code[1:] << np.uint64(21)
    in_pair = np.flatnonzero(solid[:-1] | solid[1:])
    in_triple = np.flatnonzero(solid[1:-1])
    found = np.concatenate([pair[in_pair], pair[in_triple] | code[in_triple + 2] << np.uint64(42)])
    # An n-gram belongs to the text of its second character, or its first if that is a letter.
    place = np.concatenate([at[in_pair + ~solid[in_pair]], at[in_triple + 1]])
    owner = np.searchsorted(begins, place, side="right") - 1
    order = np.argsort(owner, kind="stable")
    has_letter = np.bincount(np.searchsorted(begins, np.flatnonzero(is_letter), side="right") - 1, minlength=len(texts)) > 0
    return found[order], np.bincount(owner, minlength=len(texts)), has_letter


@dataclass
class LanguageFilters:
    languages: list[str]
    table: np.ndarray

    @staticmethod
    def of(languages: list[str], known: np.ndarray, masks: np.ndarray) -> LanguageFilters:
        table = np.zeros(1 << POSITION_BITS, np.uint64)
        for place in _places(known):
            np.bitwise_or.at(table, place, masks)
        return LanguageFilters(languages, table)

    def false_share(self) -> np.ndarray:
        """Per language: the share of unknown n-grams that its filter takes for known."""
        filled = [np.count_nonzero(self.table >> np.uint64(i) & np.uint64(1)) / len(self.table) for i in range(len(self.languages))]
        return np.array(filled) ** len(MULTIPLIERS)

    def shares(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Texts x languages: the share of a text's n-grams that the language knows, without false positives."""
        masks = np.uint64(2 ** 64 - 1)
        for place in _places(found):
            masks = masks & self.table[place]
        ends = np.cumsum(counts)
        hits = np.empty((len(counts), len(self.languages)))
        for i in range(len(self.languages)):
            total = np.append(0, np.cumsum(masks >> np.uint64(i) & np.uint64(1), dtype=np.int64))
            hits[:, i] = total[ends] - total[ends - counts]
        wrong = self.false_share()
        return np.clip((hits / np.maximum(counts, 1)[:, None] - wrong) / (1 - wrong), 0, 1)


def _places(found: np.ndarray) -> Iterator[np.ndarray]:
    for k in MULTIPLIERS:
        yield (found * np.uint64(k) >> np.uint64(64 - POSITION_BITS)).astype(np.int64)


def fit_filters(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                train_texts: int = TRAIN_TEXTS, model_grams: int = MODEL_GRAMS) -> LanguageFilters:
    """Learn the filters from a sample of about ``train_texts`` texts per language, drawn by their hash.

    Rows without text or language are left out; without any others, no language is learnt.  The model has at most ``model_grams``
    n-grams, whatever the size of the table; nothing else reaches the driver."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"at most {MAX_LANGUAGES} languages can be learnt, not {len(languages)}")
    if not languages:
        return LanguageFilters([], np.zeros(1 << POSITION_BITS, np.uint64))
    part = F.create_map(*(F.lit(x) for lang in languages for x in (lang, int(1e6 * min(1, train_texts / sizes[lang])))))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < part[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, counts, _ = grams(batch.column("text"))
            index = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            each = np.repeat(index, counts)
            for i in np.unique(index):
                gram, n = np.unique(found[each == i], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), i)), pa.array(gram.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counted = sample.mapInArrow(count, "lang long, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist()
    totals = {r["lang"]: r["n"] for r in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    total = F.create_map(*(F.lit(x) for pair in (totals or {0: 1}).items() for x in pair))
    shares = F.collect_list(F.struct("lang", (F.col("n") / total[F.col("lang")]).alias("share")))
    top = (counted.groupBy("gram").agg(shares.alias("shares")).withColumn("most", F.array_max("shares.share"))
           .orderBy(F.desc("most"), "gram").limit(model_grams).toPandas())
    counted.unpersist()
    masks = [sum(1 << x["lang"] for x in held if x["share"] >= TYPICAL * most) for held, most in zip(top["shares"], top["most"])]
    return LanguageFilters.of(languages, top["gram"].to_numpy(np.int64).view(np.uint64), np.array(masks, np.uint64))


def identified(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, lang_pred, score) per row, from the whole text alone.

    The language that knows the largest share of the n-grams wins, of equals the first by
    name.  ``score`` is its part of all languages' shares, 0 if none knows any.  A null text or one
    without letters is ``und`` with score 0, and so is every text if no language was learnt."""
    sent = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*sent.value.languages, UNKNOWN], object)
        for batch in slices(batches):
            found, counts, has_letter = grams(batch.column("text"))
            shares = np.pad(sent.value.shares(found, counts) * has_letter[:, None], ((0, 0), (0, 1)))
            best = np.where(has_letter, shares.argmax(axis=1), len(names) - 1)
            score = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-12)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names[best], pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them, by checksum of the id, is never learnt from."""
    docs = scan_parquet(spark, table_path(folder, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    filters = fit_filters(docs.where(~held_out))
    return identified(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
