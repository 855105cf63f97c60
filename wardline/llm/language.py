"""Identify the language of texts with bit-sliced Bloom filters of n-grams.

Training counts runs of four UTF-8 bytes of lower-cased text for each language over
all labelled rows.  A language's filter holds the n-grams that make up at least
1/20,000 of its text, so it never holds more than 20,000.  The filters of all
languages are slices of one bit table: a row has one bit per language, and the
rows of an n-gram's hashes, combined with AND, name all languages that contain it.

A text's n-grams are looked up once for all languages.  The bits of each language
are counted, and the hits that its filter gives by mistake, whose rate follows
from how full its slice is, are subtracted.  The language with the most left is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.llm.words import blocks, mix, text_bytes
from wardline.sources.tables import read_table

LEAST_SHARE = 1 / 20_000
TABLE_BITS, HASHES = 18, 3
_COUNTS_AT_ONCE = 1 << 21
_EDGE = "  "
_PREPARED, _HAS_LETTER = "prepared text", "has letter"


def _prepared(text: str) -> Column:
    """Lower-cased text with its edges marked, so that the shortest word has an n-gram."""
    return F.concat(F.lit(_EDGE), F.lower(text), F.lit(_EDGE))


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The four-byte runs of all texts, whether each lies in one text, and row offsets."""
    data, rows = text_bytes(column)
    grams = np.append(data, np.zeros(4, np.uint8)).astype(np.uint32)
    grams = grams[:-4] | grams[1:-3] << np.uint32(8) | grams[2:-2] << np.uint32(16) | grams[3:-1] << np.uint32(24)
    whole = np.ones(len(data), dtype=bool)
    for back in (1, 2, 3):
        whole[np.maximum(rows[1:] - back, rows[:-1])[rows[1:] > rows[:-1]]] = False
    return grams, whole, rows


def _add_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key with the sum of its counts."""
    joined = np.concatenate(keys)
    order = np.argsort(joined)
    ordered = joined[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    return ordered[starts], np.add.reduceat(np.concatenate(counts)[order], starts)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language's n-grams; those held at once are bounded, so one may come out in several rows."""
    numbers: dict[str, int] = {}
    keys, counts = [], []  # a key is a language's number, then the n-gram

    def counted() -> pa.RecordBatch:
        langs = pa.array(list(numbers), pa.string()).take(pa.array(keys[0] >> np.uint64(32)))
        return pa.RecordBatch.from_arrays([langs, pa.array(keys[0] & np.uint64(0xFFFFFFFF)).cast(pa.int64()), pa.array(counts[0])], names=["lang", "gram", "n"])

    for batch in batches:
        for rows in blocks(batch, "text"):
            grams, whole, start = _grams(rows.column("text"))
            langs = rows.column("lang").dictionary_encode()
            number = np.array([numbers.setdefault(x, len(numbers)) for x in langs.dictionary.to_pylist()], dtype=np.uint64)
            owner = np.repeat(number[langs.indices.to_numpy()], np.diff(start))
            found, n = np.unique((owner << np.uint64(32) | grams)[whole], return_counts=True)
            keys.append(found)
            counts.append(n.astype(np.int64))
            if sum(map(len, keys)) > _COUNTS_AT_ONCE:
                keys, counts = ([x] for x in _add_up(keys, counts))
                if len(keys[0]) > _COUNTS_AT_ONCE // 2:
                    yield counted()
                    keys, counts = [], []
    if sum(map(len, keys)):
        keys, counts = ([x] for x in _add_up(keys, counts))
        yield counted()


class LanguageFilters(NamedTuple):
    """Languages in code point order, the bit table (a word per 64 languages), and error rates."""

    languages: list[str]
    table: np.ndarray
    false_rate: np.ndarray


def _rows_of(grams: np.ndarray) -> list[np.ndarray]:
    """Rows of the bit table for each n-gram, one for each hash function, cut from its 64-bit hash."""
    mixed = mix(grams.astype(np.uint64) + np.uint64(1))
    return [(mixed >> np.uint64(k * TABLE_BITS)) & np.uint64((1 << TABLE_BITS) - 1) for k in range(HASHES)]


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Build the filters from all rows of ``labelled`` (text, lang) that have both."""
    rows = labelled.filter("text is not null and lang is not null").select(_prepared("text").alias("text"), "lang")
    counts = rows.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = counts.join(totals, "lang").filter(F.col("n") >= F.col("total") * LEAST_SHARE).select("lang", "gram").toArrow()
    languages = sorted(set(kept.column("lang").to_pylist()))
    table = np.zeros((1 << TABLE_BITS, max(1, -(-len(languages) // 64))), dtype=np.uint64)
    number = {lang: k for k, lang in enumerate(languages)}
    langs = np.array([number[x] for x in kept.column("lang").to_pylist()], dtype=np.int64)
    grams, false_rate = kept.column("gram").to_numpy(), np.zeros(len(languages))
    for k in range(len(languages)):
        for at in _rows_of(grams[langs == k]):
            table[at, k // 64] |= np.uint64(1) << np.uint64(k % 64)
        filled = np.count_nonzero(table[:, k // 64] >> np.uint64(k % 64) & np.uint64(1))
        false_rate[k] = (filled / len(table)) ** HASHES
    return LanguageFilters(languages, table, false_rate)


def _identify(filters: LanguageFilters, kept: list[str]):
    languages = pa.array([*filters.languages, "und"])
    slices = np.ascontiguousarray(filters.table.T)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, _PREPARED):
                grams, whole, start = _grams(rows.column(_PREPARED))
                full = np.flatnonzero(np.diff(start))
                count = np.zeros(rows.num_rows)
                hits = np.zeros((len(filters.languages), rows.num_rows))
                if len(full):
                    begin = start[:-1][full]
                    count[full] = np.add.reduceat(whole, begin, dtype=np.int64)
                    first, *others = _rows_of(grams)
                    for word, table in enumerate(slices):
                        found = np.where(whole, table[first], np.uint64(0))
                        for at in others:
                            found &= table[at]
                        for k in range(64 * word, min(64 * (word + 1), len(filters.languages))):
                            hits[k, full] = np.add.reduceat((found >> np.uint64(k % 64) & np.uint64(1)).astype(np.uint8), begin, dtype=np.int64)
                wrong = filters.false_rate[:, None]
                hits = np.maximum(0, (hits - count * wrong) / (1 - wrong))
                known = rows.column(_HAS_LETTER).to_numpy(zero_copy_only=False).astype(bool) & (len(filters.languages) > 0)
                best = np.where(known, hits.argmax(axis=0) if len(hits) else 0, len(filters.languages))
                total = hits.sum(axis=0)
                score = np.divide(hits.max(axis=0, initial=0), total, out=np.zeros(len(total)), where=known & (total > 0))
                yield pa.RecordBatch.from_arrays([*map(rows.column, kept), languages.take(pa.array(best)), pa.array(score)], names=[*kept, "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, filters: LanguageFilters, keep: list[str]) -> DataFrame:
    """Predict the language of each row of ``docs`` from its text alone.

    Returns the columns named in ``keep``, lang_pred and score, in place of any that
    ``docs`` has under these two names.  The score is the best language's share of all
    corrected hits, from 0 to 1.  Texts that are null or have no letter are ``und``
    with score 0, as is everything when no language was learned.  A tie goes to the
    first language in code point order.  An empty table gives an empty result.
    """
    kept = [c for c in keep if c not in ("lang_pred", "score")]
    rows = docs.select(*(F.col(f"`{c}`") for c in kept), _prepared("text").alias(_PREPARED), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias(_HAS_LETTER))
    schema = T.StructType([docs.schema[c] for c in kept]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(_identify(filters, kept), schema)


def held_out(doc_id: str) -> Column:
    """One fifth of all documents, chosen by their id, that training leaves out."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def identify_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the four fifths that are not held out."""
    docs = read_table(spark, folder, "documents")
    filters = learn_languages(docs.filter(~held_out("doc_id")))
    return identify_languages(docs, filters, ["doc_id"]).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
