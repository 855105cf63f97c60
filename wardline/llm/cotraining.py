"""Score document quality with two classifiers that teach each other.

One classifier sees the words of a text, the other facts about the page: source,
language, length, and the shares of lines, symbols, capitals and repeated words.
Both learn from the labelled rows.  Then each labels the unlabelled rows of which
it is sure, and the other learns from those too, for several rounds.  Scores are
calibrated on labelled rows that training leaves out, and the two calibrated views
are combined for all documents.

The first view knows the words, and beginnings of words, whose shares of good and bad
texts differ beyond chance among labelled rows.  Beginnings catch words whose endings
vary.  Words are told apart by 64 bits while they are counted and looked up, so a long
text does not hit others' words.

What both views need of a document, the slots of its telling words and facts, is stored
in a small part of its size.  Models are log odds by slot, so a round only counts slots.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.words import FOLDED, Words, blocks, mix, split_words
from wardline.session import checkpoint_dir
from wardline.sources.tables import read_table

FACT_SLOTS = 1 << 16
VIEWS = ("words", "facts")
SURE = 0.95
# Words are chosen from at most this many labelled rows, so their labels fit in every task.
VOCABULARY_ROWS = 50_000
# A slot counts if its shares of good and bad rows differ by this many standard errors and
# its odds e-fold.  Weaker differences belong to whole languages or to groups of copies, and
# as they come in hundreds for each text, they would drown the words that matter.
LEAST_DEVIATIONS, LEAST_ODDS, LEAST_ROWS = 5.0, 1.0, 3
# Each fit leaves rows out, so what just passed among all of them may miss by a little.
LEAST_FITTED_DEVIATIONS = 4.0
BEGINNING = 5
_BIN = 0.25
_SYMBOLS = np.isin(np.arange(128), [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,'-"])


class View(NamedTuple):
    """Log odds of a good document by slot, and the line that turns their sum into calibrated log odds."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0


def _level(share: np.ndarray) -> np.ndarray:
    """Ten levels of a share, finer towards 0."""
    return np.minimum(np.sqrt(np.clip(share, 0, 1)) * 10, 9).astype(np.int64)


def _word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word, and of the beginning of every longer one."""
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    long = np.flatnonzero(words.end - words.start > BEGINNING)
    beginning = np.zeros(len(long), np.uint64)
    for k in range(BEGINNING):
        byte = words.data[words.start[long] + k].astype(np.uint64)
        beginning = beginning << np.uint64(8) | byte + np.uint64(32) * ((byte >= 65) & (byte <= 90))
    return np.r_[row, row[long]], np.r_[words.hash, mix(beginning + np.uint64(1))].view(np.int64)


def _count_words(labels: list[str]):
    """Count the bad and good rows of each label that hold a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                row, word = _word_features(split_words(rows.column("text"), FOLDED))
                found, word = np.unique(word, return_inverse=True)
                pairs = np.unique(word * rows.num_rows + row)
                word, row = pairs // rows.num_rows, pairs % rows.num_rows
                known = [rows.column(x).fill_null(-1).to_numpy(zero_copy_only=False)[row] for x in labels]
                counts = [np.bincount(word[x == good], minlength=len(found)) for x in known for good in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, counts)], names=["word", *_counts(labels)])
    return run


def _counts(labels: list[str]) -> list[str]:
    return [f"{x}_{kind}" for x in labels for kind in ("in_bad", "in_good")]


def telling_words(docs: DataFrame, known: DataFrame, labels: list[str]) -> np.ndarray:
    """Sorted hashes of the words whose shares of good and bad rows differ surely for one of ``labels``.

    A word must be in some rows, and differ e-fold, so a label has at most some hundred
    times as many of them as a text has words.
    """
    sample = known.orderBy(F.xxhash64("doc_id", F.lit("words")), "doc_id").limit(VOCABULARY_ROWS)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", *labels)
    totals = labelled.agg(*(F.count_if(F.col(x) == good).alias(f"{x}_{good}") for x in labels for good in (0, 1))).first()
    counts = labelled.mapInArrow(_count_words(labels), ", ".join(f"{c} long" for c in ["word", *_counts(labels)]))
    counts = counts.groupBy("word").agg(*(F.sum(c).alias(c) for c in _counts(labels)))
    tells = F.lit(False)
    for k, x in enumerate(labels):
        bad_rows, good_rows = max(totals[2 * k], 1), max(totals[2 * k + 1], 1)
        bad, good = F.col(f"{x}_in_bad"), F.col(f"{x}_in_good")
        overall = (bad + good) / (bad_rows + good_rows)
        error = overall * (1 - F.least(overall, F.lit(0.999))) * (1 / bad_rows + 1 / good_rows)
        odds = F.log((good + 0.5) / (good_rows + 1)) - F.log((bad + 0.5) / (bad_rows + 1))
        surely = F.pow(good / good_rows - bad / bad_rows, F.lit(2)) >= LEAST_DEVIATIONS**2 * error
        tells = tells | (surely & (F.abs(odds) >= LEAST_ODDS) & (bad + good >= LEAST_ROWS))
    return np.sort(counts.filter(tells).select("word").toArrow().column("word").to_numpy())


def _describe(known: np.ndarray):
    """The slots of a text's telling words, which are their places in ``known``, and of its facts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in blocks(batch, "text"):
                words = split_words(rows.column("text"), FOLDED)
                count = np.diff(words.first)
                row, word = _word_features(words)
                place = np.minimum(np.searchsorted(known, word), max(len(known) - 1, 0))
                told = known[place] == word if len(known) else np.zeros(len(word), bool)
                pairs = np.unique(row[told] * max(len(known), 1) + place[told])
                cuts = np.searchsorted(pairs, np.arange(rows.num_rows + 1) * max(len(known), 1))
                slots = (pairs % max(len(known), 1)).astype(np.uint32)
                doc = np.repeat(np.arange(rows.num_rows), count)
                different = np.bincount(np.unique(doc << 32 | (words.hash >> np.uint64(32)).astype(np.int64)) >> 32, minlength=rows.num_rows)
                edges = np.r_[words.start, len(words.data)][words.first]  # text boundaries, give or take spaces
                per_text = lambda marks: np.diff(np.r_[0, np.cumsum(marks)][edges])
                size = np.maximum(np.diff(edges), 1)
                seven = np.minimum(words.data, 127)
                facts = np.stack([
                    _level(per_text(words.data == 10) / np.maximum(count, 1)),
                    _level(per_text(_SYMBOLS[seven]) / size),
                    _level(per_text((words.data >= 65) & (words.data <= 90)) / size),
                    _level(1 - different / np.maximum(count, 1)),
                    np.log2(count + 1).astype(np.int64),
                ], axis=1)
                facts = facts + np.arange(facts.shape[1]) * 64
                half = np.uint64(FACT_SLOTS // 2)
                named = [mix(rows.column(c).to_numpy().astype(np.uint64)) % half + half for c in ("source_key", "lang_key")]
                facts = np.column_stack([facts, *named]).astype(np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([slots[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()), pa.array([x.tobytes() for x in facts], pa.binary())],
                    names=["doc_id", *VIEWS])
    return run


def _slots(batch: pa.RecordBatch, view: str) -> tuple[np.ndarray, np.ndarray]:
    """The slots of all rows and the row of each."""
    found = [x.as_buffer() for x in batch.column(view)]
    return np.frombuffer(b"".join(found), np.uint32), np.repeat(np.arange(len(found)), [x.size // 4 for x in found])


def _log_odds(batch: pa.RecordBatch, name: str, view: View) -> np.ndarray:
    slots, row = _slots(batch, name)
    return np.bincount(row, view.weights[slots], minlength=batch.num_rows) * view.slope + view.offset


def _labels(batch: pa.RecordBatch) -> np.ndarray:
    """1 for good, 0 for bad, -1 for unlabelled rows."""
    return batch.column("good").fill_null(-1).to_numpy(zero_copy_only=False)


def _count(views: dict[str, View] | None, prior: float, size: int):
    """Count the slots of good and bad rows: labelled ones, and those of which the other view is sure.

    A view is sure by what it adds to the prior odds.  Otherwise one that knows nothing
    would teach the other that everything is as most rows are.
    """
    limit = np.log(SURE / (1 - SURE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(VIEWS), 2, size + 1), dtype=np.int64)  # the last slot counts rows
        for batch in batches:
            known, tuning = _labels(batch), batch.column("tuning").to_numpy(zero_copy_only=False).astype(bool)
            for k, name in enumerate(VIEWS):
                label = known
                if views:
                    other = _log_odds(batch, VIEWS[1 - k], views[VIEWS[1 - k]]) - prior
                    label = np.where(known >= 0, known, np.where(other > limit, 1, np.where(other < -limit, 0, -1)))
                slots, row = _slots(batch, name)
                for good in (0, 1):
                    taken = (label == good) & ~((known >= 0) & tuning)
                    counts[k, good, :size] += np.bincount(slots[taken[row]], minlength=size)
                    counts[k, good, size] += np.count_nonzero(taken)
        at = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.int32()) for x in at), pa.array(counts[at])], names=["view", "good", "slot", "n"])
    return run


def _bin_scores(views: dict[str, View]):
    """Count the left-out labelled rows by their rounded score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = _labels(batch)
            for k, name in enumerate(VIEWS):
                scores = np.clip(np.round(_log_odds(batch, name, views[name]) / _BIN), -400, 400)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(known), k), pa.int32()), pa.array(known, pa.int32()), pa.array(scores, pa.int32())], names=["view", "good", "score"])
    return run


def _fit(counts: np.ndarray) -> View:
    """Naive Bayes log odds of the slots whose shares of bad and good rows differ surely."""
    rows = counts[:, -1:] + 1.0
    shares = (counts[:, :-1] + 0.5) / rows
    odds = np.log(shares[1]) - np.log(shares[0])
    overall = (counts[:, :-1].sum(axis=0) + 1) / rows.sum()
    error = overall * (1 - np.minimum(overall, 0.999)) * (1 / rows).sum()
    surely = (shares[1] - shares[0]) ** 2 >= LEAST_FITTED_DEVIATIONS**2 * error
    return View(np.where(surely & (np.abs(odds) >= LEAST_ODDS), odds, 0.0))


def _calibrated(view: View, scores: np.ndarray, good: np.ndarray, n: np.ndarray) -> View:
    """Fit slope and offset by logistic regression on counted scores, with a weak pull to none."""
    wide = max(1.0, float(np.abs(scores).max(initial=0)))
    x, line = np.column_stack([scores / wide, np.ones(len(scores))]), np.zeros(2)
    loss = lambda at: n @ np.logaddexp(0, np.where(good, -1, 1) * (x @ at)) + at @ at / 200
    while True:
        p = 1 / (1 + np.exp(-(x @ line)))
        uphill = x.T @ (n * (p - good)) + line / 100
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(2) / 100, uphill)
        while loss(line - step) > loss(line) and np.abs(step).max() > 1e-6:
            step = step / 2
        if np.abs(step).max() <= 1e-6:
            return View(view.weights, float(max(line[0], 0.0)) / wide, float(line[1]))
        line = line - step


def _train(rows: DataFrame, views: dict[str, View] | None, prior: float, size: int) -> dict[str, View]:
    found = rows.select("good", "tuning", *VIEWS).mapInArrow(_count(views, prior, size), "view int, good int, slot int, n long")
    found = found.groupBy("view", "good", "slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(VIEWS), 2, size + 1))
    counts[tuple(found.column(c).to_numpy() for c in ("view", "good", "slot"))] = found.column("n").to_numpy()
    views = {name: _fit(counts[k]) for k, name in enumerate(VIEWS)}
    binned = rows.filter("tuning and good is not null").select("good", *VIEWS).mapInArrow(_bin_scores(views), "view int, good int, score int")
    binned = binned.groupBy("view", "good", "score").agg(F.count("*").alias("n")).toArrow()
    view, good, score, n = (binned.column(c).to_numpy() for c in ("view", "good", "score", "n"))
    return {name: _calibrated(views[name], score[view == k] * _BIN, good[view == k], n[view == k]) for k, name in enumerate(VIEWS)}


class Judge(NamedTuple):
    """Both trained views of one aspect and the log odds of a good row among the labelled."""

    views: dict[str, View]
    prior: float


def _score(judges: list[Judge]):
    """Multiply the aspects' probabilities: a document is good if it is good in all."""
    probability = lambda odds: 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.ones((len(VIEWS) + 1, batch.num_rows))
            for judge in judges:
                odds = [_log_odds(batch, name, judge.views[name]) for name in VIEWS]
                odds.append(sum(odds) - judge.prior)  # both views include the prior
                scores *= probability(np.stack(odds))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, scores)], names=["doc_id", "words_score", "facts_score", "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, aspects: list[str], rounds: int = 3) -> DataFrame:
    """Probability that each row of ``docs`` (doc_id, text, source, lang) is good in all ``aspects``.

    ``labels`` has doc_id and a column of 1 (good) or 0 for each aspect.  A null label
    is no label, and of labels that contradict each other 0 counts.  Returns doc_id,
    words_score and facts_score of the two views, and score, which combines them.
    Null and empty texts are scored by their facts.  Without labels of both kinds an
    aspect says little, but scores are defined.  Rows that repeat a doc_id are scored
    separately.  An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    key = lambda name: F.crc32(F.concat(F.lit(f"{name} "), F.coalesce(F.col(name).cast("string"), F.lit(""))).cast("binary")).alias(f"{name}_key")
    names = [f"good_{k}" for k in range(len(aspects))]
    known = labels.filter("doc_id is not null").groupBy("doc_id").agg(*(F.min(x).cast("int").alias(name) for name, x in zip(names, aspects, strict=True)))
    words = telling_words(docs, known, names)
    size = max(FACT_SLOTS, len(words))
    described = docs.select("doc_id", "text", key("source"), key("lang")).mapInArrow(_describe(words), f"doc_id {kind}, words binary, facts binary")
    tuning = F.pmod(F.xxhash64("doc_id", F.lit("tuning")), F.lit(5)) == 0
    # Labels grow with the corpus, so they are never broadcast.
    rows = described.join(known.hint("merge"), "doc_id", "left").withColumn("tuning", tuning).checkpoint()
    judges = []
    for k in range(len(aspects)):
        own, views = rows.withColumn("good", F.col(f"good_{k}")), None
        share = own.agg(F.avg("good")).first()[0]
        share = min(max(share if share is not None else 0.5, 0.001), 0.999)
        prior = float(np.log(share / (1 - share)))
        for _ in range(rounds):
            views = _train(own, views, prior, size)
        judges.append(Judge(views, prior))
    return rows.select("doc_id", *VIEWS).mapInArrow(_score(judges), f"doc_id {kind}, words_score double, facts_score double, score double")


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is well written and not toxic, and whether to keep it."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality", (1 - F.col("toxic")).alias("civil"))
    scored = score_quality(read_table(spark, folder, "documents"), labels, ["quality", "civil"])
    return scored.withColumn("keep", F.col("score") >= 0.5)
