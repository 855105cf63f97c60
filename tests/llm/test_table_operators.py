"""Sharding, mixing, nearest vectors, conversations and quality scores on small tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardline.llm.cotraining import score_quality
from wardline.llm.hash_tree import Shard, choose_shard, number_slots, shard_documents, shard_tree
from wardline.llm.mixing import count_words, mix_documents
from wardline.llm.nearest import hilbert_keys, nearest_vectors
from wardline.llm.quotations import rebuild_conversations


def test_new_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("old").alias("shard"), F.lit(0).alias("one")).union(spark.createDataFrame([(None, "", 1), (7, "", 1)], "doc_id long, shard string, one int"))
    rows = number_slots(shard_documents(ids, shard_tree(24))).withColumn("grown", choose_shard(F.col("doc_id"), shard_tree(25))).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown in (r.shard, 24)
    assert len(rows) == 3002 and all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert len(slots) == 24 and min(map(len, slots.values())) > 80


def test_weights_move_keys_only_within_their_subtree(spark):
    tree = [Shard("a", "r", 0), Shard("a", "s", 1), Shard("b", "r", 2), Shard("b", "s", 3)]
    heavier = tree[:3] + [Shard("b", "s", 3, 3.0)]
    moves = spark.range(4000).select(choose_shard(F.col("id"), tree).alias("x"), choose_shard(F.col("id"), heavier).alias("y")).groupBy("x", "y").count().collect()
    assert not [m for m in moves if m.x != m.y and m.y < 2]  # nothing moves into the untouched region
    assert 0.45 < sum(m["count"] for m in moves if m.y == 3) / 4000 < 0.55


def test_mix_meets_budgets(spark):
    rows = [(k, source, size) for k, (source, size) in enumerate([("a", 10)] * 5 + [("b", 7)] * 90 + [(None, 3)] * 40 + [("c", 0)])]
    found = mix_documents(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    taken, target = {}, {}
    for r in found:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r["size"]
    # 800 words: a stops at 150, null (weight 5) at 360, and b takes what is left; c has no words.
    assert target == {"a": 150, "b": 290, None: 360, "c": 0}
    assert taken == target
    assert mix_documents(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0
    assert spark.createDataFrame([(" a\tb c\n",), (None,)], "text string").select(count_words("text")).collect() == [(2,), (0,)]


def test_hilbert_curve_steps_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    path = cells[np.argsort(hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 12))
    vectors[100:400] = vectors[3]  # a third of all rows share one vector
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 12), (1002, [None] + [1.0] * 11), (1003, [float("nan")] * 12), (1004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 50 == 0, k=5, least_reach_rows=100).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, answers in found.items():
        near = np.round(unit @ unit[query], 12)
        near[query] = -2
        hits += len({v for _, v in answers} & set(np.lexsort((np.arange(900), -near))[:5].tolist()))
        assert [k for k, _ in sorted(answers)] == [1, 2, 3, 4, 5]
    assert sorted(found) == list(range(0, 900, 50)) and hits >= 0.9 * 90
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_conversations_from_quotes(spark):
    """The chat turns are made up for the test."""
    rows = [
        (1, "Who  comes?"), (2, "I do.\n\nAnn wrote:\n> who comes?"), (3, "Good.\n> I do.\n> > Who comes?"),
        (4, "Not me.\n> Who comes?"), (5, "Lost.\n> Never said"), (6, None), (7, ""), (None, "Who comes?"), (1, "Who  comes?")]
    found = rebuild_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert sorted((r.conversation_id, r.position, r.message_id, r.answers, r.text) for r in found) == [
        (1, 0, 1, None, "Who  comes?"), (1, 1, 2, 1, "I do."), (1, 2, 4, 1, "Not me."), (1, 3, 3, 2, "Good."),
        (5, 0, 5, None, "Lost."), (6, 0, 6, None, ""), (7, 0, 7, None, "")]


def test_replies_to_a_common_greeting_stay_in_their_conversation(spark):
    """The chat turns are made up for the test."""
    rows = [(10 * k + turn, text) for k in range(40) for turn, text in enumerate(["Hello", "Hi!\n> Hello", "How are you?\n> Hi!\n> > Hello"])]
    found = rebuild_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {(r.message_id, r.conversation_id, r.position) for r in found} == {(10 * k + turn, 10 * k, turn) for k in range(40) for turn in range(3)}


def test_replies_that_quote_parts_or_several_messages(spark):
    """The chat turns are made up for the test."""
    rows = [
        (1, "The pump leaks.\nIt is old.\n\nShall we order a new one?\n\nRegards"), (2, "Ask Kim first.\n\nRegards"),
        (3, "Yes.\n> Shall we order\n> a new one?"), (4, "Since when?\n> The pump leaks."), (5, "Both are right.\n> Since when?\n> Ask Kim first."),
        (6, "Who is this?\n> A lost message\n>\n> Regards")]
    found = rebuild_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.answers for r in found} == {1: None, 2: None, 3: 1, 4: 1, 5: 2, 6: None}


def test_quality_on_unlabelled_texts(spark):
    """Insults stand for a bad text; all texts are made up for the test."""
    rng = np.random.default_rng(3)
    plain = [f"word{k}" for k in range(40)]
    rows = []
    for k in range(600):
        own = list(rng.choice(plain, 20)) + (["dolt", "oaf"] if k % 3 == 0 else [])
        rows.append((k, " ".join(own), "s", "en"))
    docs = spark.createDataFrame(rows + [(900, None, None, None), (901, "", "s", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(300)] + [(5000, None)], "doc_id long, good int")
    found = {r.doc_id: r.score for r in score_quality(docs, labels, ["good"]).collect()}
    right = [(found[k] >= 0.5) == (k % 3 != 0) for k in range(300, 600)]
    assert len(found) == 602 and np.mean(right) > 0.95 and all(0 <= x <= 1 for x in found.values())
    assert score_quality(docs, labels.limit(0), ["good"]).count() == 602


@pytest.mark.parametrize("count", [24, 30])
def test_tree_has_all_shards(count):
    assert [x.shard for x in shard_tree(count)] == list(range(count))
