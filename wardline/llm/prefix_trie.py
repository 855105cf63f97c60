"""The trie of conversation beginnings: which turns conversations share, and what sharing saves.

A node is a distinct sequence of first turns.  It is named by its smallest member and
its depth, so the nodes of one name form a chain down the trie, and the trie is a tree
of chains.  Subtree totals are passed up chain by chain, in time-forward order: chains
are sorted by reverse level, and each sends its total ahead to its parent through a
priority queue.  This runs within ranges of conversations first.  What is meant for a
chain of another range, or finds the queue full, goes on to the next pass, which runs
over the few chains that have others below them.

Long conversations are cut into bands of turns, so none gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.mixing import count_words
from wardline.llm.ranges import running_totals
from wardline.session import checkpoint_dir

BAND_TURNS = 4096
QUEUE_LIMIT = 500_000
_NODE = ["depth", "key_a", "key_b"]


def _along(rows: DataFrame, columns: list[str], gather: Callable[[str], Column], join: Callable[[Column, Column], Column], upwards: bool = False) -> DataFrame:
    """Replace ``columns`` by what they come to from the first turn of a conversation, or its last, to each turn."""
    order = F.desc if upwards else F.asc
    rows = rows.withColumn("band", F.expr(f"depth div {BAND_TURNS}"))
    inside = Window.partitionBy("conv_id", "band").orderBy(order("depth")).rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy("conv_id").orderBy(order("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = rows.groupBy("conv_id", "band").agg(*(gather(c).alias(c) for c in columns))
    bands = bands.select("conv_id", "band", *(F.coalesce(gather(c).over(ahead), F.lit(0)).alias(f"{c}_ahead") for c in columns))
    rows = rows.withColumns({c: gather(c).over(inside) for c in columns}).join(bands, ["conv_id", "band"])
    return rows.withColumns({c: join(F.col(c), F.col(f"{c}_ahead")) for c in columns}).drop("band", *(f"{c}_ahead" for c in columns))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of members, whose parts arrive in order."""
    node, state = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in [*_NODE, "ids"]), strict=True):
            if key != node:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            else:
                state.update(f",{ids}".encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, state.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=[*_NODE, "ends_sha256"])


def _pass_up(limit: int):
    """Add up chains that arrive in reverse level order; ``sent`` rows are meant for another pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue: list[tuple] = []  # parent's level and id, both negated, then what it gets
        for batch in batches:
            out = []
            for conv, level, parent, parent_level, leaves, saved in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                place = (-level, -conv)
                while queue and queue[0][:2] <= place:
                    *target, more_leaves, more_saved = heappop(queue)
                    if tuple(target) == place:
                        leaves, saved = leaves + more_leaves, saved + more_saved
                    else:  # its chain would have come by now
                        out.append((-target[1], more_leaves, more_saved, True))
                if not leaves and not saved:
                    continue
                out.append((conv, leaves, saved, False))
                if parent is None:
                    continue
                if len(queue) < limit:
                    heappush(queue, (-parent_level, -parent, leaves, saved))
                else:
                    out.append((parent, leaves, saved, True))
            yield _passed(out)
        yield _passed([(-conv, leaves, saved, True) for _, conv, leaves, saved in queue])
    return run


def _passed(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=["conv_id", "leaves", "saved", "sent"])


def subtree_totals(chains: DataFrame, queue_limit: int = QUEUE_LIMIT) -> DataFrame:
    """Sums of leaves and saved over each chain and all below it.

    ``chains`` has conv_id, level, parent (null for the first), parent_level, leaves and
    saved; levels fall towards the root.  A pass ends with sums for chains outside its
    ranges.  These are added up and passed on from there, until none is left.
    """
    columns = ["conv_id", "level", "parent", "parent_level", "leaves", "saved"]
    inner = chains.join(chains.select(F.col("parent").alias("conv_id")).distinct(), "conv_id", "left_semi").drop("leaves", "saved").checkpoint()
    found, left = None, chains
    while True:
        ordered = left.select(columns).repartitionByRange("conv_id").sortWithinPartitions(F.desc("level"), F.desc("conv_id"))
        passed = ordered.mapInArrow(_pass_up(queue_limit), "conv_id long, leaves long, saved long, sent boolean").checkpoint()
        settled = passed.filter("not sent").drop("sent")
        found = settled if found is None else found.union(settled)
        sent = passed.filter("sent")
        if sent.isEmpty():
            return found.groupBy("conv_id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        sent = sent.groupBy("conv_id").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        left = inner.join(sent, "conv_id", "left").fillna(0, ["leaves", "saved"])


def _number_turns(turns: DataFrame) -> DataFrame:
    """Each turn's depth, words and two hashes of the conversation up to it: conv_id, depth, words, keys and the parent's keys."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    small = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit("b"), *said).alias("b"),
        count_words("text").alias("words"), F.lit(1).alias("one"))
    placed = running_totals(small, "conv_id", ["turn", "a", "b"], "one").withColumn("depth", F.col("before") + 1)
    own = placed.select("conv_id", "depth", "words", F.xxhash64("depth", "a", "b").alias("own_a"), F.xxhash64(F.lit("b"), "depth", "a", "b").alias("own_b"))
    keyed = _along(own.withColumns({"key_a": F.col("own_a"), "key_b": F.col("own_b")}), ["key_a", "key_b"], F.bit_xor, Column.bitwiseXOR)
    above = [F.col(f"key_{x}").bitwiseXOR(F.col(f"own_{x}")).alias(f"above_{x}") for x in "ab"]
    return keyed.select("conv_id", *_NODE, "words", *above)


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, and those that tie by their content.  A null
    role or text is empty.  ``conversations`` (conv_id) may add conversations without
    turns, which end at the root.  Turns without a conv_id take no part.

    Returns for each node, named by conv_id, its smallest member, and depth, its number of
    turns: parent_conv_id (null for the root), n_convs (members), n_children, n_leaves
    (childless nodes in the subtree), saved_tokens (words that need not be read again in
    the subtree if each node is read once) and ends_sha256 (hash of the members that end
    here, in ascending order, joined by commas).  The node's last turn is turn ``depth`` of
    that conversation.  Prefixes are told apart by 128 bits.  An empty table gives an empty
    result.
    """
    checkpoint_dir(turns.sparkSession)
    members = _number_turns(turns).checkpoint()
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    roots = known.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    roots = roots.select("conv_id", *(zero.alias(c) for c in [*_NODE, "words"]), *(F.lit(None).cast("long").alias(c) for c in ("above_a", "above_b")))
    members = members.union(roots)
    nodes = members.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"), F.max("above_a").alias("above_a"), F.max("above_b").alias("above_b")).checkpoint()
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("above_a"), F.col("key_b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, ["depth", "above_a", "above_b"], "left").drop("above_a", "above_b")
    children = nodes.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"])
    nodes = nodes.withColumns({"leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words")}).checkpoint()

    chains = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("level"), F.min_by("parent_conv_id", "depth").alias("parent"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).checkpoint()
    levels = chains.select(F.col("conv_id").alias("parent"), F.col("level").alias("parent_level"))
    totals = subtree_totals(chains.join(levels, "parent", "left"))
    joined = chains.filter("parent is not null").select("conv_id", "parent", (F.col("level") - 1).alias("depth")).join(totals, "conv_id")
    joined = joined.groupBy(F.col("parent").alias("conv_id"), "depth").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    nodes = nodes.join(joined, ["conv_id", "depth"], "left").fillna(0, ["more_leaves", "more_saved"])
    nodes = nodes.withColumns({"leaves": F.col("leaves") + F.col("more_leaves"), "saved": F.col("saved") + F.col("more_saved")})
    nodes = _along(nodes, ["leaves", "saved"], F.sum, Column.__add__, upwards=True)

    ends = members.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("end")).select("conv_id", "end.*")
    parts = ends.groupBy(*_NODE, F.shiftright("conv_id", 12).alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = parts.repartition(*_NODE).sortWithinPartitions(*_NODE, "part").mapInArrow(_hash_ends, "depth long, key_a long, key_b long, ends_sha256 string")
    return nodes.join(ends, _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
