"""Find credentials in texts and tell live ones from widely copied examples.

One pass over the texts finds candidates.  The corpus then says how each value
spreads: a key from documentation turns up with many owners, a leaked one stays
with its own.  Values are compared by their SHA-256 hashes; the values themselves
leave the task that read them only as hashes.

Kinds: ``assign`` (a value assigned to a name such as password or api_key),
``access`` (cloud access key ids), ``hex`` (long hexadecimal strings) and ``token``
(long strings that mix digits, capitals and small letters).  A token is reported
only where it looks live, the others always.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.words import blocks, text_bytes
from wardline.session import checkpoint_dir
from wardline.sources.tables import read_table

KINDS = ("assign", "access", "hex", "token")
LEAST = {"assign": 12, "access": 18, "hex": 16, "token": 24}
EXAMPLE_OWNERS = 3

_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{24,}")


def _marks(characters: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[np.frombuffer(characters, dtype=np.uint8)] = True
    return found


_DIGITS, _CAPITALS, _SMALL = b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_IS_HEX, _IS_TOKEN = _marks(_DIGITS + b"abcdef"), _marks(_DIGITS + _CAPITALS + _SMALL + b"+/_-")


def _long_runs(inside: np.ndarray, least: int) -> np.ndarray:
    """Starts of runs of at least ``least`` true values; every such run covers a multiple of ``least // 2``."""
    step = least // 2
    probes = np.flatnonzero(inside[:: step]) * step  # a long run holds two neighbouring probes
    probes = probes[:-1][np.diff(probes) == step]
    full = np.ones(len(probes), dtype=bool)
    for k in range(1, step):
        full &= inside[probes + k]
    return probes[full]


def _places(text: bytes, word: bytes) -> list[int]:
    found, at = [], text.find(word)
    while at >= 0:
        found.append(at)
        at = text.find(word, at + 1)
    return found


def find_credentials(text: str) -> list[tuple[str, int, int, str]]:
    """All candidates of one text: kind, first and last code point (exclusive), and the secret value."""
    found = [("assign", m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    found += [("access", m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    found += [("hex", m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    known = [(start, end) for _, start, end, _ in found]
    for m in _TOKEN.finditer(text):
        if re.search("[0-9]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[a-z]", m[0]) and not any(a < m.end() and m.start() < b for a, b in known):
            found.append(("token", m.start(), m.end(), m[0]))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in blocks(batch, "text"):
            column = rows.column("text")
            data, start = text_bytes(column)
            lowered = data.tobytes().lower()
            places = [np.array(_places(lowered, name), dtype=np.int64) for name in (*_NAMES, b"akia")]
            places += [_long_runs(_IS_HEX[data], LEAST["hex"]), _long_runs(_IS_TOKEN[data], LEAST["token"])]
            suspects = np.unique(np.searchsorted(start, np.concatenate(places), side="right") - 1)
            found = [(k, *x) for k in suspects.tolist() for x in find_credentials(column[k].as_py())]
            owner, kind, begin, end, value = zip(*found, strict=True) if found else ((),) * 5
            spans = pa.StructArray.from_arrays(
                [pa.array(kind, pa.string()), pa.array(begin, pa.int64()), pa.array(end, pa.int64()),
                 pa.array([hashlib.sha256(x.encode()).hexdigest() for x in value], pa.string())],
                names=["kind", "start", "stop", "value_sha256"])
            offsets = pa.array(np.searchsorted(np.array(owner, dtype=np.int64), np.arange(rows.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("doc_id", "repository", "owner")), pa.ListArray.from_arrays(offsets, spans)], names=["doc_id", "repository", "owner", "found"])


def scan_credentials(docs: DataFrame, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Credentials of each row of ``docs`` (doc_id, text, repository, owner).

    Returns doc_id and spans, an array ordered by position of (start, kind, stop,
    value_sha256, repositories, owners, live) with code point positions.  A value is
    live unless ``example_owners`` or more owners have it; owners and repositories
    that are null count as one.  Null and empty texts have no spans.  Rows that
    repeat a doc_id are reported separately.  An empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    place = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    scanned = docs.select("doc_id", "text", place("repository"), place("owner")).mapInArrow(
        _scan, f"doc_id {kind}, repository string, owner string, found array<struct<kind: string, start: long, stop: long, value_sha256: string>>")
    scanned = scanned.withColumn("row_id", F.monotonically_increasing_id()).checkpoint()
    found = scanned.select("row_id", "repository", "owner", F.inline("found"))
    # Copies of one value within a repository are merged before repositories and owners are counted.
    held = found.groupBy("value_sha256", "owner", "repository").agg(F.lit(1).alias("one"))
    held = held.groupBy("value_sha256", "owner").agg(F.sum("one").alias("repositories"))
    spread = held.groupBy("value_sha256").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))
    judged = found.join(spread, "value_sha256").withColumn("live", F.col("owners") < example_owners).filter("live or kind != 'token'")
    spans = judged.groupBy("row_id").agg(F.collect_list(F.struct("start", kind_order(F.col("kind")).alias("order"), "kind", "stop", "value_sha256", "repositories", "owners", "live")).alias("spans"))
    empty = F.expr("filter(array(struct(0L as start, 0 as order, '' as kind, 0L as stop, '' as value_sha256, 0L as repositories, 0L as owners, false as live)), x -> false)")
    return scanned.select("row_id", "doc_id").join(spans, "row_id", "left").select("doc_id", F.coalesce(F.array_sort("spans"), empty).alias("spans"))


def kind_order(kind: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int")


def scan_credentials_job(spark: SparkSession, folder: str) -> DataFrame:
    """Credential spans of every document; each source is an owner with one repository per language."""
    docs = read_table(spark, folder, "documents")
    docs = docs.select("doc_id", "text", F.concat_ws("/", "source", "lang").alias("repository"), F.col("source").alias("owner"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.stop)), ",")
    return scan_credentials(docs).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.filter("spans", lambda x: x.kind != "token")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda x: x.live)).cast("long").alias("n_live"))
