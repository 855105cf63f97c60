"""Results of the corpus jobs on whole tables, against plain Python versions of what each promises."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest

from wardline.llm.credential_scan import scan_credentials_job
from wardline.llm.decontaminate import quoted_items_job
from wardline.llm.hash_tree import shard_documents_job
from wardline.llm.mixing import mix_documents_job
from wardline.llm.near_duplicates import near_duplicate_classes_job
from wardline.llm.repeats import repeated_passages_job
from wardline.sources.tables import read_table

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()))


@pytest.fixture(scope="module")
def documents(spark, odd):
    found = read_table(spark, odd, "documents").select("doc_id", "text", "source").collect()
    return sorted((r.doc_id, r.text or "", r.source) for r in found)


def test_quoted_items(spark, odd, documents):
    holders = defaultdict(set)
    for item in read_table(spark, odd, "benchmark").collect():
        words = ALPHANUMERIC.findall((item.text or "").translate(LOWER))
        for k in range(max(1, len(words) - 9) if words else 0):
            holders[tuple(words[k: k + 10])].add(str(item.item_id))
    widths, expected = {len(w) for w in holders}, []
    for doc_id, text, _ in documents:
        words, hit, items = ALPHANUMERIC.findall(text.translate(LOWER)), set(), set()
        for width in widths:
            for k in range(len(words) - width + 1):
                if found := holders.get(tuple(words[k: k + width])):
                    hit.update(range(k, k + width))
                    items |= found
        expected.append((doc_id, len(words), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)))
    assert any(x[-1] for x in expected)
    assert rows(quoted_items_job(spark, odd), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_repeated_passages(spark, odd, documents):
    seen, expected = set(), []
    for doc_id, text, _ in documents:
        words, removed = SPACED.findall(text), set()
        for k in range(len(words) - 19):
            window = tuple(words[k: k + 20])
            if window in seen:
                removed.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in removed)
        expected.append((doc_id, len(words), len(removed), sha256(kept)))
    assert any(x[2] for x in expected)
    assert rows(repeated_passages_job(spark, odd), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_near_duplicates(spark, odd, documents):
    sets = {}
    for doc_id, text, _ in documents:
        words = SPACED.findall(text.translate(LOWER))
        sets[doc_id] = {tuple(words[k: k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    ids = list(sets)
    for at, a in enumerate(ids):
        for b in ids[:at]:
            if sets[a] and 5 * min(len(sets[a]), len(sets[b])) >= 4 * max(len(sets[a]), len(sets[b])):
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    expected = [(k, len(sets[k]), find(k), find(k) == k) for k in ids]
    assert not all(x[-1] for x in expected)
    assert rows(near_duplicate_classes_job(spark, odd), "doc_id", "n_shingles", "component_id", "kept") == expected


def test_credentials(spark, odd, documents):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    kinds = [("assign", assign, 2, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]
    expected = []
    for doc_id, text, _ in documents:
        spans = [(m.start(), order, m.end()) for order, (_, pattern, group, least) in enumerate(kinds) for m in pattern.finditer(text) if len(m[group]) >= least]
        listed = ",".join(f"{kinds[order][0]}:{start}:{stop}" for start, order, stop in sorted(spans))
        expected.append((doc_id, *(sum(x[1] == k for x in spans) for k in range(3)), sha256(listed)))
    assert any(sum(x[1:4]) for x in expected)
    assert rows(scan_credentials_job(spark, odd), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_shards(spark, odd, documents):
    found = rows(shard_documents_job(spark, odd), "doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
    assert [x[:3] for x in found] == [(k, len(text.encode()) + 8, zlib.crc32(text.encode())) for k, text, _ in documents]
    slots = defaultdict(list)
    for *_, shard, slot, grown in found:
        assert 0 <= shard < 24 and grown in (shard, 24)
        slots[shard].append(slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_mix(spark, odd, documents):
    size, source_size = {k: len(SPACED.findall(text)) for k, text, _ in documents}, defaultdict(int)
    for k, _, source in documents:
        source_size[source] += size[k]
    ordered = sorted(source_size, key=lambda x: (x is None, x or ""))
    weight, target = {s: (5, 2, 1)[k % 3] for k, s in enumerate(ordered)}, {}
    while True:  # sources above three times their size stop there, and the others share the rest
        free = [s for s in ordered if s not in target]
        unit = (sum(source_size.values()) - sum(target.values())) / max(1, sum(weight[s] for s in free))
        above = [s for s in free if weight[s] * unit > 3 * source_size[s]]
        if not above:
            target |= {s: weight[s] * unit for s in free}
            break
        target |= {s: 3 * source_size[s] for s in above}
    source, taken = {k: s for k, _, s in documents}, defaultdict(int)
    found = rows(mix_documents_job(spark, odd), "doc_id", "size", "source_size", "target", "taken")
    assert [x[:3] for x in found] == [(k, size[k], source_size[source[k]]) for k, _, _ in documents]
    for k, words, _, aim, took in found:
        assert aim == pytest.approx(target[source[k]]) and 0 <= took <= 3 * words
        taken[source[k]] += took
    assert all(abs(taken[s] - target[s]) <= 1 for s in ordered)
