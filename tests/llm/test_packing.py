"""Packing against the tokenizer itself, on small rows that the tests build."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from wardline.llm.packing import join_pieces, pack_documents, pack_documents_job

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SAME = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")  # the same vocabulary for another library
# Odd texts, made up for the test.
TEXTS = ["one two  three", None, "", " ", " \n a\n  b \t c ", "it's 10,000 é 中文 ok", "x" * 500 + " y" * 900, "ab" * 20_000, "same text", "same text", "a <|endoftext|> b"]


@pytest.mark.parametrize("length", [7, 1024])
def test_pieces_hold_every_token_once(spark, length):
    rows = [(k, text, "clash") for k, text in enumerate(TEXTS)] + [(None, "no id", "clash"), (3, "id again", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(4)
    pieces = pack_documents(docs, PATH, length=length)
    found = pieces.collect()
    tokenizer = Tokenizer.from_file(SAME)
    want = sorted((k if k is not None else -1, tokenizer.encode(text or "", add_special_tokens=False).ids + [0]) for k, text, _ in rows)
    got, open_texts = [], {}
    for p in sorted(found, key=lambda p: (p.sequence_id, p.offset)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.size and p.offset + p.size <= length
        text = open_texts.setdefault(p.doc_id, [])
        assert p.start == len(text)
        text += ids
        if len(text) == p.doc_tokens:
            got.append((p.doc_id if p.doc_id is not None else -1, open_texts.pop(p.doc_id)))
    assert sorted(got) == want and not open_texts
    sequences = {s.sequence_id: s for s in join_pieces(pieces).collect()}
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(s.size == length for k, s in sequences.items() if k < len(sequences) - 1)
    whole = b"".join(sequences[k].ids for k in range(len(sequences)))
    assert len(whole) == 4 * sum(len(ids) for _, ids in want)
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_packing_a_whole_table(spark, odd):
    found = pack_documents_job(spark, odd).toPandas()
    ends = found.groupby("sequence_id").agg(used=("length", "sum"), last=("offset", "max"))
    assert (ends.used[:-1] == 1024).all() and 0 < ends.used.iloc[-1] <= 1024
    by_doc = found.groupby("doc_id").agg(size=("length", "sum"), tokens=("doc_tokens", "max"))
    assert (by_doc["size"] == by_doc.tokens).all() and found.ids_crc32.between(0, 2**32 - 1).all()
