"""Encoding by fragments, decoding, and the block files, against the tokenizers library."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import FragmentEncoder, default_tokenizer_path, encode_and_decode
from ledgerlens.llm.runtime import ready
from ledgerlens.llm.token_blocks import pack, read_token_blocks, unpack, write_token_blocks

SCHEMA = "doc_id long, text string, ids string, decoded int"
# Made up to touch every rule of the pattern: contractions, runs of white space, signs, other scripts, special tokens.
TEXTS = [
    "It's a don't-care, they'LL see!'s  two  spaces\n\n\tand more 　 wide ", "", None, " ", "'", "''s'", "<|endoftext|> a <|endoftext|>x",
    "Größe élan 中文字符 , 日本 🙂🙂 ñandú x   y", "a" * 50_000, "word " * 30_000, "12345 6,789.00 %%%$$$ &&& !!", "x\r\n\r\n  y\x85z",
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer_path())


def test_fragments_encode_as_the_whole_text(library):
    random.seed(3)
    alphabet = list("ab Zé'\n\t.,!9s tß中 　🙂<|>") + ["'s", "'ll", "  ", "the", " and"]
    texts = ["".join(random.choices(alphabet, k=random.randint(0, 40))) for _ in range(4000)]
    got = FragmentEncoder(default_tokenizer_path()).encode([t.encode() for t in texts])
    assert [g.tolist() for g in got] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_forgotten_fragments_are_encoded_again(library, monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.bpe.CACHED_FRAGMENTS", 20)
    small = FragmentEncoder(default_tokenizer_path())
    for text in [t for t in TEXTS if t] * 2:
        assert small.encode([text.encode()])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_encode_and_decode_odd_documents(spark, library):
    docs = ready(spark).createDataFrame([(i, t, "clash", 1) for i, t in enumerate(TEXTS)], SCHEMA)
    rows = {r.doc_id: r for r in encode_and_decode(docs).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False) == (text or "")
    assert encode_and_decode(docs.limit(0)).count() == 0


@pytest.mark.parametrize("highest", [1, 2, 300, 50_257, 2**31 - 1])
@pytest.mark.parametrize("percentile", [0, 50, 98, 100])
def test_pack_round_trip(highest, percentile):
    for size in (0, 1, 9, 5_000):
        ids = np.random.default_rng(size).integers(0, highest, size).astype(np.int32)
        assert unpack(size, **pack(ids, percentile)).tolist() == ids.tolist()


def test_token_blocks_read_back_in_order(spark, library, scratch):
    rows = [(i * 7 % 12, t, "clash", 1) for i, t in enumerate(TEXTS)]
    write_token_blocks(ready(spark).createDataFrame(rows, SCHEMA), f"{scratch}/some", 2)
    got = {r.doc_id: r for r in read_token_blocks(spark, f"{scratch}/some").collect()}
    start = 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        assert zlib.crc32(bytes(got[doc_id].token_bytes)) == zlib.crc32(ids.tobytes())
        start += len(ids)
    write_token_blocks(spark.createDataFrame([], SCHEMA), f"{scratch}/none", 2)
    assert read_token_blocks(spark, f"{scratch}/none").count() == 0
