"""Byte-level BPE encoding by forced boundaries, and decoding.

Merges only ever join bytes that some vocabulary token holds side by side.  A
pair of bytes that no token contains is therefore a certain cut: the text can
be split there, each fragment encoded on its own, and the ids concatenated,
with the same result as encoding the whole text at once.  In running text the
fragments are mostly single words, which repeat, so a task encodes each
distinct fragment once.

The tokenizer first splits a text by a pattern and only then merges.  A cut
must not change that split, so pairs are also kept together where the pattern
looks around: after white space (a run of it depends on what follows) and
before an apostrophe (which may begin a contraction).

Defined results: a NULL text is encoded as the empty text (no ids) and a NULL
list of ids decodes to the empty text.  Other columns of the input, whatever
their names, are carried along or left out as the caller asks.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Distinct fragments a task remembers; beyond this it forgets the later half, as common ones are met early.
CACHED_FRAGMENTS = 250_000
#: Bytes of text taken into memory as one piece; a longer text is its own piece.
PIECE_BYTES = 1 << 20

#: (last byte but one, last byte) of the UTF-8 forms of white space beyond ASCII.
_WIDE_SPACE_ENDS = [(0xC2, 0x85), (0xC2, 0xA0), (0x9A, 0x80), (0x81, 0x9F), (0x80, 0xA8), (0x80, 0xA9), (0x80, 0xAF)]
_WIDE_SPACE_ENDS += [(0x80, last) for last in range(0x80, 0x8B)]


def default_tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 upwards, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(path: str) -> dict[int, bytes]:
    """The bytes each id of a byte-level tokenizer file stands for."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    alphabet = byte_alphabet()
    table = {}
    for token, i in spec["model"]["vocab"].items():
        table[i] = bytes(alphabet[c] for c in token)
    for added in spec["added_tokens"]:
        table[added["id"]] = added["content"].encode()
    return table


def certain_cuts(tokens: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which neighbouring bytes may be cut apart, as two tables over byte pairs.

    The first says, for the bytes on both sides of a place, whether it is a cut;
    the second, for the two bytes before the place, whether they leave it one
    (they don't when they end a white space character).
    """
    apart = np.ones((256, 256), dtype=bool)
    for token in tokens.values():
        pairs = np.frombuffer(token, dtype=np.uint8)
        apart[pairs[:-1], pairs[1:]] = False
    apart[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)], :] = False
    apart[:, ord("'")] = False
    apart[:, 0x80:0xC0] = False  # inside a character
    not_space = np.ones((256, 256), dtype=bool)
    for pair in _WIDE_SPACE_ENDS:
        not_space[pair] = False
    return apart.reshape(-1), not_space.reshape(-1)


class FragmentEncoder:
    """Encodes texts fragment by fragment; one per task."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens = token_bytes(path)
        self._apart, self._not_space = certain_cuts(tokens)
        self._lengths = np.zeros(max(tokens) + 1, dtype=np.int64)
        self._lengths[list(tokens)] = [len(t) for t in tokens.values()]
        self._known: dict[bytes, bytes] = {}

    def cuts(self, data: bytes) -> np.ndarray:
        """Positions in ``data`` before which a new fragment begins."""
        if len(data) < 2:
            return np.empty(0, dtype=np.int64)
        raw = np.frombuffer(data, dtype=np.uint8)
        pairs = (raw[:-1].astype(np.uint16) << 8) | raw[1:]
        cut = self._apart[pairs]
        cut[1:] &= self._not_space[pairs[:-1]]
        return np.flatnonzero(cut) + 1

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text."""
        data = b"".join(texts)
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[self.cuts(data)] = True
        cut[ends] = True
        cut[0] = False
        marks = np.flatnonzero(cut)
        parts = self._ids_of(self._split(data, marks))
        # A text's fragments are those that end after the text before it and no later than it does.
        stops = np.searchsorted(marks, ends, side="right").tolist()
        out, begin = [], 0
        for text, stop in zip(texts, stops):
            ids = b"".join(parts[begin:stop]) if text else b""
            out.append(np.frombuffer(ids, dtype="<i4"))
            begin = stop
        return out

    @staticmethod
    def _split(data: bytes, marks: np.ndarray) -> list[bytes]:
        """``data`` cut at ``marks``, its end among them."""
        # UTF-8 never holds the byte FF, so it can mark the cuts, and splitting at a byte is fast.
        spread = np.full(len(data) + len(marks), 0xFF, dtype=np.uint8)
        keep = np.ones(len(spread), dtype=bool)
        keep[marks + np.arange(len(marks))] = False
        spread[keep] = np.frombuffer(data, dtype=np.uint8)
        return spread.tobytes().split(b"\xff")[:-1]

    def _ids_of(self, fragments: list[bytes]) -> list[bytes]:
        if len(self._known) > CACHED_FRAGMENTS:
            self._known = dict(islice(self._known.items(), CACHED_FRAGMENTS // 2))
        known = self._known
        parts = list(map(known.get, fragments))
        if None in parts:
            missing = [i for i, ids in enumerate(parts) if ids is None]
            new = sorted({fragments[i] for i in missing})
            known.update(zip(new, self._encode_new(new)))
            for i in missing:
                parts[i] = known[fragments[i]]
        return parts

    def _encode_new(self, fragments: list[bytes]) -> Iterator[bytes]:
        """The ids of each fragment; sorted ones are encoded fastest.

        Fragments are laid end to end and encoded together wherever the seam is
        itself a certain cut, as between words that begin with a space.  The
        lengths of the tokens tell whose they are.
        """
        data = b"".join(fragments)
        ends = np.cumsum([len(f) for f in fragments], dtype=np.int64)
        apart = ends[~np.isin(ends, self.cuts(data))].tolist()
        texts = [data[a:b].decode() for a, b in zip([0, *apart], apart)]
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        joined = np.fromiter((i for text in ids for i in text), dtype="<i4")
        stops = np.searchsorted(np.cumsum(self._lengths[joined]), ends, side="right") * joined.itemsize
        packed = joined.tobytes()
        return (packed[a:b] for a, b in zip([0, *stops.tolist()], stops.tolist()))


@functools.cache
def encoder(path: str) -> FragmentEncoder:
    """The encoder of this Python worker, which later tasks find with its fragments."""
    return FragmentEncoder(path)


def pieces(texts: pa.Array) -> Iterator[list[bytes]]:
    """The UTF-8 texts in order, in lists of about ``PIECE_BYTES``; NULL as the empty text."""
    piece, size = [], 0
    for text in texts.cast(pa.binary()).to_pylist():
        piece.append(text or b"")
        size += len(piece[-1])
        if size >= PIECE_BYTES:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def encode_column(text: Column | str, tokenizer_path: str | None = None) -> Column:
    """The token ids of a text column, without special tokens, as ``array<int>``."""
    path = tokenizer_path or default_tokenizer_path()

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids = [x for piece in pieces(texts) for x in encoder(path).encode(piece)]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *ids]))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_column(ids: Column | str, tokenizer_path: str | None = None) -> Column:
    """The text that a column of token ids stands for; bytes that are no UTF-8 become U+FFFD."""
    path = tokenizer_path or default_tokenizer_path()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _decoding_table(path)
        for lists in batches:
            texts = [b"".join(map(table.__getitem__, x or ())) for x in lists.to_pylist()]
            yield pa.array([t.decode(errors="replace") for t in texts], pa.string())

    return F.arrow_udf(decode, "string")(ids)


@functools.cache
def _decoding_table(path: str) -> dict[int, bytes]:
    return token_bytes(path)


def encode_and_decode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Each document's ``doc_id`` and ``text``, its token ``ids`` and the text ``decoded`` from them."""
    encoded = docs.select("doc_id", "text", encode_column("text", tokenizer_path).alias("ids"))
    return encoded.withColumn("decoded", decode_column("ids", tokenizer_path))
