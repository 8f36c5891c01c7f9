"""Byte-level BPE encoding and decoding that encodes repeated chunks once.

A rolling hash cuts every text into chunks at places that only the nearby bytes
decide, so copies and shared passages are cut alike wherever they stand. The
inside of a chunk, between its first and last place where the tokenizer is
certain to split, is encoded once per task and reused. The ends of adjoining
chunks are encoded again together, and over further chunks where one holds no
certain split, so the ids always are those of the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from claimflow.llm.tables import for_tasks, small_batches

#: The split pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A printable ASCII character before a space: no token spans that place.
_FIRST_SPLIT = re.compile(rb"[!-~](?= )")
_LAST_SPLIT = re.compile(rb".*[!-~](?= )", re.DOTALL)

#: The split pattern can't step back over white space much longer than this.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")

_WINDOW_BYTES = 8
_MEAN_CHUNK_BYTES = 1024
_REUSED_BYTES = 8 * 2**20


def _byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes in turn
    for the characters from 256 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(tokenizer_json: str) -> dict:
    """Token bytes by id, and special tokens, of a byte-level BPE ``tokenizer.json``."""
    with open(tokenizer_json, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
        raise ValueError(f"{tokenizer_json} is no plain byte-level BPE tokenizer")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte = _byte_of_character()
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return {"ranks": ranks, "special": special}


class ByteBpe:
    """Encoder and decoder of one vocabulary, with the chunks that it has met."""

    def __init__(self, vocabulary: dict):
        self.vocabulary = vocabulary
        self.encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary["ranks"], special_tokens=vocabulary["special"])
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=vocabulary["ranks"], special_tokens={})
        self.tokens = {i: token for token, i in vocabulary["ranks"].items()}
        self.tokens |= {i: token.encode() for token, i in vocabulary["special"].items()}
        self.weights = np.random.default_rng(7).integers(1, 2**32, 256, dtype=np.uint32)
        self.met: dict[bytes, np.ndarray] = {}
        self.met_bytes = 0

    def __reduce__(self):
        return ByteBpe, (self.vocabulary,)

    def encode_at_once(self, text: str) -> np.ndarray:
        """Ids of ``text``, without looking for chunks.

        Very long white space is one piece, but for its last character where a word follows.
        """
        parts, start = [], 0
        for space in _LONG_SPACE.finditer(text):
            end = space.end()
            if end < len(text) and not text.startswith(tuple(self.vocabulary["special"]), end):
                end -= 1
            parts += [self.encoding.encode_to_numpy(text[start:space.start()], allowed_special="all"),
                      self.unsplit.encode_to_numpy(text[space.start():end])]
            start = end
        last = self.encoding.encode_to_numpy(text[start:], allowed_special="all")
        return np.concatenate([*parts, last]) if parts else last

    def _ids(self, part: bytes) -> np.ndarray:
        return self.encode_at_once(part.decode())

    def _shared_ids(self, part: bytes) -> np.ndarray:
        ids = self.met.get(part)
        if ids is None:
            if self.met_bytes > _REUSED_BYTES:
                self.met.clear()
                self.met_bytes = 0
            ids = self.met[part] = self._ids(part)
            self.met_bytes += len(part)
        return ids

    def chunks(self, data: bytes) -> list[bytes]:
        """``data`` cut after each window of bytes whose rolling hash ends in zeros."""
        if len(data) <= _WINDOW_BYTES:
            return [data]
        h, factor, width = self.weights[np.frombuffer(data, np.uint8)], 0x01000193, 1
        while width < _WINDOW_BYTES:  # the hash of a window from those of its halves
            h = h[width:] + h[:-width] * np.uint32(factor)
            factor, width = factor**2 % 2**32, 2 * width
        ends = np.flatnonzero(h >> np.uint32(8) & np.uint32(_MEAN_CHUNK_BYTES - 1) == 0) + _WINDOW_BYTES
        edges = [0, *ends.tolist(), len(data)]
        return [data[a:b] for a, b in zip(edges, edges[1:]) if a < b]

    def encode(self, text: str | None) -> np.ndarray:
        parts, join = [], []
        for chunk in self.chunks((text or "").encode()):
            first, last = _FIRST_SPLIT.search(chunk), _LAST_SPLIT.match(chunk)
            if first is None:
                join.append(chunk)
                continue
            parts.append(self._ids(b"".join([*join, chunk[:first.end()]])))
            if first.end() < last.end():
                parts.append(self._shared_ids(chunk[first.end():last.end()]))
            join = [chunk[last.end():]]
        parts.append(self._ids(b"".join(join)))
        return np.concatenate(parts)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``docs`` with ``ids`` (array<int>) of the whole ``text``; a null text is empty.

    The strings of special tokens become these tokens, as the tokenizer has it.
    An existing column ``ids`` is replaced.
    """
    docs = docs.drop("ids")
    shared = for_tasks(docs, ByteBpe(read_vocabulary(tokenizer_json)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = [shared.value.encode(t.as_py()) for t in batch["text"]]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32)
            yield batch.append_column("ids", pa.ListArray.from_arrays(ends, values))

    return docs.mapInArrow(encoded, T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of ``ids``, special tokens included.

    Null ids give an empty text. An existing column ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    shared = for_tasks(encoded, ByteBpe(read_vocabulary(tokenizer_json)))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = (i.values.to_numpy() if i.is_valid else np.zeros(0, np.int32) for i in batch["ids"])
            yield batch.append_column("decoded", pa.array(map(shared.value.decode, ids), pa.string()))

    return encoded.mapInArrow(decoded, T.StructType([*encoded.schema, T.StructField("decoded", T.StringType())]))
