"""Packing documents into training sequences of a fixed number of tokens.

Every piece of a document goes into the open sequence for which the squared
numbers of open sequences per size of gap add up to the least. That keeps gaps
of many sizes at hand, so that later pieces find one they fill.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.bpe import _byte_of_character
from claimflow.llm.tables import for_tasks, settled, small_batches

CAPACITY = 4096
#: Pieces packed by one task. Each such group leaves a few sequences with gaps behind.
GROUP_PIECES = 20_000
#: Words whose ids a task remembers.
KNOWN_WORDS = 300_000
#: Stands between words, and ends the parts of a word; words that hold either are encoded one by one.
_BETWEEN, _END = "\x01", "\x7f"
#: Words in Latin, Greek and Cyrillic letters, which the two libraries below split alike.
_COMMON = re.compile(r"[\0\x02-\x7e\x80-\u052f\u1e00-\u206f]*")
#: A normalizer that, of ASCII words, only lower-cases the letters.
_LOWER_CASE = {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]}
#: A split that leaves words of letters whole.
_LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordEncoder:
    """Token ids under a BPE with word ends, for which white space only separates words.

    Words are encoded once and remembered, since a text repeats most of its words.
    When there are too many, those that no recent text has used are forgotten.
    A word's end is a byte of its own here, which joins the last letter before any
    other merge, so that tiktoken, which is several times as fast, finds the ids of
    the tokenizers library. Rare characters and special tokens are left to the latter.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(definition)
        model, end = spec["model"], spec["model"].get("end_of_word_suffix")
        if model["type"] != "BPE" or not end or self._tokenizer.encode("a b").tokens != ["a" + end, "b" + end]:
            raise ValueError("this tokenizer doesn't encode words one by one")
        self._special = [t["content"] for t in spec["added_tokens"]]
        self._part = regex.compile(next(s["pattern"]["Regex"] for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"))

        byte = _byte_of_character()

        def plain(token: str) -> bytes:
            return bytes(byte[c] for c in token.removesuffix(end)) + (_END.encode() if token.endswith(end) else b"")

        single = [bytes([b]) for b in range(256)]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ranks = {token: rank for rank, token in enumerate([*single, *(b + _END.encode() for b in single), *(plain(a + b) for a, b in merges)])}
        ids = {plain(token): i for token, i in model["vocab"].items() if token not in self._special}
        self._id_of_rank = np.array([ids.get(token, -1) for token in ranks], "<i4")
        self._ends_part = np.array([token.endswith(_END.encode()) for token in ranks])
        self._fast = tiktoken.Encoding("words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})
        self._between = self._slow_ids(_BETWEEN)[0]
        self._normalized = self._tokenizer.normalizer.normalize_str
        self._normalized_ascii = str.lower if spec["normalizer"] == _LOWER_CASE else self._normalized
        self._known: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}

    def _slow_ids(self, word: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<i4")

    def _learn(self, words: set[str]) -> None:
        common = list(filter(_COMMON.fullmatch, words))
        text = " ".join(common)
        if any(s in text for s in self._special):
            common = [w for w in common if not any(s in w for s in self._special)]
        for chosen, normalized in ((filter, self._normalized_ascii), (filterfalse, self._normalized)):
            alike = list(chosen(str.isascii, common))
            self._learn_letters(list(filter(str.isalpha, alike)), normalized)
            self._learn_common(list(filterfalse(str.isalpha, alike)), normalized)
        for word in words.difference(common):
            self._known[word] = self._slow_ids(word).tobytes()

    def _learn_letters(self, words: list[str], normalized: Callable[[str], str]) -> None:
        """Learn words of letters only, which needn't be split into parts."""
        text = normalized(" ".join(words))
        if self._part.pattern != _LETTER_RUNS or not text.replace(" ", "").isalpha():
            return self._learn_common(words, normalized)
        ranks = self._fast.encode_to_numpy(text.replace(" ", _END) + _END)
        self._remember(words, self._id_of_rank[ranks], np.flatnonzero(self._ends_part[ranks]) + 1)

    def _learn_common(self, words: list[str], normalized: Callable[[str], str]) -> None:
        parts = self._part.findall(normalized(f" {_BETWEEN} ".join([*words, ""])))
        ids = self._id_of_rank[self._fast.encode_to_numpy(_END.join([*parts, ""]))]
        kept = ids != self._between
        self._remember(words, ids[kept], np.cumsum(kept)[~kept])

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        """Keep the ids of ``words``, which end before the places ``ends``."""
        found, edges = ids.tobytes(), [0, *(ends * ids.itemsize).tolist()]
        self._known.update(zip(words, [found[a:b] for a, b in zip(edges, edges[1:])]))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self._known) > KNOWN_WORDS // 2:
            self._known, self._earlier = {}, self._known
        split = pc.split_pattern(pa.array([(t or "").replace("\n", " ") for t in texts], pa.large_string()), " ")
        places = split.flatten().dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = set(filterfalse(self._known.__contains__, words))
        again = new & self._earlier.keys()
        self._known.update(zip(again, map(self._earlier.__getitem__, again)))
        self._learn(new - again)

        found = list(map(self._known.__getitem__, words))
        ids, lengths = np.frombuffer(b"".join(found), "<i4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts, word = np.cumsum(lengths) - lengths, places.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[word])])  # of each word of the texts, in the ids of all texts
        ids = ids[np.arange(ends[-1]) + np.repeat(starts[word] - ends[:-1], lengths[word])]
        return np.split(ids, ends[np.cumsum(pc.list_value_length(split).to_numpy())[:-1]])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder, with the words that it knows, for all tasks of a Python process."""
    return WordEncoder(definition)


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, with ``end_id`` behind them, in pieces of at most ``capacity``.

    ``tokenizer`` is the path of a definition file that the driver can read; its
    words must be encoded independently of each other, or a ValueError is raised.
    Returns ``row_id`` (one per row of ``docs``, as doc_ids may be missing or
    repeated), doc_id, ``piece`` from 0, ``start`` (ids of the document before the
    piece), ``length`` and ``ids``. A null or empty text gives one piece with the
    end id alone. The result is written once to the shared folder.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = for_tasks(docs, file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoder(definition.value)
        for batch in small_batches(batches, 512):
            rows, starts, pieces = [], [], []
            for row, ids in enumerate(encoder.encode(batch["text"].to_pylist())):
                ids = np.append(ids, np.int32(end_id))
                for start in range(0, len(ids), capacity):
                    rows.append(row)
                    starts.append(start)
                    pieces.append(ids[start:start + capacity])
            lengths = np.array([len(p) for p in pieces], np.int64)
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            start = np.array(starts, np.int64)
            yield pa.RecordBatch.from_arrays([
                batch["row_id"].take(pa.array(rows)), batch["doc_id"].take(pa.array(rows)), pa.array((start // capacity).astype(np.int32)), pa.array(start),
                pa.array(lengths), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(pieces).astype(np.int32)))],
                names=["row_id", "doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"), "text")
    return settled(rows.mapInArrow(cut, "row_id long, doc_id long, piece int, start long, length long, ids array<int>"))


def fill_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, placed in the order given; lengths are from 1 to ``capacity``.

    A new sequence is opened only when a piece fits into none. Equal sums go to the smaller gap.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open sequences per gap; full ones aren't counted
    waiting: dict[int, list[int]] = defaultdict(list)
    opened = 0
    for i, length in enumerate(lengths.tolist()):
        having = count[length:]
        # Moving one sequence from gap g to g - length changes the sum of squares by 2 (count[g - length] - count[g] + 1).
        change = 2 * (count[:len(having)] - having + 1)
        change[0] = 1 - 2 * having[0]
        change[having == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        gap = best + length
        if having[best]:
            sequence[i] = waiting[gap].pop()
            count[gap] -= 1
        else:
            gap, sequence[i] = capacity, opened
            opened += 1
        offset[i] = capacity - gap
        if gap > length:
            count[gap - length] += 1
            waiting[gap - length].append(sequence[i])
    return sequence, offset


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Where every piece goes: row_id, piece, ``sequence_id`` and ``offset`` within the sequence.

    Only lengths are moved, not ids. Pieces are dealt by hash into groups of
    about ``GROUP_PIECES``, each packed by one task, the longest pieces first.
    """
    groups = -(-pieces.count() // GROUP_PIECES) or 1

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row_id", "piece"], ascending=[False, True, True], ignore_index=True)
        sequence, offset = fill_sequences(group["length"].to_numpy(), capacity)
        return pd.DataFrame({"row_id": group["row_id"], "piece": group["piece"], "sequence_id": group["group"] * 2**32 + sequence, "offset": offset})

    dealt = pieces.select(F.pmod(F.xxhash64("row_id", "piece"), F.lit(groups)).alias("group"), "row_id", "piece", "length")
    return dealt.groupBy("group").applyInPandas(packed, "row_id long, piece int, sequence_id long, offset long")


def packed_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, ``ids`` and ``lengths``, those of the pieces in their order."""
    listed = pieces.join(places, ["row_id", "piece"]).groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias("parts"))
    return listed.select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.length").alias("lengths"))
