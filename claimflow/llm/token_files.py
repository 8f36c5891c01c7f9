"""Token ids in compressed blocks that can each be read alone.

A block is coded as many lanes at once, each a run of neighbouring ids. Three
predictions are mixed for every id: the id that last followed the two before it,
the one that last followed the single one before it, and the frequencies of all
ids so far. How far the first two are trusted follows from how often they were
right lately. The mix drives a range coder. A block starts with fresh
statistics and carries the crc32 of its ids, which reading verifies.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.bpe import ByteBpe, read_vocabulary
from claimflow.llm.tables import for_tasks

LANE_IDS = 512
BLOCK_IDS = 2**21
TOTAL_BITS = 28
TOTAL = 1 << TOTAL_BITS
_FREQUENCY_BITS = 20
_FREQUENCIES = 1 << _FREQUENCY_BITS
_PAIR_SLOTS = 2**18
_TRUST_BITS = 2
_TRUST = 1 << _TRUST_BITS
_NEXT_TRUST = np.array([1, 2, 3, 3])


class Mixer:
    """What both coder and decoder know of the next id in every lane."""

    def __init__(self, n_ids: int, lanes: int):
        self.counts = np.ones(n_ids, np.int64)
        # By the last id and by the slot of the last two: the id that followed and, in the lowest bits, how far it is trusted.
        self.after = np.zeros(n_ids, np.int32), np.zeros(_PAIR_SLOTS, np.int32)
        self.right = np.full((2, _TRUST), 0.5)
        self.seen = np.ones((2, _TRUST)) * 2
        self.last, self.slot = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.met: list[np.ndarray] = []
        self.steps = 0
        self._share_guesses()

    def _share_guesses(self) -> None:
        """Ends of the shares of TOTAL that both guesses get at each level of trust."""
        # Both guesses together leave the frequencies enough room for each id to have a share.
        chance = np.clip(self.right / self.seen, 0.001, 0.93)
        self.two_ends = (chance[1] * TOTAL).astype(np.int64)
        a = self.two_ends[:, None]
        self.one_ends = (a + ((TOTAL - a) * chance[0]).astype(np.int64)).ravel()

    def predict(self) -> None:
        if self.steps in (1, 2, 4, 8) or self.steps % 16 == 0:
            if self.met:
                self.counts += 24 * np.bincount(np.concatenate(self.met), minlength=len(self.counts))
                self.met = []
            self.share = self.counts * (_FREQUENCIES - len(self.counts)) // self.counts.sum() + 1
            self.share[-1] += _FREQUENCIES - self.share.sum()
            self.upto = np.concatenate([[0], np.cumsum(self.share)])
            self.id_of_share = None
        self.steps += 1
        one, two = self.after[0][self.last], self.after[1][self.slot]
        self.one, self.two = one >> _TRUST_BITS, two >> _TRUST_BITS
        self.levels = one & _TRUST - 1, two & _TRUST - 1
        self.a, self.b = self.two_ends[self.levels[1]], self.one_ends[(self.levels[1] << _TRUST_BITS) + self.levels[0]]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of the share of TOTAL that stands for each id."""
        rest = TOTAL - self.b
        low = self.b + (self.upto[ids] * rest >> _FREQUENCY_BITS)
        high = self.b + (self.upto[ids + 1] * rest >> _FREQUENCY_BITS)
        for guess, start, end in ((self.one, self.a, self.b), (self.two, np.zeros_like(self.a), self.a)):
            hit = np.flatnonzero(ids == guess)
            low[hit], high[hit] = start[hit], end[hit]
        return low, high - low

    def ids_at(self, place: np.ndarray) -> np.ndarray:
        """The id in whose share of TOTAL each place lies."""
        if self.id_of_share is None:
            self.id_of_share = np.repeat(np.arange(len(self.share), dtype=np.int32), self.share)
        ids = np.where(place < self.a, self.two, self.one).astype(np.int64)
        other = np.flatnonzero(place >= self.b)
        b = self.b[other]
        ids[other] = self.id_of_share[((place[other] - b + 1 << _FREQUENCY_BITS) - 1) // (TOTAL - b)]
        return ids

    def learn(self, ids: np.ndarray, live: int) -> None:
        """Take in the next ``ids``, of which the first ``live`` are part of the block."""
        for k, (guess, at) in enumerate(((self.one, self.last), (self.two, self.slot))):
            hit, level = guess == ids, self.levels[k]
            if self.steps % 8 == 1:  # how often each level of trust was right, of late
                self.right[k] = 0.9 * self.right[k] + np.bincount(level[:live], hit[:live], _TRUST)
                self.seen[k] = 0.9 * self.seen[k] + np.bincount(level[:live], minlength=_TRUST)
            self.after[k][at] = (ids << _TRUST_BITS) + _NEXT_TRUST[level] * hit
        if self.steps % 8 == 1:
            self._share_guesses()
        self.met.append(ids[:live])
        self.slot = (self.last * 40503 + ids * 9973) & (_PAIR_SLOTS - 1)
        self.last = ids


def _shifted(low: np.ndarray, width: np.ndarray, lanes: np.ndarray | None = None) -> np.ndarray:
    """Those of ``lanes`` (all, if None) whose top 16 bits can't change any more, made ready to shift these out.

    Where a narrow range straddles a boundary, it is cut off at the boundary.
    """
    a, w = (low, width) if lanes is None else (low[lanes], width[lanes])
    same = (a ^ (a + w)) < np.uint64(1 << 48)
    narrow = w < np.uint64(1 << 32)
    cut = np.flatnonzero(narrow & ~same)
    ready = np.flatnonzero(same | narrow)
    if len(cut):
        width[cut if lanes is None else lanes[cut]] = (~a[cut] + np.uint64(1)) & np.uint64((1 << 32) - 1)
    return ready if lanes is None else lanes[ready]


def _live(lanes: int, length: int) -> list[int]:
    """How many lanes hold one of the ``length`` ids at each step; only the last lane can end early."""
    return [lanes - (step + (lanes - 1) * LANE_IDS >= length) for step in range(LANE_IDS)]


def pack(ids: np.ndarray, n_ids: int) -> bytes:
    """Code ``ids`` (each below ``n_ids``) as one block."""
    lanes = -(-len(ids) // LANE_IDS)
    table = np.zeros(lanes * LANE_IDS, np.int64)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, LANE_IDS).T)  # a row holds what all lanes code in one step
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    room = 5 * LANE_IDS + 8
    words, starts = np.zeros(lanes * room, "<u2"), np.arange(lanes) * room
    mixer, every, ends = Mixer(n_ids, lanes), np.arange(lanes), starts.copy()
    live = _live(lanes, len(ids))

    def put(at: np.ndarray) -> None:
        top = low[at]
        words[ends[at]] = top >> np.uint64(48)
        ends[at] += 1
        low[at] = top << np.uint64(16)

    for step in range(LANE_IDS):
        mixer.predict()
        start, length = mixer.interval(table[step])
        unit = width >> np.uint64(TOTAL_BITS)
        low += unit * start.view(np.uint64)
        width = unit * length.view(np.uint64)
        out = _shifted(low, width)
        while len(out):
            put(out)
            width[out] <<= np.uint64(16)
            out = _shifted(low, width, out)
        mixer.learn(table[step], live[step])
    for _ in range(4):
        put(every)
    filled = ends - starts
    used = np.arange(room) < filled[:, None]
    return filled.astype("<u2").tobytes() + words.reshape(lanes, room)[used].tobytes()


def unpack(block: bytes, length: int, n_ids: int) -> np.ndarray:
    """The ``length`` ids of a block."""
    lanes = -(-length // LANE_IDS)
    filled = np.frombuffer(block, "<u2", lanes).astype(np.int64)
    words = np.concatenate([np.frombuffer(block, "<u2", offset=2 * lanes), np.zeros(8, "<u2")])
    at = np.cumsum(filled) - filled
    low, width, code = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64), np.zeros(lanes, np.uint64)
    for _ in range(4):
        code = code << np.uint64(16) | words[at]
        at += 1
    mixer, table = Mixer(n_ids, lanes), np.zeros((LANE_IDS, lanes), np.int32)
    live = _live(lanes, length)
    for step in range(LANE_IDS):
        mixer.predict()
        unit = width >> np.uint64(TOTAL_BITS)
        ids = mixer.ids_at(np.minimum((code - low) // unit, np.uint64(TOTAL - 1)).view(np.int64))
        start, share = mixer.interval(ids)
        low += unit * start.view(np.uint64)
        width = unit * share.view(np.uint64)
        out = _shifted(low, width)
        while len(out):
            next_at = at[out]
            code[out] = code[out] << np.uint64(16) | words[next_at]
            low[out] <<= np.uint64(16)
            width[out] <<= np.uint64(16)
            at[out] = next_at + 1
            out = _shifted(low, width, out)
        table[step] = ids
        mixer.learn(ids, live[step])
    return table.T.reshape(-1)[:length]


BLOCKS = "part int, block int, n_ids long, doc_ids array<long>, lengths array<int>, crc32 long, payload binary"


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 2) -> None:
    """Encode the whole ``text`` of every document and write blocks of ids below ``path``.

    ``part`` and ``block`` number the blocks in ascending doc_id, null first; a
    document is never divided. ``end_id`` closes each document. A null text is
    empty. Other columns are not written.
    """
    bpe = ByteBpe(read_vocabulary(tokenizer_json))
    shared = for_tasks(docs, bpe)
    n_ids = max(bpe.tokens) + 1

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held, names = TaskContext.get().partitionId(), 0, [], []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held).astype("<u4")
            row = {"part": part, "block": number, "n_ids": len(ids), "doc_ids": names, "lengths": list(map(len, held)),
                   "crc32": zlib.crc32(ids.tobytes()), "payload": pack(ids, n_ids)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int32())), ("crc32", pa.int64()), ("payload", pa.binary())]))

        size = 0
        for batch in batches:
            for name, text in zip(batch["doc_id"], batch["text"]):
                held.append(np.append(shared.value.encode_at_once(text.as_py() or ""), np.uint32(end_id)))
                names.append(name.as_py())
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    number, held, names, size = number + 1, [], [], 0
        if held:
            yield block()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str, tokenizer_json: str) -> DataFrame:
    """(doc_id, start, ids) of every document below ``path``.

    ``start`` counts the ids of all documents before it. A block whose ids don't
    have the stored crc32 raises ValueError.
    """
    n_ids = max(ByteBpe(read_vocabulary(tokenizer_json)).tokens) + 1
    stored = spark.read.schema(BLOCKS).parquet(path)
    sizes = stored.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before_part = parts.select("part", (F.sum("n").over(Window.partitionBy(F.lit(1)).orderBy("part")) - F.col("n")).alias("before"))
    within = sizes.withColumn("inside", F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids"))
    starts = within.join(before_part, "part").select("part", "block", (F.col("before") + F.col("inside")).alias("first"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch[name][row].as_py() for name in batch.schema.names}
                ids = unpack(x["payload"], x["n_ids"], n_ids)
                if zlib.crc32(ids.astype("<u4").tobytes()) != x["crc32"]:
                    raise ValueError(f"block {x['block']} of part {x['part']} is damaged")
                ends = np.concatenate([[0], np.cumsum(x["lengths"])])
                for a in range(0, len(x["doc_ids"]), 256):
                    edges = ends[a:a + 257]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x["doc_ids"][a:a + 256], pa.int64()), pa.array(x["first"] + edges[:-1]),
                         pa.ListArray.from_arrays((edges - edges[0]).astype(np.int32), ids[edges[0]:edges[-1]].astype(np.int32))],
                        names=["doc_id", "start", "ids"])

    return stored.join(starts, ["part", "block"]).mapInArrow(documents, "doc_id long, start long, ids array<int>")
