"""Credentials in text: fixed patterns, and a small convolutional network for the rest.

Assignments to password-like names, access key ids and long hexadecimal strings
are found by pattern. Every other token of 12 characters or more is a candidate: a
character convolutional network reads it with its surroundings and adds those
that look like a credential. The network is trained on labelled findings, and
its threshold is the highest that keeps a stated recall on findings set aside,
of forms that no pattern knows.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import accumulate, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.llm.tables import bounded_sample, for_tasks, narrow_batches, settled, small_batches

KINDS = ("assign", "access", "hex", "model")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
_RUN = re.compile(r"[A-Za-z0-9]{12,}")

_HEX_BYTES = bytes(ord("h") if chr(b) in "0123456789abcdef" else 32 for b in range(256))

BEFORE, VALUE, AFTER = 24, 48, 24
WIDTH = 5
#: Character codes: 0 pads, 1 is any character outside printable ASCII.
N_CODES = 97

SCALES = (0.1, 0.2, 0.4, 0.7, 1, 1.5, 2, 3, 5)

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of the findings by pattern, in order of start and kind."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    if b"h" * 16 in text.encode("utf-8", "replace").translate(_HEX_BYTES):
        spans += [(*m.span(), "hex") for m in _HEX.finditer(text) if len(m[0]) >= 16]
    return in_order(spans)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def other_candidates(text: str, found: list[Span]) -> list[tuple[int, int]]:
    """Tokens of 12 characters or more that no finding touches; ``found`` is in order."""
    starts, reach = [a for a, _, _ in found], [0, *accumulate((b for _, b, _ in found), max)]
    return [m.span() for m in _TOKEN.finditer(text) if reach[bisect_left(starts, m.end())] <= m.start()]


def windows(text: str, start: int, end: int) -> list[tuple[int, int, np.ndarray]]:
    """(start, end, character codes) of the stretches of a candidate, which cover all of it.

    A candidate of up to 48 characters is one stretch. A longer one has overlapping
    stretches of 48, and its long runs of letters and digits also stand alone, since
    a key can be one part of a path. Codes are those of the stretch and of what
    surrounds the whole candidate, each at fixed places.
    """
    runs = {(start, end)} | ({m.span() for m in _RUN.finditer(text, start, end)} if end - start > VALUE else set())
    stretches = {(at, min(at + VALUE, b)) for a, b in runs for at in [*range(a, b - VALUE, VALUE // 2), max(a, b - VALUE)]}
    before, after = text[max(0, start - BEFORE):start].rjust(BEFORE, "\0"), text[end:end + AFTER].ljust(AFTER, "\0")
    found = []
    for a, b in sorted(stretches):
        line = before + text[a:b].ljust(VALUE, "\0") + after
        found.append((a, b, np.array([0 if c == "\0" else ord(c) - 30 if " " <= c <= "~" else 1 for c in line], np.int16)))
    return found


@dataclass
class SecretNetwork:
    """One convolution, the strongest response of each filter in three parts, a logistic output."""

    filters: np.ndarray  # width, code, filter
    bias: np.ndarray
    out: np.ndarray
    offset: float
    scale: float = 1.0
    threshold: float = 0.5
    seen: list[np.ndarray] | None = None  # squared changes so far, by which later steps are shorter

    @classmethod
    def fresh(cls, n_filters: int = 24, seed: int = 5) -> SecretNetwork:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(0, 0.1, (WIDTH, N_CODES, n_filters)), np.zeros(n_filters), rng.normal(0, 0.1, 3 * n_filters), 0.0)

    def respond(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest responses (row, part x filter) and the places they come from."""
        padded = np.pad(codes, ((0, 0), (WIDTH // 2, WIDTH // 2)))
        length = codes.shape[1]
        response = self.bias + sum(self.filters[k][padded[:, k:k + length]] for k in range(WIDTH))
        edges = (0, BEFORE, BEFORE + VALUE, length)
        at = np.stack([response[:, a:b].argmax(1) + a for a, b in zip(edges, edges[1:])], 1)
        strongest = np.take_along_axis(response, at.reshape(len(codes), -1, response.shape[2]), 1)
        return np.maximum(strongest, 0).reshape(len(codes), -1), at

    def raw(self, codes: np.ndarray) -> np.ndarray:
        return self.respond(codes)[0] @ self.out + self.offset

    def probability(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window holds a credential."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.raw(codes), -30, 30)))

    def fit(self, codes: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, epochs: int = 12, batch: int = 64, rate: float = 0.05) -> None:
        """Learn from labelled windows, from where an earlier call ended."""
        rng = np.random.default_rng(11)
        weights = np.ones(len(codes)) if weights is None else weights
        self.seen = self.seen or [np.full_like(p, 1e-6) for p in (self.filters, self.bias, self.out)]
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for rows in np.array_split(order, max(1, len(order) // batch)):
                hidden, at = self.respond(codes[rows])
                error = (1 / (1 + np.exp(-np.clip(hidden @ self.out + self.offset, -30, 30))) - labels[rows]) * weights[rows] / len(rows)
                back = (error[:, None] * self.out * (hidden > 0)).reshape(at.shape)
                step = np.zeros_like(self.filters)
                padded = np.pad(codes[rows], ((0, 0), (WIDTH // 2, WIDTH // 2)))
                for k in range(WIDTH):
                    code = np.take_along_axis(padded, at.reshape(len(rows), -1) + k, 1).reshape(at.shape)
                    np.add.at(step[k], (code, np.arange(at.shape[2])), back)
                for value, change, total in zip((self.filters, self.bias, self.out), (step, back.sum((0, 1)), hidden.T @ error), self.seen):
                    total += change**2
                    value -= rate * change / np.sqrt(total)
                self.offset -= rate * error.sum()

    def calibrate(self, codes: np.ndarray, labels: np.ndarray, recall: float, unknown: np.ndarray | None = None) -> None:
        """Scale the output to fit ``labels``, then take the highest threshold of that recall, 0.9 at most.

        Recall is that of the ``unknown`` credentials, which no pattern finds, if there are any.
        """
        raw = self.raw(codes)
        loss = {s: np.logaddexp(0, -s * raw * np.where(labels == 1, 1, -1)).mean() for s in SCALES}
        self.scale = min(loss, key=loss.get)
        asked = labels == 1 if unknown is None or not unknown.any() else unknown
        found = np.sort(self.probability(codes[asked]))
        self.threshold = min(0.9, found[int((1 - recall) * len(found))])


def _drawn_like_credentials(rng: random.Random) -> str:
    """A random string in one of the usual alphabets of keys and tokens."""
    alphabet = rng.choice([string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", "0123456789abcdef", string.ascii_uppercase + string.digits])
    return rng.choice(["", "", "sk_", "key-", "ghp_"]) + "".join(rng.choices(alphabet, k=rng.randint(20, 48)))


def labelled_findings(docs: DataFrame) -> DataFrame:
    """(codes, label, unknown, digits) of the candidates in all documents.

    Findings by pattern are credentials, other candidates are not. Each finding
    comes a second time with its value replaced by a random string, so that the
    network learns more forms than the patterns know. ``unknown`` marks random
    strings that no pattern finds, ``digits`` candidates with a digit.
    """

    def findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, labels, unknown, digits = [], [], [], []
            for text in batch["text"].to_pylist():
                found = pattern_spans(text)
                for start, end, _ in found:
                    drawn = _drawn_like_credentials(random.Random(text[start:end]))
                    around = text[max(0, start - BEFORE):start]
                    replaced = windows(around + drawn + text[end:end + AFTER], len(around), len(around) + len(drawn))
                    for part, is_new in ((windows(text, start, end), False), (replaced, not pattern_spans(drawn))):
                        codes += [c for _, _, c in part]
                        labels += [1] * len(part)
                        unknown += [is_new] * len(part)
                        digits += [True] * len(part)
                for span in other_candidates(text, found):
                    for start, end, code in windows(text, *span):
                        codes.append(code)
                        labels.append(0)
                        unknown.append(False)
                        digits.append(any(c in string.digits for c in text[start:end]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes, pa.list_(pa.int16())), pa.array(labels, pa.int32()), pa.array(unknown, pa.bool_()), pa.array(digits, pa.bool_())],
                names=["codes", "label", "unknown", "digits"])

    narrow_batches(docs)
    return docs.where("text IS NOT NULL").select("text").mapInArrow(findings, "codes array<short>, label int, unknown boolean, digits boolean")


KIND_OF_FINDING = "CASE WHEN label = 1 THEN 0 WHEN digits THEN 1 ELSE 2 END"


def train_secret_network(findings: DataFrame, recall: float = 0.98, first_findings: int = 6000) -> SecretNetwork | None:
    """Fit and calibrate on all ``findings`` (codes, label, unknown, digits).

    Credentials, other candidates with a digit, and those without, which are mostly
    long words and would outnumber all else, count a third each. A fifth of the
    findings is set aside for the threshold. About ``first_findings`` are learnt
    from together; if there are more, tasks go on from there with all of them. With
    fewer than ten findings of either label there is too little to learn, and the
    result is None.
    """
    findings = settled(findings.withColumn("kind", F.expr(KIND_OF_FINDING)).withColumn("aside", F.pmod(F.xxhash64("codes"), F.lit(5)) == 0))
    rows = pd.concat([bounded_sample(findings.where(F.col("kind") == kind), "codes", first_findings // 3).toPandas() for kind in range(3)])
    if rows.empty:
        return None
    codes, labels, unknown = np.array(rows["codes"].tolist(), np.int16), rows["label"].to_numpy(), rows["unknown"].to_numpy(bool)
    order = np.lexsort([unknown, labels, *codes.T])  # the same findings give the same network
    codes, labels, unknown = codes[order], labels[order], unknown[order]
    if min((labels == 0).sum(), (labels == 1).sum()) < 10:
        return None
    counts = dict(findings.groupBy("kind").count().collect())
    more = sum(counts.values()) > len(rows)
    aside = rows["aside"].to_numpy(bool)[order] if more else np.arange(len(codes)) % 5 == 0
    network = SecretNetwork.fresh()
    network.fit(codes[~aside], labels[~aside])
    held = aside if labels[aside].any() else np.ones(len(codes), bool)
    network.calibrate(codes[held], labels[held], recall, unknown[held])
    if more:
        weights = np.array([sum(counts.values()) / len(counts) / counts.get(kind, 1) for kind in range(3)])
        _learn_from_all(network, findings.where("NOT aside"), weights)
        _calibrate_on_all(network, findings.where("aside"), weights, recall)
    return network


def _windows_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch["codes"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _learn_from_all(network: SecretNetwork, findings: DataFrame, weights: np.ndarray) -> None:
    """Every task goes on learning from its findings; the network becomes the mean of theirs."""
    shared = for_tasks(findings, network)

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, n = deepcopy(shared.value), 0
        own.filters, own.bias, own.out = (value.astype(np.float32) for value in (own.filters, own.bias, own.out))  # half the memory to go through
        for batch in batches:
            if batch.num_rows:
                own.fit(_windows_of(batch), batch["label"].to_numpy(), weights[batch["kind"].to_numpy()], epochs=1)
                n += batch.num_rows
        if n:
            values = np.concatenate([own.filters.ravel(), own.bias, own.out, [own.offset]])
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([values])], names=["n", "learnt"])

    means = (findings.select("codes", "label", "kind").mapInArrow(learnt, "n long, learnt array<double>")
             .select("n", F.posexplode("learnt").alias("place", "value")).groupBy("place").agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean")).toPandas())
    if not means.empty:
        filters, bias, out, offset = np.split(means.sort_values("place")["mean"].to_numpy(), np.cumsum([network.filters.size, network.bias.size, network.out.size]))
        network.filters, network.bias, network.out, network.offset = filters.reshape(network.filters.shape), bias, out, float(offset[0])


def _calibrate_on_all(network: SecretNetwork, findings: DataFrame, weights: np.ndarray, recall: float) -> None:
    """``SecretNetwork.calibrate`` on findings that stay with their tasks."""
    shared = for_tasks(findings, network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw, sign = shared.value.raw(_windows_of(batch)), np.where(batch["label"].to_numpy() == 1, 1, -1)
                loss = [np.logaddexp(0, -s * raw * sign) * weights[batch["kind"].to_numpy()] for s in SCALES]
                yield pa.RecordBatch.from_arrays([pa.array(raw), batch["label"], batch["unknown"], *map(pa.array, loss)], names=["raw", "label", "unknown", *(f"loss_{i}" for i in range(len(SCALES)))])

    columns = ", ".join(f"loss_{i} double" for i in range(len(SCALES)))
    least = lambda asked: F.percentile_approx(F.when(F.expr(asked), F.col("raw")), 1 - recall, 10_000)
    *loss, new, known = (findings.select("codes", "label", "unknown", "kind").mapInArrow(scored, f"raw double, label int, unknown boolean, {columns}")
                         .agg(*(F.sum(f"loss_{i}") for i in range(len(SCALES))), least("unknown"), least("label = 1")).first())
    lowest = known if new is None else new
    if lowest is not None:
        network.scale = SCALES[int(np.argmin(loss))]
        network.threshold = min(0.9, float(1 / (1 + np.exp(-np.clip(network.scale * lowest, -30, 30)))))


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())]))


def find_secrets(docs: DataFrame, network: SecretNetwork | None) -> DataFrame:
    """``docs`` with ``secrets``: start, end and kind of every finding in the whole ``text``.

    Places are counted in code points, the end is exclusive. Findings are ordered
    by start, then assign, access, hex, model. A null text has none. Of a candidate
    over 48 characters, only the stretches that look like a credential are found.
    Without a network only patterns are used. An existing column ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    shared = for_tasks(docs, network)

    def spans(text: str) -> list[Span]:
        found = pattern_spans(text)
        model: list[Span] = []
        parts = (part for span in (other_candidates(text, found) if shared.value else []) for part in windows(text, *span))
        while some := list(islice(parts, 512)):
            likely = shared.value.probability(np.stack([codes for _, _, codes in some])) >= shared.value.threshold
            for (a, b, _), yes in zip(some, likely):
                if yes:  # overlapping stretches are one finding
                    if model and a < model[-1][1]:
                        a, end, _ = model.pop()
                        b = max(b, end)
                    model.append((a, b, "model"))
        return in_order(found + model)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [[dict(zip(("start", "end", "kind"), s)) for s in spans(t.as_py() or "")] for t in batch["text"]]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
            yield batch.append_column("secrets", pa.array(found, kind))

    return docs.mapInArrow(scanned, T.StructType([*docs.schema, T.StructField("secrets", SPANS)]))


def mask_secrets(scanned: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``scanned`` with each stretch of findings in ``text`` replaced by ``mask``."""

    @F.pandas_udf("string")
    def masked(texts, secrets):
        def clean(text, spans):
            out, at = [], 0
            for span in spans:
                if span["start"] >= at:
                    out += [text[at:span["start"]], mask]
                at = max(at, span["end"])
            return "".join(out) + text[at:]

        return pd.Series([None if t is None else clean(t, s) for t, s in zip(texts, secrets)], dtype=object)

    return scanned.withColumn("text", F.when(F.size("secrets") > 0, masked("text", "secrets")).otherwise(F.col("text")))
