"""Toxicity by two Kneser-Ney models, one of toxic and one of ordinary documents.

Both are bigram models over all words, rare ones included. What absolute discounting
takes from the words seen after a context goes, in proportion to how many different
words followed it, to a distribution by the number of different words that a word
follows in its class. What is discounted there goes to backoff counts that the models
share, those of the bigrams that both classes have, and evenly to all words. An expression seen once
therefore speaks softly for its class, one seen ten times clearly.

Words and bigrams are known by 64-bit hashes, so no dictionary of them is needed.
The length-normalised difference of the two log-likelihoods, over the whole text
and over its most toxic words and stretches, is turned into a probability by a logistic
regression on documents that the counts haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import bounded_sample, for_tasks, narrow_batches, settled
from claimflow.llm.words import letter_words

LEAST_DISCOUNT, MOST_DISCOUNT = 0.1, 0.95
#: Numbers of the most toxic words, and lengths of the most toxic stretches, that are judged beside the whole text.
MOST_TOXIC, STRETCHES = (1, 2, 4), (8, 40)


def hashed_bigrams(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of ``text``: hashes of the word before it (0 at the start), of the word, and of both."""
    words = letter_words(text)
    word = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    before = np.concatenate([np.zeros(min(len(word), 1), np.uint64), word[:-1]])
    both = (before ^ (word >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) ^ word
    return before.view(np.int64), word.view(np.int64), both.view(np.int64)


def count_bigrams(labelled: DataFrame) -> DataFrame:
    """(both, before, word, ordinary, toxic): how often each bigram of ``text`` occurs in either class."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashed_bigrams(t) for t in batch["text"].to_pylist()]
            before, word, both = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
            toxic = np.repeat(batch["toxic"].to_numpy(), [len(f[0]) for f in found])
            kinds, first, at = np.unique(both, return_index=True, return_inverse=True)
            n = [np.bincount(at, toxic == label, len(kinds)).astype(np.int64) for label in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (kinds, before[first], word[first], *n)], names=["both", "before", "word", "ordinary", "toxic"])

    narrow_batches(labelled)
    return (labelled.select("text", "toxic").mapInArrow(counted, "both long, before long, word long, ordinary long, toxic long")
            .groupBy("both", "before", "word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))


def discount(ones: int, twos: int) -> float:
    """What to take from every count, given how many counts are one and how many are two."""
    return min(max(ones / max(ones + 2 * twos, 1), LEAST_DISCOUNT), MOST_DISCOUNT)


@dataclass
class LogRatios:
    """Log of the toxic over the ordinary probability: of seen bigrams, and of the parts that others are made of."""

    bigrams: tuple[np.ndarray, np.ndarray]
    contexts: tuple[np.ndarray, np.ndarray]
    words: tuple[np.ndarray, np.ndarray]
    unseen_word: float

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: np.ndarray | float) -> np.ndarray:
        known, values = table
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, values[at], missing)

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The log ratio of every word of ``text`` after the one before it, and that of the word alone."""
        before, word, both = hashed_bigrams(text)
        alone = self._find(self.words, word, self.unseen_word)
        return self._find(self.bigrams, both, self._find(self.contexts, before, 0.0) + alone), alone


def log_ratios(bigrams: DataFrame) -> LogRatios | None:
    """Both Kneser-Ney models over ``bigrams``, as ``count_bigrams`` gives them; None if a class has no word."""
    kinds = {"ordinary": F.count_if(F.col("ordinary") > 0), "toxic": F.count_if(F.col("toxic") > 0), "shared": F.count_if((F.col("ordinary") > 0) & (F.col("toxic") > 0))}

    def rare(names: list[str]) -> list[Column]:
        return [F.count_if(F.col(c) == n).alias(f"{c}_{n}") for c in names for n in (1, 2)]

    words = settled(bigrams.groupBy("word").agg(*(n.alias(c) for c, n in kinds.items())))
    # Per class: different bigrams, and different words.
    sums = words.agg(*(F.sum(c).alias(f"{c}_bigrams") for c in kinds), *(F.count_if(F.col(c) > 0).alias(f"{c}_words") for c in kinds),
                     *rare([*kinds]), F.count("*").alias("known")).first()
    if not sums.ordinary_words or not sums.toxic_words:
        return None
    lower = {c: discount(sums[f"{c}_1"], sums[f"{c}_2"]) for c in kinds}
    uses = bigrams.agg(*rare(["ordinary", "toxic"])).first()
    upper = {c: discount(uses[f"{c}_1"], uses[f"{c}_2"]) for c in ("ordinary", "toxic")}

    def discounted(count: Column, taken: float, total: Column | int, different: Column | int, backoff: Column | float) -> Column:
        return F.greatest(count - taken, F.lit(0.0)) / total + taken * different / total * backoff

    # One place is left for all words never seen.
    place = 1 / (sums.known + 1)
    spread = lower["shared"] * sums.shared_words / sums.shared_bigrams if sums.shared_bigrams else 1.0
    shared = F.greatest(F.col("shared") - lower["shared"], F.lit(0.0)) / max(sums.shared_bigrams, 1) + spread * place
    single, unseen = {}, {}
    for c in ("ordinary", "toxic"):
        total, different = sums[f"{c}_bigrams"], sums[f"{c}_words"]
        single[c] = discounted(F.col(c), lower[c], total, different, shared)
        unseen[c] = lower[c] * different / total * spread * place
    words = settled(words.select("word", *(p.alias(f"{c}_single") for c, p in single.items())))

    contexts = settled(bigrams.groupBy("before").agg(
        *(F.sum(c).alias(f"{c}_after") for c in single), *(kinds[c].alias(f"{c}_different") for c in single)))

    def likelihood(c: str) -> Column:
        after = F.col(f"{c}_after")
        return F.when(after > 0, discounted(F.col(c), upper[c], F.greatest(after, F.lit(1)), F.col(f"{c}_different"), F.col(f"{c}_single"))).otherwise(F.col(f"{c}_single"))

    def backoff(c: str) -> Column:
        after = F.col(f"{c}_after")
        return F.when(after > 0, upper[c] * F.col(f"{c}_different") / F.greatest(after, F.lit(1))).otherwise(1.0)

    def table(rows: DataFrame, key: str, toxic: Column, ordinary: Column) -> tuple[np.ndarray, np.ndarray]:
        found = rows.select(key, F.log(toxic / ordinary).cast("float").alias("ratio")).toArrow()
        keys, values = found[key].to_numpy(), found["ratio"].to_numpy()
        order = np.argsort(keys)
        return keys[order], values[order]

    seen = bigrams.join(contexts, "before").join(words, "word")
    return LogRatios(table(seen, "both", likelihood("toxic"), likelihood("ordinary")), table(contexts, "before", backoff("toxic"), backoff("ordinary")),
                     table(words, "word", F.col("toxic_single"), F.col("ordinary_single")), float(np.log(unseen["toxic"] / unseen["ordinary"])))


@dataclass
class ToxicityModel:
    """The log ratios, which all tasks share, and the calibration of their means."""

    ratios: Broadcast
    weights: np.ndarray = field(default_factory=lambda: np.zeros(2 + len(MOST_TOXIC) + len(STRETCHES)))

    def features(self, text: str | None) -> np.ndarray:
        """1, the mean log ratio over the text, and means over its most toxic words and stretches.

        The latter take words alone: a bigram after a rare word says little.
        """
        ratio, alone = self.ratios.value.of(text)
        if not len(ratio):
            return np.array([1.0] + [0.0] * (len(self.weights) - 1))
        highest, total = np.sort(alone)[::-1], np.concatenate([[0.0], np.cumsum(alone)])
        best = [(total[min(n, len(alone)):] - total[:len(total) - min(n, len(alone))]).max() / n for n in STRETCHES]
        return np.array([1.0, ratio.mean(), *(highest[:n].sum() / n for n in MOST_TOXIC), *best])

    def calibrate(self, features: np.ndarray, labels: np.ndarray, steps: int = 30) -> None:
        """Logistic regression by Newton steps, with a slight pull to zero."""
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))
            slope = features.T @ (labels - p) - 1e-2 * self.weights
            curve = (features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(len(self.weights))
            self.weights = self.weights + np.linalg.solve(curve, slope)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def train_toxicity_model(labelled: DataFrame, max_documents: int = 16_000) -> ToxicityModel | None:
    """Learn from ``text`` and ``toxic`` (0 or 1) of about ``max_documents`` rows.

    Two thirds are counted, the others calibrate. Counts and probabilities are
    computed on the executors, which send a hash and a ratio for each distinct
    bigram and word. None if either class is missing from one of the two parts.
    """
    rows = labelled.where("toxic IN (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    rows = bounded_sample(rows, "doc_id", max_documents)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3))
    ratios = log_ratios(settled(count_bigrams(rows.where(part > 0))))
    if ratios is None:
        return None
    model = ToxicityModel(for_tasks(rows, ratios))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [model.features(t).tolist() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch["toxic"]], names=["features", "toxic"])

    unseen = rows.where(part == 0).select("text", "toxic").mapInArrow(features, "features array<double>, toxic int").toPandas()
    if unseen["toxic"].nunique() < 2:
        return None
    model.calibrate(np.array(unseen["features"].tolist()), unseen["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``score``: the probability, 0 to 1, that the whole ``text`` is toxic.

    A null text scores as an empty one. Without a model every score is 0. An
    existing column ``score`` is replaced.
    """
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    narrow_batches(docs)

    @F.pandas_udf("double")
    def scored(texts):
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.withColumn("score", scored("text"))
