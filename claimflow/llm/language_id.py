"""Language identification by known words, backing off to character n-grams.

Every known word votes with its log frequency in each language. A word never
seen in training votes through its longest character n-grams that are known,
trying length 4 first and then shorter ones.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import bounded_sample, for_tasks, narrow_batches
from claimflow.llm.words import letter_words

UNDETERMINED = "und"
LONGEST_GRAM = 4


def _grams(word: bytes, n: int) -> list[bytes]:
    """Character n-grams of ``word`` between boundary marks."""
    marked = f"<{word.decode('utf-8', 'replace')}>"
    return [marked[i:i + n].encode() for i in range(len(marked) - n + 1)]


def _keys(parts: Iterable[bytes], level: int) -> np.ndarray:
    """64-bit keys of words (level 0) or of n-grams (level n)."""
    return np.fromiter((xxhash.xxh64_intdigest(p, level) for p in parts), np.uint64).view(np.int64)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, level, key, n): uses of every word and of the n-grams in them."""
    for batch in batches:
        words: dict[str, Counter] = defaultdict(Counter)
        for text, lang in zip(batch["text"], batch["lang"]):
            words[lang.as_py()].update(letter_words(text.as_py()))
        for lang, counts in words.items():
            for level in range(LONGEST_GRAM + 1):
                found = counts
                if level:
                    found = Counter()
                    for word, n in counts.items():
                        for gram in _grams(word, level):
                            found[gram] += n
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array([level] * len(found), pa.int32()),
                     pa.array(_keys(found, level)), pa.array(found.values(), pa.int64())], names=["lang", "level", "key", "n"])


class LanguageModel:
    """Log frequencies by language of words and n-grams, found by their sorted keys."""

    def __init__(self, langs: list[str], lang: np.ndarray, level: np.ndarray, key: np.ndarray, n: np.ndarray):
        """One entry per use count ``n``: place in ``langs``, level and key."""
        self.langs = langs
        self.keys, first, row = np.unique(key, return_index=True, return_inverse=True)
        votes = np.zeros((len(self.keys), len(langs)))
        np.add.at(votes, (row, lang), n)
        for i in range(LONGEST_GRAM + 1):
            part = level[first] == i
            votes[part] = np.log((votes[part] + 0.5) / (votes[part].sum(0) + 0.5 * part.sum()))
        self.weights = votes.astype(np.float32)

    def _rows(self, parts: Iterable[bytes], level: int) -> np.ndarray:
        """Rows of the weights; -1 for what was never seen."""
        wanted = _keys(parts, level)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, at, -1)

    def _backoff(self, words: list[bytes], uses: np.ndarray) -> np.ndarray:
        """Votes of unseen words through the longest n-grams that are known; none if no character is."""
        total = np.zeros(len(self.langs))
        for level in range(LONGEST_GRAM, 0, -1):
            grams = [_grams(word, level) for word in words]
            rows = self._rows((g for of_word in grams for g in of_word), level)
            word = np.repeat(np.arange(len(words)), list(map(len, grams)))[rows >= 0]
            known = np.bincount(word, minlength=len(words))
            total += (uses[word] / known[word]) @ self.weights[rows[rows >= 0]]
            words, uses = [w for w, n in zip(words, known) if not n], uses[known == 0]
            if not words:
                break
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of ``text`` and its share of the belief, 0 to 1."""
        words = letter_words(text)
        if not self.langs or not words or not any(c.isalpha() for c in text):
            return UNDETERMINED, 0.0
        counts = Counter(words)
        uses, rows = np.fromiter(counts.values(), float, len(counts)), self._rows(counts, 0)
        total = uses[rows >= 0] @ self.weights[rows[rows >= 0]].astype(float)
        if (rows < 0).any():
            total += self._backoff([w for w, row in zip(counts, rows) if row < 0], uses[rows < 0])
        # The mean vote counts as much as some tens of words, so that long texts don't all score 1.
        total *= min(1.0, 30 / len(words))
        belief = np.exp(total - total.max())
        best = int(belief.argmax())
        return self.langs[best], float(belief[best] / belief.sum())


def train_language_model(labelled: DataFrame, max_documents: int = 5000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``max_documents`` labelled documents.

    Rows where either is null are ignored. All words and n-grams of the sample are
    counted on the executors; the driver receives a key and a number for each.
    """
    narrow_batches(labelled)
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    counts = (bounded_sample(known, "doc_id", max_documents).select("text", "lang")
              .mapInArrow(_votes, "lang string, level int, key long, n long")
              .groupBy("lang", "level", "key").agg(F.sum("n").alias("n")).toArrow())
    langs, place = np.unique(np.array(counts["lang"].to_pylist(), object).astype(str), return_inverse=True)
    return LanguageModel(langs.tolist(), place, *(counts[c].to_numpy() for c in ("level", "key", "n")))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole ``text`` of each row.

    A text that is null or has no letter gets ``und`` and 0, as does every text
    under a model that saw no labelled row. Columns of these names are replaced.
    Ties go to the language that sorts first.
    """
    shared = for_tasks(docs, model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts):
        import pandas as pd

        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    # Taken for deterministic, a filter on the result would be moved before it, and every text be read twice.
    predicted = predicted.asNondeterministic()
    return (docs.drop("lang_pred", "score").withColumn("_language", predicted("text"))
            .withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language"))
