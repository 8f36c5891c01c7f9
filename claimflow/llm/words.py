"""Fast word splitting and counting shared by the text models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import narrow_batches

#: ASCII characters other than letters become spaces; bytes of other scripts stay.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """Lower-case words of ``text`` as UTF-8, split at every ASCII non-letter."""
    if not text:
        return []
    return text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY).split()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over the ``text`` of all rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch["text"]:
                counts.update(letter_words(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    narrow_batches(docs)
    return docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
