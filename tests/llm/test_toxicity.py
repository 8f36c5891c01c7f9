"""The toxicity models against Kneser-Ney by its definition. All texts are made up for the tests."""

import math
import random
from collections import Counter

import pytest

from claimflow.llm.toxicity import count_bigrams, discount, log_ratios, score_toxicity, train_toxicity_model

DOCS = [("a b a c b a", 0), ("a b b", 0), ("c a vile a b", 1), ("vile a", 1), ("d a b", 0), (None, 1), ("", 0), ("a b a c b a", 0)]


def model(label):
    """probability(word, before) of one class, and the words that either class has."""
    bigrams = [Counter(), Counter()]
    for text, toxic in DOCS:
        split = (text or "").split()
        bigrams[toxic].update(zip(["", *split], split))
    known = {w for b in bigrams for _, w in b}
    own, both = bigrams[label], set(bigrams[0]) & set(bigrams[1])

    def taken(counts):
        counts = list(counts)
        return discount(counts.count(1), counts.count(2))

    in_both, in_own = Counter(w for _, w in both), Counter(w for _, w in own)
    from_shared, from_single, from_own = taken(in_both.values()), taken(in_own.values()), taken(own.values())

    def shared(word):
        return max(in_both[word] - from_shared, 0) / len(both) + from_shared * len(in_both) / len(both) / (len(known) + 1)

    def single(word):
        return max(in_own[word] - from_single, 0) / len(own) + from_single * len(in_own) / len(own) * shared(word)

    def probability(word, before):
        after = {b: n for b, n in own.items() if b[0] == before}
        total = sum(after.values())
        return max(own[before, word] - from_own, 0) / total + from_own * len(after) / total * single(word) if total else single(word)

    return probability, known


def test_log_ratios_equal_the_definition_which_sums_to_one(spark):
    ratios = log_ratios(count_bigrams(spark.createDataFrame(DOCS, "text string, toxic int").repartition(3)))
    (ordinary, known), (toxic, _) = model(0), model(1)
    for before in ["", *known, "never"]:
        assert sum(ordinary(w, before) for w in [*known, "unseen"]) == pytest.approx(1) == sum(toxic(w, before) for w in [*known, "unseen"])
    for text in ("a vile b c", "never a b", "c unseen d vile", "b b b"):
        split = text.split()
        assert ratios.of(text)[0].tolist() == pytest.approx([math.log(toxic(w, b) / ordinary(w, b)) for b, w in zip(["", *split], split)], abs=1e-6)


def test_repeated_rows_other_columns_ties_and_long_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["dreadful"] * (i % 2) + list("abcdefgh"), k=40)), i % 2, 5.0) for i in range(400)]
    trained = train_toxicity_model(spark.createDataFrame(rows + rows[:50], "doc_id long, text string, toxic int, score double"))
    asked = [(1, "a b c dreadful a dreadful", 7.0, "x"), (1, "a b c dreadful a dreadful", 7.0, "x"), (2, "a b " * 200_000, 7.0, "x"), (None, None, 7.0, "x")]
    got = score_toxicity(spark.createDataFrame(asked, "doc_id long, text string, score double, toxic string"), trained).orderBy("doc_id").collect()
    assert len(got) == 4 and got[1].score == got[2].score > 0.5 > got[3].score and 0 <= got[0].score < 0.7 and {r.toxic for r in got} == {"x"}
