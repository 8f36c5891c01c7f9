"""Packing against the tokenizers library and a count of tokens. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimflow.llm import jobs, packing
from claimflow.llm.packing import document_pieces, fill_sequences, packed_sequences, place_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [None, "", " \t\n", "a\x1cb \x01 c\x01d", "ΑΣ ẍ ̈y  z", "<|endoftext|>a <|startoftext|>", "it's 'S\r\nA b\x85c", "x" * 9000, "1234 " * 3000, "\x01"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS + [" ".join("".join(rng.choices("abcdeé.,X1", k=rng.randint(1, 9))) for _ in range(int(rng.paretovariate(0.8) * 20) % 4000)) for _ in range(150)]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(3, "again", 7), (None, "no id", 7), (None, "no id", 7)], "doc_id long, text string, length int").repartition(3)


def test_pieces_hold_the_ids_of_the_library(docs):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted((r.doc_id if r.doc_id is not None else -1, tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in docs.collect())
    found = {}
    for r in document_pieces(docs, TOKENIZER, capacity=1000).orderBy("row_id", "piece").collect():
        ids = found.setdefault(r.row_id, (r.doc_id if r.doc_id is not None else -1, []))[1]
        assert r.start == len(ids) == 1000 * r.piece and r.length == len(r.ids) <= 1000
        ids += r.ids
    assert sorted(found.values()) == expected


def test_words_of_recent_texts_are_not_encoded_again(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 40)
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    learnt, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learnt.extend(words), learn(words)))
    for i in range(30):
        encoder.encode([f"usual words of every text {i}{'x' * k}" for k in range(15)])
        assert len(encoder._known) + len(encoder._earlier) <= 80
    assert learnt.count("usual") == 1 and len(learnt) == 5 + 30 * 15


def test_words_of_letters_are_not_split_into_parts(monkeypatch):
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = packing.WordEncoder(file.read())
    split, learn = [], encoder._learn_common
    monkeypatch.setattr(encoder, "_learn_common", lambda words, normalized: split.extend(words) or learn(words, normalized))
    text = "Plain WORDS größer Ωμέγα don't end, here 12 x1 çà"
    assert encoder.encode([text])[0].tolist() == Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids
    assert sorted(split) == ["12", "don't", "end,", "x1"]


def test_sequences_are_full_gapless_and_hold_every_piece(docs):
    pieces = document_pieces(docs, TOKENIZER, capacity=1000)
    places = place_pieces(pieces, capacity=1000)
    sequences = {r.sequence_id: r for r in packed_sequences(pieces, places).collect()}
    rows = pieces.join(places, ["row_id", "piece"]).collect()
    assert len(rows) == pieces.count() == sum(len(s.lengths) for s in sequences.values())
    for r in rows:
        assert sequences[r.sequence_id].ids[r.offset:r.offset + r.length] == r.ids
    assert all(len(s.ids) == sum(s.lengths) <= 1000 for s in sequences.values())
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 1000 + 1


def test_each_piece_makes_the_squared_counts_least():
    rng = np.random.default_rng(1)
    lengths = np.r_[20, rng.integers(1, 21, 300)]
    sequence, offset = fill_sequences(lengths, 20)
    filled = {}
    for length, into, at in zip(lengths, sequence, offset):
        def squares(chosen):
            gaps = [20 - f - (length if s == chosen else 0) for s, f in filled.items()]
            return sum(gaps.count(g) ** 2 for g in set(gaps) if g)

        fitting = [s for s, f in filled.items() if f + length <= 20]
        assert at == filled.get(into, 0)
        assert squares(into) == min(map(squares, fitting)) if fitting else into not in filled
        filled[into] = filled.get(into, 0) + length


def test_empty_table_and_job(spark, tmp_path):
    none = document_pieces(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER)
    assert none.count() == 0 and place_pieces(none).count() == 0
    spark.createDataFrame([(1, "hello world"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in jobs.packed_documents(spark, str(tmp_path)).collect()}
    ids = Tokenizer.from_file(TOKENIZER).encode("hello world", add_special_tokens=False).ids + [1]
    assert got[1].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes()) and got[2].ids_crc32 == zlib.crc32(b"\x01\0\0\0")
    assert (got[1].offset, got[2].offset, got[1].sequence_id == got[2].sequence_id) == (0, 3, True)
