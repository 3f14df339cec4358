"""Ids equal the sentencepiece library's, and decode to the text."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from loanlens.llm.sentencepiece_codec import PieceCodec, decoded, encoded, encoded_ids

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
CODEC = PieceCodec(PATH)
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=PATH)
PIECES = ["a", "the", "The", "ing", "tion", " ", "  ", "\n", "\t", ".", ",", "'s", "é", "é", "日本", "😀", "\x00", "1", "2024", "<s>", "<0x0A>", "ﬁ", "un", "believ", "able", " ", "ß"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_ids_equal_the_library(text):
    ids = np.frombuffer(CODEC.encode([text])[0], "<i4")
    assert ids.tolist() == LIBRARY.encode(text)
    assert CODEC.decode(ids) == text


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").repartition(4)
    rows = encoded(docs.withColumnRenamed("source", "IDS"), PATH).collect()
    assert [r.ids for r in rows] == LIBRARY.encode([r.text for r in rows])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "x " * 30_000), (None, "  two  spaces ")], "doc_id long, text string")
    rows = encoded_ids(docs, PATH)
    assert all(r.round_trip and r.n_ids == len(r.ids) for r in rows.collect())
    assert sorted(r.text for r in decoded(rows, PATH).collect()) == sorted(r.text or "" for r in docs.collect())
    assert encoded_ids(docs.limit(0), PATH).count() == 0


def test_long_runs_of_spaces():
    for text in (" " * 20_001, "a" + " " * 4_000 + "b", "=" * 9_000):
        assert np.frombuffer(CODEC.encode([text])[0], "<i4").tolist() == LIBRARY.encode(text)


def unigram_model(path, with_bytes):
    """A small unigram model written by hand: nothing is trained."""
    model = ModelProto()
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = with_bytes
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.remove_extra_whitespaces = False
    kinds = ModelProto.SentencePiece
    pieces = [("<unk>", 0.0, kinds.UNKNOWN), ("<s>", 0.0, kinds.CONTROL), ("</s>", 0.0, kinds.CONTROL)]
    if with_bytes:
        pieces += [(f"<0x{b:02X}>", 0.0, kinds.BYTE) for b in range(256)]
    rng = random.Random(6)
    words = ["▁", "▁▁", "a", "b", "c", "e", "é", "ab", "abc", "bc", "▁a", "▁ab", "▁abc", "cab", "aab", "▁c", "ca", "bca", "eé", "▁▁▁a"]
    pieces += [(w, -rng.uniform(1, 9), kinds.NORMAL) for w in words]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.mark.parametrize("with_bytes", [True, False])
def test_unigram_ids_equal_the_library(tmp_path, with_bytes):
    path = unigram_model(tmp_path / "small.model", with_bytes)
    own, library = PieceCodec(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(7)
    texts = ["".join(rng.choices("aabbccéex  日", k=rng.randint(0, 30))) for _ in range(2_000)]
    score = lambda ids: sum(library.get_score(i) for i in ids)
    same = 0
    for text, packed in zip(texts, own.encode(texts)):
        ids, expected = np.frombuffer(packed, "<i4").tolist(), library.encode(text)
        same += ids == expected
        # runs of spaces have several best paths; the library's choice depends on rounding
        assert ids == expected or ("   " in text and score(ids) == pytest.approx(score(expected), abs=1e-9)), text
    assert same > 1_500


def test_words_end_where_no_piece_goes_on():
    own = PieceCodec(PATH)
    texts = [f"an end\n{word} end" for word in ("stop", "left", "more")]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in own.encode(texts)] == LIBRARY.encode(texts)
    assert [word for word in own.words if b"end" in word] == [b" end"]
