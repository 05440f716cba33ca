"""Piece encoding against the sentencepiece library, a plain search and exact round trips."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from vagus.llm.pieces import decode, default_model, encode, encoded_documents, load_pieces

ODD = [None, "", " ", "   a  b ", "tab\there\nline", "naïve café Ölü", "▁ marker", "日本語 🙂 \u0000 end", "x" * 3000, "a " * 5000]


@pytest.fixture(scope="module")
def model():
    return load_pieces(default_model())


def test_round_trip(model):
    assert decode(model, encode(model, ODD)) == ODD


def test_same_scores_as_the_library(model):
    """The library runs the same pieces as a unigram model; ties may be cut differently."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(default_model(), "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(proto.pieces, model.scores):
        piece.score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    rng = random.Random(2)
    letters = "etaoinshrdlu ,.éß語"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 80))).strip() or "a" for _ in range(300)]
    texts += ["The quick brown fox jumps over the lazy dog.", "Unbelievable internationalization"]
    texts = [" ".join(t.split()) for t in texts]
    same = 0
    for text, own in zip(texts, encode(model, texts)):
        theirs = library.encode(text)
        cost = lambda ids: sum(model.scores[i] for i in ids if i not in set(model.byte_ids.tolist()))
        assert cost(own) == pytest.approx(cost(theirs), abs=1e-3)
        same += own.tolist() == theirs
    assert same > 0.95 * len(texts)


def test_query_columns(spark):
    rows = [(i, t, "x") for i, t in enumerate(t for t in ODD if t is None or "\0" not in t)]
    got = encoded_documents(spark.createDataFrame(rows, "doc_id long, text string, pieces string")).collect()
    assert {r.doc_id: r.decoded for r in got} == {i: t for i, t, _ in rows}
    assert all(r.n_pieces == len(r.pieces or []) for r in got)
    assert encoded_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
