"""Piece encoding against the library that defines it, on made-up texts."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from recspark.llm.piece_codec import PieceCodec, encode_pieces
from recspark.llm.tokens import default_tokenizer

MODEL = default_tokenizer("piece_bpe_32k.model")
PARTS = ["▁", " ", "  ", "a", "b", "th", "e", "ing", ",", ".", "²", "1", "\n", "\t", "é", "日", "🤗", "x̂", "<s>", "<0x41>", "\x00", "\r\n", "'s", "ő", "Я", "--", "////"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(MODEL)


def test_random_texts_get_the_librarys_ids(library, codec):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(5000)]
    texts += [" " * n + tail for n in range(50) for tail in ("", "x", "5", "日")] + ["x" * 3000, "é" * 3000, "▁" * 3000]
    for text in texts:
        ids = library.encode(text)
        assert codec.encode(text).tolist() == ids
        assert codec.decode(codec.encode(text)) == library.decode(ids)


def test_any_ids_decode_as_by_the_library(library, codec):
    rng = random.Random(2)
    for _ in range(2000):
        # Many single bytes, most of which form no character; no begin, end or unknown id.
        ids = [rng.choice([rng.randrange(3, 259), rng.randrange(259, 32000)]) for _ in range(8)]
        assert codec.decode(ids) == library.decode(ids)


def test_a_longer_piece_is_taken_back_where_merging_differs(library, codec):
    taken_back = [u for u in ("▁" * 3 + "the", "▁thes", "▁unders") if len(codec.split(u)[0]) < max(n for n in range(1, 17) if u[:n] in codec.ids)]
    assert taken_back
    assert all(codec.split(u) == codec.merged(u) for u in ("▁" * 3 + "the", "▁thes", "▁unders", "▁antidisestablishment"))


def test_odd_rows(spark, library):
    rows = [(1, None, 0), (None, "", 0), (1, "Twice  said", 0), (1, "Twice  said", 0), (2, "long " * 20_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces int")
    found = encode_pieces(docs, MODEL).collect()
    assert [(r.doc_id, r.pieces.ids, r.pieces.decoded) for r in found] == [(k, library.encode(t or ""), t or "") for k, t, _ in rows]
    assert encode_pieces(docs.where("false"), MODEL).count() == 0
