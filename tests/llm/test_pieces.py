"""Pieces, ids, byte spans and decoding against the sentencepiece library, on texts made up for the test."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from fieldops.llm.pieces import PieceModel, decode_pieces, encode_pieces

LETTERS = [*"ab  \n\tﬁ①é½한글é　ㅎ▁x😀​\rｶﾞ\0", "<s>", "<0x41>", "̀", "the", " and"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    made = ["".join(rng.choices(LETTERS, k=rng.randint(0, 14))) for _ in range(500)]
    return ["", " ", "  ", " a", "a ", "\n", "▁", "▁▁ a", "a" * 3000, "ab " * 20_000, *made]


@pytest.mark.parametrize("trim", [False, True])
@pytest.mark.parametrize("prefix", [False, True])
@pytest.mark.parametrize("rules", ["", "nmt_nfkc"])
def test_pieces_match_the_library(model_file, texts, rules, prefix, trim):
    with open(model_file, "rb") as f:
        proto = ModelProto.FromString(f.read())
    how = proto.normalizer_spec
    how.add_dummy_prefix, how.remove_extra_whitespaces = prefix, trim
    if rules:
        named = sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        how.precompiled_charsmap = ModelProto.FromString(named).normalizer_spec.precompiled_charsmap
    model = proto.SerializeToString()
    library, ours = sentencepiece.SentencePieceProcessor(model_proto=model), PieceModel(model)
    for text in texts:
        ids, bounds = ours.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True), repr(text)
        assert ours.decode(ids) == library.decode(ids.tolist()), repr(text)
        pieces = library.encode(text, return_type="proto").pieces
        assert len(bounds) == len(ids) + 1
        for p, start, end in zip(pieces, bounds[1:], bounds[2:]):
            # The library gives a character to the last of its byte pieces; here each has its own.
            assert library.is_byte(p.id) or (p.begin, p.end) == (start, end), repr(text)


def test_any_ids_decode_like_the_library(model_file):
    library, ours = sentencepiece.SentencePieceProcessor(model_file=model_file), PieceModel(model_file)
    rng = random.Random(4)
    for _ in range(500):
        ids = [rng.choice([1, 2, rng.randrange(3, 259), rng.randrange(259, 32000)]) for _ in range(8)]
        assert ours.decode(np.array(ids)) == library.decode(ids)


def test_tables_of_texts(spark, model_file, texts):
    rows = [*enumerate(texts), (3, " a"), (None, None)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, ids string").repartition(3)
    encoded = encode_pieces(docs, model_file)
    assert encoded.columns == ["doc_id", "ids", "bounds"]
    got = sorted((r.doc_id or -1, r.decoded) for r in decode_pieces(encoded, model_file).collect())
    assert got == sorted((i or -1, (t or "").replace("▁", " ")) for i, t in rows)
    assert encode_pieces(docs.limit(0), model_file).collect() == []


def test_other_kinds_of_models_are_refused():
    with pytest.raises(ValueError):
        PieceModel(ModelProto().SerializeToString())
