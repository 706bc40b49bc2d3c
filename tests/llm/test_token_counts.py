"""Test token counts against the Hugging Face and SentencePiece unigram tokenizers."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from paystrata.llm import queries
from paystrata.llm.token_counts import PieceCounter, count_tokens
from tests.comparing import assert_same_rows
from tests.llm.corpora import edge_case_documents, generate_text


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoded_length(model_path):
    model = SentencePieceProcessor(model_file=model_path)
    pieces = [
        (model.id_to_piece(i), model.get_score(i))
        for i in range(model.get_piece_size())
    ]
    tokenizer = Tokenizer(Unigram(pieces, model.unk_id(), byte_fallback=True))
    return lambda text: len(tokenizer.encode(model.normalize(text or "")))


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"abc": -2.0, "d": -1.0, "a": -1.0, "b": -1.0, "cd": -1.0, "c": -9.0}
    assert PieceCounter(scores, byte_fallback=False).count("abcd") == 3


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_reference_with_tied_scores_and_unknown_characters(byte_fallback):
    rng = random.Random(1)
    special_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    for _ in range(150):
        pieces = ["".join(rng.choices("abé▁", k=rng.randint(1, 3))) for _ in range(9)]
        scores = {piece: -float(rng.randint(1, 3)) for piece in pieces}
        tokenizer = Tokenizer(
            Unigram([*special_tokens, *scores.items()], 0, byte_fallback)
        )
        counter = PieceCounter(scores, byte_fallback)
        for text in (
            "".join(rng.choices("aabbé▁漢", k=length)) for length in range(20)
        ):
            assert counter.count(text) == len(tokenizer.encode(text)), (scores, text)


def test_counts_match_sentencepiece_in_unigram_mode(model_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    serialized_model = SentencePieceProcessor(
        model_file=model_path
    ).serialized_model_proto()
    model = model_pb2.ModelProto.FromString(serialized_model)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    counter = PieceCounter.of_model(processor)
    for text in [
        "a <s> is only text",
        *(generate_text(seed, 20) for seed in range(100)),
    ]:
        # Avoid pieces with the model's very large penalty: SentencePiece's float32 sums lose precision.
        text = text.replace(" ß", " s").lstrip("ß")
        assert counter.count(processor.normalize(text)) == len(processor.encode(text))


def test_counts_tokens_in_edge_case_documents(awkward_docs, model_path, encoded_length):
    expected = [
        (doc_id, encoded_length(text)) for doc_id, text in edge_case_documents()
    ]
    assert (5, 0) in expected
    assert_same_rows(count_tokens(awkward_docs, model_path), expected)


def test_token_counts_query_matches_reference(
    spark, small_dir, stored_rows, encoded_length
):
    rows = stored_rows(small_dir, "documents", "doc_id", "text")
    expected = [(doc_id, encoded_length(text)) for doc_id, text in rows]
    assert_same_rows(queries.token_counts(spark, small_dir), expected)
