import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from patchfirst.llm import queries
from patchfirst.llm.piece_model import PieceModel
from patchfirst.llm.tokenization import Tokenizer, decode, encode, round_trip
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_sorted_rows,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    sha256,
    stored,
    with_colliding_columns,
)

FRAGMENTS = [*" \n\t▁e=-é梦𝔘", "  ", "\r\n", "<s>", "<0x41>", "in"]


def encode_texts(tokenizer, texts: list[str]) -> list[list[int]]:
    return tokenizer.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    ).to_pylist()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
)
def test_encode_matches_reference_on_arbitrary_text(tokenizer, library, texts):
    assert encode_texts(tokenizer, texts) == [library.encode(text) for text in texts]


def test_encode_matches_reference_on_concatenated_pieces(tokenizer, library):
    rng = random.Random(1)
    pieces = [piece.decode() for piece in tokenizer.model.ids]
    lowercase_pieces = [
        piece
        for piece in pieces
        if piece.isascii() and piece.isalpha() and piece.islower()
    ]
    texts = pieces + ["".join(rng.choices(pieces, k=4)) for _ in range(20_000)]
    texts += ["".join(rng.choices(lowercase_pieces[:300], k=200)) for _ in range(50)]
    assert encode_texts(tokenizer, texts) == library.encode(texts)


def test_tie_breaking_matches_reference_on_repeated_characters(tokenizer, library):
    texts = [
        f"a{character * count}b" for character in " =-.*a" for count in range(1, 200)
    ]
    assert encode_texts(tokenizer, texts) == library.encode(texts)


def test_decode_matches_reference_on_random_ids(tokenizer, library):
    rng = random.Random(2)
    candidate_ids = [0, 28705, 28705, 35, *range(3, 259, 3), *range(259, 300)]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(6)) for _ in range(5000)]
    sequences += [[1, *ids, 2] for ids in sequences[:500]]
    decoded = tokenizer.decode(pa.array([[5], *sequences], pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == [library.decode(ids) for ids in sequences]


def test_round_trips_edge_case_documents(spark, tokenizer, library):
    docs = with_colliding_columns(documents(spark, make_edge_case_documents()))
    encoded = [
        (doc_id, library.encode(text or ""))
        for doc_id, text in make_edge_case_documents()
    ]
    expected = collect_sorted_rows(
        (doc_id, token_ids, library.decode(token_ids)) for doc_id, token_ids in encoded
    )
    for result in (
        round_trip(docs, tokenizer),
        decode(encode(docs, tokenizer), tokenizer),
    ):
        table = result.toArrow()
        assert collect_sorted_rows(table, "doc_id", "token_ids", "decoded") == expected
        assert_columns_preserved(table, "token_ids", "decoded")
    assert round_trip(documents(spark, []), tokenizer).collect() == []


def test_handles_invalid_utf8_and_invalid_token_ids(spark, tokenizer):
    # The text is deliberately invalid UTF-8.
    invalid_text_df = spark.range(1).withColumn("text", F.lit(b"a\xffb").cast("string"))
    assert (
        round_trip(invalid_text_df, tokenizer).select("decoded").first()[0]
        == "a\ufffdb"
    )
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([-1, None, 32_000],)], "token_ids array<int>"
    )
    assert sorted(
        collect_sorted_rows(decode(invalid_ids_df, tokenizer), "decoded")
    ) == [("",), (" ⁇ " * 3,)]


def test_rejects_unsupported_or_missing_model(spark, tokenizer, tmp_path):
    unigram_trainer = b"\x12\x02\x18\x01"
    with pytest.raises(ValueError, match="be of type BPE"):
        PieceModel(tokenizer.content + unigram_trainer)
    with pytest.raises(FileNotFoundError):
        Tokenizer.load(spark, str(tmp_path / "absent.model"))


def test_full_corpus_matches_reference_in_single_pass(spark, data_dir, library):
    encoded = [
        (i, library.encode(text))
        for i, text in stored(data_dir, "documents", "doc_id", "text")
    ]
    result = queries.token_round_trips(spark, data_dir)
    assert get_executed_plan(result).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_executed_plan(result)
    assert collect_sorted_rows(result) == collect_sorted_rows(
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(library.decode(token_ids)),
        )
        for doc_id, token_ids in encoded
    )
