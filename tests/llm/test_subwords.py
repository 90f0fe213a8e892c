import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from connsift.llm import subwords
from tests.llm.texts import (
    collect_sorted,
    get_physical_plan,
    generate_text,
    create_documents_df,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  b ",
    "▁a▁",
    "<s>x</s><0x41>",
    "\x00\n\t",
    "梦😀�é",
    "same",
    "same",
]
TEXT_STRATEGY = st.text(max_size=40) | st.text(" ▁\nthein=é梦😀", max_size=80)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL_FILE)
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXT_STRATEGY, max_size=6))
def test_encode_matches_sentencepiece(vocabulary, library, texts):
    assert vocabulary.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(t) for t in texts
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8), max_size=4
    )
)
def test_decode_matches_sentencepiece(vocabulary, library, id_lists):
    decoded = vocabulary.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded == [library.decode(ids) if ids else "" for ids in id_lists]


def test_encode_handles_long_words_and_tied_merges(vocabulary, library):
    texts = [
        "a" * 30_001,
        " " * 5_003,
        "ab" * 2_000,
        generate_text(1, 3_000).replace(" ", ""),
        "=" * 777 + " x",
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_round_trip_handles_edge_case_rows_and_column_name_collisions(
    spark, vocabulary, library
):
    texts = [*EDGE_CASE_TEXTS, generate_text(2, 150_000)]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"ids": lit("x"), "_computed": lit(7)}
    )
    rows = collect_sorted(
        subwords.decode(subwords.encode(docs_df, vocabulary), vocabulary)
    )
    assert [row.ids for row in rows] == [library.encode(text or "") for text in texts]
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]
    assert {row["_computed"] for row in rows} == {7}


def test_decode_handles_null_and_out_of_range_ids(spark, vocabulary):
    ids_df = spark.createDataFrame(
        enumerate([None, [], [264, None], [-1], [32_000], [264]]),
        "n int, ids array<int>",
    )
    assert [
        row.decoded for row in collect_sorted(subwords.decode(ids_df, vocabulary))
    ] == ["", "", None, None, None, "a"]


def test_handles_empty_input_and_avoids_shuffle(spark, vocabulary):
    encoded_df = subwords.encode(
        spark.range(0).selectExpr("string(id) AS text"), vocabulary
    )
    assert subwords.decode(encoded_df, vocabulary).collect() == []
    assert "Exchange" not in get_physical_plan(encoded_df)
