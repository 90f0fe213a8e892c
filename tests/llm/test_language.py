import math
import random
import string
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from connsift.llm.language import (
    fit_languages,
    identify_language,
    filter_by_language_confidence,
)
from connsift.sources.tables import create_small_dataframe
from tests.llm.texts import collect_sorted, generate_text, create_documents_df

ALPHABETS = {"north": "aeiknst", "south": "aoulmñé"}
LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 150, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for seed in range(12)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [(None, "north"), ("", "empty"), ("unlabelled words", None)]
    return fit_languages(
        create_small_dataframe(spark, TRAINING_ROWS + ignored_rows, LABELLED_SCHEMA),
        order=3,
    )


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    context_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for pos, byte in enumerate(data):
            for depth in range(min(order, pos) + 1):
                context_counts[data[pos - depth : pos]][byte] += 1
    data, bits = text.encode(), 0.0
    for pos, byte in enumerate(data):
        excluded = set()
        for depth in range(min(order, pos), -1, -1):
            if byte_counts := context_counts[data[pos - depth : pos]]:
                total = sum(
                    count
                    for symbol, count in byte_counts.items()
                    if symbol not in excluded
                ) + len(byte_counts)
                bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
                excluded |= byte_counts.keys()
                if byte_counts[byte]:
                    break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_coder(model):
    texts = [
        "",
        "a",
        "ak",
        generate_text(99, 40, "aeiknst"),
        generate_text(98, 40),
        "梦\x00\x01 zq",
    ]
    assert list(model.trees) == list(ALPHABETS)
    for lang, lengths in zip(model.trees, model.code_lengths(pa.array(texts))):
        training_texts = [text for text, label in TRAINING_ROWS if label == lang]
        assert lengths == pytest.approx(
            [reference_code_length(training_texts, text, 3) for text in texts]
        )


@pytest.mark.parametrize("context", [b"", b"a", b"st a", b"zzz"])
def test_byte_probabilities_sum_to_one(model, context):
    lengths = model.code_lengths(
        pa.array([context, *(context + bytes([byte]) for byte in range(256))])
    )
    assert (2 ** (lengths[:, :1] - lengths[:, 1:])).sum(axis=1) == pytest.approx([1, 1])


def test_identify_language_handles_unseen_and_edge_case_texts(spark, model):
    north_text = generate_text(50, 20, ALPHABETS["north"])
    long_south_text = generate_text(51, 200_000, ALPHABETS["south"])
    texts = [
        north_text,
        north_text,
        f"{north_text} {long_south_text}",
        None,
        "",
        "12 34 !?",
    ]
    rows = collect_sorted(
        identify_language(
            create_documents_df(spark, texts).withColumn("score", lit("x")), model
        )
    )
    assert [row.lang_pred for row in rows] == [
        "north",
        "north",
        "south",
        "und",
        "und",
        "und",
    ]
    assert [round(row.score, 3) for row in rows] == [1, 1, 1, 0, 0, 0]


def test_filter_drops_only_texts_matching_no_language(spark, model):
    texts = [
        generate_text(60, 30, ALPHABETS["south"]),
        "Совсем другой язык",
        "1234",
        None,
    ]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"score": lit("mine"), "row": lit(1)}
    )
    assert [
        tuple(row) for row in filter_by_language_confidence(docs_df, model).collect()
    ] == [(0, texts[0], "mine", 1)]


def test_ties_are_broken_by_language_name(spark):
    tied_model = fit_languages(
        create_small_dataframe(
            spark, [("same text", "b"), ("same text", "a")], LABELLED_SCHEMA
        )
    )
    assert identify_language(create_documents_df(spark, ["text"]), tied_model).first()[
        2:4
    ] == ("a", 0.5)


def test_pruned_model_keeps_frequent_nodes(spark):
    pruned_model = fit_languages(
        create_small_dataframe(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_nodes=600
    )
    assert (
        100
        < sum(
            len(level.grams) for tree in pruned_model.trees.values() for level in tree
        )
        <= 600
    )
    texts = pa.array(
        [generate_text(70, 20, alphabet) for alphabet in ALPHABETS.values()]
    )
    assert pruned_model.code_lengths(texts).argmin(axis=0).tolist() == [0, 1]


def test_pruned_model_preserves_full_model_probabilities(spark, model):
    pruned_model = fit_languages(
        create_small_dataframe(spark, TRAINING_ROWS, LABELLED_SCHEMA),
        order=3,
        max_nodes=600,
    )
    for lang, tree in pruned_model.trees.items():
        for pruned_level, full_level in zip(tree, model.trees[lang]):
            assert pruned_level.gram_bits[:-1] == pytest.approx(
                full_level.gram_bits[full_level.grams.searchsorted(pruned_level.grams)]
            )
    for context in (b"", b"a", b"st a", b"zzz"):
        lengths = pruned_model.code_lengths(
            pa.array([context, *(context + bytes([byte]) for byte in range(256))])
        )
        assert (2 ** (lengths[:, :1] - lengths[:, 1:])).sum(axis=1) == pytest.approx(
            [1, 1]
        )


def test_large_model_keeps_all_ngrams(spark):
    # Synthetic text of random letters, so nearly all long n-grams occur only once.
    text = "".join(random.Random(1).choices(string.ascii_letters, k=1_100_000))
    tree = fit_languages(
        create_small_dataframe(spark, [(text, "noise")], LABELLED_SCHEMA)
    ).trees["noise"]
    expected = [
        len({text[start : start + n] for start in range(len(text) - n + 1)})
        for n in range(1, 6)
    ]
    assert (
        sum(expected) > 2_000_000 and [len(level.grams) for level in tree] == expected
    )


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = fit_languages(create_small_dataframe(spark, [], LABELLED_SCHEMA))
    assert (
        identify_language(create_documents_df(spark, ["words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        filter_by_language_confidence(
            create_documents_df(spark, ["words", "42"]), empty_model
        ).count()
        == 1
    )
    assert identify_language(create_documents_df(spark, []), model).collect() == []
