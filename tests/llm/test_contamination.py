import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from connsift.llm import contamination
from connsift.llm.contamination import decontaminate, find_contamination
from connsift.sources.tables import create_small_dataframe
from tests.llm.texts import (
    collect_sorted,
    generate_words,
    get_physical_plan,
    generate_text,
    create_documents_df,
)

ITEM_SCHEMA = "item_id long, text string"
PASSAGE = "one two three four five six seven eight nine ten éleven"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, window_size):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        width = min(window_size, len(item_words))
        item_ngrams = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in item_ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions),
    )


@pytest.mark.parametrize("part_bytes", [contamination.PART_BYTES, 150])
def test_find_contamination_matches_brute_force(spark, part_bytes):
    rng = random.Random(1)
    vocabulary = ["a", "B", "é", "É", "10", "longer_than_eight_bytes"]

    def random_text(num_words):
        return "".join(
            rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"])
            for _ in range(num_words)
        )

    items = [
        (item_id, random_text(rng.randint(2, 7)))
        for item_id in (1, 2, 3, 9, 10, 11, 11)
    ]
    items += [(None, random_text(3)), (20, None), (21, "?!"), items[0]]
    texts = [random_text(rng.randint(0, 40)) for _ in range(80)] + [
        None,
        "",
        random_text(20_000),
    ]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_small_dataframe(spark, items, ITEM_SCHEMA),
        "text",
        4,
        part_bytes,
    )
    actual = [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in collect_sorted(result_df)
    ]
    assert actual == [brute_force_overlap(text, items, 4) for text in texts]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        contamination,
        "word_hashes",
        lambda words: np.zeros(len(words.starts), np.uint64),
    )
    index = contamination._build_window_index(
        pa.table({"item_id": ["1", "2"], "text": ["a b c", "d e"]}), 10
    )
    assert [
        item_ids
        for _, _, item_ids in contamination._scan_texts(
            pa.array(["x y z", "x d e"]), index
        )
    ] == [[], ["2"]]


def test_decontaminate_removes_only_contaminated_documents_or_spans(spark):
    nine_words = " ".join(PASSAGE.split()[:9])
    texts = [
        f"😀 Before: {PASSAGE.upper().replace('É', 'é')}, after.",
        nine_words,
        None,
        "",
        nine_words,
    ]
    docs_df = create_documents_df(spark, texts).withColumns(
        {"contaminated": lit("x"), "_found": lit(1)}
    )
    benchmark_df = create_small_dataframe(spark, [(1, PASSAGE)], ITEM_SCHEMA)
    assert (
        collect_sorted(decontaminate(docs_df, benchmark_df))
        == collect_sorted(docs_df)[1:]
    )
    cleaned_df = decontaminate(docs_df, benchmark_df, remove="spans")
    assert [row.text for row in collect_sorted(cleaned_df)] == [
        "😀 Before: , after.",
        *texts[1:],
    ]
    assert cleaned_df.columns == docs_df.columns


def test_windows_do_not_cross_document_boundaries(spark):
    words = generate_words(1, 10)
    docs_df = (
        create_documents_df(spark, [" ".join(words[:5]), " ".join(words[5:])])
        .coalesce(1)
        .sort("doc_id")
    )
    assert (
        decontaminate(
            docs_df,
            create_small_dataframe(spark, [(1, generate_text(1, 10))], ITEM_SCHEMA),
        ).count()
        == 2
    )


def test_handles_empty_input_and_avoids_shuffle(spark):
    docs_df = spark.range(2).selectExpr("id AS doc_id", "string(id) AS text")
    result_df = find_contamination(
        docs_df, create_small_dataframe(spark, [], ITEM_SCHEMA)
    )
    assert [(row.n_words, row.n_hit) for row in result_df.collect()] == [(1, 0), (1, 0)]
    assert "Exchange" not in get_physical_plan(result_df)
    assert (
        find_contamination(
            create_documents_df(spark, []),
            create_small_dataframe(spark, [(1, PASSAGE)], ITEM_SCHEMA),
        ).collect()
        == []
    )
