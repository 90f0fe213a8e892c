import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from connsift.llm import classes, signature_tree
from connsift.llm.batches import lengths_to_offsets
from connsift.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from connsift.sources.tables import create_small_dataframe
from tests.llm.texts import (
    DOC_SCHEMA,
    collect_sorted,
    brute_force_components,
    generate_words,
    generate_text,
    create_documents_df,
)


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def brute_force_clusters(token_sets, threshold):
    pairs = combinations(enumerate(token_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    ]
    return brute_force_components(range(len(token_sets)), edges)


def make_near_duplicate_chains(seed, num_texts, num_words):
    """Generate chains of near-duplicates, where each text is a small edit of an earlier one."""
    rng = random.Random(seed)
    variants = [generate_words(seed, num_words)]
    while len(variants) < num_texts:
        words, pos = list(rng.choice(variants)), rng.randrange(num_words)
        words[pos : pos + rng.randint(0, 3)] = rng.choices(
            ["x", "Y", "y"], k=rng.randint(0, 3)
        )
        variants.append(words)
    return [" ".join(words) for words in variants]


def assert_matches_brute_force(spark, texts, **options):
    shingle_sets = [get_shingles(text, 4) for text in texts]
    expected = brute_force_clusters(shingle_sets, Fraction(85, 100))
    rows = collect_sorted(
        cluster_by_jaccard(create_documents_df(spark, texts), 4, 0.85, **options)
    )
    assert [row[:3] for row in rows] == [
        (doc_id, len(shingles), expected[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert 1 < len(set(expected.values())) < len(set(texts))


def assert_tree_finds_all_links(token_sets, threshold):
    labels = signature_tree.jaccard_labels(
        pa.array([sorted(tokens) for tokens in token_sets]), threshold
    )
    assert brute_force_components(
        range(len(token_sets)), enumerate(labels)
    ) == brute_force_clusters(token_sets, threshold)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=40),
    st.integers(1, 20),
)
def test_signature_tree_matches_brute_force(token_sets, threshold_numerator):
    assert_tree_finds_all_links(token_sets, Fraction(threshold_numerator, 20))


def test_signature_tree_is_exact_with_bit_collisions():
    rng = random.Random(4)
    base_sets = [set(rng.sample(range(3_000), 20)) for _ in range(80)]
    token_sets = [
        set(rng.sample(sorted(base_set), 18))
        for base_set in base_sets
        for _ in range(3)
    ]
    assert_tree_finds_all_links(token_sets, Fraction(17, 20))


def test_signature_tree_prunes_dissimilar_sets():
    tokens = np.concatenate([np.arange(50) + 40 * i for i in range(100)])
    tree = signature_tree.build_tree(
        tokens, lengths_to_offsets(np.full(100, 50)), np.arange(100)
    )
    assert (
        list(signature_tree.find_candidate_pairs(tree, Fraction(4, 5), np.arange(100)))
        == []
    )


def test_clusters_duplicates_boilerplate_and_edge_case_texts(spark):
    boundary_words = generate_words(7, 23)
    long_text = generate_text(8, 60_000)
    boilerplate = generate_text(9, 60)
    texts = [
        text
        for seed in range(4)
        for text in make_near_duplicate_chains(seed, 25, 40 + 20 * seed)
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, seed % 12)}" for seed in range(100, 140)
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:20]),
        " ".join(boundary_words[4:]),
        long_text,
        f"{long_text} more",
        long_text[: len(long_text) // 2],
    ]
    texts += [None, "", " \n", "a b", "A\tB ", "b a", "é", "É"] + [
        "one hot text that is copied"
    ] * 80
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, texts)


def test_clusters_large_group_with_tiling_and_shuffle_joins(spark, as_if_large):
    assert_matches_brute_force(
        spark, make_near_duplicate_chains(1, 120, 60), tile_rows=8
    )


def test_clusters_near_duplicate_chains_with_per_key_comparison(spark, monkeypatch):
    monkeypatch.setattr(classes, "MAX_REST_TILES", 6)
    assert_matches_brute_force(
        spark,
        make_near_duplicate_chains(2, 150, 50) + make_near_duplicate_chains(3, 20, 200),
        tile_rows=4,
    )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (None, text_a),
        (None, text_a),
        (9, text_a),
        (5, text_a),
        (5, text_a),
        (3, None),
    ]
    rows += [(7, text_b), (7, "z"), (8, "z")]
    docs_df = create_small_dataframe(spark, rows, DOC_SCHEMA).withColumns(
        {"component_id": lit("x"), "_times": lit(1)}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted(deduplicated_df)] == [
        (3, None),
        (5, text_a),
        (7, text_b),
        (None, text_a),
        (None, text_a),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
