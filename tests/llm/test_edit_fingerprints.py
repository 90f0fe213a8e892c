import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from connsift.llm.edit_fingerprints import (
    compare_texts,
    cluster_by_edit_distance,
    edit_distance,
    compute_fingerprints,
    with_fingerprint,
)
from connsift.sources.tables import create_small_dataframe
from tests.llm.texts import (
    DOC_SCHEMA,
    collect_sorted,
    generate_text,
    create_documents_df,
)


def reference_edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (first_char != second_char),
                )
            )
    return row[-1]


def inject_typos(text, num_typos, seed):
    """Corrupt the text with random single-character insertions, substitutions or deletions."""
    rng = random.Random(seed)
    for _ in range(num_typos):
        pos, (inserted, num_deleted) = rng.randrange(len(text)), rng.choice(
            [("#", 0), ("#", 1), ("", 1)]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@settings(deadline=None, max_examples=500)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 8))
def test_bounded_edit_distance_matches_reference(first, second, limit):
    distance = reference_edit_distance(first, second)
    assert edit_distance(first, second, limit) == (
        distance if distance <= limit else None
    )


def test_edit_distance_is_exact_for_many_edits():
    for seed in range(12):
        text = generate_text(seed, 60, "abé")
        edited_text = inject_typos(
            text[3 * seed :] + text[: 2 * seed], 5 + 6 * seed, seed
        )
        distance = reference_edit_distance(text, edited_text)
        assert [
            edit_distance(text, edited_text, distance + delta)
            for delta in (-1, 0, 1, 9_000)
        ] == [None] + [distance] * 3
    long_text = generate_text(1, 5_000)
    edited_long_text, distance = long_text.replace("a", "#"), long_text.count("a")
    assert [
        edit_distance(long_text, edited_long_text, limit)
        for limit in (distance - 1, distance, 9_000)
    ] == [None] + [distance] * 2


def test_fingerprints_are_independent_of_batching():
    texts = ["", "a", "\x00", "ÿ😀", generate_text(1, 30), generate_text(2, 900)]
    batch_fingerprints = compute_fingerprints(pa.array(texts * 30))
    assert (
        batch_fingerprints
        == [compute_fingerprints(pa.array([text]))[0] for text in texts] * 30
    )
    assert len(set(batch_fingerprints)) == len(texts)


def test_similarity_reflects_edits_at_any_position(spark):
    text = generate_text(1, 400)
    long_text = generate_text(2, 30_000)
    variants = [
        text,
        "#" + text,
        text[:1_500] + generate_text(3, 200),
        generate_text(4, 400),
    ]
    pairs = [
        *((text, variant) for variant in variants),
        (long_text, long_text[:150_000] + generate_text(5, 10_000)),
        (None, ""),
        (text, None),
    ]
    pairs_df = create_small_dataframe(
        spark,
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n long, text string, new string",
    )
    rows = collect_sorted(
        compare_texts(pairs_df.withColumn("fingerprint", lit(1)), "text", ["new"])
    )
    (
        identical,
        shifted,
        half_replaced,
        unrelated,
        suffix_replaced,
        both_empty,
        one_null,
    ) = (row.new_likeness for row in rows)
    assert (
        identical == both_empty == 1
        and shifted > 0.95
        and 0.3 < half_replaced < 0.7
        and 0.4 < suffix_replaced < 0.9
    )
    assert max(unrelated, one_null) < 0.25
    assert [row.new_edits for row in rows] == [0, 1, None, None, None, 0, None]


def test_clustering_has_high_recall_and_no_false_positives(spark):
    originals = [generate_text(seed, 150) for seed in range(60)]
    near_duplicates = [
        inject_typos(text, 1 + seed % 6, seed) for seed, text in enumerate(originals)
    ]
    # Edit distance is just over 10% of the length, both from the original and from copies with up to six typos.
    non_duplicates = [
        "#" * (len(text) // 10 + 8) + text[len(text) // 10 + 8 :] for text in originals
    ]
    suffix_variants = [text[:-40] + "#" * 40 for text in originals]
    large_cluster = [inject_typos(originals[0], 1, seed) for seed in range(60)]
    rows = collect_sorted(
        cluster_by_edit_distance(
            create_documents_df(
                spark,
                originals
                + near_duplicates
                + non_duplicates
                + large_cluster
                + suffix_variants,
            ),
            tile_rows=8,
        )
    )
    component_ids = [row.component_id for row in rows]
    assert component_ids[:60] + component_ids[120:] == [
        *range(60),
        *range(120, 180),
    ] + [0] * 60 + [*range(60)]
    assert sum(component_ids[60 + doc_id] == doc_id for doc_id in range(60)) >= 57


def test_edit_limit_scales_with_text_length(spark):
    originals = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([300, 1_000, 8_000])
    ] * 2
    # Deliberately corrupted copies: scattered substitutions, and a prefix that shifts the whole text.
    copies = [text.replace("a ", "# ").replace(" e", " #") for text in originals[:3]]
    copies += ["#" * (len(text) // 14) + text for text in originals[3:]]
    docs_df = create_documents_df(spark, originals[:3] + copies)
    assert [
        row.component_id for row in collect_sorted(cluster_by_edit_distance(docs_df))
    ] == [0, 1, 2] * 3
    assert [
        row.component_id
        for row in collect_sorted(cluster_by_edit_distance(docs_df, max_edits=16))
    ] == [*range(9)]
    pairs_df = create_small_dataframe(
        spark, zip(range(6), originals, copies), "n long, text string, new string"
    )
    assert [
        row.new_edits
        for row in collect_sorted(compare_texts(pairs_df, "text", ["new"]))
    ] == [c.count("#") for c in copies]


def test_handles_nulls_duplicates_and_empty_input(spark):
    docs_df = create_small_dataframe(
        spark,
        [(1, None), (2, ""), (3, "x"), (3, "x"), (4, "x"), (None, "x")],
        DOC_SCHEMA,
    )
    assert [
        row.component_id for row in collect_sorted(cluster_by_edit_distance(docs_df))
    ] == [1, 2, 3, 3, 3, None]
    assert [row.fingerprint for row in collect_sorted(with_fingerprint(docs_df))][
        :2
    ] == ["0" * 480] * 2
    assert (
        cluster_by_edit_distance(docs_df.limit(0)).collect()
        == compare_texts(docs_df.limit(0), "text", ["text"]).collect()
        == []
    )
