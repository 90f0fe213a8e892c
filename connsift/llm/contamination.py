"""Benchmark decontamination with a broadcast hash index of the benchmark's word n-grams.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Every n-gram of a
document is hashed and looked up map-side, so documents are never shuffled. Each hash match is
verified against the words of the benchmark item to rule out collisions.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from connsift.functions.expressions import quoted, unique_column_name
from connsift.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    sanitize_text,
    with_computed_columns,
)
from connsift.llm.spans import covered_length, replace_spans
from connsift.llm.words import (
    PUNCTUATION_TABLE,
    WordBatch,
    ngram_hashes,
    split_words,
    word_hashes,
)
from connsift.sources.storage import snapshot

WINDOW_WORDS = 10
# Target bytes of benchmark text per broadcast. The index is about twelve times this size.
PART_BYTES = 8 << 20

_SPANS = "array<struct<start: int, end: int, start_word: int, end_word: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``hit_spans`` and ``contaminated`` columns to ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A word is a hit if it is part of a match of
    ``window`` consecutive words of an item, or of an entire item shorter than that. ``item_ids`` holds the
    distinct IDs of the matched items as sorted strings; an item with a null ID still matches but is not
    listed. Spans are zero-based, end-exclusive offsets in code points and words. Null and empty texts in
    either input have no words. A benchmark larger than ``part_bytes`` is partitioned, with one broadcast
    and one pass over the documents per partition.

    Texts are never truncated. Duplicate documents are preserved, duplicate items count once, and either
    DataFrame may be empty. Input columns with the same names as the output columns are overwritten.
    """
    matches_col = unique_column_name("found", docs.columns)
    column_exprs = {
        "n_words": f"{matches_col}.n_words",
        "n_hit": covered_length(f"{matches_col}.spans", "start_word", "end_word"),
        "item_ids": f"{matches_col}.items",
        "hit_spans": f"{matches_col}.spans",
        "contaminated": f"size({matches_col}.spans) > 0",
    }
    scanned_df = _with_benchmark_matches(
        docs, benchmark, matches_col, text, window, part_bytes
    )
    return scanned_df.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    ).drop(matches_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    text: str = "text",
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the ``documents`` flagged by :func:`find_contamination`, or only their matched ``spans``.

    The output has the same columns as ``docs``. Texts without matches, including nulls, are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    matches_col = unique_column_name("found", docs.columns)
    scanned_df = _with_benchmark_matches(
        docs, benchmark, matches_col, text, window, part_bytes
    )
    if remove == "documents":
        return scanned_df.where(f"size({matches_col}.spans) = 0").drop(matches_col)
    cleaned_text_sql = replace_spans(
        quoted(text), f"{matches_col}.spans", lambda span: "''"
    )
    return scanned_df.withColumn(text, expr(cleaned_text_sql)).drop(matches_col)


def _with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    matches_col: str,
    text: str,
    window: int,
    part_bytes: int,
) -> DataFrame:
    """Add the struct column ``matches_col`` with ``n_words``, sorted ``spans`` and sorted ``items``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    new_matches_col = unique_column_name("fresh", docs.columns)
    merge_sql = f"""named_struct(
        'n_words', {new_matches_col}.n_words,
        'spans', sort_array(concat({matches_col}.spans, {new_matches_col}.spans)),
        'items', sort_array(array_union({matches_col}.items, {new_matches_col}.items)))"""
    schema = f"{new_matches_col} struct<n_words: long, spans: {_SPANS}, items: array<string>>"
    docs = docs.withColumn(
        matches_col, expr("named_struct('spans', array(), 'items', array())")
    )
    for part_id, items in enumerate(_partition_benchmark(benchmark, part_bytes)):
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_window_index(items, window)
        )
        # Materialize the previous pass so that a task never holds more than one benchmark partition.
        docs = snapshot(docs) if part_id else docs
        docs = with_computed_columns(
            docs,
            sanitize_text(text),
            schema,
            lambda texts, index=broadcast_index: [_scan_texts(texts, index.value)],
        )
        docs = docs.withColumn(matches_col, expr(merge_sql)).drop(new_matches_col)
    return docs


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the benchmark items and yield hash partitions of about ``part_bytes`` each."""
    items_df = benchmark.select(
        expr("string(item_id) AS item_id"), sanitize_text("text").alias("text")
    ).distinct()
    total_bytes = items_df.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()[0]
    num_parts = math.ceil((total_bytes or 1) / part_bytes)
    for part_id in range(num_parts):
        yield items_df.where(
            f"pmod(xxhash64(item_id, text), {num_parts}) = {part_id}"
        ).toArrow()


def _build_window_index(items: pa.Table, window: int) -> dict:
    """Build an inverted index from distinct n-gram ``hashes`` to postings (``places``, sliced by ``offsets``)."""
    words = split_words(items["text"].combine_chunks(), PUNCTUATION_TABLE)
    item_indices = offsets_to_segment_ids(words.offsets)
    lengths = np.minimum(np.diff(words.offsets), window)[item_indices]
    start_words = np.flatnonzero(
        np.arange(len(item_indices)) + lengths <= words.offsets[item_indices + 1]
    )
    lengths = lengths[start_words]
    hashes = np.empty(len(start_words), np.uint64)
    for length, ngrams in ngram_hashes(word_hashes(words), window):
        hashes[lengths == length] = ngrams[start_words[lengths == length]]
    postings = np.column_stack(
        [
            item_indices[start_words],
            words.starts[start_words],
            words.ends[start_words + lengths - 1],
        ]
    )
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    return {
        "lengths": set(np.unique(lengths).tolist()),
        "hashes": pd.Index(unique_hashes),
        "offsets": lengths_to_offsets(counts),
        "places": postings.astype(np.int32)[hashes.argsort()],
        "data": words.data,
        "item_ids": items["item_id"].to_pylist(),
    }


def _scan_texts(texts: pa.Array, index: dict) -> list[tuple]:
    """Return the word count, matched spans and matched item IDs for each text."""
    words = split_words(texts, PUNCTUATION_TABLE)
    windows_by_doc = defaultdict(list)
    item_ids_by_doc = defaultdict(set)
    for doc_idx, start_word, end_word, item_ids in _verify_matches(words, index):
        windows_by_doc[doc_idx].append((start_word, end_word))
        item_ids_by_doc[doc_idx] |= item_ids
    results = [(count, [], []) for count in np.diff(words.offsets).tolist()]
    for doc_idx, windows in windows_by_doc.items():
        results[doc_idx] = (
            results[doc_idx][0],
            _spans(words, doc_idx, windows),
            list(item_ids_by_doc[doc_idx] - {None}),
        )
    return results


def _verify_matches(
    words: WordBatch, index: dict
) -> Iterator[tuple[int, int, int, set]]:
    """Yield the document index, start word, end word and item IDs of each verified n-gram match."""
    item_ids_by_ngram = {}
    for length, ngrams in ngram_hashes(
        word_hashes(words), max(index["lengths"], default=0)
    ):
        if length not in index["lengths"]:
            continue
        hash_indices = index["hashes"].get_indexer(ngrams)
        start_words = np.flatnonzero(hash_indices >= 0)
        doc_indices = words.offsets.searchsorted(start_words, "right") - 1
        within_doc = start_words + length <= words.offsets[doc_indices + 1]
        for doc_idx, start_word in zip(
            doc_indices[within_doc].tolist(), start_words[within_doc].tolist()
        ):
            tokens = tuple(
                words.data[
                    words.starts[start_word] : words.ends[start_word + length - 1]
                ].split()
            )
            if tokens not in item_ids_by_ngram:
                postings_start, postings_end = index["offsets"][
                    hash_indices[start_word] :
                ][:2]
                item_ids_by_ngram[tokens] = {
                    index["item_ids"][item_idx]
                    for item_idx, start, end in index["places"][
                        postings_start:postings_end
                    ].tolist()
                    if tuple(index["data"][start:end].split()) == tokens
                }
            if item_ids_by_ngram[tokens]:
                yield doc_idx, start_word, start_word + length, item_ids_by_ngram[
                    tokens
                ]


def _spans(
    words: WordBatch, doc_idx: int, windows: list[tuple[int, int]]
) -> list[tuple]:
    """Merge overlapping or adjacent windows into spans of document-relative code point and word offsets."""
    merged = []
    for start, end in sorted(windows):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    start_words, end_words = np.array(merged).T
    byte_offset = words.origins[doc_idx]
    word_offset = words.offsets[doc_idx]
    utf8_bytes = np.frombuffer(
        words.data[byte_offset : words.ends[end_words[-1] - 1]], np.uint8
    )
    char_offsets = lengths_to_offsets(utf8_bytes & 0xC0 != 0x80)
    bounds = (
        char_offsets[words.starts[start_words] - byte_offset],
        char_offsets[words.ends[end_words - 1] - byte_offset],
    )
    return list(
        zip(
            *(
                column.tolist()
                for column in (
                    *bounds,
                    start_words - word_offset,
                    end_words - word_offset,
                )
            )
        )
    )
