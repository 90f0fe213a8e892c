"""Document fingerprints from the CGK edit distance embedding (Chakraborty, Goldenberg and Koucký, 2016).

A random walk scans a text from left to right. Each step emits the current character, and a random bit
decides whether to advance. The bit depends on the character and the step, and is shared by all texts.
Walks over two similar texts lose alignment at an edit and realign later, so a small edit distance
becomes a small Hamming distance between their outputs.

A fingerprint samples the output of a few walks at shared random steps that cover the whole text. Matching
LSH bands of samples generate candidate pairs, verified by exact edit distance (Zhang and Zhang, KDD 2017).

Many edits, or one long insertion, leave walks misaligned for most of a text. Candidates are therefore also
generated from bands of character shingles, which are selected by hash rather than position (Broder, 1997).
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from connsift.functions.expressions import quoted
from connsift.layout import SEED
from connsift.llm.batches import (
    lengths_to_offsets,
    sanitize_text,
    with_computed_columns,
)
from connsift.llm.classes import TILE_ROWS, cluster_by_similarity, merge_clusters
from connsift.operators.joins import join_lookup
from connsift.sources.storage import release, snapshot

NUM_WALKS = 4
# Bytes sampled per walk, and samples per band.
SAMPLES_PER_WALK = 60
BAND_SIZE = 12
# Characters per shingle, shingles per band, and shingle bands per text.
SHINGLE_SIZE = 8
SHINGLE_BAND_SIZE = 5
NUM_SHINGLE_BANDS = 96
# Near duplicates may differ by this fraction of the longer text, or by MIN_EDIT_LIMIT edits if that is larger.
MAX_EDIT_RATIO = 0.1
MIN_EDIT_LIMIT = 16

# Walks are vectorized over a batch of texts, so each step takes a few array operations for the whole batch.
_WALK_BATCH_SIZE = 8 << 20
_END_MARKER = 255
_LAST_STEP = 1 << 34
_BAND_STARTS = range(0, 2 * NUM_WALKS * SAMPLES_PER_WALK, 2 * BAND_SIZE)
_SHINGLE_WEIGHTS = np.random.PCG64(SEED + 2).random_raw(SHINGLE_SIZE) | np.uint64(1)
_RING_POINTS = np.arange(NUM_SHINGLE_BANDS, dtype=np.uint64) * np.uint64(
    (1 << 64) // NUM_SHINGLE_BANDS
)


def with_fingerprint(
    docs: DataFrame, text: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint of 480 hex digits that depends only on the text; all zeros for null or empty text."""
    schema = f"{quoted(output_col)} string"
    return with_computed_columns(
        docs,
        sanitize_text(text),
        schema,
        lambda texts: [compute_fingerprints(texts)],
        _WALK_BATCH_SIZE,
    )


def compare_texts(
    df: DataFrame, text: str, other_cols: list[str], max_edits: int | None = None
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and similarity metrics for each column ``x`` in ``other_cols``.

    ``x_fingerprint`` is the fingerprint of ``x``. ``x_likeness`` is the fraction of matching samples in the
    best walk: 1 for identical texts and near 0 for unrelated ones. ``x_bands`` is the number of matching
    bands. ``x_edits`` is the edit distance, computed whether or not any band matches, or null if it exceeds
    :func:`edit_limit`. Null text is treated as empty.

    Texts are never truncated. Duplicate rows are preserved, empty input produces empty output, and input
    columns with the same names as the output columns are overwritten.
    """

    def compare_batch(batch: pa.StructArray) -> list:
        texts = batch.flatten()
        encoded = pa.concat_arrays(texts).dictionary_encode()
        base_fingerprints, *other_fingerprints = np.array(
            compute_fingerprints(encoded.dictionary)
        )[encoded.indices].reshape(len(texts), -1)
        columns = [base_fingerprints]
        for other_texts, fingerprints in zip(texts[1:], other_fingerprints):
            sample_matches = _decode_fingerprints(
                base_fingerprints
            ) == _decode_fingerprints(fingerprints)
            distances = [
                edit_distance(
                    first,
                    second,
                    int(edit_limit(max(len(first), len(second)), max_edits)),
                )
                for first, second in zip(texts[0].to_pylist(), other_texts.to_pylist())
            ]
            columns += [
                fingerprints,
                sample_matches.mean(axis=2).max(axis=1),
                _count_matching_bands(sample_matches),
                distances,
            ]
        return columns

    output_types = {
        "fingerprint": "string",
        "likeness": "double",
        "bands": "long",
        "edits": "long",
    }
    fields = (
        f"{quoted(f'{col_name}_{suffix}')} {dtype}"
        for col_name in other_cols
        for suffix, dtype in output_types.items()
    )
    texts_struct = struct(
        *(
            sanitize_text(col_name).alias(f"side_{i}")
            for i, col_name in enumerate([text, *other_cols])
        )
    )
    return with_computed_columns(
        df,
        texts_struct,
        ", ".join(["fingerprint string", *fields]),
        compare_batch,
        3 * _WALK_BATCH_SIZE,
    )


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edits: int | None = None,
    text: str = "text",
    key: str = "doc_id",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's integer ``key`` and ``component_id``, the smallest key in its connected component.

    Two texts are linked if they share a fingerprint band or a shingle band and are within :func:`edit_limit`.
    Identical texts are always linked and there are no false positives, but recall drops as edit density rises.
    Null and empty texts match nothing, and a null key gets a null ``component_id``.

    Rows with duplicate keys are preserved and share a component. Empty input produces empty output, and
    other columns are ignored.
    """

    def explode_band_keys(items_df: DataFrame) -> DataFrame:
        key_exprs = (
            f"xxhash64({start}, substr(content.fingerprint, {start + 1}, {2 * BAND_SIZE}))"
            for start in _BAND_STARTS
        )
        banded_df = with_computed_columns(
            items_df,
            col("content.text"),
            "passages array<long>",
            lambda texts: [[*compute_shingle_bands(texts.to_pylist())]],
        )
        return banded_df.selectExpr(
            "doc_id",
            f"explode(array_union(array({', '.join(key_exprs)}), passages)) AS key",
        )

    texts_df = docs.select(
        expr(f"bigint({quoted(key)}) AS doc_id"), sanitize_text(text).alias("text")
    )
    items_df = with_fingerprint(
        texts_df.filter("doc_id IS NOT NULL AND text != ''")
    ).selectExpr(
        "doc_id",
        "struct(text, fingerprint) AS content",
        "unhex(sha2(text, 256)) AS digest",
        "octet_length(text) AS bytes",
    )
    items_df = snapshot(items_df)
    clusters_df = cluster_by_similarity(
        items_df,
        explode_band_keys,
        lambda tile: _edit_labels(tile, max_edits),
        tile_rows,
    )
    release(items_df)
    return join_lookup(texts_df.select("doc_id"), clusters_df, ["doc_id"]).selectExpr(
        f"doc_id AS {quoted(key)}", "coalesce(component_id, doc_id) AS component_id"
    )


def compute_fingerprints(texts: pa.Array) -> list[str]:
    """Compute a hex fingerprint per text with vectorized walks, each stopping at its text's end marker."""
    encoded_texts = [
        (_code_points(text) % _END_MARKER).astype(np.uint8).tobytes()
        for text in texts.to_pylist()
    ]
    buffer = bytes([_END_MARKER]).join([*encoded_texts, b""])
    # Permute the alphabet per walk, so that each walk draws different bits from the same random table.
    permutations = (
        bytes([*np.roll(range(_END_MARKER), 61 * walk), _END_MARKER])
        for walk in range(NUM_WALKS)
    )
    symbols = np.frombuffer(b"".join(map(buffer.translate, permutations)), np.uint8)
    positions = lengths_to_offsets(
        np.tile([len(text) + 1 for text in encoded_texts], NUM_WALKS)
    )[:-1]

    walk_ids = np.arange(len(positions))
    samples = np.zeros((SAMPLES_PER_WALK, len(positions)), np.uint8)
    moves, prev_step = _generate_moves(), 0
    for step, slots in _reservoir_schedule():
        for move in islice(moves, step - prev_step):
            positions += move.take(symbols[positions])
        is_active = symbols[positions] != _END_MARKER
        prev_step = step
        positions = positions[is_active]
        walk_ids = walk_ids[is_active]
        if not len(walk_ids):
            break
        for slot in slots:
            samples[slot, walk_ids] = symbols[positions] ^ np.uint8(step % 251)
    samples_by_text = samples.reshape(
        SAMPLES_PER_WALK, NUM_WALKS, len(encoded_texts)
    ).transpose()
    return [text_samples.tobytes().hex() for text_samples in samples_by_text]


def compute_shingle_bands(texts: list[str]) -> np.ndarray:
    """Return one row of bands per text. Each band sums the shingle hashes after a fixed point on a hash ring."""
    bands = np.zeros((len(texts), NUM_SHINGLE_BANDS), np.uint64)
    for row, text in enumerate(texts):
        if text:
            hashes = np.sort(
                np.convolve(_code_points(text) + np.uint64(1), _SHINGLE_WEIGHTS)
            )
            ring = hashes[np.append(True, hashes[1:] != hashes[:-1])]
            successor_indices = ring.searchsorted(_RING_POINTS)[:, None] + np.arange(
                SHINGLE_BAND_SIZE
            )
            bands[row] = ring.take(successor_indices, mode="wrap").sum(axis=1)
    return bands.view(np.int64)


def edit_limit(length: int | np.ndarray, max_edits: int | None = None) -> np.ndarray:
    """Return the edit distance limit: ``max_edits`` if set, else 10% of the longer text's ``length`` (minimum 16)."""
    if max_edits is not None:
        return np.full_like(length, max_edits)
    return np.maximum(np.int64(length * MAX_EDIT_RATIO), MIN_EDIT_LIMIT)


def edit_distance(first: str, second: str, limit: int) -> int | None:
    """Return the Levenshtein distance in code points, or None if it exceeds ``limit``.

    The common prefix and suffix are stripped. Lower limits are tried first because they are cheaper.
    """
    for _ in range(2):
        prefix_length = _common_prefix_length(first, second)
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    shorter, longer = sorted((first, second), key=len)
    trial_limit = 512
    while 4 * trial_limit < limit:
        if (distance := _banded_distance(longer, shorter, trial_limit)) is not None:
            return distance
        trial_limit *= 4
    return _banded_distance(longer, shorter, limit)


def _banded_distance(longer: str, shorter: str, limit: int) -> int | None:
    """Return the banded, bit-parallel edit distance (Myers, 1999), or None if it exceeds ``limit``.

    Each column of the DP matrix is encoded as bit vectors of its positive (``vp``) and negative (``vn``)
    vertical deltas. A chunk of columns keeps only the rows reachable within ``limit`` edits, and
    ``top_distance`` is the distance just above those rows.
    """

    def sum_deltas(num_rows: int) -> int:
        row_mask = (1 << num_rows) - 1
        return (vp & row_mask).bit_count() - (vn & row_mask).bit_count()

    distance = length_diff = len(longer) - len(shorter)
    if length_diff > limit:
        return None
    margin = (limit - length_diff) // 2
    chunk_size = max(128, limit // 2)
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(shorter), chunk_size):
        chunk = shorter[start : start + chunk_size]
        target_row = start + len(chunk) + length_diff
        rows_dropped = max(start - margin, 0) - top
        rows_added = min(target_row + margin, len(longer)) - bottom
        vp |= ((1 << rows_added) - 1) << (bottom - top)
        top_distance += sum_deltas(rows_dropped) + len(chunk)
        top, bottom, vp, vn = (
            top + rows_dropped,
            bottom + rows_added,
            vp >> rows_dropped,
            vn >> rows_dropped,
        )
        codes, band_mask = _code_points(longer[top:bottom]), (1 << (bottom - top)) - 1
        match_masks = {
            c: int.from_bytes(np.packbits(codes == ord(c), bitorder="little"), "little")
            for c in set(chunk)
        }
        for match_mask in map(match_masks.get, chunk):
            diag_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
            hp = (vn | (band_mask ^ (diag_zero | vp))) << 1 | 1
            vp, vn = (
                (vp & diag_zero) << 1 | (band_mask ^ (diag_zero | hp))
            ) & band_mask, hp & diag_zero
        vn &= band_mask
        # Exit early: distances never decrease along the diagonal that ends in the last cell.
        if (distance := top_distance + sum_deltas(target_row - top)) > limit:
            return None
    return distance


def _common_prefix_length(first: str, second: str) -> int:
    prefix_length = 0
    stride = 1
    max_length = min(len(first), len(second))
    while stride := min(stride, max_length - prefix_length):
        if second.startswith(
            first[prefix_length : prefix_length + stride], prefix_length
        ):
            prefix_length = prefix_length + stride
            stride = 2 * stride
        else:
            stride //= 2
    return prefix_length


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _generate_moves() -> Iterator[np.ndarray]:
    """Yield one lookup table per step, mapping each symbol to 1 (advance) or 0 (stay)."""
    rng = np.random.PCG64(SEED)
    while True:
        bits = np.unpackbits(rng.random_raw(256).astype("<u8").view(np.uint8)).reshape(
            -1, 256
        )
        bits[:, _END_MARKER] = 0
        yield from bits.astype(np.int64)


def _reservoir_schedule() -> list[tuple[int, list[int]]]:
    """Return sorted ``(step, slots)`` pairs listing the sample slots to overwrite at each step.

    This is reservoir sampling with shared randomness: step n overwrites a sample with probability 1/(n + 1).
    Each sample therefore comes from a uniformly random step regardless of walk length, and walks of similar
    length mostly sample the same steps.
    """
    rng = np.random.PCG64(SEED + 1)
    slots_by_step = defaultdict(list)
    for slot in range(SAMPLES_PER_WALK):
        step = 0
        while step < _LAST_STEP:
            slots_by_step[step].append(slot)
            step = ((step + 1) << 64) // (int(rng.random_raw()) + 1)
    return sorted(slots_by_step.items())


def _decode_fingerprints(fingerprints: np.ndarray | list[str]) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint8).reshape(
        -1, NUM_WALKS, SAMPLES_PER_WALK
    )


def _count_matching_bands(sample_matches: np.ndarray) -> np.ndarray:
    return (
        sample_matches.reshape(len(sample_matches), len(_BAND_STARTS), BAND_SIZE)
        .all(axis=2)
        .sum(axis=1)
    )


def _edit_labels(contents: pa.StructArray, max_edits: int | None) -> np.ndarray:
    """Assign cluster labels by verifying the edit distance of candidate pairs that share a band.

    Pairs are skipped if they are already in the same cluster or their distance lower bound exceeds the limit.
    """
    texts, fingerprints = (column.to_pylist() for column in contents.flatten())
    samples = _decode_fingerprints(fingerprints)
    labels = np.arange(len(texts))
    char_counts = np.array(
        [np.bincount(_code_points(text) % 128, minlength=128) for text in texts]
    )
    shingle_bands = compute_shingle_bands(texts)
    limits = edit_limit(char_counts.sum(axis=1), max_edits)
    for row, text in enumerate(texts):
        band_matches = _count_matching_bands(samples[:row] == samples[row]) + (
            shingle_bands[:row] == shingle_bands[row]
        ).sum(axis=1)
        candidates = np.flatnonzero(band_matches)
        # Character counts give a lower bound: an edit removes at most one character and adds at most one.
        count_diffs = char_counts[candidates] - char_counts[row]
        lower_bounds = np.maximum(
            count_diffs.clip(min=0).sum(axis=1), -count_diffs.clip(max=0).sum(axis=1)
        )
        pair_limits = np.maximum(limits[candidates], limits[row])
        is_feasible = lower_bounds <= pair_limits
        for candidate, limit in zip(
            candidates[is_feasible], pair_limits[is_feasible].tolist()
        ):
            if (
                labels[candidate] != labels[row]
                and edit_distance(texts[candidate], text, limit) is not None
            ):
                merge_clusters(labels, candidate, row)
    return labels
