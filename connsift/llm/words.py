"""Batch word tokenisation and 64-bit hashing of words and n-grams."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from connsift.llm.batches import flatten_bytes, lengths_to_offsets, concat_ranges

SPACE = ord(" ")

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z, then maps ``separator_pattern`` matches to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITESPACE_TABLE = make_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TABLE = make_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class WordBatch(NamedTuple):
    """The words of a batch, stored as byte ranges in the normalised ``data`` buffer.

    Text ``i`` starts at byte ``origins[i]`` and contains words ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    data: bytes
    origins: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, table: bytes = WHITESPACE_TABLE) -> WordBatch:
    """Translate the texts with ``table`` and split on spaces. Every word in the buffer is preceded by a space."""
    raw_bytes, text_offsets = flatten_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    )
    # Pad so that an 8-byte read from anywhere in the last word stays in bounds.
    data = raw_bytes.tobytes().translate(table) + b" " * 8
    is_word_byte = np.frombuffer(data, np.uint8) != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    return WordBatch(
        data, text_offsets[:-1] + 1, starts.searchsorted(text_offsets), starts, ends
    )


def word_hashes(words: WordBatch) -> np.ndarray:
    """Return a 64-bit hash of each full word, reading it in 8-byte blocks."""
    blocks = np.ndarray(len(words.data) - 7, "<u8", words.data, strides=1)

    def hash_blocks(positions: np.ndarray, ends: np.ndarray) -> np.ndarray:
        remaining = ends - positions
        return mixed(
            (blocks[positions] & _BYTE_PREFIX_MASKS.take(remaining, mode="clip"))
            + remaining.view(np.uint64) * _GOLDEN_GAMMA
        )

    hashes = hash_blocks(words.starts, words.ends)
    long_words = np.flatnonzero(words.ends - words.starts > 8)
    starts = words.starts[long_words]
    ends = words.ends[long_words]
    num_tail_blocks = (ends - starts - 1) >> 3
    tail_hashes = hash_blocks(
        starts.repeat(num_tail_blocks) + 8 * concat_ranges(1, num_tail_blocks),
        ends.repeat(num_tail_blocks),
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(num_tail_blocks)[:-1]
    )
    return hashes


def ngram_hashes(hashes: np.ndarray, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield n and the hashes of all n-grams, for n from 1 to ``max_n``. N-grams cross text boundaries."""
    ngrams = hashes
    for n in range(1, max_n + 1):
        yield n, ngrams
        ngrams = ngrams[:-1] * _GOLDEN_GAMMA + hashes[n:]


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values = (values ^ values >> shift) * multiplier
    return values ^ values >> 31
