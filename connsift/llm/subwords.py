"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

The distinct words of a batch are stored in one flat symbol array. Each round finds every word's
best-ranked pair with a segmented minimum, merges the leftmost such pair in all words at once, and
compacts the array, removing words with no mergeable pairs. The token ids match those of the
sentencepiece library, which is used only to load the model file.
"""

import heapq
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor

from connsift.functions.expressions import quoted
from connsift.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    packed,
    segment_sums,
    sanitize_text,
    with_computed_columns,
)
from connsift.llm.words import SPACE

MODEL_FILE = "piece_bpe_32k.model"
# Bytes of text per batch. Each distinct word is encoded once per batch.
ENCODE_BATCH_SIZE = 4 << 20
# Each round merges one pair per word, which would take quadratic time on a very long word.
# Words still unfinished after this many rounds fall back to a heap-based merge that gives the same ids.
MAX_ROUNDS = 96

_SPACE_MARK = "▁"
_WORD_BATCH_SIZE = 8_192
_NO_PAIR = 1 << 30
# Each invalid UTF-8 byte decodes to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")
# Detects unsupported models: it encodes differently if they normalise text, trim spaces or do not merge by rank.
_PROBE_TEXT = "  The ﬁrst\tunbelievable  Ａé 12\U0001f9ff "


@dataclass(frozen=True)
class PieceModel:
    """An array-backed BPE model whose size is proportional to the vocabulary.

    ``pairs`` indexes the id pairs that merge into a piece. ``ranks`` and ``merged`` end with an extra
    sentinel element, selected by the -1 returned for an unknown pair.
    """

    surfaces: pa.BinaryArray
    opens_word: np.ndarray
    character_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray
    end_id: int

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, by default ``$TOKENIZER_DIR/piece_bpe_32k.model``.

        Only the calling process reads the file. Raises ``ValueError`` if the model is not BPE with byte
        fallback, normalises text, or has pieces that cross word boundaries.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
            for token_id in range(len(processor))
            if not any(check(token_id) for check in special_checks)
        }
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        surfaces = {token_id: piece.encode() for piece, token_id in vocab.items()}
        surfaces |= {
            token_id: bytes([value]) for value, token_id in enumerate(byte_ids)
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()

        code_point_to_id = {
            ord(piece): token_id for piece, token_id in vocab.items() if len(piece) == 1
        }
        character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
        character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        merges = {
            vocab[piece[:split]] * len(processor) + vocab[piece[split:]]: token_id
            for piece, token_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        _, ranks = np.unique(
            [-processor.get_score(token_id) for token_id in merges.values()],
            return_inverse=True,
        )
        model = cls(
            pa.array(
                [surfaces.get(token_id, b"") for token_id in range(len(processor))]
            ),
            np.isin(
                np.arange(len(processor)),
                [token_id for piece, token_id in vocab.items() if piece[0] == " "],
            ),
            character_ids,
            np.array(byte_ids, np.int32),
            pd.Index(list(merges)),
            np.append(ranks, _NO_PAIR),
            np.array([*merges.values(), -1]),
            processor.eos_id(),
        )
        spans_words = any(" " in piece.lstrip(" ") for piece in vocab)
        if spans_words or model.encode(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a word-wise BPE model with byte fallback and no normalisation"
            )
        return model

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids. A word is a run of spaces plus everything up to the next space."""
        normalised = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        prefix = pc.if_else(pc.equal(normalised, ""), "", " ")
        data, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(prefix, normalised, "")
        )
        is_space = data == SPACE
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = self.encode_words(packed(data, word_offsets))
        return pa.ListArray.from_arrays(
            id_offsets[word_offsets.searchsorted(text_offsets)].astype(np.int32), ids
        )

    def encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all words and each word's offset into them."""
        if not len(words):
            return np.empty(0, np.int32), np.zeros(1, np.int32)
        dict_array = words.dictionary_encode()
        batch_starts = range(0, len(dict_array.dictionary), _WORD_BATCH_SIZE)
        batches = (
            dict_array.dictionary.slice(start, _WORD_BATCH_SIZE)
            for start in batch_starts
        )
        encoded = pa.concat_arrays(
            [self._merge(*self._symbols(batch)) for batch in batches]
        ).take(dict_array.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def decode(self, id_lists: pa.ListArray) -> list[str | None]:
        """Decode each list of token ids to text, or to null if any id is null or out of vocabulary."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        clipped_ids = ids.clip(0, len(self.surfaces) - 1)
        surfaces = self.surfaces.take(clipped_ids)
        data, piece_offsets = flatten_bytes(surfaces)
        text_offsets = piece_offsets[offsets]
        # Strip the leading space added during encoding, which is part of the first non-control piece.
        non_empty = np.flatnonzero(np.diff(text_offsets))
        starts = text_offsets[:-1].copy()
        starts[non_empty] += self.opens_word[
            clipped_ids[piece_offsets.searchsorted(starts[non_empty], "right") - 1]
        ]
        invalid_counts = segment_sums(clipped_ids != ids, offsets)
        return [
            None if num_invalid else _decode_utf8(data[start:end].tobytes())
            for start, end, num_invalid in zip(starts, text_offsets[1:], invalid_counts)
        ]

    def _symbols(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbol ids (one per character, with byte fallback) and their count per word."""
        data, offsets = flatten_bytes(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_lead_byte = data & 0xC0 != 0x80
        char_ids = self.character_ids.take(code_points, mode="clip")[
            is_lead_byte.cumsum() - 1
        ]
        keep_mask = is_lead_byte | (char_ids < 0)
        symbols = np.where(char_ids < 0, self.byte_ids.take(data), char_ids)[keep_mask]
        return symbols.astype(np.int64), segment_sums(keep_mask, offsets)

    def _pairs_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left * len(self.surfaces) + right)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Apply BPE merges to each word until none remain. ``pair_ids[i]`` refers to symbols i and i + 1."""
        word_ids = np.arange(len(lengths))
        pair_ids = self._pairs_of(symbols, np.roll(symbols, -1))
        finished = []
        for _ in range(MAX_ROUNDS):
            if not len(word_ids):
                break
            offsets = lengths_to_offsets(lengths)
            pair_ids[offsets[1:] - 1] = -1
            best = np.minimum.reduceat(
                self.ranks[pair_ids] << 32 | np.arange(len(pair_ids)), offsets[:-1]
            )
            can_merge = best >> 32 != _NO_PAIR
            left = best[can_merge] & 0xFFFFFFFF
            symbols[left] = self.merged[pair_ids[left]]
            pair_ids[left] = self._pairs_of(
                symbols[left], symbols.take(left + 2, mode="clip")
            )
            pair_ids[left - 1] = self._pairs_of(symbols[left - 1], symbols[left])

            is_active = can_merge.repeat(lengths)
            finished.append(
                (word_ids[~can_merge], lengths[~can_merge], symbols[~is_active])
            )
            is_active[left + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            pair_ids = pair_ids[active]
            word_ids = word_ids[can_merge]
            lengths = lengths[can_merge] - 1
        for word_id, word_symbols in zip(word_ids, np.split(symbols, lengths.cumsum())):
            ids = self._merge_long(word_symbols.tolist())
            finished.append(([word_id], [len(ids)], ids))
        word_ids, lengths, symbols = map(np.concatenate, zip(*finished))
        id_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), symbols.astype(np.int32)
        )
        return id_lists.take(word_ids.argsort())

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Finish merging one word using a linked list and a heap of pairs. Removed symbols are marked -1."""
        end, heap = len(symbols), []
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def push_pair(left: int, right: int) -> None:
            if left >= 0 and right < end:
                key = symbols[left] * len(self.surfaces) + symbols[right]
                if key in self.pairs:
                    pair_id = self.pairs.get_loc(key)
                    pair_symbols = symbols[left], symbols[right]
                    heapq.heappush(
                        heap,
                        (int(self.ranks[pair_id]), left, right, pair_symbols, pair_id),
                    )

        for pos in range(end):
            push_pair(pos, pos + 1)
        while heap:
            _, left, right, pair_symbols, pair_id = heapq.heappop(heap)
            if (symbols[left], symbols[right]) == pair_symbols:
                symbols[left], symbols[right] = int(self.merged[pair_id]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(prev_pos[left], left)
                push_pair(left, next_pos[left])
        return [symbol for symbol in symbols if symbol >= 0]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def encode(docs: DataFrame, model: PieceModel, text_col: str = "text") -> DataFrame:
    """Add an ``ids`` column of token ids, without BOS or EOS. Null or empty text yields an empty array.

    Among equally ranked pairs, the leftmost is merged first.

    Texts are never truncated and duplicate rows are preserved. Empty input produces empty output, and an
    existing ``ids`` column is overwritten.
    """
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        "ids array<int>",
        lambda texts: [model.encode(texts)],
        ENCODE_BATCH_SIZE,
    )


def decode(df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Add a ``decoded`` text column: empty for a null or empty array, null if any id is null or out of vocabulary."""
    id_lists = expr(f"coalesce(CAST({quoted(ids_col)} AS array<int>), array())")
    return with_computed_columns(
        df, id_lists, "decoded string", lambda batch: [model.decode(batch)]
    )
