"""Byte-level byte-pair encoding and decoding with a ranked vocabulary.

Both are narrow transformations: only the fixed-size vocabulary is broadcast.
"""

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from wardstat.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets
from wardstat.llm.texts import iter_block_slices, flatten_text_bytes, text_or_empty
from wardstat.session import broadcast_with_code

# The split pattern that the public byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches characters unassigned in Arrow's Unicode tables, which regex engines may classify differently.
_UNASSIGNED_CHAR_PATTERN = r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{Cc}\p{Cf}\p{Co}]"
_MATRIX_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)
_NO_RANK = np.iinfo(np.int32).max
_EMPTY_SLOT = np.iinfo(np.uint64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file where each line has a base64-encoded token and its rank, which is also its id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    documents: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each text; null or empty text produces an empty array.

    Each match of ``pattern`` is encoded independently: as one token if it is in the vocabulary, otherwise by
    merging the leftmost lowest-ranked pair until no mergeable pairs remain. There are no special tokens.
    """
    encoder = broadcast_with_code(documents.sparkSession, _Encoder(ranks, pattern))

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [encoder.value.encode(texts[block]) for block in iter_block_slices(texts)]
        )

    # Mark the UDF non-deterministic so the optimiser does not re-evaluate it for each reference to the ids.
    return documents.withColumn(
        "ids",
        F.arrow_udf(encode_batch, "array<int>").asNondeterministic()(
            text_or_empty(text_column)
        ),
    )


def decode(
    encoded_df: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the bytes for each array of token ids.

    A null array decodes to empty bytes. An array containing a null or out-of-vocabulary id decodes to null.
    """
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    vocab = pa.array(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)], pa.binary()
    )
    broadcast_vocab = broadcast_with_code(encoded_df.sparkSession, vocab)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _decode(broadcast_vocab.value, id_lists[start : start + 256])
                for start in range(0, len(id_lists), 256)
            ]
        )

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode_batch, "binary")(ids_column)
    )


def _decode(vocab: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(vocab) - 1
    tokens = vocab.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")


class _PairTable:
    """An open-addressing hash table mapping a pair of adjacent token ids to the merged token's id."""

    def __init__(self, ranks: Mapping[bytes, int]):
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._bits = (4 * len(pairs) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT, np.uint64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys = np.array(list(pairs), np.uint64)
        merged_ids = np.array(list(pairs.values()), np.int32)
        while len(keys):
            slots = self._probe(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged_ids[inserted]
            keys = keys[~inserted]
            merged_ids = merged_ids[~inserted]

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot by linear probing, or the first empty slot if the key is absent."""
        slots = (keys * GOLDEN_RATIO_64 >> 64 - self._bits).view(np.int64)
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _EMPTY_SLOT)]
        return slots

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint64) << 32 | right.astype(np.uint64)
        return self._ranks[self._probe(keys.ravel())].reshape(keys.shape)


class _Encoder:
    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._pairs = _PairTable(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._tokens = pa.array(ranks.keys(), pa.binary())
        self._token_ids = pa.array(
            ([rank] for rank in ranks.values()), pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a block of texts as token ids, deduplicating pieces so each is merged only once."""
        has_unassigned_chars = pc.match_substring_regex(
            texts, _UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        pieces = pa.array(
            map(self._split, texts.to_pylist(), has_unassigned_chars),
            pa.list_(pa.string()),
            size=len(texts),
        )
        dict_encoded = pieces.values.cast(pa.binary()).dictionary_encode()
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def _split(self, text: str, has_unassigned_chars: bool) -> list[str]:
        """Pre-tokenise text into pieces.

        ``regex`` is faster, but only ``tokenizers`` uses the same Unicode version as tiktoken.
        """
        if has_unassigned_chars:
            return [piece for piece, _ in self._splitter.pre_tokenize_str(text)]
        return self._pattern.findall(text)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        vocab_indices = pc.index_in(pieces, self._tokens)
        length_buckets = np.searchsorted(
            _MATRIX_WIDTHS, pc.binary_length(pieces).to_numpy()
        )
        length_buckets[vocab_indices.is_valid().to_numpy(zero_copy_only=False)] = -1
        chunks = [self._token_ids.take(vocab_indices.drop_null())]
        for bucket, width in enumerate(_MATRIX_WIDTHS):
            chunks.append(
                self._merge_in_matrix(pieces.filter(length_buckets == bucket), width)
            )
        long_pieces = pieces.filter(length_buckets == len(_MATRIX_WIDTHS)).to_pylist()
        chunks.append(
            pa.array(
                [self._merge_by_heap(piece) for piece in long_pieces],
                pa.list_(pa.int32()),
            )
        )
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(length_buckets, kind="stable"))
        )

    def _merge_in_matrix(self, pieces: pa.Array, width: int) -> pa.Array:
        """Apply vectorised BPE merges to a matrix with one padded row per piece.

        Each pass removes the finished rows and merges one pair in every remaining row.
        """
        data, offsets = flatten_text_bytes(pieces)
        ids = np.full((len(pieces), width + 1), _NO_RANK, np.int32)
        ranks, merged_ids = ids.copy(), ids.copy()
        ids[np.arange(width + 1) < np.diff(offsets)[:, None]] = self._byte_ids[data]
        ranks[:, :-1] = self._pairs.rank(ids[:, :-1], ids[:, 1:])
        piece_indices = np.arange(len(pieces))
        while len(piece_indices):
            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(piece_indices)), merge_pos]
            done = min_ranks == _NO_RANK
            merged_ids[piece_indices[done], : ids.shape[1]] = ids[done]
            piece_indices, ids, ranks, merge_pos, min_ranks = (
                values[~done]
                for values in (piece_indices, ids, ranks, merge_pos, min_ranks)
            )
            shift_mask = np.arange(ids.shape[1] - 1) > merge_pos[:, None]
            ids, ranks = (
                np.where(shift_mask, values[:, 1:], values[:, :-1])
                for values in (ids, ranks)
            )
            rows = np.arange(len(piece_indices))
            ids[rows, merge_pos] = min_ranks
            ranks[rows, merge_pos] = self._pairs.rank(
                min_ranks, ids[rows, merge_pos + 1]
            )
            # At position 0 the index wraps to the last column, which is always padding.
            ranks[rows, merge_pos - 1] = self._pairs.rank(
                ids[rows, merge_pos - 1], min_ranks
            )
        token_mask = merged_ids != _NO_RANK
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_mask.sum(axis=1)), merged_ids[token_mask]
        )

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a long piece using a min-heap, avoiding the quadratic cost of one pass per merge."""
        size = len(piece)
        token_ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        candidates: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and (middle := token_ends[start]) < size:
                if (
                    rank := self._ranks.get(piece[start : token_ends[middle]])
                ) is not None:
                    heapq.heappush(
                        candidates, (rank, start, middle, token_ends[middle])
                    )

        for start in range(size):
            push_candidate(start)
        while candidates:
            _, start, middle, end = heapq.heappop(candidates)
            if token_ends[start] == middle and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[piece[start:end]] for start, end in enumerate(token_ends) if end
        ]
