"""Encode texts with a ``tokenizers`` model, caching the token ids of each distinct word."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from wardstat.llm.arrays import lengths_to_offsets

_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 256
_WHITESPACE_PROBE = " Two\twords,\n\nit's  12 \r\n ÉTÉ. "


class WordTokenizer:
    """A tokenizer loaded from a file. It adds no special tokens and never truncates or pads.

    If the model ignores whitespace, a text's token ids are the concatenated ids of its words, so words are
    looked up in a bounded cache. Other models encode whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        text_ids, *ids_per_word = self._ask(
            [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        self._by_word = text_ids == [
            token for word_ids in ids_per_word for token in word_ids
        ]
        if self._by_word:
            # Words never contain a newline, so it can delimit the token ids of each word.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text in a block."""
        if not self._by_word:
            return pa.array(self._ask(texts.to_pylist()), pa.list_(pa.int32()))
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding cache misses. On overflow, the newest entries are evicted."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words.to_pylist())])
        cache_size = (
            len(ids) if len(ids) <= _REMEMBERED_WORDS else _REMEMBERED_WORDS * 3 // 4
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, new_words])[:cache_size],
            ids[:cache_size],
        )
        return ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.Array:
        chunks = (
            "\n".join([*words[start : start + _WORDS_PER_CALL], ""])
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.array(
            [token for chunk in chunks for token in self._ask([chunk])[0]], np.int32
        )
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1),
            ids[~is_delimiter],
        )

    def _ask(self, texts: list[str]) -> list[list[int]]:
        """Encode one text per call, so the library does not start threads that compete with Spark tasks."""
        return [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
