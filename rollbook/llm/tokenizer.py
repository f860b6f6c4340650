"""Batch text encoding with the `tokenizers` library, caching token ids to avoid re-encoding repeated words."""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm.arrays import to_string_array, flatten_strings, flatten_lists

_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 48
_WORDS_PER_CALL = 2048

# In UTF-8, non-ASCII whitespace starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Split off trailing punctuation too, otherwise each word would need several cache entries.
_PUNCTUATION = b"!,.:;?"
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION))

# Probe text, split as `Encoder` would split it. If tokens span the splits, the joined text encodes differently.
_PROBE_CHUNKS = "It's| one| of| the  | 12345| 6,\n\n| 'll| (a)\t| Über| 語| .| e|.g|.,| http|://www|.a|.com|!| end ".split(
    "|"
)


def read_tokenizer(file: str | Path, folder: str | Path | None = None) -> str:
    """Read a tokenizer's JSON definition from `folder`, which defaults to `TOKENIZER_DIR`.

    The definition is passed to tasks as a string, so executors do not need access to the file.
    """
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), file).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Caching encoder that matches the library's token ids, without added special tokens, truncation or padding.

    Most tokenizers split at the space before a word and at punctuation after it. For those, texts are encoded
    word by word and the ids of recently used words are cached. Other tokenizers encode each text whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._starts_word = self._word_starts()
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def encode_one(self, text: str) -> list[int]:
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the flattened token ids with each text's offset."""
        data, offsets = flatten_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._starts_word.any():
            prev_bytes, next_bytes = data[:-1], data[1:]
            is_boundary[:-2] = (prev_bytes == ord(" ")) & self._starts_word[next_bytes]
            is_boundary[1:-1] |= _IS_LETTER[prev_bytes] & _IS_PUNCTUATION[next_bytes]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_string_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._word_ids, *self._asked(uncached_words)]).take(
            cache_indices
        )

        is_cacheable = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_BYTES)
        self._words = pa.concat_arrays(
            [words.filter(is_cacheable), self._words.filter(batch_indices < 0)]
        )[:_REMEMBERED_WORDS]
        self._word_ids = pa.concat_arrays(
            [ids.filter(is_cacheable), self._word_ids.filter(batch_indices < 0)]
        )[:_REMEMBERED_WORDS]
        return ids

    def _asked(self, words: pa.Array) -> list[pa.ListArray]:
        batches = (
            words[start : start + _WORDS_PER_CALL].to_pylist()
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded_batches = (
            self._library.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [
            pa.array([encoding.ids for encoding in encodings], self._word_ids.type)
            for encodings in encoded_batches
        ]

    def _word_starts(self) -> np.ndarray:
        """Return a mask of the byte values for which text can safely be split before a preceding space."""
        added_tokens = self._library.get_added_tokens_decoder().values()
        is_splittable = list(
            chain.from_iterable(map(self.encode_one, _PROBE_CHUNKS))
        ) == self.encode_one("".join(_PROBE_CHUNKS))
        if not is_splittable or any(
            token.rstrip or {*b" ", *_PUNCTUATION} & {*token.content.encode()}
            for token in added_tokens
        ):
            return np.zeros(256, bool)
        is_word_start = np.arange(256) > ord(" ")
        is_word_start[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = False
        return is_word_start


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's shared encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)
