"""Token ids and token counts for untruncated texts, using a ``tokenizer.json`` file."""

import hashlib
import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer, models, pre_tokenizers

from thumbcast.functions.core import ColumnOrName
from thumbcast.llm.batches import map_texts, pack_lists
from thumbcast.llm.word_cache import DEFAULT_CACHE_SLOTS, WordCache, build_word_keys

DEFAULT_FILE = "byte_bpe_50k.json"

_BYTES_PER_ENCODE_CALL = 2048


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition that is serialized with each task, so executors need no copy of the file.

    Each Python worker caches the token ids of up to ``cached_words`` words.
    """

    name: str
    definition: str = field(repr=False)
    cached_words: int = DEFAULT_CACHE_SLOTS

    @classmethod
    def read(cls, path: str | None = None) -> Self:
        """Load the tokenizer from ``path``, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
        file_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        )
        return cls(file_path.stem, file_path.read_text(encoding="utf-8"))

    @property
    def version(self) -> str:
        """A version string made of the name and a content hash of the definition."""
        return (
            f"{self.name}@{hashlib.sha256(self.definition.encode()).hexdigest()[:12]}"
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. No special tokens are added, and any in the input are treated as plain text."""
        return _get_encoder(self.definition, self.cached_words).encode(texts)


def token_ids(text: ColumnOrName, tokenizer: TokenizerFile) -> Column:
    """Return the token ids of the full text, or an empty array for null."""
    return map_texts(text, tokenizer.encode, "array<int>")


def token_count(text: ColumnOrName, tokenizer: TokenizerFile) -> Column:
    """Return the number of tokens in the full text, or 0 for null."""
    return map_texts(
        text, lambda texts: tokenizer.encode(texts).value_lengths(), "long"
    )


class _Encoder:
    """A text encoder with a per-word cache.

    Byte-level BPE never merges across word boundaries, so each distinct word is encoded once and cached. Other
    tokenizer types fall back to encoding full texts.
    """

    def __init__(self, definition: str, cached_words: int):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_words = _encodes_words_independently(self._tokenizer)
        self._cache = WordCache(len(self._token_bytes) - 1, cached_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_words:
            return pa.array(
                [self._ids(text.as_py()) for text in texts], pa.list_(pa.int32())
            )
        data, offsets = _bytes_and_offsets(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _pieces(data, word_offsets).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, encoding only the cache misses."""
        keys = build_word_keys(*_bytes_and_offsets(words))
        cached_ids = self._cache.get(keys)
        miss_indices = np.flatnonzero(cached_ids.value_lengths().to_numpy() == 0)
        encoded_ids = self._encode_words(words.take(miss_indices))
        self._cache.put(keys[miss_indices], encoded_ids)
        result_indices = np.arange(len(words))
        result_indices[miss_indices] = len(words) + np.arange(len(miss_indices))
        return pa.concat_arrays([cached_ids, encoded_ids]).take(result_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in chunks to reduce calls, concatenating only where the tokenizer would split them anyway."""
        data, offsets = _bytes_and_offsets(words)
        is_chunk_boundary = ~_word_end_mask(data)[offsets] | (
            np.diff(offsets // _BYTES_PER_ENCODE_CALL, prepend=0) > 0
        )
        chunks = _pieces(data, offsets[is_chunk_boundary]).to_numpy(
            zero_copy_only=False
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), np.int32)
        return pack_lists(
            np.diff(
                np.searchsorted(
                    np.cumsum(self._token_bytes[ids]), offsets, side="right"
                )
            ),
            ids,
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


@lru_cache(maxsize=2)
def _get_encoder(definition: str, cached_words: int) -> _Encoder:
    return _Encoder(definition, cached_words)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
        and pre_tokenizer.use_regex
        and not (pre_tokenizer.add_prefix_space or model.dropout)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
    )


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _pieces(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64, copy=False))
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Flag the UTF-8 byte offsets where whitespace follows a visible character or punctuation follows a letter."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    # Visible ASCII and U+00C0 to U+07FF contain no whitespace. Text is not split after any other character.
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    is_visible[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    is_letter = (prev_bytes | 0x20 >= ord("a")) & (prev_bytes | 0x20 <= ord("z"))
    is_punctuation = (next_bytes >= ord("!")) & (next_bytes <= ord("/"))
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = (
        is_visible & ((next_bytes == ord(" ")) | (next_bytes == ord("\n")))
        | is_letter & is_punctuation
    )
    return is_word_end
