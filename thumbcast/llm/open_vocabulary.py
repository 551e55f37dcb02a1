"""A fixed-size vocabulary that can encode any word: frequent words as one token, all others as subword pieces."""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, length, reverse
from tokenizers import Tokenizer

from thumbcast.llm.batches import pack_lists, unpack_lists
from thumbcast.llm.tokenizer import TokenizerFile
from thumbcast.llm.window_network import NetworkShape
from thumbcast.llm.words import look_up, split_words

# Longer words are split into subwords regardless of frequency, which bounds the bytes serialized with each task.
_MAX_WHOLE_WORD_LENGTH = 64
_WORD_CACHE_SIZE = 500_000
# The byte-level tokenizer's marker for a word's leading space.
_WORD_START = "Ġ"


@dataclass(frozen=True)
class OpenVocabulary:
    """Maps whole ``words`` to ``word_ids``, and every token of the ``tokenizer`` to ``piece_ids``."""

    words: pa.Array
    word_ids: np.ndarray
    piece_ids: np.ndarray
    tokenizer: TokenizerFile

    @classmethod
    def of(
        cls, word_counts: DataFrame, tokenizer: TokenizerFile, shape: NetworkShape
    ) -> Self:
        """Assign an id to every subword piece, and the remaining ids to the ``word`` values with the highest count ``n``.

        Tokens that share a suffix occur in similar contexts, so they get ids with the same leading digits.
        """
        pieces = Tokenizer.from_str(tokenizer.definition).get_vocab()
        _, *available_ids = shape.ids_by_leading_digits()
        if (max_words := len(available_ids) - len(pieces)) < 0:
            raise ValueError(
                f"a network of {shape.n_ids} ids cannot hold the {len(pieces)} pieces of {tokenizer.name}"
            )
        sorted_pieces = sorted(
            pieces, key=lambda piece: (not piece.startswith(_WORD_START), piece[::-1])
        )
        piece_ids = np.zeros(max(pieces.values()) + 1, np.uint16)
        piece_ids[[pieces[piece] for piece in sorted_pieces]] = available_ids[
            max_words:
        ]

        top_words = (
            word_counts.filter(length("word") <= _MAX_WHOLE_WORD_LENGTH)
            .orderBy(desc("n"), "word")
            .limit(max_words)
        )
        words = (
            top_words.withColumn("ending", reverse("word"))
            .toArrow()
            .sort_by("ending")["word"]
            .combine_chunks()
        )
        word_ids = np.array(available_ids, np.uint16)[
            np.arange(len(words)) * max_words // max(len(words), 1)
        ]
        return cls(words, word_ids, piece_ids, tokenizer)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_words`` and its token ``ids``, packed as little-endian 16-bit integers."""
        words, text_indices = split_words(texts)
        dict_encoded = words.dictionary_encode()
        lengths, ids = unpack_lists(
            self._spell(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        word_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        byte_offsets = 2 * np.r_[0, np.cumsum(lengths, dtype=np.int64)][word_offsets]
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids.astype("<u2"))]
        packed = pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)
        return pa.StructArray.from_arrays(
            [np.diff(word_offsets), packed], ["n_words", "ids"]
        )

    def _spell(self, words: pa.Array) -> pa.ListArray:
        indices = look_up(words, self.words).copy()
        oov_positions = np.flatnonzero(indices < 0)
        lengths, pieces = unpack_lists(self._pieces(words.take(oov_positions)))
        indices[oov_positions] = len(self.words) + np.arange(len(oov_positions))
        lengths = np.concatenate([np.ones(len(self.words), lengths.dtype), lengths])
        return pack_lists(
            lengths, np.concatenate([self.word_ids, self.piece_ids[pieces]])
        ).take(indices)

    def _pieces(self, words: pa.Array) -> pa.ListArray:
        return replace(self.tokenizer, cached_words=_WORD_CACHE_SIZE).encode(
            pc.utf8_replace_slice(words, 0, 0, " ")
        )
