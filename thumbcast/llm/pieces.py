"""SentencePiece tokenization: encode full texts to token ids and map tokens to their bytes."""

import os
import re
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Matches the first space after a word, unless it ends the text. The model restores it as the next segment's prefix.
_WORD_SEPARATOR = re.compile(r" (?<=[^ ] )(?!\Z)")


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model that prepends a space to every text.

    The model is serialized with each task, so executors do not need a copy of the file.
    """

    definition: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | None = None) -> Self:
        """Load the model from ``path``, or the default model file in ``TOKENIZER_DIR`` if no path is given."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        return cls(
            (
                Path(path)
                if path
                else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
            ).read_bytes()
        )

    def token_bytes(self) -> list[bytes]:
        """Return each token's UTF-8 bytes, indexed by id, with space markers replaced by spaces.

        Byte-fallback pieces such as ``<0x0A>`` map to the single byte they represent.
        """
        model, _ = _load_model(self.definition)
        return [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(_pieces(model))
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids, without special tokens.

        If no piece crosses a word boundary, each distinct word is encoded only once.
        """
        model, can_split_words = _load_model(self.definition)
        if not can_split_words:
            return _encode(model, texts)
        words = pa.array(
            [_WORD_SEPARATOR.split(text) for text in texts.to_pylist()],
            pa.list_(pa.large_string()),
        )
        dict_encoded = pc.dictionary_encode(words.flatten())
        ids = _encode(model, dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _encode(model: SentencePieceProcessor, texts: pa.Array) -> pa.ListArray:
    text_list = texts.to_numpy(zero_copy_only=False).tolist()
    return pa.array(
        model.encode(text_list, num_threads=1) if text_list else [],
        pa.list_(pa.int32()),
    )


def _pieces(model: SentencePieceProcessor) -> list[str]:
    return model.id_to_piece(list(range(model.vocab_size())))


@lru_cache(maxsize=2)
def _load_model(definition: bytes) -> tuple[SentencePieceProcessor, bool]:
    """Return the deserialized model and a flag that is true if no piece crosses a word boundary."""
    model = SentencePieceProcessor(model_proto=definition)
    return model, not any(
        SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in _pieces(model)
    )
