"""Token alignment between two tokenizations, A and B, of the same bytes.

Token boundaries shared by both tokenizations split a text into groups. Two tokens are linked if their byte spans
overlap, so each token end offset in either tokenization is the end of exactly one link.
"""

from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from thumbcast.llm.batches import unpack_lists
from thumbcast.llm.pieces import PieceModel
from thumbcast.llm.tokenizer import TokenizerFile

# Serialized group delimiters, in order: between ids, between A and B, between groups, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")


class Links(NamedTuple):
    """Parallel arrays of links in offset order: text index, both token ids, and whether each token ends at the link."""

    text: np.ndarray
    a: np.ndarray
    b: np.ndarray
    ends_a: np.ndarray
    ends_b: np.ndarray

    @property
    def ends_group(self) -> np.ndarray:
        return self.ends_a & self.ends_b


@dataclass(frozen=True)
class Vocabularies:
    """Token bytes by id for both vocabularies. ``twins`` maps each A id to the B id with identical bytes, or -1."""

    a_bytes: pa.Array
    b_bytes: pa.Array
    twins: np.ndarray

    @classmethod
    def of(cls, a: TokenizerFile, b: PieceModel) -> Self:
        a_bytes = _decode_byte_level_vocab(a)
        b_bytes = b.token_bytes()
        # Regular pieces come after the equivalent byte-fallback tokens, so they overwrite them in this lookup.
        b_id_by_bytes = {token: token_id for token_id, token in enumerate(b_bytes)}
        a_to_b_ids = np.array(
            [b_id_by_bytes.get(token, -1) for token in a_bytes], np.int32
        )
        return cls(
            pa.array(a_bytes, pa.binary()), pa.array(b_bytes, pa.binary()), a_to_b_ids
        )

    @property
    def id_type(self) -> np.dtype:
        """The dtype used to pack token ids into a binary value."""
        return np.dtype(
            "<u2" if max(len(self.a_bytes), len(self.b_bytes)) <= 1 << 16 else "<u4"
        )

    def encode(
        self, texts: pa.Array, a: TokenizerFile, b: PieceModel
    ) -> pa.StructArray:
        """Return both tokenizers' packed ids for each text prefixed with a space.

        The ids are empty unless both tokenizations decode back to exactly those bytes.
        """
        prefixed_texts = pc.utf8_replace_slice(texts, 0, 0, " ")
        encodings = unpack_lists(a.encode(prefixed_texts)), unpack_lists(
            b.encode(texts)
        )
        is_valid = pc.binary_length(texts).to_numpy() > 0
        for (lengths, ids), vocab in zip(encodings, (self.a_bytes, self.b_bytes)):
            decoded = _concat_runs(vocab.take(ids), lengths)
            is_valid &= pc.equal(
                decoded, prefixed_texts.cast(pa.large_binary())
            ).to_numpy(zero_copy_only=False)
        packed = [
            self._pack(lengths * is_valid, ids[np.repeat(is_valid, lengths)])
            for lengths, ids in encodings
        ]
        return pa.StructArray.from_arrays(packed, ["a_ids", "b_ids"])

    def links(self, a_ids: pa.Array, b_ids: pa.Array) -> Links:
        """Compute alignment links from the packed ids returned by ``encode``."""
        (lengths, a), (_, b) = self._unpack(a_ids), self._unpack(b_ids)
        a_end_offsets = np.cumsum(
            pc.binary_length(self.a_bytes).to_numpy().take(a), dtype=np.int64
        )
        b_end_offsets = np.cumsum(
            pc.binary_length(self.b_bytes).to_numpy().take(b), dtype=np.int64
        )
        boundary_flags = np.zeros(a_end_offsets.max(initial=0) + 1, np.uint8)
        boundary_flags[a_end_offsets] = 1
        boundary_flags[b_end_offsets] |= 2
        boundary_flags = boundary_flags[boundary_flags > 0]
        ends_a = boundary_flags != 2
        ends_b = boundary_flags != 1
        a_indices = np.cumsum(ends_a) - ends_a
        b_indices = np.cumsum(ends_b) - ends_b
        return Links(
            np.repeat(np.arange(len(lengths)), lengths).take(a_indices),
            a.take(a_indices),
            b.take(b_indices),
            ends_a,
            ends_b,
        )

    def spell_groups(self, links: Links, n_texts: int) -> pa.Array:
        """Serialize each text's alignment groups as ``a1,a2|b1;a3|b2,b3``."""
        a_ends_group = links.ends_b[links.ends_a]
        b_ends_group = links.ends_a[links.ends_b]
        ends_text = np.diff(links.text[links.ends_b], append=n_texts) > 0
        group_sizes = np.column_stack(
            [
                np.diff(np.flatnonzero(ends_group), prepend=-1)
                for ends_group in (a_ends_group, b_ends_group)
            ]
        )
        is_a_token = np.repeat(
            np.tile([True, False], len(group_sizes)), group_sizes.ravel()
        )
        string_indices = np.empty(len(is_a_token), np.int64)
        string_indices[is_a_token] = (
            links.a[links.ends_a] * len(_SEPARATORS) + a_ends_group
        )
        string_indices[~is_a_token] = (
            links.b[links.ends_b] * len(_SEPARATORS) + 2 * b_ends_group + ends_text
        )
        tokens_per_text = sum(
            np.bincount(links.text[end_mask], minlength=n_texts)
            for end_mask in (links.ends_a, links.ends_b)
        )
        id_strings = _build_id_strings(max(len(self.a_bytes), len(self.b_bytes))).take(
            string_indices
        )
        return _concat_runs(id_strings, tokens_per_text).view(pa.large_string())

    def _pack(self, lengths: np.ndarray, ids: np.ndarray) -> pa.Array:
        offsets = np.r_[0, np.cumsum(lengths, dtype=np.int64)] * self.id_type.itemsize
        return _build_binary_array(offsets, pa.py_buffer(ids.astype(self.id_type)))

    def _unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(b"".join(packed.to_pylist()), self.id_type)
        return pc.binary_length(packed).to_numpy() // self.id_type.itemsize, ids.astype(
            np.int64
        )


def _decode_byte_level_vocab(tokenizer: TokenizerFile) -> list[bytes]:
    """Return the raw bytes of each token in a byte-level vocabulary.

    The vocabulary stores printable bytes as themselves and maps the rest to characters starting at U+0100.
    """
    hf_tokenizer = Tokenizer.from_str(tokenizer.definition)
    if not isinstance(hf_tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
        raise ValueError(f"{tokenizer.name} is not a byte-level tokenizer")
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    codepoint_to_byte = dict(
        enumerate(
            (byte for byte in range(256) if chr(byte) not in alphabet), start=0x100
        )
    )
    tokens = map(hf_tokenizer.id_to_token, range(hf_tokenizer.get_vocab_size()))
    return [
        (
            token.translate(codepoint_to_byte).encode("latin-1")
            if alphabet.issuperset(token)
            else token.encode()
        )
        for token in tokens
    ]


@lru_cache(maxsize=1)
def _build_id_strings(count: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(count)
            for separator in _SEPARATORS
        ],
        pa.large_binary(),
    )


def _concat_runs(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Concatenate consecutive values into one binary value per run length in ``lengths``, without copying bytes."""
    _, offsets, data = values.cast(pa.large_binary()).buffers()
    run_offsets = np.frombuffer(offsets, np.int64)[
        np.r_[0, np.cumsum(lengths, dtype=np.int64)]
    ]
    return _build_binary_array(run_offsets, data or pa.py_buffer(b""))


def _build_binary_array(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )
