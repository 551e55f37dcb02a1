"""A fixed-size cache of the token ids of short words, with vectorised lookups."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from thumbcast.llm.batches import concat_ranges, pack_lists, start_offsets, unpack_lists

DEFAULT_CACHE_SLOTS = 1_500_000

_KEY_BYTES = 24
_MAX_IDS_PER_WORD = 11

# Random odd multipliers for hashing a key to a slot.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64
)
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * np.uint8(255)).view(
    np.uint64
)


def build_word_keys(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each word into three 64-bit integers: its zero-padded leading bytes, with its length in the last byte."""
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = sliding_window_view(np.pad(content, (0, _KEY_BYTES)), _KEY_BYTES)[
        offsets[:-1]
    ].view(np.uint64)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


class WordCache:
    """A direct-mapped cache, about 70 MB by default. A collision evicts the old entry; keys are compared exactly."""

    def __init__(self, max_id: int, n_slots: int = DEFAULT_CACHE_SLOTS):
        self._keys = np.zeros((n_slots, len(_HASH_MULTIPLIERS)), np.uint64)
        self._counted_ids = np.zeros(
            (n_slots, 1 + _MAX_IDS_PER_WORD), np.min_scalar_type(max_id)
        )

    def get(self, keys: np.ndarray) -> pa.ListArray:
        """Return the token ids of each word, or an empty list on a cache miss."""
        slots = self._slots(keys)
        diff0, diff1, diff2 = (self._keys.take(slots, axis=0) ^ keys).T
        entries = self._counted_ids.take(slots, axis=0)
        counts = np.where(diff0 | diff1 | diff2, 0, entries[:, 0]).astype(np.int64)
        indices = concat_ranges(np.arange(len(keys)) * entries.shape[1] + 1, counts)
        return pack_lists(counts, entries.take(indices).astype(np.int32))

    def put(self, keys: np.ndarray, ids: pa.ListArray) -> None:
        """Cache the words that fit in a key and have at most ``_MAX_IDS_PER_WORD`` token ids."""
        counts, values = unpack_lists(ids)
        cacheable = np.flatnonzero(
            (keys.view(np.uint8)[:, -1] < _KEY_BYTES) & (counts <= _MAX_IDS_PER_WORD)
        )
        slots, first_indices = np.unique(
            self._slots(keys[cacheable]), return_index=True
        )
        selected = cacheable[first_indices]
        padded = values.take(
            start_offsets(counts)[selected, None] + np.arange(_MAX_IDS_PER_WORD),
            mode="clip",
        )
        self._keys[slots], self._counted_ids[slots] = keys[selected], np.column_stack(
            [counts[selected], padded]
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys @ _HASH_MULTIPLIERS >> np.uint64(32)).astype(np.intp) * len(
            self._keys
        ) >> 32
