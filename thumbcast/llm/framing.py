"""Binary record format for a token sequence. All numbers are little-endian.

frame    uint64 payload length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload
payload  int64 document id | uint8 1, or 0 if the id is null | uint8 bytes per token, 2 or 4 | unsigned token ids
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np

# Masking a checksum (rotating it and adding a constant) keeps it effective on data that itself contains checksums.
MASK_DELTA = 0xA282EAD8

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<q?B")


class CorruptRecordError(ValueError):
    """Raised when a frame is truncated, fails checksum validation or does not match its index entry."""


def encode_frame(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize a document's id and token ids as one frame."""
    token_width = 2 if token_ids.max(initial=0) < 1 << 16 else 4
    payload = (
        _HEADER.pack(doc_id or 0, doc_id is not None, token_width)
        + token_ids.astype(f"<u{token_width}").tobytes()
    )
    length_bytes = _LENGTH.pack(len(payload))
    return b"".join(
        (
            length_bytes,
            _masked_checksum(length_bytes),
            payload,
            _masked_checksum(payload),
        )
    )


def decode_frames(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield the document id and token ids of each consecutive frame in ``data``, verifying checksums."""
    remaining = memoryview(data)
    while remaining:
        length_bytes, remaining = _take_verified(remaining, _LENGTH.size)
        payload, remaining = _take_verified(remaining, *_LENGTH.unpack(length_bytes))
        doc_id, has_id, token_width = _HEADER.unpack_from(payload)
        yield doc_id if has_id else None, np.frombuffer(
            payload[_HEADER.size :], f"<u{token_width}"
        )


def _masked_checksum(data: bytes | memoryview) -> bytes:
    crc = zlib.crc32(data)
    return _CHECKSUM.pack((((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF)


def _take_verified(data: memoryview, size: int) -> tuple[memoryview, memoryview]:
    end = size + _CHECKSUM.size
    if len(data) < end:
        raise CorruptRecordError("a frame is cut short")
    if data[size:end] != _masked_checksum(data[:size]):
        raise CorruptRecordError("a frame fails its checksum")
    return data[:size], data[end:]
