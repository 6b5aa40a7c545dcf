"""CRC-32C of byte strings, computed with numpy on whole chunks at a time."""

from __future__ import annotations

import numpy as np

# The Castagnoli polynomial, bits reversed.
POLYNOMIAL = 0x82F63B78
CHUNK = 1024


def _tables() -> np.ndarray:
    """Row ``i``: what each byte at place ``i`` of a chunk leaves in the register at the chunk's end."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = (last >> 1) ^ np.where(last & 1, np.uint32(POLYNOMIAL), np.uint32(0))
    rows = [last]
    while len(rows) < CHUNK:
        rows.append(last[rows[-1] & 255] ^ (rows[-1] >> 8))
    return np.stack(rows[::-1])


_TABLE = _tables().ravel()
_PLACES = np.arange(CHUNK, dtype=np.int32) * 256
# A register carried into a chunk acts like bytes added to the chunk's first four.
_FIRST, _SECOND, _THIRD, _FOURTH = (_TABLE[i * 256:(i + 1) * 256].tolist() for i in range(4))


def crc32c(data: bytes) -> int:
    """The checksum of at least four bytes."""
    values = np.frombuffer(data, np.uint8).astype(np.int32)
    values[:4] ^= 255
    head = len(values) % CHUNK
    # Zeros before the data leave an empty register empty, so the short chunk comes first.
    register = int(np.bitwise_xor.reduce(_TABLE[values[:head] + _PLACES[CHUNK - head:]])) if head else 0
    for part in np.bitwise_xor.reduce(_TABLE[values[head:].reshape(-1, CHUNK) + _PLACES], axis=1).tolist():
        register = (part ^ _FIRST[register & 255] ^ _SECOND[register >> 8 & 255]
                    ^ _THIRD[register >> 16 & 255] ^ _FOURTH[register >> 24])
    return register ^ 0xFFFFFFFF


def masked(checksum: int) -> int:
    """The checksum as stored beside its data, so that checksums of stored checksums stay useful."""
    return ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF
