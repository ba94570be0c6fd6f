"""A compact, read-only map from 128-bit hashes to counts, backed by a minimal perfect hash.

Uses BBHash (Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets",
2017). Keys are hashed into a bit array; collision-free keys set their bit, and colliding keys are
rehashed into a smaller array at the next level. A key's slot is its rank, the number of set bits
before its own, so n keys map to exactly the slots 0 to n - 1, using about 3.3 bits per key.

Keys are arrays of shape (n, 2) of unsigned 64-bit integers.
"""

import numpy as np

from logscope.llm.arrays import sizes_to_offsets, mix64

# Names and dtypes of the arrays that back a table.
ARRAY_DTYPES = {
    "levels": np.int64,
    "bits": np.uint64,
    "fingerprints": np.uint64,
    "counts": np.uint32,
}
MAX_COUNT = 2**32 - 1

_BITS_PER_KEY = 2


class CountTable:
    """Counts for a fixed set of keys, using about 12.4 bytes per key.

    An unknown key may also hash to a slot. Each slot stores a 64-bit fingerprint to reject these
    false positives.
    """

    def __init__(
        self,
        levels: np.ndarray,
        bits: np.ndarray,
        fingerprints: np.ndarray,
        counts: np.ndarray,
    ):
        self.levels = levels
        self.bits = bits
        self.fingerprints = fingerprints
        self.counts = counts
        self._set_before = sizes_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> "CountTable":
        """Build a table from distinct keys, capping counts at `MAX_COUNT`."""
        levels = []
        bits = [np.zeros(0, np.uint64)]
        remaining_keys = keys
        while len(remaining_keys):
            size = 64 * (_BITS_PER_KEY * len(remaining_keys) // 64 + 1)
            positions = _hash_to_slots(remaining_keys, len(levels), size)
            collision_free = np.bincount(positions, minlength=size) == 1
            if not collision_free.any() and len(
                np.unique(remaining_keys, axis=0)
            ) < len(remaining_keys):
                raise ValueError("The keys of a perfect hash must be distinct")
            levels.append(size)
            bits.append(np.packbits(collision_free, bitorder="little").view(np.uint64))
            remaining_keys = remaining_keys[~collision_free[positions]]

        zeroed_arrays = np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.uint32)
        table = cls(np.array(levels, np.int64), np.concatenate(bits), *zeroed_arrays)
        slots = table.slots(keys)
        table.fingerprints[slots] = keys[:, 1]
        table.counts[slots] = np.minimum(counts, MAX_COUNT)
        return table

    @classmethod
    def from_bytes(cls, buffers: dict[str, bytes]) -> "CountTable":
        """Deserialize the output of `to_bytes`, ignoring any extra entries."""
        return cls(
            **{
                name: np.frombuffer(buffers[name], dtype)
                for name, dtype in ARRAY_DTYPES.items()
            }
        )

    def to_bytes(self) -> dict[str, bytes]:
        """Serialize each array listed in `ARRAY_DTYPES`."""
        return {name: getattr(self, name).tobytes() for name in ARRAY_DTYPES}

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot each key hashes to, or -1 if there is none."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (offset, size) in enumerate(
            zip(sizes_to_offsets(self.levels), self.levels)
        ):
            word, bit = np.divmod(
                offset + _hash_to_slots(keys[pending], level, size), 64
            )
            bit_mask = np.uint64(1) << bit.astype(np.uint64)
            found = self.bits[word] & bit_mask != 0
            lower_bits = self.bits[word[found]] & (bit_mask[found] - np.uint64(1))
            slots[pending[found]] = self._set_before[word[found]] + np.bitwise_count(
                lower_bits
            )
            pending = pending[~found]
        return slots

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if it is not in the table."""
        slots = self.slots(keys)
        counts = np.zeros(len(keys), np.int64)
        candidates = np.flatnonzero(slots >= 0)
        matches = candidates[
            self.fingerprints[slots[candidates]] == keys[candidates, 1]
        ]
        counts[matches] = self.counts[slots[matches]]
        return counts


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
    return (hashes % np.uint64(size)).astype(np.int64)
