"""Directory of an extendible hash index, mapping key ranges to buckets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

# Caps the directory at 2**24 five-byte slots, enough to index 256 TB with 16 MB buckets.
# Beyond that, buckets exceed their size limit instead of splitting.
MAX_DEPTH = 24


@dataclass(frozen=True)
class HashDirectory:
    """Extendible hash directory with one slot per ``depth``-bit key prefix.

    Each slot stores its bucket's local depth and the generation in which the bucket was last
    written (0 if never). A bucket of local depth d holds all keys with the same d-bit prefix.
    Its id is that prefix with a leading 1 bit, so bucket b splits into 2b and 2b + 1.
    """

    local_depths: np.ndarray = field(default_factory=lambda: np.zeros(1, np.uint8))
    generations: np.ndarray = field(default_factory=lambda: np.zeros(1, "<i4"))

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits used to select a slot."""
        return len(self.local_depths).bit_length() - 1

    def buckets_of(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the bucket id for each key."""
        return self._buckets_at(self._slots(keys))

    def generations_of(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the generation that stores each key's bucket."""
        return self.generations[self._slots(keys)]

    def rewritten(self, buckets: np.ndarray, generation: int) -> HashDirectory:
        """Return a new directory with ``buckets`` assigned to ``generation``."""
        new_generations = np.where(
            self._points_to(buckets), generation, self.generations
        )
        return HashDirectory(self.local_depths, new_generations)

    def split(self, buckets: np.ndarray, load_factors: np.ndarray) -> HashDirectory:
        """Split buckets recursively until each load factor is at most 1, assuming even splits.

        The directory doubles whenever a bucket that must split has only one slot.
        """
        needs_split = (load_factors > 1) & (buckets < 2**MAX_DEPTH)
        buckets = buckets[needs_split]
        load_factors = load_factors[needs_split]
        if not len(buckets):
            return self
        resized = self
        if buckets.max() >= 2**self.depth:
            resized = HashDirectory(
                np.repeat(self.local_depths, 2), np.repeat(self.generations, 2)
            )
        updated = HashDirectory(
            resized.local_depths + resized._points_to(buckets), resized.generations
        )
        return updated.split(
            np.r_[2 * buckets, 2 * buckets + 1], np.r_[load_factors, load_factors] / 2
        )

    def _slots(self, keys: Sequence[bytes]) -> np.ndarray:
        prefixes = np.array(keys, "S4").view(">u4").astype(np.int64)
        return prefixes >> (32 - self.depth)

    def _buckets_at(self, slots: np.ndarray) -> np.ndarray:
        return (slots | 1 << self.depth) >> (self.depth - self.local_depths[slots])

    def _points_to(self, buckets: np.ndarray) -> np.ndarray:
        return np.isin(self._buckets_at(np.arange(len(self.local_depths))), buckets)
