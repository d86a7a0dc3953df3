"""Word shingle hashing and locality-sensitive hashing (LSH) banding of signatures."""

import math

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
SIMILARITY = 0.8


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_odd_multipliers(count: int) -> np.ndarray:
    """Generate deterministic pseudorandom odd numbers to permute hashes or combine them in order."""
    return splitmix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


_SHINGLE_MULTIPLIERS = generate_odd_multipliers(SHINGLE_WORDS)


def concat_aranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each count: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    return np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)


def words_of(text: str) -> list[bytes]:
    """Lowercase the text and split it on ASCII whitespace."""
    return text.lower().encode().split()


def hash_shingles(words: list[bytes]) -> np.ndarray:
    """Hash each five-word shingle, in order. An input of one to four words is a single shingle."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    return splitmix64(np.correlate(hashes, _SHINGLE_MULTIPLIERS[: len(words)]))


class Banding:
    """LSH banding: signatures of ``size`` hashes collide if all ``rows`` of any band match."""

    def __init__(self, bands: int, rows: int):
        self.bands = bands
        self.rows = rows
        self.size = bands * rows
        self._factors = generate_odd_multipliers(self.size)

    @classmethod
    def tuned(
        cls, similarity: float, recall: float, max_hashes: int = 128
    ) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at the given ``similarity``."""
        if not (0 < similarity <= 1 and 0 < recall < 1):
            raise ValueError("similarity must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            match_prob = similarity**rows
            bands = (
                math.log1p(-recall) / math.log1p(-match_prob)
                if 0 < match_prob < 1
                else 1
            )
            if match_prob and math.ceil(bands) * rows <= max_hashes:
                return cls(math.ceil(bands), rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach that recall at that similarity"
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit bucket id per band for each signature along the last axis."""
        weighted = signatures * self._factors
        by_band = weighted.reshape(*signatures.shape[:-1], self.bands, self.rows)
        return by_band.sum(axis=-1).view(np.int64)
