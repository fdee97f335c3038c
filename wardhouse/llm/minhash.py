"""Shingling, MinHash signatures, and similarity edges within a tile of documents."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import xxhash

_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    LSH banding and the signature filter are each tuned for a false negative probability of at most
    ``miss_chance`` at the threshold. The probability is far lower for more similar pairs.
    """

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5
    hashes: int = 192
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @cached_property
    def band_length(self) -> int:
        """The largest band length that satisfies ``miss_chance``, to minimise false positives."""
        lengths = range(1, self.hashes + 1)
        miss_rates = {
            r: (1 - float(self.threshold) ** r) ** (self.hashes // r) for r in lengths
        }
        return max((r for r in lengths if miss_rates[r] <= self.miss_chance), default=1)

    @cached_property
    def min_agreement(self) -> int:
        """The number of signature values that must match before two sets are compared exactly."""
        cdf, p = Fraction(0), Fraction(self.threshold)
        for n_matches in range(self.hashes + 1):
            combinations = math.comb(self.hashes, n_matches)
            cdf += combinations * p**n_matches * (1 - p) ** (self.hashes - n_matches)
            if cdf > self.miss_chance:
                break
        return n_matches

    @cached_property
    def _coefficients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Random odd coefficients: hash multipliers, hash offsets and word position multipliers."""
        rng = np.random.default_rng(self.seed)
        sizes = (self.hashes, self.hashes, self.shingle_words)
        return tuple(
            rng.integers(0, 1 << 64, size, np.uint64) | np.uint64(1) for size in sizes
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of UTF-8 text, after lowercasing A-Z.

        A text shorter than ``shingle_words`` produces one shingle, or none if it has no words.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        count = max(len(words) - self.shingle_words + 1, min(len(words), 1))
        shingle_hashes = np.zeros(count, np.uint64)
        for position, multiplier in enumerate(self._coefficients[2][: len(words)]):
            shingle_hashes += word_hashes[position : position + count] * multiplier
        shingle_hashes.sort()
        return shingle_hashes[
            np.append(True, shingle_hashes[1:] != shingle_hashes[:-1])[:count]
        ]

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash values of a set using multiply-add-shift universal hashing."""
        multipliers, offsets, _ = self._coefficients
        min_hashes = np.full(self.hashes, np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            values = (
                shingles[start : start + _SHINGLE_BATCH_SIZE, None] >> 32
            ) * multipliers
            values += offsets
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes >> 32

    def bands(self, minima: np.ndarray) -> np.ndarray:
        """Hash each band of MinHash values to a 64-bit bucket key."""
        n_used = self.hashes - self.hashes % self.band_length
        weighted = (minima * self._coefficients[0] + self._coefficients[1])[:n_used]
        return weighted.reshape(-1, self.band_length).sum(axis=1).view(np.int64)

    def spanning_links(
        self,
        shingle_sets: Sequence[np.ndarray],
        signatures: np.ndarray,
        cluster_ids: np.ndarray,
        probes: np.ndarray,
        targets: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield pairs of ``cluster_ids`` that form a spanning forest of the probe-target matches.

        ``signatures`` holds one byte per MinHash value. A pair is compared exactly only if it is
        not yet connected, enough of its shingles are shared within the tile, and enough of its
        signature values match.
        """
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = np.cumsum(sizes) - sizes
        _, codes, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        n_shared = np.add.reduceat(counts[codes] > 1, starts, dtype=np.int64)
        encoded_sets = np.split(codes, starts[1:])
        in_probe = np.zeros(len(counts), bool)
        cluster_ids = cluster_ids.copy()
        for probe in probes[
            self._reaches(n_shared[probes], n_shared[probes] + sizes[probes])
        ]:
            candidates = targets[cluster_ids[targets] != cluster_ids[probe]]
            max_overlap = np.minimum(n_shared[candidates], n_shared[probe])
            candidates = candidates[
                self._reaches(max_overlap, sizes[candidates] + sizes[probe])
            ]
            signature_matches = (signatures[candidates] == signatures[probe]).sum(
                axis=1
            )
            candidates = candidates[signature_matches >= self.min_agreement]
            if not len(candidates):
                continue
            in_probe[encoded_sets[probe]] = True
            hits = in_probe[
                np.concatenate([encoded_sets[candidate] for candidate in candidates])
            ]
            in_probe[encoded_sets[probe]] = False
            overlap = np.add.reduceat(
                hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            matched = candidates[
                self._reaches(overlap, sizes[candidates] + sizes[probe])
            ]
            root_id, *merged_ids = np.unique(
                cluster_ids[np.append(matched, probe)]
            ).tolist()
            if merged_ids:
                cluster_ids[np.isin(cluster_ids, merged_ids)] = root_id
                yield from ((merged_id, root_id) for merged_id in merged_ids)

    def _reaches(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        union = summed_sizes - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator
