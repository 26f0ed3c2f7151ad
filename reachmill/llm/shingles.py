"""Globally ordered word shingle sets, and the prefix and overlap bounds implied by a Jaccard threshold."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reachmill.llm.batches import (
    extend,
    hash_strings,
    ranges,
    split_words,
    start_offsets,
)


@dataclass(frozen=True)
class SimilaritySpec:
    """Two texts are similar if their sets of `words`-word shingles have a Jaccard index of `percent` or more."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and the percentage must be from 1 to 100"
            )

    def prefix_length(self, size: int) -> int:
        """Return the length of the prefix that is guaranteed to share a shingle with any similar set."""
        return min(size, size - (self.percent * size + 99) // 100 + 1)

    def holds(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether sets of these sizes that share `overlap` shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_sizes - overlap)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. A text with fewer than `width` words is a single shingle.

    A shingle is encoded as a 56-bit hash below 7 high bits that decrease with its byte length. Sorting therefore
    puts the longest shingles first, which are the least likely to recur by chance.
    """
    words = split_words(texts)
    padded_sizes = words.per_text + width - 1
    starts = start_offsets(padded_sizes)
    positions = ranges(starts, words.per_text)
    total_size = int(padded_sizes.sum())
    word_hashes = np.zeros(total_size + width, np.uint64)
    word_bytes = np.zeros(total_size + width, np.int64)
    word_hashes[positions] = hash_strings(words.vocabulary)[words.ids]
    word_bytes[positions] = pc.binary_length(words.vocabulary).to_numpy()[words.ids]

    hashes = word_hashes[:total_size]
    lengths = word_bytes[:total_size]
    for shift in range(1, width):
        hashes = extend(hashes, word_hashes[shift : total_size + shift])
        lengths = lengths + word_bytes[shift : total_size + shift]
    shingles = (np.maximum(127 - lengths, 0) << 56) | (hashes >> np.uint64(8)).view(
        np.int64
    )

    stops = starts + np.maximum(
        words.per_text - width + 1, np.minimum(words.per_text, 1)
    )
    return [
        _dedupe_sorted(shingles[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def order_shingles_by_frequency(
    shingle_sets: list[np.ndarray], common_shingles: pd.DataFrame
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Move each set's common shingles to the end, in ascending order of frequency.

    Returns each reordered set with its shingles' row positions in `common_shingles` (-1 if absent).
    `common_shingles` must be indexed by shingle and sorted by frequency.
    """
    ranks = common_shingles.index.get_indexer(
        np.concatenate([np.empty(0, np.int64), *shingle_sets])
    )
    ordered, start = [], 0
    for shingles in shingle_sets:
        set_ranks = ranks[start : start + len(shingles)]
        order = np.argsort(set_ranks, kind="stable")
        ordered.append((shingles[order], set_ranks[order]))
        start += len(shingles)
    return ordered
