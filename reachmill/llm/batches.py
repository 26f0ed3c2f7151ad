"""Arrow and NumPy helpers for the text batches that Spark passes to Python workers."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# A chunk's intermediate arrays take roughly 30x the memory of its texts.
CHUNK_BYTES = 1024 * 1024


class TokenizedBatch(NamedTuple):
    """Concatenated tokens of a batch of texts, encoded as indices into a shared vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    per_text: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, each at most `max_bytes` long excluding its last text.

    Python workers are reused across tasks, so unused memory is released to the OS after the last chunk.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(start_offsets(sizes) // max_bytes)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:stop]
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, i.e. the exclusive prefix sum of `lengths`."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def dictionary_encode_lists(lists: pa.Array, mask: pa.Array) -> TokenizedBatch:
    """Flatten lists of strings and dictionary-encode the elements selected by `mask`."""
    encoded = lists.flatten().filter(mask).dictionary_encode()
    list_ids = pc.list_parent_indices(lists).filter(mask).to_numpy()
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.bincount(list_ids, minlength=len(lists)),
    )


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Lowercase A-Z and tokenize on ASCII whitespace. A null text yields no tokens."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    return dictionary_encode_lists(tokens, pc.not_equal(tokens.flatten(), ""))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def extend(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next item's hash to get the hash of the extended sequence."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15) + item_hashes
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def compressed(text: Column) -> Column:
    """Compress text into Zstandard frames, a third smaller than with shuffle compression. Null is treated as empty."""

    def compress(texts: pa.Array) -> pa.Array:
        encoded = (
            texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        return pa.array(
            map(zstandard.ZstdCompressor(level=1).compress, encoded), pa.binary()
        )

    return arrow_udf(compress, "binary")(text)


def decompress_texts(frames: pa.ChunkedArray) -> pa.Array:
    """Decompress the Zstandard frames produced by `compressed` back into strings."""
    texts = map(zstandard.ZstdDecompressor().decompress, frames.to_pylist())
    return pa.array(texts, pa.large_binary()).view(pa.large_string())
