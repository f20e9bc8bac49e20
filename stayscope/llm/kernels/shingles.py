"""Word shingle hashing."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from stayscope.llm.kernels.arrays import sizes_to_offsets

# Use the same seed as Spark's `xxhash64` so that shingle hashes match those computed in SQL.
_SEED = 42


def _hash_text_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    # On bytes, `lower` only affects A-Z and `split` only splits on ASCII whitespace.
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), np.uint64
    )


def shingle_hashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return the XXH64 hash of every space-joined shingle of `shingle_words` words in each non-null binary text.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    hashes = [_hash_text_shingles(text, shingle_words) for text in texts.to_pylist()]
    offsets = sizes_to_offsets(np.fromiter(map(len, hashes), np.int64))
    return pa.LargeListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.uint64), *hashes]).view(np.int64)
    )
