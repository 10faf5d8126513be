"""Convert a batch of texts into sets of hashed word shingles within a single task."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from earmark.llm.arrays import combine_hash, find_run_bounds, start_offsets


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``width`` words.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words produces one shingle, and a text with no words produces none.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = parts.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    word_counts = np.bincount(
        pc.list_parent_indices(parts).filter(is_word), minlength=len(texts)
    )
    encoded = words.filter(is_word).cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = pd.util.hash_array(vocabulary, categorize=False)[
        encoded.indices.to_numpy()
    ]
    shingles = _hash_windows(word_hashes, width)
    sets = []
    for start, count in zip(start_offsets(word_counts), word_counts):
        if count >= width:
            text_shingles = np.sort(shingles[start : start + count - width + 1])
        else:
            text_shingles = _hash_windows(
                word_hashes[start : start + count], max(count, 1)
            )
        sets.append(text_shingles[find_run_bounds(text_shingles)[0]])
    return sets


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    state = np.ones(max(len(hashes) - width + 1, 0), dtype=np.uint64)
    for offset in range(width):
        state = combine_hash(state, hashes[offset : offset + len(state)])
    return state.view(np.int64)
