"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from pricetrail.llm.arrays import lengths_to_offsets, lengths_to_parent_indices

# The 64-bit golden ratio constant, an odd multiplier with good bit mixing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(
    texts: pa.StringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the set sizes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    produces one shingle; a null text or one with no words produces none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    dict_encoded = word_lists.flatten().dictionary_encode()
    distinct_words = dict_encoded.dictionary.cast(pa.binary())
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words.to_numpy(False)), np.uint64
    )
    word_ids = dict_encoded.indices.to_numpy()
    is_word = (pc.binary_length(distinct_words).to_numpy() > 0)[word_ids]
    text_indices = lengths_to_parent_indices(word_lists.value_lengths().to_numpy())[
        is_word
    ]
    word_counts = np.bincount(text_indices, minlength=len(texts))

    # Zero-pad each text so that shingles do not cross text boundaries.
    padding = width - 1
    starts = lengths_to_offsets(word_counts + padding)
    padded_hashes = np.zeros(starts[-1] + padding, dtype=np.uint64)
    padded_hashes[np.arange(len(text_indices)) + text_indices * padding] = word_hashes[
        word_ids[is_word]
    ]
    shingles = np.zeros(starts[-1], dtype=np.uint64)
    for offset in range(width):
        shingles += padded_hashes[offset : offset + starts[-1]]
        shingles *= _MULTIPLIER
        shingles ^= shingles >> np.uint64(32)

    shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
    sorted_per_text = (
        np.sort(shingles[start : start + n]) for start, n in zip(starts, shingle_counts)
    )
    sorted_shingles = np.concatenate([shingles[:0], *sorted_per_text])
    text_indices = lengths_to_parent_indices(shingle_counts)
    is_first = np.ones(len(sorted_shingles), dtype=bool)
    is_first[1:] = (sorted_shingles[1:] != sorted_shingles[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return sorted_shingles[is_first], np.bincount(
        text_indices[is_first], minlength=len(texts)
    )
