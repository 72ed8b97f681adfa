"""Term frequencies per text. Terms are lowercase words and their prefixes, used as crude stems."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetrail.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_parent_indices,
    runs,
)

# Every word has the zero-length stem, so this term's frequency is the text's word count.
ANY_WORD = ""
STEM_LENGTHS = (0, 4, 5, 6, 7)

_WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"


def count_terms(
    texts: pa.StringArray, vocabulary: pa.StringArray | None = None
) -> tuple[pa.StringArray, pa.ListArray, pa.ListArray]:
    """Return the vocabulary, each text's term ids in ascending order, and their counts.

    If no vocabulary is given, it is built from the texts. Terms are extracted once per distinct
    whitespace-delimited token.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    dict_encoded = token_lists.flatten().dictionary_encode()
    word_lists = pc.split_pattern_regex(
        pc.utf8_lower(dict_encoded.dictionary), _WORD_SEPARATOR_PATTERN
    )
    token_indices, terms = _extract_terms(word_lists)
    if vocabulary is None:
        vocabulary = terms.unique()
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    in_vocab_indices = np.flatnonzero(term_ids >= 0)
    in_vocab_indices = in_vocab_indices[
        np.argsort(token_indices[in_vocab_indices], kind="stable")
    ]
    term_ids_by_token = to_list_array(
        term_ids[in_vocab_indices],
        np.bincount(token_indices[in_vocab_indices], minlength=len(word_lists)),
    )

    flat_term_ids, lengths = flatten_lists(term_ids_by_token.take(dict_encoded.indices))
    text_indices = np.repeat(
        lengths_to_parent_indices(token_lists.value_lengths().to_numpy()), lengths
    )
    text_term_keys = np.sort(text_indices.astype(np.int64) << 32 | flat_term_ids)
    starts, counts = runs(text_term_keys)
    lengths = np.bincount(text_term_keys[starts] >> 32, minlength=len(texts))
    term_ids_by_text = to_list_array(text_term_keys[starts].astype(np.int32), lengths)
    return vocabulary, term_ids_by_text, to_list_array(counts.astype(np.int32), lengths)


def _extract_terms(word_lists: pa.ListArray) -> tuple[np.ndarray, pa.StringArray]:
    """Extract words and their stems as parallel arrays of parent list indices and terms."""
    parent_indices = lengths_to_parent_indices(word_lists.value_lengths().to_numpy())
    words = word_lists.flatten()
    lengths = pc.utf8_length(words).to_numpy()
    term_groups = [(parent_indices[lengths > 0], words.filter(lengths > 0))] + [
        (
            parent_indices[lengths > stem_length],
            pc.utf8_slice_codeunits(
                words.filter(lengths > stem_length), 0, stem_length
            ),
        )
        for stem_length in STEM_LENGTHS
    ]
    return np.concatenate([indices for indices, _ in term_groups]), pa.concat_arrays(
        [terms for _, terms in term_groups]
    )
