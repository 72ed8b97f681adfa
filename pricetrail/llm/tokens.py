"""Batch tokenization with a word-level cache.

Words repeat, and a byte-level BPE never merges across the start of a word. Each batch is therefore
split into words, only uncached words are tokenized, and Arrow reassembles the ids in order. The
result is identical to tokenizing each text whole. Other tokenizer types fall back to whole texts.
"""

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pricetrail.llm.arrays import to_list_array, lengths_to_offsets

_SPACE = 0x20

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)

_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 256

# Frequent words appear early, so the cache fills once and never evicts.
_MAX_CACHE_BYTES = 8 << 20


class BatchTokenizer:
    """A tokenizer loaded from a `tokenizers` JSON definition. Adds no special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._begins_word = _word_start_mask(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._known_words = pa.array([], pa.string())
        self._known_ids = self._encode_each(self._known_words)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's token count. Texts must be non-null."""
        words, text_offsets = self._cut(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy()[text_offsets])

    def _cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Return the words, each with its leading space, and each text's offset into them."""
        data, offsets = _strings_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[:-2] = (data[:-1] == _SPACE) & self._begins_word[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        return _buffers_to_strings(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        cached_words = self._known_words
        cached_ids = self._known_ids
        cache_indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy()
        is_cache_miss = cache_indices < 0
        new_words = words.filter(is_cache_miss)
        ids = pa.concat_arrays([cached_ids, self._encode_distinct(new_words)])
        if cached_words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([cached_words, new_words]),
                ids,
            )
        return ids.take(
            np.where(
                is_cache_miss,
                len(cached_words) + np.cumsum(is_cache_miss) - 1,
                cache_indices,
            )
        )

    def _encode_distinct(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words, concatenating those that start at a boundary to reduce tokenizer calls."""
        data, offsets = _strings_to_buffers(words)
        padded = np.append(data, np.uint8(0))
        starts = offsets[:-1]
        at_boundary = (padded[starts] == _SPACE) & self._begins_word[padded[starts + 1]]
        at_boundary &= np.diff(offsets) > 1

        data, offsets = _strings_to_buffers(words.filter(at_boundary))
        concatenated = _buffers_to_strings(
            data, np.append(offsets[:-1:_WORDS_PER_STRING], offsets[-1])
        )
        ids = self._encode_each(concatenated).flatten().to_numpy()
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        parts = [
            to_list_array(ids, np.diff(token_offsets)),
            self._encode_each(words.filter(~at_boundary)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(~at_boundary, kind="stable"))
        )

    def _encode_each(self, strings: pa.StringArray) -> pa.ListArray:
        parts = [pa.array([], pa.list_(pa.uint32()))]
        for start, end in pairwise(
            [*range(0, len(strings), _STRINGS_PER_CALL), len(strings)]
        ):
            batch = strings[start:end].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
            )
            parts.append(
                to_list_array(ids, np.array([len(encoding) for encoding in encodings]))
            )
        return pa.concat_arrays(parts)


def _word_start_mask(config: dict) -> np.ndarray:
    """Return a mask of the byte values for which a preceding space always starts a token."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    splits_at_words = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not (model.get("dropout") or model.get("unk_token"))
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
        and all(token["content"].isascii() for token in added_tokens)
    )
    begins_word = (np.arange(256) > _SPACE) & splits_at_words
    begins_word[
        [*_WIDE_SPACE_LEADS, *(token["content"].encode()[0] for token in added_tokens)]
    ] = False
    return begins_word


def _strings_to_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    joined = pc.binary_join(to_list_array(strings, np.array([len(strings)])), "")[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), offsets


def _buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    buffers = pa.py_buffer(offsets.astype(np.int32, copy=False)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
