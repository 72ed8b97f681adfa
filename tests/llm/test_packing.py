"""Test token ids against the reference tokenizer and packing against a naive implementation."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pricetrail.llm import packing
from pricetrail.llm.packing import PackSettings, pack_balanced, pack_documents
from pricetrail.llm.tokens import BatchTokenizer
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import row_multiset


def read_tokenizer_definition(name: str = packing.DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, packing.ID_TYPE).tolist()


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_splitting_at_word_boundaries_preserves_token_ids(name):
    rng = random.Random(1)
    parts = [
        *"    \n\t\r\x0b\x1c\x00\x85\xa0\u1680\u2003\u3000'<|.",
        "'s",
        "'ll",
        "tea",
        "É",
        "42",
    ]
    parts += ["<|endoftext|>", "茶", "\U0001fad6", "—"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4_000)]
    expected = Tokenizer.from_str(read_tokenizer_definition(name)).encode_batch(
        texts, add_special_tokens=False
    )
    tokenizer = BatchTokenizer(read_tokenizer_definition(name))
    for subset in (slice(7, 900), slice(None), slice(7, 9), slice(0, 0)):
        ids, counts = tokenizer.encode(pa.array(texts)[subset])
        assert counts.tolist() == [len(encoding) for encoding in expected[subset]]
        assert ids.tolist() == [
            token for encoding in expected[subset] for token in encoding.ids
        ]


def reference_packing(doc_tokens: list[int], settings: PackSettings) -> list[list[int]]:
    capacity = settings.capacity
    starts = np.cumsum([0, *doc_tokens]).tolist()
    pending = [
        (min(capacity, b - pos), pos)
        for a, b in zip(starts, starts[1:])
        for pos in range(a, b, capacity)
    ]
    sequences = range(-(-starts[-1] // capacity))
    costs = [0.0 for _ in sequences]
    used = [0 for _ in sequences]
    placements = []
    while pending:
        length, start = max(pending, key=lambda piece: (piece[0], -piece[1]))
        pending.remove((length, start))
        if candidates := [n for n in sequences if used[n] + length <= capacity]:
            target = min(candidates, key=costs.__getitem__)
        else:
            target = min(sequences, key=lambda n: (used[n], costs[n]))
            available = capacity - used[target]
            pending.append((length - available, start + available))
            length = available
        placements.append([start, length, target, used[target]])
        costs[target] += settings.cost(length)
        used[target] += length
    return sorted(placements)


@pytest.mark.parametrize("seed", range(5))
def test_assigns_longest_piece_to_cheapest_sequence_with_capacity(seed):
    rng = random.Random(seed)
    settings = PackSettings(capacity=32, quadratic_cost=0.25)
    doc_tokens = [rng.choice([1, 32, rng.randint(1, 90)]) for _ in range(120)]
    placements = pack_balanced(np.array(doc_tokens), settings)
    assert placements.tolist() == reference_packing(doc_tokens, settings)


def test_selects_sequence_by_attention_cost_not_length():
    # Sequence 0 holds 6 tokens at cost 36, and sequence 1 holds 8 tokens at cost 32.
    settings = PackSettings(capacity=10, linear_cost=0.0, quadratic_cost=1.0)
    assert pack_balanced(np.array([6, 4, 4, 2]), settings)[:, 2].tolist() == [
        0,
        1,
        1,
        1,
    ]


def test_packs_every_token_exactly_once_without_gaps(spark):
    rows = EDGE_CASE_DOCUMENTS + [(100 + n, generate_text(n, 7 * n)) for n in range(60)]
    docs = with_clashing_columns(create_df(spark, rows)).repartition(3)
    pieces = pack_documents(docs, settings=PackSettings(pool_bytes=300_000))
    ids_by_row = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(
        packing.with_checksums(pieces).collect(), key=lambda piece: piece.start
    ):
        ids = ids_by_row[piece.row_id, piece.doc_id, piece.doc_tokens]
        assert (piece.start, piece.ids_crc32) == (len(ids), zlib.crc32(piece.ids))
        assert piece.length == len(unpack_token_ids(piece.ids))
        ids += unpack_token_ids(piece.ids)
    for piece in pieces.collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length

    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    encoded = (
        (doc_id, [*tokenizer.encode(text or "").ids, 0]) for doc_id, text in rows
    )
    assert row_multiset(
        (*key[1:], *ids) for key, ids in ids_by_row.items()
    ) == row_multiset((doc_id, len(ids), *ids) for doc_id, ids in encoded)
    assert max(sequence_lengths.values()) == 1024
    assert sum(sequence_lengths.values()) > 0.98 * 1024 * len(sequence_lengths)


@pytest.mark.parametrize("words, length", [(2, 16), (3, 4), (15, 16)])
def test_pads_sequence_unless_length_is_power_of_two(spark, words, length):
    pieces = pack_documents(
        create_df(spark, [(1, " tea" * words)]), settings=PackSettings(16)
    )
    (sequence,) = packing.build_padded_sequences(
        pieces, 16, padding_id=70_000
    ).collect()
    assert unpack_token_ids(sequence.ids)[words:] == [0] + [70_000] * (
        length - words - 1
    )
    assert sequence.piece_lengths == [words + 1]


def test_empty_corpus_produces_no_pieces(spark):
    assert pack_documents(create_df(spark, [])).isEmpty()
