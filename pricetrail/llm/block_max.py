"""Exact nearest-neighbor search by cosine similarity using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). The
maximum weight of each term in a block of examples gives an upper bound on the block's scores.
Blocks are scored in descending order of that bound until none can improve the current top k.
"""

import numpy as np

from pricetrail.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Bounds and scores are summed in different orders, so pruning allows for floating-point error.
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """Index of flattened sparse vectors with positive weights, numbered from 0 in input order."""

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        lengths: np.ndarray,
        n_terms: int,
        block_size: int = 64,
    ):
        example_ids = lengths_to_parent_indices(lengths)
        # Cluster examples by their top IDF-weighted term to keep the upper bounds tight.
        top_terms = np.full(len(lengths), n_terms)
        idf = np.log(np.count_nonzero(lengths) / np.bincount(terms)[terms])
        weight_order = np.lexsort((-weights * idf, example_ids))
        top_terms[lengths > 0] = terms[
            weight_order[lengths_to_offsets(lengths)[:-1][lengths > 0]]
        ]
        self._examples = np.argsort(top_terms, kind="stable")
        positions = np.argsort(self._examples)[example_ids]

        n_blocks = np.count_nonzero(lengths) // block_size + 1
        term_block_ids = terms.astype(np.int64) * n_blocks + positions // block_size
        posting_order = np.argsort(term_block_ids, kind="stable")
        self._block_size = block_size
        self._seats = (positions[posting_order] % block_size).astype(np.int32)
        self._weights = weights[posting_order]
        self._starts = lengths_to_offsets(
            np.bincount(term_block_ids, minlength=n_terms * n_blocks)
        )
        self._maxima = np.zeros((n_terms, n_blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, weights)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of up to `k` examples with the highest positive dot products.

        Results are sorted by descending score, with ties broken by the lower example id.
        """
        upper_bounds = weights @ self._maxima[terms]
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.empty(0, dtype=np.int64)
        top_scores = np.empty(0)
        batch_size = 4
        while len(pending_blocks):
            blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = batch_size * 4
            example_ids, scores = self._score(terms, weights, blocks)
            is_candidate = scores >= (top_scores[-1] if len(top_ids) == k else 0)
            top_ids = np.append(top_ids, example_ids[is_candidate])
            top_scores = np.append(top_scores, scores[is_candidate])
            top_indices = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_indices]
            top_scores = top_scores[top_indices]
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] + _ROUNDING_TOLERANCE >= top_scores[-1]
                ]
        return top_ids, top_scores

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        term_block_ids = (terms[:, None] * self._maxima.shape[1] + blocks).ravel()
        lengths = self._starts[term_block_ids + 1] - self._starts[term_block_ids]
        postings = concat_ranges(self._starts[term_block_ids], lengths)
        term_indices, block_indices = np.divmod(
            lengths_to_parent_indices(lengths), len(blocks)
        )
        score_indices = block_indices * self._block_size + self._seats[postings]
        scores = np.bincount(
            score_indices, weights[term_indices] * self._weights[postings]
        )
        nonzero_indices = np.flatnonzero(scores)
        block_indices, offsets = np.divmod(nonzero_indices, self._block_size)
        return (
            self._examples[blocks[block_indices] * self._block_size + offsets],
            scores[nonzero_indices],
        )
