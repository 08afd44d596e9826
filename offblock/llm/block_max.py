"""Block-max inverted index for exact top-k search over sparse vectors with dynamic pruning.

Examples are split into blocks, and the index stores each term's maximum weight per block (Ding and Suel,
2011). These maxima give an upper bound on a query's score within a block. Blocks are scored in
descending order of upper bound until all remaining bounds are below the k-th best score.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from offblock.llm.arrays import offsets_to_segment_ids, concat_ranges, run_offsets


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format: ``offsets`` delimits each row's ascending ``terms`` and positive ``values``."""

    terms: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.offsets[index], self.offsets[index + 1])
        return self.terms[entries], self.values[entries]

    def only(self, row_mask: np.ndarray, term_mask: np.ndarray) -> SparseRows:
        """Filter rows and terms by boolean masks. Rows are reindexed; term ids are preserved."""
        row_ids = offsets_to_segment_ids(self.offsets)
        entry_mask = row_mask[row_ids] & term_mask[self.terms]
        offsets = np.searchsorted(
            row_ids[entry_mask], [*np.flatnonzero(row_mask), self.count]
        )
        return SparseRows(self.terms[entry_mask], self.values[entry_mask], offsets)


@dataclass(frozen=True)
class BlockMaxIndex:
    """Postings sorted by term and example. A *segment* holds the postings for one term in one block."""

    block_size: int
    examples: np.ndarray
    weights: np.ndarray
    segment_offsets: np.ndarray
    segment_blocks: np.ndarray
    segment_maxima: np.ndarray
    term_offsets: np.ndarray

    @classmethod
    def of(
        cls, vectors: SparseRows, n_terms: int, block_size: int = 32
    ) -> BlockMaxIndex:
        """Index vectors by row number. Bounds are tightest when similar vectors are adjacent."""
        order = np.argsort(vectors.terms, kind="stable")
        terms = vectors.terms[order]
        examples = offsets_to_segment_ids(vectors.offsets)[order]
        weights = vectors.values[order]
        offsets = run_offsets(terms, examples // block_size)
        starts = offsets[:-1]
        term_offsets = np.searchsorted(terms[starts], np.arange(n_terms + 1))
        maxima = np.maximum.reduceat(weights, starts)
        return cls(
            block_size,
            examples,
            weights,
            offsets,
            examples[starts] // block_size,
            maxima,
            term_offsets,
        )

    def search(
        self, terms: np.ndarray, values: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of up to k examples with the highest positive dot product. Lower ids win ties."""
        starts = self.term_offsets[terms]
        counts = self.term_offsets[terms + 1] - starts
        segments = concat_ranges(starts, counts)
        query_weights = np.repeat(values, counts)
        blocks = self.segment_blocks[segments]
        # Bounds and scores are summed in the same order, so rounding cannot push a bound below a score.
        bounds = np.bincount(blocks, query_weights * self.segment_maxima[segments])

        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        threshold = 0.0
        batch_size = k
        while len(pending := np.flatnonzero((bounds > 0) & (bounds >= threshold))):
            selected = np.zeros(len(bounds), bool)
            selected[pending[np.argsort(-bounds[pending])[:batch_size]]] = True
            batch_ids, batch_scores = self._score(
                segments[selected[blocks]], query_weights[selected[blocks]]
            )
            eligible = batch_scores >= threshold
            ids = np.concatenate([ids, batch_ids[eligible]])
            scores = np.concatenate([scores, batch_scores[eligible]])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores, bounds[selected], batch_size = (
                ids[top_k],
                scores[top_k],
                0,
                4 * batch_size,
            )
            threshold = scores[-1] if len(ids) == k else 0.0
        return ids, scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = self.segment_offsets[segments]
        counts = self.segment_offsets[segments + 1] - starts
        postings = concat_ranges(starts, counts)
        scores = np.bincount(
            self.examples[postings],
            np.repeat(query_weights, counts) * self.weights[postings],
        )
        examples = np.flatnonzero(scores > 0)
        return examples, scores[examples]
