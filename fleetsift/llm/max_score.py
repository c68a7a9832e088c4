"""Block-Max MaxScore (Turtle and Flood, 1995; Chakrabarti et al., ICDE 2011), applied one document range at a time.

The lowest score in a full heap is the entry threshold. The posting lists with the smallest upper bounds can't reach it
even when combined, so candidates come only from the other, essential lists. Block maxima from the non-essential lists
then give each candidate an upper bound, and a block is decompressed only for candidates whose bound still meets the
threshold. Pruning never skips a document that could enter the heap, so the result matches exhaustive scoring.
"""

import numpy as np

from fleetsift.llm.postings import Shard

# The first range is small because it must be scored exhaustively. Later ranges grow with the number of documents seen.
_FIRST_RANGE, _GROWTH = 128, 4


class TopKHeap:
    """The top-k documents for one query across the shards searched so far, in rank order. Smaller ids win ties."""

    def __init__(self, size: int) -> None:
        self._size, self._seen = size, 0
        self.doc_ids, self.scores = np.empty((2, 0), np.int64)

    def search(self, shard: Shard, list_ids: np.ndarray, weights: np.ndarray) -> None:
        """Search a shard and update the top k, given the query terms' posting list ids in it and their weights."""
        bounds = weights * shard.list_maxima[list_ids]
        order = np.argsort(bounds)
        list_ids = list_ids[order]
        weights = weights[order]
        cumulative_bounds = bounds[order].cumsum()
        low = 0
        while low < len(shard.doc_ids):
            high = min(
                len(shard.doc_ids), low + max(_FIRST_RANGE, _GROWTH * self._seen)
            )
            threshold = self.scores[-1] if len(self.scores) == self._size else 1
            if (pivot := np.searchsorted(cumulative_bounds, threshold)) < len(list_ids):
                doc_indices, scores = _score_candidates(
                    shard, list_ids[pivot:], weights[pivot:], low, high
                )
                doc_indices, scores = _complete(
                    shard,
                    list_ids[:pivot],
                    weights[:pivot],
                    doc_indices,
                    scores,
                    threshold,
                )
                self._add(shard.doc_ids[doc_indices], scores)
            low, self._seen = high, self._seen + high - low

    def _add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids = np.append(self.doc_ids, doc_ids)
        scores = np.append(self.scores, scores)
        top_k = np.lexsort((doc_ids, -scores))[: self._size]
        self.doc_ids, self.scores = doc_ids[top_k], scores[top_k]


def _score_candidates(
    shard: Shard, list_ids: np.ndarray, weights: np.ndarray, low: int, high: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and partial scores of documents in [low, high) with a nonzero score in the essential lists."""
    list_idx, blocks = shard.blocks_between(list_ids, low, high)
    block_idx, doc_indices, impacts = shard.decompress(blocks)
    scores = np.zeros(len(shard.doc_ids), np.int64)
    np.add.at(scores, doc_indices, impacts * weights[list_idx][block_idx])
    doc_indices = low + np.flatnonzero(scores[low:high])
    return doc_indices, scores[doc_indices]


def _complete(
    shard: Shard,
    list_ids: np.ndarray,
    weights: np.ndarray,
    doc_indices: np.ndarray,
    scores: np.ndarray,
    threshold: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Add scores from the non-essential lists (in ascending bound order), pruning candidates bounded below threshold."""
    weighted_lists = [*zip(list_ids.tolist(), weights.tolist())]
    upper_bounds = scores + sum(
        weight * shard.block_maxima[shard.blocks_at(list_id, doc_indices)]
        for list_id, weight in weighted_lists
    )
    for list_id, weight in reversed(weighted_lists):
        is_competitive = upper_bounds >= threshold
        doc_indices, upper_bounds = (
            doc_indices[is_competitive],
            upper_bounds[is_competitive],
        )
        if not len(doc_indices):
            break
        blocks = shard.blocks_at(list_id, doc_indices)
        upper_bounds -= weight * (
            shard.block_maxima[blocks] - shard.impacts_at(blocks, doc_indices)
        )
    return doc_indices, upper_bounds
