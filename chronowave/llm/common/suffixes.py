"""An in-memory suffix array over the tokens of a single task."""

import numpy as np

from chronowave.llm.common.arrays import run_start_mask


class SuffixArray:
    """The suffixes of a token stream, sorted by their first ``depth`` tokens.

    ``order`` holds the suffix start positions in sorted order. ``interval`` holds the dense rank at
    each position, so suffixes with the same first ``depth`` tokens share a value. The array is built
    by prefix doubling, and the ranks from every round are kept to answer longest common prefix (LCP)
    queries in a logarithmic number of steps.
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        self._rounds: list[tuple[int, np.ndarray]] = []
        num_tokens, prefix_length = len(tokens), 1
        self._sort(tokens, prefix_length)
        while prefix_length < depth:
            step = min(prefix_length, depth - prefix_length)
            keys = self.interval.astype(np.int64) * (num_tokens + 1)
            keys[: max(num_tokens - step, 0)] += self.interval[step:]
            prefix_length += step
            self._sort(keys, prefix_length)

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of distinct suffixes, exact up to ``depth``."""
        lcp = np.zeros(len(left), np.int64)
        for prefix_length, ranks in reversed(self._rounds):
            lcp += (ranks[left + lcp] == ranks[right + lcp]) * prefix_length
        return lcp

    def _sort(self, keys: np.ndarray, prefix_length: int) -> None:
        self.order = np.argsort(keys)
        # The extra trailing rank, 0, is the end-of-stream sentinel.
        ranks = np.zeros(len(keys) + 1, np.int32)
        ranks[self.order] = np.cumsum(run_start_mask(keys[self.order]))
        self.interval = ranks[:-1]
        self._rounds.append((prefix_length, ranks))
