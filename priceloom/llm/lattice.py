"""Subword segmentation lattices, marginalized with the forward-backward algorithm."""

from collections.abc import Sequence
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from priceloom.llm.batches import flatten_binary_array, run_offsets


class PieceFinder:
    """Aho-Corasick matcher that finds all vocabulary pieces in a buffer of space-prefixed words."""

    def __init__(self, pieces: Sequence[bytes]):
        self.sizes = np.fromiter(map(len, pieces), np.int64)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(pieces):
            if b" " not in piece[1:]:
                self._automaton.add_word(piece.decode("latin-1"), piece_id)
        self._automaton.make_automaton()

    def find(self, data: np.ndarray) -> np.ndarray:
        """Return a (2, n) array of matches: inclusive end offsets in ascending order, and their piece IDs."""
        matches = self._automaton.iter(data.tobytes().decode("latin-1"))
        return np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T


class Lattice:
    """Segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, finder: PieceFinder, words: pa.Array):
        data, offsets = flatten_binary_array(
            pc.binary_replace_slice(words.cast(pa.large_binary()), 0, 0, " ")
        )
        match_ends, self.pieces = finder.find(data)
        word_ids = np.arange(len(words))
        self.words = np.repeat(word_ids, np.diff(offsets))[match_ends]
        self._starts = offsets[:-1] + word_ids
        self._ends = offsets[1:] + word_ids
        self._heads = match_ends + 1 + self.words
        self._tails = self._heads - finder.sizes[self.pieces]
        self._node_count = len(data) + len(words)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over segmentations, per column of `log_probabilities`."""
        return self._sweep(self._starts, self._tails, self._heads, log_probabilities)[
            self._ends
        ]

    def edge_shares(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each edge's posterior probability given its word, for one vector of piece log probabilities."""
        log_probabilities = log_probabilities.astype(float)
        forward = self._sweep(self._starts, self._tails, self._heads, log_probabilities)
        backward = self._sweep(self._ends, self._heads, self._tails, log_probabilities)
        log_joint = (
            forward[self._tails]
            + log_probabilities[self.pieces]
            + backward[self._heads]
        )
        return np.exp(log_joint - forward[self._ends][self.words])

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of path scores from a word's origin to each of its nodes, vectorized across words."""
        log_sums = np.zeros((self._node_count, *weights.shape[1:]), weights.dtype)
        depths = np.abs(targets - origins[self.words])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        pieces = self.pieces[order]
        for start, end in pairwise(run_offsets(depths[order]).tolist()):
            group_starts = run_offsets(targets[start:end])[:-1]
            incoming_scores = log_sums.take(sources[start:end], axis=0) + weights.take(
                pieces[start:end], axis=0
            )
            log_sums[targets[start + group_starts]] = np.logaddexp.reduceat(
                incoming_scores, group_starts
            )
        return log_sums
