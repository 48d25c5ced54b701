"""Task-local steps of the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count

import numpy as np

from starhouse.llm.arrays import RaggedArray, dense_ranks, mix64

Probability = float | np.ndarray

_SKETCH_SAMPLE_SIZE = 4096


@dataclass(frozen=True)
class ChosenPath:
    """Random trees in which sets with a Jaccard similarity of ``percent`` tend to collide.

    Each set is sketched as ``tokens`` MinHash values. Each node samples a few sketch coordinates
    and routes a set to one child per coordinate, keyed by the set's token at that coordinate. The
    number of trees achieves ``recall`` for a pair exactly at the threshold, even if its nodes only
    become small at ``depth``. Most nodes become small much earlier, and more similar pairs have
    higher recall. Nodes that remain large are split further using ``regrowth``, which maintains
    ``recall`` at any depth.
    """

    percent: int = 80
    recall: float = 0.99
    depth: int = 12
    tokens: int = 128
    seed: int = 0

    @property
    def fanout(self) -> float:
        """Coordinates per node, set so that a pair at the threshold shares one child on average."""
        return 100 / self.percent

    @property
    def trees(self) -> int:
        """The number of independent trees."""
        return max(
            1, math.ceil(math.log(1 - self.recall, max(self.loss(self.depth), 1e-300)))
        )

    @property
    def fewest_matches(self) -> float:
        """Minimum matching tokens for a candidate pair: 4.5 standard deviations below the mean."""
        threshold = self.percent / 100
        return self.tokens * threshold - 4.5 * math.sqrt(
            self.tokens * threshold * (1 - threshold)
        )

    def loss(self, depth: int) -> float:
        """Return the probability that one tree misses a pair at the threshold by ``depth``."""
        return self._loss_above(0.0, depth, self.percent / 100)

    def regrowth(
        self, initial_levels: int, levels: int
    ) -> Iterator[tuple[ChosenPath, int]]:
        """Yield a reseeded instance and trees per node for each further step of ``levels`` levels.

        Steps start below ``initial_levels``. Any fixed number of trees eventually misses a pair,
        and sooner if its sketches happen to share few tokens. Each step therefore recomputes the
        sketches and starts enough trees in every node that ``n`` steps consume at most
        ``n / (n + 2)`` of the remaining false-negative budget allowed by ``recall``.
        """
        steps = [(self.trees, initial_levels)]
        miss_prob = self._total_loss(steps)
        miss_budget = 1 - self.recall - miss_prob
        if miss_budget <= 0:
            raise ValueError(
                f"{self.trees} trees cannot hold the recall; choose more depth."
            )
        for step in count(1):
            max_miss_prob = miss_prob + miss_budget * step / (step + 2)
            num_trees = next(
                n
                for n in count(1)
                if self._total_loss([*steps, (n, levels)]) <= max_miss_prob
            )
            steps.append((num_trees, levels))
            yield replace(self, seed=self.seed + step), num_trees

    def _total_loss(self, steps: Sequence[tuple[int, int]]) -> float:
        """Estimate the probability that the ``(trees, levels)`` steps miss a pair at the threshold.

        Trees within a step share their sketches, so this averages over sampled token match counts.
        """
        rng, miss_prob = np.random.default_rng(0), 0.0
        matches = rng.binomial(
            self.tokens, self.percent / 100, (len(steps), _SKETCH_SAMPLE_SIZE)
        )
        for (num_trees, levels), step_matches in zip(steps[::-1], matches[::-1]):
            miss_prob = (
                self._loss_above(miss_prob, levels, step_matches / self.tokens)
                ** num_trees
            )
        return float(np.mean(miss_prob))

    def _loss_above(
        self, miss_prob: Probability, levels: int, match_rate: Probability
    ) -> Probability:
        """Propagate ``miss_prob`` up the tree by ``levels``, given the token ``match_rate``."""
        int_fanout, frac_fanout = divmod(self.fanout, 1)
        for _ in range(levels):
            child_miss_prob = 1 - match_rate * (1 - miss_prob)
            miss_prob = child_miss_prob**int_fanout * (
                1 - frac_fanout + frac_fanout * child_miss_prob
            )
        return miss_prob

    def sketch(self, sets: RaggedArray) -> np.ndarray:
        """Compute a row of 16-bit MinHash tokens for each set of hashes."""
        high_bits = (sets.values >> 32).astype(np.uint32)
        permuted = RaggedArray(np.empty_like(high_bits), sets.offsets)
        multipliers = np.random.default_rng(self.seed).integers(
            0, 1 << 32, self.tokens, np.uint32
        )
        min_hashes = np.empty((sets.size, self.tokens), np.uint32)
        for coordinate, multiplier in enumerate(multipliers | 1):
            np.multiply(high_bits, multiplier, out=permuted.values)
            min_hashes[:, coordinate] = permuted.reduce(np.minimum)
        return mix64(min_hashes).astype(np.uint16)

    def roots(self) -> list[int]:
        """Return the root node id of each tree."""
        return (
            np.random.default_rng([self.seed, 1])
            .integers(0, 1 << 63, self.trees)
            .tolist()
        )

    def branch(
        self, sketches: np.ndarray, nodes: np.ndarray, levels: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route each sketch ``levels`` down from its node. Return row indices and new node ids."""
        rows = np.arange(len(nodes))
        nodes = nodes.view(np.uint64)
        for _ in range(levels):
            children = []
            for slot in range(math.ceil(self.fanout)):
                hashes = mix64(nodes + np.uint64(slot))
                sampled = np.flatnonzero(
                    (hashes >> 40) < (self.fanout - slot) * (1 << 24)
                )
                tokens = sketches[
                    rows[sampled], (hashes[sampled] % self.tokens).astype(np.int64)
                ]
                children.append((rows[sampled], mix64(hashes[sampled] + tokens)))
            rows, nodes = map(np.concatenate, zip(*children))
        return rows, nodes.view(np.int64)

    def screen(self, leaves: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        """Compare sketches pairwise within each run of equal ``leaves``; return component labels.

        Each pass compares every row with the one ``offset`` rows ahead, unless already connected.
        """
        labels = rows = np.arange(len(leaves))
        for offset in range(1, len(leaves)):
            rows = rows[rows + offset < len(leaves)]
            rows = rows[leaves[rows + offset] == leaves[rows]]
            if not len(rows):
                break
            candidates = rows[labels[rows] != labels[rows + offset]]
            is_match = (sketches[candidates] == sketches[candidates + offset]).sum(
                axis=1
            ) >= self.fewest_matches
            labels = union_components(
                labels, candidates[is_match], candidates[is_match] + offset
            )
        return labels

    def confirm(self, sets: RaggedArray) -> np.ndarray:
        """Label each set with the lowest index in its component, using exact Jaccard similarity.

        A graph search starts from each unlabelled set and compares only against unvisited sets.
        """
        element_ids = dense_ranks(sets.values)
        encoded = RaggedArray(element_ids, sets.offsets)
        sizes = sets.lengths
        shared = encoded.keep(np.bincount(element_ids)[element_ids] > 1)
        labels = np.arange(sets.size)
        in_current = np.zeros(len(element_ids), bool)
        # Prune sets that share too few elements with the others to reach the threshold.
        unvisited = np.flatnonzero(100 * shared.lengths >= self.percent * sizes)
        remaining, frontier = shared.take(unvisited), []
        while len(unvisited):
            current = frontier.pop() if frontier else unvisited[0]
            in_current[shared.at(current)] = True
            overlap = RaggedArray(
                in_current[remaining.values], remaining.offsets
            ).reduce(dtype=np.int64)
            in_current[shared.at(current)] = False
            union = sizes[current] + sizes[unvisited] - overlap
            is_similar = (100 * overlap >= self.percent * union) & (
                unvisited != current
            )
            labels[unvisited[is_similar]] = labels[current]
            frontier.extend(unvisited[is_similar])
            if is_similar.any() or unvisited[0] == current:
                unvisited = unvisited[~is_similar & (unvisited != current)]
                remaining = shared.take(unvisited)
        return labels


def union_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the components of row pairs. Input and output labels are each component's first row."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
