"""Boosted trees on log loss, grown from histograms that Spark tasks add up.

Rows stay in cached blocks, one per partition, with every feature cut into bins.
Jobs sum gradients and second derivatives by node, feature and bin; only these
sums reach the driver, which picks the best splits. Leaves take Newton steps, so
the loss of well separated classes falls by a steady factor per round.

Starting a job takes longer than summing a small block, so each job also works on
the next few trees. They are grown a level per job from such sums, as if the trees
before them were final, and looked over again in every later job. When its turn
comes, a tree is mostly right already; what is kept is always picked from sums that
follow the final trees, so looking ahead changes no result. The jobs also measure
the loss of the rounds before them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

# Log loss is taken of probabilities clipped to [SMALLEST, 1 - SMALLEST].
SMALLEST = 1e-15
# Trees that are prepared while one is finished.
AHEAD = 3


@dataclass
class Tree:
    """Nodes as lists. Rows in ``bin`` or below go to node ``left``, others to the next; leaves have left 0.

    ``examined`` has the nodes that may be split, by depth.
    """

    feature: list[int] = field(default_factory=lambda: [0])
    bin: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    value: list[float] = field(default_factory=lambda: [0.0])
    gain: list[float] = field(default_factory=lambda: [0.0])
    examined: list[int] = field(default_factory=lambda: [0])

    def split(self, node: int, feature: int, at: int, gain: float, values: list[float]) -> list[int]:
        """Split a leaf; returns its two children."""
        left = len(self.value)
        self.feature[node], self.bin[node], self.left[node], self.gain[node] = feature, at, left, gain
        for value in values:
            for column in (self.feature, self.bin, self.left):
                column.append(0)
            self.value.append(value)
            self.gain.append(0.0)
        return [left, left + 1]

    def paths(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """The node of every row at each depth; rows stay in the leaf that they reach."""
        feature, at, left = np.array(self.feature), np.array(self.bin), np.array(self.left)
        node, rows = np.zeros(len(bins), dtype=np.int64), np.arange(len(bins))
        yield node
        while (left[node] > 0).any():
            below = left[node] + (bins[rows, feature[node]] > at[node])
            node = np.where(left[node] > 0, below, node)
            yield node

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of every row."""
        *_, node = self.paths(bins)
        return node


@dataclass
class Sample:
    """The features of one round, and the seed and share of its rows."""

    features: np.ndarray
    seed: list[int]
    share: float

    @staticmethod
    def of_round(number: int, n_features: int, params: dict) -> Sample:
        seed = [params["seed"], number]
        features = np.random.default_rng(seed).permutation(n_features)
        features = np.sort(features[:max(1, round(params["featureShare"] * n_features))])
        return Sample(features, seed, params["subsamplingRate"])


@dataclass
class Block:
    """The rows of one partition: binned features, label, whether held out, and log-odds so far."""

    number: int
    bins: np.ndarray
    label: np.ndarray
    held_out: np.ndarray
    margin: np.ndarray

    def after(self, trees: list[Tree]) -> Block:
        margin = self.margin.copy()
        for tree in trees:
            margin += np.array(tree.value)[tree.leaves(self.bins)]
        return Block(self.number, self.bins, self.label, self.held_out, margin)

    def losses(self) -> np.ndarray:
        """Summed log loss of the training and of the held-out rows."""
        loss = np.logaddexp(0, np.where(self.label > 0, -self.margin, self.margin))
        loss = np.clip(loss, -math.log1p(-SMALLEST), -math.log(SMALLEST))
        return np.array([loss[~self.held_out].sum(), loss[self.held_out].sum()])

    def histograms(self, tree: Tree, sample: Sample, n_bins: int) -> np.ndarray:
        """Rows, gradients and second derivatives by (examined node, feature, bin) over the sampled training rows."""
        drawn = np.random.default_rng([*sample.seed, self.number]).random(len(self.label)) < sample.share
        drawn &= ~self.held_out
        slot, n_nodes = np.full(len(tree.value), -1), len(tree.examined)
        slot[tree.examined] = np.arange(n_nodes)
        rows, at = [], []
        for node in tree.paths(self.bins):
            rows.append(np.flatnonzero(drawn & (slot[node] >= 0)))
            at.append(slot[node[rows[-1]]])
            slot[node] = -1  # rows that stay in a leaf count once
        rows, at = np.concatenate(rows), np.concatenate(at)
        p = 1 / (1 + np.exp(-np.clip(self.margin[rows], -500, 500)))
        weights = (None, self.label[rows] - p, p * (1 - p))
        out = np.empty((3, n_nodes, len(sample.features), n_bins))
        for f, feature in enumerate(sample.features):
            cell = at * n_bins + self.bins[rows, feature]
            for i, weight in enumerate(weights):
                out[i, :, f] = np.bincount(cell, weight, n_nodes * n_bins).reshape(n_nodes, n_bins)
        return out


def bin_limits(df: DataFrame, features: list[str], max_bins: int) -> list[np.ndarray]:
    """Per feature, the limits between at most ``max_bins`` bins of about equal size."""
    found = df.approxQuantile(features, np.linspace(0, 1, max_bins).tolist(), 1 / (4 * max_bins))
    values = [np.unique(np.array(q, dtype=float)) for q in found]
    return [v[:-1] / 2 + v[1:] / 2 for v in values]


def to_blocks(df: DataFrame, limits: list[np.ndarray], margin: float) -> RDD:
    """One block per partition of ``df``, whose columns are the features, the label and held_out."""
    def block(number: int, rows: Iterator) -> Iterator[Block]:
        table = np.array([tuple(r) for r in rows], dtype=float).reshape(-1, len(limits) + 2)
        table = table[np.lexsort(table.T)]  # so that samples do not hang on the order in which rows arrive
        bins = np.stack([np.searchsorted(v, table[:, i]) for i, v in enumerate(limits)], axis=1).astype(np.int16)
        yield Block(number, bins, table[:, -2], table[:, -1] > 0, np.full(len(table), margin))

    return df.rdd.mapPartitionsWithIndex(block)


def best_splits(sums: np.ndarray, features: np.ndarray, min_rows: int, min_weight: float) -> list[tuple | None]:
    """Per node (feature, bin, gain, Newton steps and rows of both sides), or None where no split helps."""
    left = sums.cumsum(axis=3)
    whole = left[:, :, :, -1:]
    right = whole - left
    allowed = ((np.minimum(left[0], right[0]) >= min_rows) & (np.minimum(left[2], right[2]) >= min_weight))
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (left[1] ** 2 / left[2] + right[1] ** 2 / right[2] - whole[1] ** 2 / whole[2]) / 2
    gain = np.where(allowed, gain, 0.0)
    out = []
    for node, of_node in enumerate(gain):
        f, b = np.unravel_index(of_node.argmax(), of_node.shape)
        if of_node[f, b] > 0:
            n, gradient, weight = np.stack([left[:, node, f, b], right[:, node, f, b]], axis=1)
            out.append((int(features[f]), int(b), float(of_node[f, b]), (gradient / weight).tolist(), n.tolist()))
        else:
            out.append(None)
    return out


def grow(last: Tree, sums: np.ndarray, features: np.ndarray, params: dict) -> tuple[Tree, bool]:
    """The tree that follows from the histograms of the nodes examined in ``last``, and whether it is complete.

    Nodes that ``last`` did not have stay leaves until they are summed, too.
    """
    position = {node: i for i, node in enumerate(last.examined)}
    tree, nodes, complete = Tree(), [0], True
    same = {0: 0}  # nodes with the same rows as one of ``last``
    for depth in range(params["maxDepth"]):
        if depth:
            tree.examined += nodes
        summed = [node for node in nodes if same.get(node) in position]
        complete = complete and len(summed) == len(nodes)
        if not summed:
            break
        found = best_splits(sums[:, [position[same[node]] for node in summed]], features,
                            params["minInstancesPerNode"], params["minWeightPerNode"])
        nodes = []
        for node, split in zip(summed, found):
            if split:
                feature, at, gain, steps, n_rows = split
                children = tree.split(node, feature, at, gain, [params["stepSize"] * step for step in steps])
                nodes += [c for c, n in zip(children, n_rows) if n >= 2 * params["minInstancesPerNode"]]
                old = same[node]
                if last.left[old] and (last.feature[old], last.bin[old]) == (feature, at):
                    same |= zip(children, (last.left[old], last.left[old] + 1))
    return tree, complete


def boost(df: DataFrame, features: list[str], params: dict, max_rounds: int, patience: int | None,
          first_block: int) -> tuple[float, list[Tree], list[np.ndarray], list[tuple[float, float]]]:
    """(log-odds to start from, trees, bin limits, mean log loss of training and held-out rows after each round).

    ``df`` has the features, the label and held_out. Ends at ``max_rounds``, or
    once ``patience`` rounds brought no lower held-out loss. The log-odds of all
    rows are stored after ``first_block`` rounds, later at growing distances,
    because storing runs through all trees.
    """
    held_out, label = df.columns[-1], df.columns[-2]
    counts = {(bool(h), y > 0): n for h, y, n in df.groupBy(held_out, label).count().collect()}
    alerted, normal = counts.get((False, True), 0), counts.get((False, False), 0)
    if not alerted + normal:
        raise ValueError("there are no rows to learn from")
    sizes = np.maximum([alerted + normal, sum(n for (h, _), n in counts.items() if h)], 1)
    share = min(max(alerted / (alerted + normal), SMALLEST), 1 - SMALLEST)
    start = math.log(share / (1 - share))
    limits = bin_limits(df.where(f"not {held_out}"), features, params["maxBins"])
    n_bins = max(map(len, limits)) + 1
    rows = to_blocks(df, limits, start).cache()
    # With more blocks than cores, summing takes longer than starting jobs.
    ahead = AHEAD if rows.getNumPartitions() <= rows.context.defaultParallelism else 0
    stored, n_stored, trees, curve = rows, 0, [], []
    best, best_round = math.inf, 0
    growing: list[Tree] = []
    while True:
        number = len(trees)
        if number - n_stored >= max(first_block, number // 20):
            old, stored, n_stored = stored, rows.map(lambda b, t=list(trees): b.after(t)).cache(), number
            if old is not rows:
                old.unpersist()
        growing += [Tree() for _ in range(1 + ahead - len(growing))]
        samples = [Sample.of_round(number + i, len(features), params) for i in range(len(growing))]

        def add_up(block: Block, recent=trees[n_stored:], growing=growing, samples=samples) -> list[np.ndarray]:
            now = block.after(recent)
            sums = [now.losses()]
            for tree, sample in zip(growing, samples):
                sums.append(now.histograms(tree, sample, n_bins))
                now = now.after([tree])
            return sums

        losses, *sums = stored.map(add_up).treeReduce(lambda a, b: [x + y for x, y in zip(a, b)])
        if number > len(curve):
            curve.append(tuple((losses / sizes).tolist()))
            if curve[-1][1] < best:
                best, best_round = curve[-1][1], number
            if number == max_rounds or patience is not None and number - best_round >= patience:
                rows.unpersist()
                stored.unpersist()
                return start, trees, limits, curve
        grown = [grow(tree, of_tree, sample.features, params) for tree, of_tree, sample in zip(growing, sums, samples)]
        growing = [tree for tree, _ in grown]
        if grown[0][1]:
            trees.append(growing.pop(0))
