"""A regression forest for every sensor, fitted where the sensor's days are.

A sensor holds at most one valid day per calendar day, so its whole history is a small group however often it
resends. Spark brings each sensor's days together in one shuffle and fits the forests of all sensors side by side.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame


#: Trees of a sensor that are grown together: their sums still fit into a core's cache, and few steps are taken one by one.
TREES_AT_ONCE = 2


def best_cuts(cell: np.ndarray, weights: np.ndarray, pulls: np.ndarray, nodes: int, tried: int, max_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each node, the tried slot and the range after which a cut lowers the variance most; no row lies above ``max_bins``.

    ``cell`` numbers each entry's range, node and tried slot, in this order. Only ranges that hold a row are weighed up: a cut
    after an empty one parts the rows like the cut before it.
    """
    pairs = nodes * tried
    count, sums = (np.bincount(cell, v, max_bins * pairs) for v in (weights, pulls))
    filled = np.flatnonzero(count[:-pairs] > 0)
    for table in (count, sums):
        ranges = list(table.reshape(max_bins, pairs))
        for below, here in zip(ranges, ranges[1:]):
            here += below
    cut = filled // pairs
    pair = filled - cut * pairs
    n, s, n_all, s_all = count.take(filled), sums.take(filled), count[-pairs:].take(pair), sums[-pairs:].take(pair)
    above = n_all - n
    gain = np.zeros(pairs * (max_bins - 1))
    gain[pair * (max_bins - 1) + cut] = np.where(above > 0, s**2 / n + (s_all - s) ** 2 / np.maximum(above, 1) - s_all**2 / n_all, 0)
    gain = gain.reshape(nodes, -1)
    slot, cut = np.divmod(gain.argmax(axis=1), max_bins - 1)
    return slot, np.where(gain.max(axis=1) > 0, cut, max_bins)


def forest_forecasts(
    x: np.ndarray, y: np.ndarray, train: np.ndarray, num_trees: int = 100, max_depth: int = 5, max_bins: int = 32, seed: int = 2020
) -> np.ndarray:
    """Forecasts for every row of ``x`` by a forest fitted on the rows that ``train`` marks.

    Splits lower the variance most, among a random third of the slots at each node and at most ``max_bins`` ranges a slot.
    Rows that a tree didn't draw, and those that aren't marked, only follow its splits.
    """
    edges = np.quantile(x[train], np.arange(1, max_bins) / max_bins, axis=0)
    codes = np.stack([np.searchsorted(cuts, column, side="left") for cuts, column in zip(edges.T, x.T)], axis=1).ravel()
    rows, width = x.shape
    first, tried = np.arange(rows) * width, max(1, -(-width // 3))
    known, middle = np.flatnonzero(train), y[train].mean()
    off = np.where(train, y - middle, 0.0)
    random = np.random.default_rng(seed)
    total = np.zeros(rows)
    for done in range(0, num_trees, TREES_AT_ONCE):
        trees = min(TREES_AT_ONCE, num_trees - done)
        weight, lots = np.zeros((trees, rows)), np.empty((trees, 2**max_depth - 1, width))
        for tree in range(trees):
            weight[tree, known] = random.multinomial(len(known), np.full(len(known), 1 / len(known)))
            random.random(out=lots[tree])
        order, pull = np.argsort(lots, axis=2)[:, :, :tried], weight * off
        drawn = np.flatnonzero(weight)
        starts = first[drawn % rows][:, None]
        weights, pulls = (np.repeat(v.take(drawn), tried) for v in (weight, pull))
        node = np.repeat(np.arange(trees), rows)  # numbered through the trees
        for level in range(max_depth):
            nodes = trees * 2**level
            slots = order[:, 2**level - 1 : 2 ** (level + 1) - 1].reshape(nodes, tried)
            at = node.take(drawn)
            cell = codes.take(slots.take(at, axis=0) + starts) * (nodes * tried) + ((at * tried)[:, None] + np.arange(tried))
            slot, cut = best_cuts(cell.ravel(), weights, pulls, nodes, tried, max_bins)
            seen = codes.take(slots[np.arange(nodes), slot].take(node) + np.tile(first, trees))
            node = 2 * node + (seen > cut.take(node))
        size = trees * 2**max_depth
        leaves = np.bincount(node, pull.ravel(), size) / np.maximum(np.bincount(node, weight.ravel(), size), 1)
        for forecasts in leaves.take(node).reshape(trees, rows):
            total += forecasts
    return np.clip(total / num_trees + middle, y[train].min(), y[train].max())


def fit_own_forests(rows: DataFrame, num_trees: int = 100, max_depth: int = 5, seed: int = 2020) -> DataFrame:
    """Add ``own``, the forecast of a forest fitted on the same sensor's 'train' rows alone; readings are dropped.

    Every sensor needs a 'train' row. Its forest depends on its own id and rows only.
    """
    kept = [f for f in rows.schema.fields if f.name != "readings"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", own double"

    def fit(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        x = np.vstack(days["readings"].to_numpy()).astype(np.float64)
        own_seed = seed + zlib.crc32(days["sensor"].iloc[0].encode())
        own = forest_forecasts(x, days["label"].to_numpy(), (days["split"] == "train").to_numpy(), num_trees, max_depth, seed=own_seed)
        return days[[f.name for f in kept]].assign(own=own)

    return rows.groupBy("sensor").applyInPandas(fit, schema)
