"""Forecasts of the next day's whole load curve.

A sensor's next day looks like its usual day, moved by part of what set today apart. The usual day is the mean over the
sensor's training targets. How much of today's difference lasts until tomorrow is learned per slot from all sensors:
one share for the slot's own difference and one for the whole day's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USUAL_SCHEMA = "sensor string, day date, split string, readings array<double>, target array<double>, usual array<double>, learned boolean"
SUMS_SCHEMA = "sums array<double>"
#: Rows handled as one matrix, so that a task's memory doesn't depend on how many rows Spark hands it at once.
BLOCK_ROWS = 1024


def _matrix(days: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """A column of load curves as rows x slots, without a copy where Arrow holds it in one piece."""
    curves = days.column(column)
    whole = curves.combine_chunks() if isinstance(curves, pa.ChunkedArray) else curves
    return whole.flatten().to_numpy().reshape(days.num_rows, -1)


def with_usual_day(rows: DataFrame) -> DataFrame:
    """Add each row's ``usual`` day: the mean ``target`` of its sensor's 'train' rows, the row itself left out.

    A row without others takes its own readings, and ``learned`` is false. A sensor has one row per calendar day, so a group is small.
    """

    def usual(days: pa.Table) -> pa.Table:
        train = np.array(days.column("split").to_pylist()) == "train"
        readings = _matrix(days, "readings")
        targets = np.zeros(readings.shape)
        if train.any():
            targets[train] = _matrix(days.filter(pa.array(train)), "target")
        others = train.sum() - train
        mean = (targets.sum(axis=0) - targets) / np.maximum(others, 1)[:, None]
        found = np.where((others > 0)[:, None], mean, readings)
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        curves = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))
        return days.append_column("usual", curves).append_column("learned", pa.array(others > 0))

    columns = rows.select("sensor", "day", "split", "readings", "target")
    return columns.groupBy("sensor").applyInArrow(usual, USUAL_SCHEMA)


def difference_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In a task: the sums of the normal equations of ``lasting_shares`` over all its rows, as one row."""
    total = None
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            today, target, usual = (_matrix(batch.slice(at, BLOCK_ROWS), c) for c in ("readings", "target", "usual"))
            level = np.abs(usual).mean(axis=1, keepdims=True)
            level[level == 0] = 1
            slot, left = (today - usual) / level, (target - usual) / level
            day = np.broadcast_to(slot.mean(axis=1, keepdims=True), slot.shape)
            sums = [(a * b).sum(axis=0) for a, b in ((slot, slot), (slot, day), (day, day), (slot, left), (day, left))]
            total = np.concatenate(sums) + (0 if total is None else total)
    if total is not None:
        yield pa.RecordBatch.from_pylist([{"sums": total.tolist()}])


def lasting_shares(rows: DataFrame) -> np.ndarray:
    """Per slot, the shares of the slot's and of the day's difference from the usual day that last until the next day.

    Least squares over all 'train' rows, each divided by its usual level so that large consumers don't decide alone. Tasks
    send only the sums of the normal equations.
    """

    learned = rows.where((F.col("split") == "train") & F.col("learned")).select("readings", "target", "usual")
    parts = learned.mapInArrow(difference_sums, SUMS_SCHEMA).select(F.posexplode("sums").alias("place", "part"))
    sums = [r["total"] for r in parts.groupBy("place").agg(F.sum("part").alias("total")).orderBy("place").collect()]
    if not sums:
        return np.zeros((0, 2))
    ss, sd, dd, sl, dl = np.reshape(sums, (5, -1))
    squares = np.stack([np.stack([ss, sd], axis=1), np.stack([sd, dd], axis=1)], axis=1)
    return (np.linalg.pinv(squares, hermitian=True) @ np.stack([sl, dl], axis=1)[:, :, None])[:, :, 0]


def forecast_curves(rows: DataFrame, shares: np.ndarray) -> DataFrame:
    """The next day's ``curve`` of every row of ``with_usual_day``: sensor, day, split, curve."""
    if not len(shares):  # nothing was learned: the usual day stands
        return rows.select("sensor", "day", "split", F.col("usual").alias("curve"))
    of_slot, of_day = (F.array(*[F.lit(float(v)) for v in column]) for column in shares.T)
    apart = F.zip_with("readings", "usual", lambda today, usual: today - usual)
    staged = rows.select("sensor", "day", "split", "usual", apart.alias("apart"))
    mean = F.aggregate("apart", F.lit(0.0), lambda total, v: total + v) / F.size("apart")
    staged = staged.withColumn("mean", mean)
    lasting = F.zip_with(F.zip_with("apart", of_slot, lambda v, s: v * s), of_day, lambda v, s: v + s * F.col("mean"))
    return staged.select("sensor", "day", "split", F.zip_with("usual", lasting, lambda usual, v: usual + v).alias("curve"))
