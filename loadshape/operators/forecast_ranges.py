"""Ranges around forecasts that hold the actual value with a stated share.

The errors that set the ranges come from rows the forecasting model didn't learn from: every training row is forecast by
a model of the other folds. Errors are taken relative to the forecast's height. Forecasts are cut into classes of equal size by
that height, and each class has its own error quantiles, so small consumers aren't given the ranges of large ones.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshape.operators import forest


@dataclass(frozen=True)
class Ranges:
    """Upper ends of all classes but the last, and per class the relative error quantiles below and above a forecast.

    ``small`` is a small error; it is added to every forecast's height, so that heights near 0 can be divided by.
    """

    ends: list[float]
    below: list[float]
    above: list[float]
    small: float = 1.0

    def height(self, prediction: Column) -> Column:
        return F.abs(prediction) + self.small

    def class_of(self, prediction: Column) -> Column:
        return sum(((prediction > end).cast("int") for end in self.ends), F.lit(1))

    def add(self, forecasts: DataFrame) -> DataFrame:
        """Add ``low`` and ``high`` to rows with a ``prediction``, which always lies between them."""
        prediction = F.col("prediction")
        below, above = (F.element_at(F.array(*map(F.lit, errors)), self.class_of(prediction)) for errors in (self.below, self.above))
        height, none = self.height(prediction), F.lit(0.0)
        return forecasts.withColumns(
            {"low": prediction + height * F.least(below, none), "high": prediction + height * F.greatest(above, none)}
        )


def held_out_forecasts(folds: DataFrame, path: str, **forest_settings) -> DataFrame:
    """Forecast the rows of each ``fold`` by a forest of the other folds; written under ``path``: prediction, label.

    A fold that holds all rows has no others to learn from and is left out.
    """
    spark = folds.sparkSession
    sizes = {r["fold"]: r["count"] for r in folds.groupBy("fold").count().collect()}
    spark.createDataFrame([], "prediction double, label double").write.mode("overwrite").parquet(path)
    for fold in sorted(sizes) if len(sizes) > 1 else []:
        model = forest.fit_forest(folds.where(F.col("fold") != fold), **forest_settings)
        others = folds.where(F.col("fold") == fold).select("label", array_to_vector("readings").alias("features"))
        model.transform(others).select("prediction", "label").write.mode("append").parquet(path)
    return spark.read.schema("prediction double, label double").parquet(path)


def learn_ranges(held_out: DataFrame, share: float = 0.9, classes: int = 20, accuracy: int = 10_000) -> Ranges:
    """Error quantiles per class of forecasts, from mergeable sketches; without any rows the ranges have no width."""
    cuts = [i / classes for i in range(1, classes)]
    error = F.col("label") - F.col("prediction")
    ends, small = held_out.select(
        F.percentile_approx("prediction", cuts, accuracy), F.percentile_approx(F.when(error != 0, F.abs(error)), 0.1, accuracy)
    ).first()
    if ends is None:
        return Ranges([], [0.0], [0.0])
    ends, tails = sorted(set(ends)), [(1 - share) / 2, (1 + share) / 2]
    sized = Ranges(ends, [], [], small or 1.0)
    relative = error / sized.height(F.col("prediction"))
    own_class = sized.class_of(F.col("prediction")).alias("class")
    found = held_out.groupBy(own_class).agg(F.percentile_approx(relative, tails, accuracy).alias("errors")).collect()
    errors = {r["class"]: r["errors"] for r in found}
    # no forecast lies above the last end if the highest one is repeated often: that class takes its neighbour's errors
    filled = [errors.get(c) or errors[c - 1] for c in range(1, len(ends) + 2)]
    return replace(sized, below=[e[0] for e in filled], above=[e[1] for e in filled])
