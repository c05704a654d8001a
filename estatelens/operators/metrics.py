"""Hold-out error measures of a price model, in money."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ape(actual: str, predicted: str) -> Column:
    """Absolute percentage error; null where the actual value is 0 or null."""
    y, p = F.col(actual), F.col(predicted)
    return F.try_divide(F.abs(y - p), F.when(y != 0, y)) * F.lit(100.0)


def error_aggregates(actual: str, predicted: str) -> list[Column]:
    """Aggregates behind every measure, so they all come from one pass. Rows whose
    actual value is null are not measured."""
    y, p = F.col(actual), F.col(predicted)
    err = y - p
    return [
        F.count(y).alias("_n"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(y)).alias("_sst"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(ape(actual, predicted)).alias("mape"),
        F.avg(y).alias("mean_price"),
    ]


def r2_column() -> Column:
    """R² = 1 - SSE / SST from :func:`error_aggregates` output."""
    return (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2")


def percent_of_mean(col: str) -> Column:
    return F.try_divide(F.col(col), F.col("mean_price")) * F.lit(100.0)


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: ``n_test``, R², MAE and RMSE."""
    agg = df.agg(*error_aggregates(actual, predicted))
    return agg.select(F.col("_n").alias("n_test"), r2_column(), "mae", "rmse")


def percentage_error(df: DataFrame, actual: str, predicted: str, out: str = "ape") -> DataFrame:
    """Add the absolute percentage error of each row."""
    return df.withColumn(out, ape(actual, predicted))


def relative_error_report(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: R², MAE, RMSE, MAPE, mean price, and MAE and RMSE as percent of the mean."""
    agg = df.agg(*error_aggregates(actual, predicted))
    return agg.select(
        r2_column(), "mae", "rmse", "mape", "mean_price",
        percent_of_mean("mae").alias("mae_percent"),
        percent_of_mean("rmse").alias("rmse_percent"),
    )


def grouped_error_report(df: DataFrame, keys: list[str], actual: str, predicted: str) -> DataFrame:
    """Per group: ``n_test``, mean price, MAPE and MAE."""
    agg = df.groupBy(*keys).agg(*error_aggregates(actual, predicted))
    return agg.select(*keys, F.col("_n").alias("n_test"), "mean_price", "mape", "mae")
