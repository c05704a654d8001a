"""Price label, quantile fence, stable split and smoothed target encoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.stats import approximate_quantile, discrete_quantile
from estatelens.schemas import (
    AREA,
    CATEGORICAL_FEATURES,
    ENCODING_SMOOTHING,
    FENCE_PROBS,
    FENCE_WIDTH,
    LABEL,
    SPLIT_SEED,
    TOTAL_PRICE,
    TRAIN_PERCENT,
    UNIT_PRICE,
)

# Columns the fence is computed on, by the prefix used in the fence table.
FENCE_COLUMNS = {"price": UNIT_PRICE, "area": AREA}


def add_price_label(df: DataFrame, area: str = AREA, unit_price: str = UNIT_PRICE) -> DataFrame:
    """``total_price`` = area × unit price (million VND); ``label_log`` = ln(1 + total_price)."""
    total = F.col(area) * F.col(unit_price)
    return df.withColumns({TOTAL_PRICE: total, LABEL: F.log1p(total)})


def fence_quantiles(
    df: DataFrame,
    columns: Mapping[str, str] = FENCE_COLUMNS,
    probs: tuple[float, float] = FENCE_PROBS,
    approximate: bool = False,
    accuracy: int = 100_000,
) -> DataFrame:
    """One row with ``<prefix>_q05`` and ``<prefix>_q95`` (observed values) per column.

    Exact quantiles by default; ``approximate`` uses a sketch whose rank error is at
    most n / ``accuracy``, for tables whose distinct values are too many to hold.
    """
    aggs = []
    for prefix, col in columns.items():
        for p in probs:
            name = f"{prefix}_q{round(p * 100):02d}"
            q = approximate_quantile(col, p, accuracy) if approximate else discrete_quantile(col, p)
            aggs.append(q.cast("double").alias(name))
    return df.agg(*aggs)


def fence_bounds(
    quantiles: DataFrame,
    columns: Mapping[str, str] = FENCE_COLUMNS,
    probs: tuple[float, float] = FENCE_PROBS,
    width: float = FENCE_WIDTH,
) -> DataFrame:
    """``<prefix>_lo`` and ``<prefix>_hi`` = q_lo - width·w and q_hi + width·w, w = q_hi - q_lo."""
    cols = []
    lo_tag, hi_tag = (f"q{round(p * 100):02d}" for p in probs)
    for prefix in columns:
        lo, hi = F.col(f"{prefix}_{lo_tag}"), F.col(f"{prefix}_{hi_tag}")
        w = hi - lo
        cols += [(lo - F.lit(width) * w).alias(f"{prefix}_lo"), (hi + F.lit(width) * w).alias(f"{prefix}_hi")]
    return quantiles.select(*cols)


def trim_quantile_fence(
    df: DataFrame,
    columns: Mapping[str, str] = FENCE_COLUMNS,
    probs: tuple[float, float] = FENCE_PROBS,
    width: float = FENCE_WIDTH,
    approximate: bool = False,
    learned_from: DataFrame | None = None,
) -> DataFrame:
    """Keep rows whose values all lie inside the fence computed once over the whole input, or over ``learned_from``.

    The fence is four numbers from one aggregate; they enter the filter as literals, so
    the filter reaches the scan.
    """
    source = df if learned_from is None else learned_from
    bounds = fence_bounds(fence_quantiles(source, columns, probs, approximate), columns, probs, width).first()
    cond = None
    for prefix, col in columns.items():
        c = F.col(col).between(F.lit(bounds[f"{prefix}_lo"]), F.lit(bounds[f"{prefix}_hi"]))
        cond = c if cond is None else cond & c
    return df.where(cond)


def split_flag(
    df: DataFrame, key: str = "listing_id", seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT,
    out: str = "is_train",
) -> DataFrame:
    """Stable train/test membership from the key alone.

    Training when the first eight hex digits of md5('<seed>:<key>'), read as an unsigned
    number, modulo 100 are below ``train_percent``. Unlike ``randomSplit`` the result does
    not depend on partitioning or on which other rows are present.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
    return df.withColumn(out, bucket < train_percent)


def target_prior(train: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: ``n_train`` and ``prior`` = mean label over the training rows."""
    return train.agg(F.count(F.lit(1)).alias("n_train"), F.avg(label).alias("prior"))


def category_rows(df: DataFrame, cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Unpivot categorical columns to (``feature``, ``category``) rows, keeping ``extra``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")) for c in cols])
    return df.select(*extra, F.inline(pairs))


def fit_target_encoding(
    train: DataFrame,
    prior: float,
    cols: Sequence[str] = CATEGORICAL_FEATURES,
    label: str = LABEL,
    smoothing: float = ENCODING_SMOOTHING,
) -> DataFrame:
    """Smoothed mean label per category: (sum + smoothing·prior) / (n + smoothing).

    All features are unpivoted and aggregated in a single ``groupBy(feature, category)``,
    one shuffle instead of one per feature, with map-side partial sums. Null categories
    form no row, so they fall back to the prior when applied.
    """
    rows = category_rows(train, cols, extra=[label]).where(F.col("category").isNotNull())
    agg = rows.groupBy("feature", "category").agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("_sum"))
    encoded = (F.col("_sum") + F.lit(smoothing * prior)) / (F.col("n") + F.lit(smoothing))
    return agg.select("feature", "category", "n", encoded.alias("encoded"))


def apply_target_encoding(
    df: DataFrame,
    encodings: DataFrame,
    prior: float,
    cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Add ``<col>_encoded`` per categorical column; unseen or null values get the prior.

    Each feature's map is joined on its own key. ``encodings`` is a written table, whose
    size Spark knows: it broadcasts small maps, so the rows are never shuffled, and
    shuffles for a large one (say, the streets of a whole country).
    """
    out = df.drop(*[f"{c}_encoded" for c in cols])
    for c in cols:
        m = encodings.where(F.col("feature") == c).select(
            F.col("category").alias(c), F.col("encoded").alias(f"{c}_encoded")
        )
        out = out.join(m, [c], "left").withColumn(f"{c}_encoded", F.coalesce(F.col(f"{c}_encoded"), F.lit(prior)))
    return out


def category_domains(encodings: DataFrame, features: Sequence[str] = ("type_of_housing", "legal_paper")) -> DataFrame:
    """Categories known to the encoding for each listed feature, ranked by code point."""
    from pyspark.sql import Window

    w = Window.partitionBy("feature").orderBy("category")
    return (
        encodings.where(F.col("feature").isin(list(features)))
        .select("feature", "category", F.row_number().over(w).cast("int").alias("position"))
    )
