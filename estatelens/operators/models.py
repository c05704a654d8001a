"""Feature assembly, tree-ensemble fitting, scoring and blending."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.trees import TreeEnsemble, boost_trees, grow_forest
from estatelens.schemas import BLEND_WEIGHTS, BOOSTED_PARAMS, FEATURE_COLUMNS, FOREST_PARAMS, LABEL


def assemble_features(df: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS, out: str = "features") -> DataFrame:
    """Vector of the feature columns in fixed order, unscaled. Nulls raise an error."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn(col, vector_to_array(F.col(col), "float64"))


def fit_random_forest(train: DataFrame, label: str = LABEL, **params) -> TreeEnsemble:
    """Random forest on ``label``; defaults 50 trees, depth 10, seed 42, a third of the
    features per split."""
    settings = {**FOREST_PARAMS, **params}
    return grow_forest(train, label, settings["numTrees"], settings["maxDepth"], settings["seed"])


def fit_boosted_trees(train: DataFrame, label: str = LABEL, **params) -> TreeEnsemble:
    """Gradient-boosted trees with squared loss; defaults 100 rounds, depth 8, step 0.1."""
    settings = {**BOOSTED_PARAMS, **params}
    return boost_trees(train, label, settings["maxIter"], settings["maxDepth"], settings["stepSize"])


def score_models(df: DataFrame, models: Mapping[str, TreeEnsemble]) -> DataFrame:
    """Add one prediction column per model, named by the mapping's keys."""
    return df.withColumns({name: model.prediction(F.col("features")) for name, model in models.items()})


def blend_predictions(
    df: DataFrame, weights: Mapping[str, float] = BLEND_WEIGHTS, log_out: str = "avg_log", out: str = "pred_real"
) -> DataFrame:
    """Weighted mean of log-price predictions, then ``exp(x) - 1`` back to money."""
    blend = None
    for col, w in weights.items():
        term = F.col(col) * F.lit(w)
        blend = term if blend is None else blend + term
    return df.withColumn(log_out, blend).withColumn(out, F.expm1(F.col(log_out)))
