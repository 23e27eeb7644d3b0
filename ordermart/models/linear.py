"""Generalized linear models on numeric columns, and target encoding for their features."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup_join


def fit(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, family: str
) -> Column:
    """Fit a `gaussian` or `binomial` model and return its prediction as a column expression.

    The prediction is null if there were no training labels.
    """
    min_label, max_label = train_df.agg(F.min(label_col), F.max(label_col)).first()
    if min_label == max_label:
        return F.lit(min_label).cast("double")
    assembled = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(train_df)
    model = GeneralizedLinearRegression(
        family=family, labelCol=label_col, regParam=1e-3, tol=1e-3, aggregationDepth=3
    ).fit(assembled.select("features", label_col))
    terms = [
        f"{weight:.17e} * {name}"
        for weight, name in zip(model.coefficients, feature_cols)
    ]
    score = F.expr(" + ".join([f"{model.intercept:.17e}", *terms]))
    return 1 / (1 + F.exp(-score)) if family == "binomial" else score


def with_group_effects(
    df: DataFrame, groupings: dict[str, list[str]], target_col: str, prior_weight: float
) -> DataFrame:
    """Add a target encoding per grouping: the group mean of `target_col` minus the global mean.

    Null targets are excluded from the means. The encoding is leave-one-out to avoid target leakage
    in training rows. Small groups are shrunk towards 0 by `prior_weight` pseudo-observations.
    """
    global_mean = df.agg(F.avg(target_col)).first()[0] or 0.0
    df = df.withColumn("_excess", F.col(target_col) - global_mean)
    train_df = df.filter("_excess IS NOT NULL")
    effect = f"""coalesce(
        (_sum - coalesce(_excess, 0)) / (_count - int(_excess IS NOT NULL) + {prior_weight}), 0)"""
    for name, key_cols in groupings.items():
        totals = train_df.groupBy(*key_cols).agg(
            F.sum("_excess").alias("_sum"), F.count("*").alias("_count")
        )
        df = lookup_join(df, totals, key_cols, "left").selectExpr(
            *df.columns, f"{effect} AS {name}"
        )
    return df.drop("_excess")
