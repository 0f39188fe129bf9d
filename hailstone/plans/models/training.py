"""Shared helpers for trip models: a time-based train/test split and fitting on weighted, pre-aggregated rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from hailstone import scratch
from hailstone.operators.lookup import LookupTable
from hailstone.sources.literal import create_literal_df


def is_test(test_start_date: date) -> Column:
    """Return a predicate that is true for trips in the held-out test set."""
    return expr(f"tpep_pickup_datetime >= TIMESTAMP_NTZ '{test_start_date} 00:00:00'")


def fit_linear_scorer(
    train_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    estimator: LinearRegression | LogisticRegression,
    *,
    prior_rows: float,
    untrained: float,
) -> Callable[[DataFrame], DataFrame]:
    """Fit a linear model of ``label`` and return a transform that adds ``score`` to data with the same features.

    `categorical_cols` are integer-coded. Each value, including null, is a separate category, and categories
    unseen in training contribute zero.
    `numeric_cols` should be rounded. Rows with identical features are aggregated into one row with a ``weight``
    and their mean label (one row per class for logistic regression), so trips are scanned once regardless of
    the number of iterations.
    `prior_rows` sets the ridge penalty: the sample size at which a category's coefficient is shrunk by half.
    If the training set is empty, the score is the constant `untrained`.
    """
    category_exprs = {
        name: expr(f"coalesce(string({name}), 'null')") for name in categorical_cols
    }
    keys = [*categorical_cols, *numeric_cols]
    if isinstance(estimator, LogisticRegression):
        keys.append(expr("label AS class"))
    aggregated = train_df.groupBy(*keys).agg(
        expr("avg(label) AS label"), expr("count(*) AS weight")
    )
    weighted, row_count = scratch.save_and_measure(
        aggregated.withColumns(category_exprs), F.sum("weight")
    )
    if not row_count:
        return lambda df: df.withColumn("score", lit(untrained))

    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categorical_cols]
        for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(inputCols=list(categorical_cols), outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols, dropLast=False),
        VectorAssembler(inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"),
        estimator.copy().setParams(
            weightCol="weight", regParam=prior_rows / row_count, standardization=False
        ),
    ]
    indexer, *_, model = Pipeline(stages=stages).fit(weighted).stages

    # Score with column arithmetic so it runs in generated code without building a feature vector per trip.
    coefficients = iter(model.coefficients.toArray().tolist())
    linear_predictor = sum(
        (next(coefficients) * col(name) for name in numeric_cols), lit(model.intercept)
    )
    coefficient_lookups = {}
    for name, categories in zip(categorical_cols, indexer.labelsArray, strict=True):
        coefficient_rows = [(category, next(coefficients)) for category in categories]
        coefficient_lookups[name] = LookupTable(
            create_literal_df(
                train_df.sparkSession, coefficient_rows, "level STRING, effect DOUBLE"
            ),
            "level",
        )
        linear_predictor += coalesce(f"{name}_effect", lit(0.0))

    def add_score(df: DataFrame) -> DataFrame:
        joined = df
        for name, lookup in coefficient_lookups.items():
            joined = lookup.join(joined, category_exprs[name], prefix=f"{name}_")
        return joined.select(*df.columns, linear_predictor.alias("score"))

    return add_score
