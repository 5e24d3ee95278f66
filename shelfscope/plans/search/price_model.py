"""Predict product prices with a ridge regression of log price on one-hot encoded search codes."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    pmod,
    rint,
    xxhash64,
)

from shelfscope.operators.keyed import union_all
from shelfscope.session import materialize, run_concurrently
from shelfscope.sources.tables import SEARCH_CODES

NUM_FOLDS = 4
_RIDGE_REG_PARAM = 0.01
# Code values are hashed into this many features, which bounds the model size.
_NUM_FEATURES = 512


def fit_and_cross_predict(
    products: DataFrame,
) -> tuple[PipelineModel | None, DataFrame]:
    """Return a model fit on all priced products, and each product's held-out ``expected_price``.

    Products are assigned to folds by id hash, and each fold is scored by a model fit on the rest.
    Within a fold, products with identical codes are aggregated into one weighted row to keep
    training cheap at any scale. The model is ``None`` if no product has a positive price.
    """
    with_folds = products.withColumn(
        "fold", pmod(xxhash64("product_id"), lit(NUM_FOLDS))
    )
    # Average as decimals so that the mean does not depend on summation order.
    mean_log_price = avg(log("price").cast("decimal(12, 9)")).cast("double")
    aggregated = materialize(
        with_folds.filter(col("price") > 0)
        .groupBy("fold", *SEARCH_CODES)
        .agg(mean_log_price.alias("label"), count("*").alias("weight"))
    )
    non_empty_folds = {
        row.fold for row in aggregated.select("fold").distinct().collect()
    }

    def fit_excluding_fold(fold: int | None) -> PipelineModel | None:
        train_df = aggregated.filter(~col("fold").eqNullSafe(fold))
        return (
            _build_regression_pipeline().fit(train_df)
            if non_empty_folds - {fold}
            else None
        )

    fit_tasks = (
        partial(fit_excluding_fold, fold) for fold in [None, *range(NUM_FOLDS)]
    )
    model, *fold_models = run_concurrently(products.sparkSession, *fit_tasks)
    fold_predictions = (
        with_expected_price(
            with_folds.filter(col("fold") == fold).drop("fold"), fold_model
        )
        for fold, fold_model in enumerate(fold_models)
    )
    return model, union_all(*fold_predictions)


def with_expected_price(products: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``expected_price`` in whole KRW, with a minimum of 1. Defaults to 1 without a model."""
    if model is None:
        return products.withColumn("expected_price", lit(1.0))
    price = greatest(rint(exp("prediction")), lit(1.0))
    return model.transform(products).select(
        *products.columns, price.alias("expected_price")
    )


def evaluate_held_out_predictions(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error in log price for the model and a median-price baseline."""
    labelled = predictions.filter(col("price") > 0)
    median = labelled.agg(percentile_approx("price", 0.5)).scalar()

    def mean_absolute_log_error(prediction_col: str) -> Column:
        return avg(F.abs(log("price") - log(prediction_col)))

    return labelled.withColumn("median", median).agg(
        count("*").alias("n_products"),
        mean_absolute_log_error("expected_price").alias("log_error"),
        mean_absolute_log_error("median").alias("log_error_of_median"),
    )


def _build_regression_pipeline() -> Pipeline:
    code_cols = list(SEARCH_CODES)
    hasher = FeatureHasher(
        numFeatures=_NUM_FEATURES,
        inputCols=code_cols,
        categoricalCols=code_cols,
        outputCol="features",
    )
    ridge = LinearRegression(weightCol="weight", regParam=_RIDGE_REG_PARAM)
    return Pipeline(stages=[hasher, ridge])
