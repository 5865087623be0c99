"""Models that predict flight delays from the schedule and daily weather.

Both are linear models over a few engineered features. Training takes only a few aggregations
over the flights, and model size is independent of the number of flights.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, sqrt, stddev_pop

from skyetl.functions import alias_columns
from skyetl.learning.features import (
    fit_classifier,
    fit_model,
    clipped_scale_expr,
    with_probability,
)
from skyetl.operators.statistics import correlation
from skyetl.schema import literal_frame
from skyetl.sinks.partitioned import store_whole

log = logging.getLogger(__name__)

# Each feature is 0 under normal conditions. Null feature values are also imputed as 0.
FLIGHT_FEATURES = {
    "storm": "int(storm_flag = 1)",
    "rain": clipped_scale_expr("precip_mm", 0, 100),
    "snow": f"int(temperature_c < 1) * {clipped_scale_expr('precip_mm', 0, 20)}",
    "wind": clipped_scale_expr("wind_speed_kt", 10, 40),
    "haze": clipped_scale_expr("visibility_km", 15, 0),
    "fog": clipped_scale_expr("visibility_km", 8, 0),
    "no_weather": "int(coalesce(wind_speed_kt, visibility_km, precip_mm) IS NULL)",
    "late_in_the_day": clipped_scale_expr("departure_hour", 5, 22),
}

# Strength of the regression prior: the number of pseudo-observations in which each feature has no effect.
_PRIOR_WEIGHT_FLIGHTS = 30


def _filter_split(labelled: DataFrame, split_name: str) -> DataFrame:
    return labelled.filter(col("split") == split_name)


def _training_summary(train_df: DataFrame, label_col: str) -> dict[str, float | None]:
    agg_exprs = alias_columns(
        train_flights=count("*"),
        train_mean=avg(label_col),
        train_stddev=stddev_pop(label_col),
    )
    summary = train_df.agg(*agg_exprs).first().asDict()
    if not summary["train_flights"]:
        log.warning("No flight lies before the cut-off; the model is its prior only.")
    return summary


def _write_metrics(
    scores: DataFrame, metrics: dict[str, float | None], output_dir: str
) -> None:
    log.info("Test metrics: %s", metrics)
    store_whole(
        literal_frame(
            scores.sparkSession, metrics.items(), "metric string, value double"
        ),
        f"{output_dir}/metrics",
    )


def classify_weather_delays(labelled: DataFrame, output_dir: str) -> DataFrame:
    """Train a ``weather_delayed`` classifier on the training split and predict a probability for each test flight.

    Writes ``model``, ``scores`` and ``metrics`` under ``output_dir``. Scoring uses the reloaded
    model, so the scores match what a downstream job would get.
    """
    train_df = _filter_split(labelled, "train")
    label = col("weather_delayed")
    train_stats = _training_summary(train_df, "weather_delayed")
    fit_classifier(
        train_df, FLIGHT_FEATURES, "weather_delayed"
    ).write().overwrite().save(f"{output_dir}/model")
    predictions = with_probability(
        PipelineModel.load(f"{output_dir}/model"), _filter_split(labelled, "test")
    )
    scores = store_whole(
        predictions.select("flight_id", "weather_delayed", "probability"),
        f"{output_dir}/scores",
    )

    metric_exprs = alias_columns(
        test_flights=count("*"),
        brier_score=avg((col("probability") - label) ** 2),
        baseline_brier_score=avg((label - train_stats["train_mean"]) ** 2),
    )
    metrics = train_stats | scores.agg(*metric_exprs).first().asDict()
    if metrics["test_flights"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", labelCol="weather_delayed"
        )
        metrics["area_under_roc"] = evaluator.evaluate(scores)
    _write_metrics(scores, metrics, output_dir)
    return scores


def predict_arrival_delays(labelled: DataFrame, output_dir: str) -> DataFrame:
    """Train a regression on arrival delay minutes and score each test flight, with the training mean as a baseline.

    Writes ``model``, ``scores`` and ``metrics`` under ``output_dir``.
    """
    train_df = _filter_split(labelled, "train")
    actual = col("arrival_delay_min")
    train_stats = _training_summary(train_df, "arrival_delay_min")
    estimator = LinearRegression(predictionCol="predicted_delay_min", solver="normal")
    # MLlib divides a regression's penalty by the label's standard deviation.
    penalty = _PRIOR_WEIGHT_FLIGHTS * (train_stats["train_stddev"] or 1.0)
    model = fit_model(
        train_df, FLIGHT_FEATURES, "arrival_delay_min", estimator, penalty
    )
    model.write().overwrite().save(f"{output_dir}/model")
    baseline = lit(train_stats["train_mean"]).cast("double").alias("baseline_delay_min")
    predictions = model.transform(_filter_split(labelled, "test")).select(
        "flight_id", actual, baseline, "predicted_delay_min"
    )
    scores = store_whole(predictions, f"{output_dir}/scores")

    metric_exprs = alias_columns(
        test_flights=count("*"),
        rmse=sqrt(avg((col("predicted_delay_min") - actual) ** 2)),
        baseline_rmse=sqrt(avg((col("baseline_delay_min") - actual) ** 2)),
        correlation=correlation("predicted_delay_min", "arrival_delay_min"),
    )
    _write_metrics(
        scores, train_stats | scores.agg(*metric_exprs).first().asDict(), output_dir
    )
    return scores
