"""Tests that evaluate the delay models on held-out flights."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from skyetl.cleaning.zone import RawZone
from skyetl.learning import delay_models, queries
from skyetl.learning.training_sets import label_and_split_flights, write_training_sets
from tests.support.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.support.reports import parametrize_results


@pytest.fixture(scope="module")
def labelled(spark, zones):
    return queries.delay_training_sets(spark, zones["medium"])


def collect_column_arrays(df, *columns):
    return np.array(collect_rows(df.select(*columns)), dtype=float).T


def test_train_test_split_uses_cutoff_date_and_writes_two_partitions(
    spark, zones, tmp_path
):
    zone = RawZone(spark, zones["odd"])
    cutoff_date = date(2023, 1, 2)
    stored_df = write_training_sets(
        label_and_split_flights(zone.flights, zone.weather, cutoff_date),
        str(tmp_path / "sets"),
    )
    assert {
        partition_dir.name for partition_dir in Path(tmp_path, "sets").glob("split=*")
    } == {"split=train", "split=test"}
    assert all(
        (split == "train") == (flight_date < cutoff_date)
        for split, flight_date in collect_rows(stored_df.select("split", "flight_date"))
    )


def test_classifier_outperforms_training_base_rate(spark, labelled, tmp_path):
    scores_df = delay_models.classify_weather_delays(labelled, str(tmp_path))
    labels, probabilities = collect_column_arrays(
        scores_df, "weather_delayed", "probability"
    )
    (train_labels,) = collect_column_arrays(
        labelled.filter("split = 'train'"), "weather_delayed"
    )
    area_under_roc = (
        np.sign(probabilities[labels == 1][:, None] - probabilities[labels == 0]).mean()
        + 1
    ) / 2
    assert len(labels) == labelled.count() - len(train_labels) >= 1000
    assert area_under_roc >= 0.68
    assert np.mean((probabilities - labels) ** 2) < np.mean(
        (train_labels.mean() - labels) ** 2
    )
    reported_metrics = dict(collect_rows(spark.read.parquet(str(tmp_path / "metrics"))))
    assert reported_metrics["area_under_roc"] == pytest.approx(
        area_under_roc, abs=0.005
    )


def test_regressor_outperforms_training_mean(labelled, tmp_path):
    scores_df = delay_models.predict_arrival_delays(labelled, str(tmp_path))
    actual, baseline, predicted = collect_column_arrays(
        scores_df, "arrival_delay_min", "baseline_delay_min", "predicted_delay_min"
    )
    assert baseline == pytest.approx(
        collect_column_arrays(
            labelled.filter("split = 'train'"), "arrival_delay_min"
        ).mean()
    )
    assert np.mean((predicted - actual) ** 2) < np.mean((baseline - actual) ** 2)
    assert np.corrcoef(predicted, actual)[0, 1] >= 0.1


@pytest.mark.parametrize(
    "learn", [delay_models.classify_weather_delays, delay_models.predict_arrival_delays]
)
def test_holdout_labels_do_not_leak_into_scores(spark, zones, tmp_path, learn):
    flights_df = queries.delay_training_sets(spark, zones["odd"])
    label_columns = ("arrival_delay_min", "is_delayed", "weather_delayed")
    altered_df = flights_df.withColumns(
        {name: expr(f"if(split = 'test', 1, {name})") for name in label_columns}
    )
    scores = [
        collect_rows(learn(df, str(tmp_path / name)))
        for name, df in (("true", flights_df), ("altered", altered_df))
    ]
    assert scores[0] and all(np.isfinite(row[-1]) for row in scores[0])
    assert_same_rows(*[[(row[0], row[-1]) for row in rows] for rows in scores])


def test_classifier_returns_probabilities_without_positive_labels(
    spark, zones, tmp_path
):
    flights_df = queries.delay_training_sets(spark, zones["odd"]).withColumn(
        "weather_delayed", lit(0)
    )
    (probabilities,) = collect_column_arrays(
        delay_models.classify_weather_delays(flights_df, str(tmp_path)), "probability"
    )
    assert len(probabilities) and ((probabilities >= 0) & (probabilities < 0.1)).all()


@parametrize_results([queries.live_delay_scoring], "medium")
def test_live_scores_cover_airport_reports_and_increase_in_fog(result):
    raw_dir, scores = result.raw, result.table
    airport_reports_sql = "SELECT lat, lon, dt, airport_code FROM ${located_reports} WHERE airport_code IS NOT NULL"
    assert_matches_sql(scores.drop_columns("probability"), raw_dir, airport_reports_sql)
    probability_by_key = {row[:3]: row[-1] for row in collect_rows(scores)}
    foggy_mean, clear_mean = (
        np.mean(
            [
                probability_by_key[row[:3]]
                for row in collect_rows(
                    run_sql(raw_dir, f"{airport_reports_sql} AND {condition}")
                )
            ]
        )
        for condition in (
            "visibility < 1600",
            "visibility = 10000 AND coalesce(rain_1h, snow_1h, 0) = 0",
        )
    )
    assert 1 >= foggy_mean >= 2 * clear_mean > 0
