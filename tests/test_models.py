"""Evaluate classifiers on holdout data and compare the other models with NumPy references."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starmart.ml import backtest, classifiers, inputs, profiling
from starmart.plans import features, history
from starmart.queries import customers, models
from starmart.queries.inputs import sale_lines
from starmart.tables import FEATURE_COLUMNS
from tests.compare import assert_rows_equal, brute_force_auc
from tests.samples import create_sale_lines_df, make_sale


@pytest.fixture(scope="module")
def training_set(spark, medium_data):
    features_df = features.features_from_lines(sale_lines(spark, medium_data))
    return inputs.prepare_training_set(
        features_df.select("*", features.activity_label())
    )


def test_positive_label_requires_two_purchases_and_recency_under_60_days(spark):
    latest_date = date(2024, 6, 1)
    sales = [make_sale(cliente="Once, A", data_venda=latest_date)] + 2 * [
        make_sale(
            cliente=f"{days_ago}, A", data_venda=latest_date - timedelta(days_ago)
        )
        for days_ago in (59, 60)
    ]
    labels_df = features.activity_labels(create_sale_lines_df(spark, sales)).select(
        "recency_days", "label"
    )
    assert sorted(labels_df.collect()) == [(0, 0), (59, 1), (60, 0)]


def test_split_preserves_label_proportions_and_ignores_partitioning(spark, medium_data):
    split_df = models.train_test_split(spark, medium_data)
    assert_rows_equal(
        inputs.with_split(split_df.drop("split").repartition(5)), split_df
    )

    split_pdf = split_df.toPandas()
    rows = models.label_distribution(spark, medium_data).collect()
    assert len(rows) == 4
    for row in rows:
        in_split = split_pdf.split == row.split
        has_label = split_pdf.label == row.label
        assert row[2:] == (
            (in_split & has_label).sum(),
            in_split.sum(),
            has_label.sum(),
        )
        fraction = 0.2 if row.split == "test" else 0.8
        assert abs(row.customers - fraction * has_label.sum()) <= 1 + 1.6 * math.sqrt(
            has_label.sum()
        )


@pytest.mark.parametrize(
    ("name", "least_auc"),
    [("logistic_regression", 0.9), ("random_forest", 0.95), ("gbt", 0.95)],
)
def test_holdout_metrics_meet_thresholds(training_set, name, least_auc):
    scored_pdf = classifiers.predict(
        classifiers.fit(name, training_set), training_set.rows
    ).toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]

    assert brute_force_auc(test_pdf.label, test_pdf.purchase_probability) >= least_auc
    assert (test_pdf.prediction == test_pdf.label).mean() >= 0.85
    assert scored_pdf.purchase_probability.between(0, 1).all()
    assert (scored_pdf.prediction == (scored_pdf.purchase_probability > 0.5)).all()


def test_holdout_labels_do_not_leak_into_training(training_set):
    flipped_df = training_set.rows.withColumn(
        "label", F.expr("if(split = 'test', 1 - label, label)")
    )
    flipped_set = inputs.prepare_training_set(flipped_df)
    original_model, flipped_model = (
        classifiers.fit("logistic_regression", d) for d in (training_set, flipped_set)
    )
    assert np.allclose(
        original_model.stages[-1].coefficients, flipped_model.stages[-1].coefficients
    )


@pytest.mark.parametrize(
    "query", [models.train_logistic, models.train_random_forest, models.train_gbt]
)
def test_scores_all_edge_case_customers_in_session_with_observations(
    spark, odd_data, query
):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    scored_df = query(spark, odd_data)
    assert_rows_equal(
        scored_df.dropna().select("sk_cliente", "label", "split"),
        models.train_test_split(spark, odd_data),
    )


def test_feature_importance(training_set):
    ranking = (
        classifiers.feature_importance(training_set)
        .orderBy("importance_rank")
        .collect()
    )

    assert [row.importance_rank for row in ranking] == list(range(1, 16))
    assert ranking == sorted(
        ranking, key=lambda row: (-row.importance, row.input_position)
    )
    assert all(
        inputs.ALL_FEATURES[row.input_position - 1] == row.feature_name
        for row in ranking
    )
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert "recency_days" in [row.feature_name for row in ranking[:3]]


def test_single_customer_features_scale_to_zero(spark):
    df = features.features_from_lines(
        create_sale_lines_df(spark, [make_sale()])
    ).withColumn("label", F.lit(0))
    scaled_df = inputs.scaled_columns(inputs.fit_scaling(df, inputs.ALL_FEATURES), df)
    assert scaled_df.first()[1:] == (0,) * 16


def test_historical_features_are_point_in_time_correct(spark, odd_data):
    lines_df = sale_lines(spark, odd_data)
    cutoffs = [date(2023, 7, 1), date(2023, 7, 20), date(2024, 5, 5)]
    labelled_df = history.label_at_cutoffs(
        lines_df, [(day - date(1970, 1, 1)).days for day in cutoffs]
    )
    for cutoff in cutoffs:
        cutoff_sale_df = create_sale_lines_df(
            spark, [make_sale(data_venda=cutoff, cliente=None)]
        )
        as_of_lines_df = lines_df.where(F.col("data_id") <= cutoff).unionByName(
            cutoff_sale_df
        )
        snapshot_df = labelled_df.where(F.col("cutoff_date") == cutoff).select(
            *FEATURE_COLUMNS
        )
        assert_rows_equal(snapshot_df, features.features_from_lines(as_of_lines_df))


def test_forward_model_auc_meets_recency_baseline_within_tolerance(spark, medium_data):
    labels_pdf = customers.forward_label_set(spark, medium_data).toPandas()
    scored_pdf = models.forward_propensity_model(spark, medium_data).toPandas()
    joined_pdf = labels_pdf.merge(scored_pdf, on=["sk_cliente", "label"])
    test_pdf = joined_pdf[joined_pdf.split == "test"]

    assert (
        len(joined_pdf) == len(labels_pdf) == len(scored_pdf)
        and scored_pdf.model_name.nunique() == 1
    )
    baseline_auc = brute_force_auc(test_pdf.label, -test_pdf.recency_days)
    assert (
        brute_force_auc(test_pdf.label, test_pdf.purchase_probability)
        >= baseline_auc - 0.05
    )


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_backtest(spark, request, data):
    lines_df = sale_lines(spark, request.getfixturevalue(data))
    sales_pdf = lines_df.select("nome_completo", "data_id").toPandas()
    horizon = timedelta(history.HORIZON_DAYS)

    def label_at_cutoff(cutoff):
        last_purchase = (
            sales_pdf[sales_pdf.data_id <= cutoff]
            .groupby("nome_completo")
            .data_id.max()
        )
        future_pdf = sales_pdf[
            (sales_pdf.data_id > cutoff) & (sales_pdf.data_id <= cutoff + horizon)
        ]
        return last_purchase.index.isin(future_pdf.nome_completo).astype(int), [
            d.toordinal() for d in last_purchase
        ]

    expected = []
    for cutoff in pd.date_range(
        sales_pdf.data_id.min(), sales_pdf.data_id.max() - horizon, freq="QE"
    ).date:
        (y_train, _), (y_test, last_purchase_days) = label_at_cutoff(
            cutoff - horizon
        ), label_at_cutoff(cutoff)
        if len(set(y_train)) == len(set(y_test)) == 2:
            baseline_auc = pytest.approx(brute_force_auc(y_test, last_purchase_days))
            expected.append(
                (
                    cutoff,
                    len(y_train),
                    y_train.sum(),
                    len(y_test),
                    y_test.sum(),
                    baseline_auc,
                )
            )

    rows = backtest.quarterly_backtest(lines_df).collect()
    assert expected and [row[:6] for row in rows] == expected
    for row in rows:
        negatives = (
            row.train_rows - row.train_positives,
            row.test_rows - row.test_positives,
        )
        if min(row.train_positives, row.test_positives, *negatives) >= 200:
            assert row.auc >= row.baseline_auc - 0.05


def standardize_log_features(pdf, columns):
    log_features = np.log1p(pdf[list(columns)].astype(float).clip(lower=0).to_numpy())
    return (log_features - log_features.mean(axis=0)) / log_features.std(axis=0, ddof=1)


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_coefficients_match_newtons_method(spark, request, data):
    labelled_df = history.label_at_latest_cutoff(
        sale_lines(spark, request.getfixturevalue(data))
    )
    pdf = labelled_df.select("label", *history.PROFILE_FEATURES).toPandas()
    x = np.column_stack(
        [standardize_log_features(pdf, history.PROFILE_FEATURES), np.ones(len(pdf))]
    )
    ridge = np.diag([0.01] * 5 + [0])
    weights = np.zeros(6)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - pdf.label.to_numpy()) / len(x) + ridge @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + ridge, gradient)

    coefficients = dict(profiling.feature_coefficients(labelled_df).collect())
    assert coefficients == pytest.approx(
        dict(zip([*history.PROFILE_FEATURES, "intercept"], weights)), abs=1e-4
    )


@pytest.mark.parametrize("data", ["medium_data", "small_data", "odd_data"])
def test_customer_clustering_converges(spark, request, data):
    pdf = models.customer_segments(spark, request.getfixturevalue(data)).toPandas()
    points = standardize_log_features(pdf, profiling.SEGMENT_FEATURES)
    cluster_ids = pdf.segment.to_numpy() - 1
    assert set(cluster_ids) == set(range(5))

    centroids = np.array(
        [points[cluster_ids == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.99
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.45 * (points**2).sum()
