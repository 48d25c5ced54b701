"""Test the ML models against NumPy reference implementations and held-out data."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from starhouse.learning import clusters, forecast, queries
from starhouse.learning.repeat_purchase import repeat_purchase_scores
from starhouse.model.layers import open_star
from starhouse.model.queries import silver_sales
from starhouse.model.star import FACT_SALES, StoredStarSchema
from starhouse.runtime import create_literal_df, stage
from tests.support import assert_rows_equal, sort_rows

CUTOFF = date(2024, 1, 1)


def build_stored_star(spark, folder):
    tables = open_star(spark, folder).tables()
    return StoredStarSchema({name: stage(df) for name, df in tables.items()})


@pytest.fixture(scope="module")
def star(spark, larger_sample):
    return build_stored_star(spark, larger_sample)


def filter_star(star, condition):
    tables = star.tables()
    return StoredStarSchema({**tables, FACT_SALES: tables[FACT_SALES].where(condition)})


def test_forecast_matches_least_squares_fit(star):
    history = filter_star(star, "order_date < '2022-08-01'")
    sales = history.sales("category", "order_date", "sales_amount").collect()
    first_month = min(day.year * 12 + day.month for _, day, _ in sales)
    num_months = max(day.year * 12 + day.month for _, day, _ in sales) - first_month + 1
    series = defaultdict(lambda: np.zeros(num_months))
    for category, day, amount in sales:
        series[category][day.year * 12 + day.month - first_month] += amount or 0
    design_matrix = np.array([[t, *np.eye(12)[t % 12]] for t in range(num_months + 12)])

    forecast_rows = forecast.category_sales_forecast(history).collect()
    assert len(forecast_rows) == 12 * len(series)
    for category, month, prediction in forecast_rows:
        weights = np.linalg.lstsq(
            design_matrix[:num_months], series[category], rcond=None
        )[0]
        assert prediction == pytest.approx(
            design_matrix[month.year * 12 + month.month - first_month] @ weights
        )


def test_forecast_is_empty_with_under_two_years_of_history(star):
    assert forecast.category_sales_forecast(
        filter_star(star, "order_date < '2021-12-01'")
    ).isEmpty()


def squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def converged_cost(points, seed):
    initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            squared_distances(points, labels).argmin(axis=1),
            labels,
        )
    return squared_distances(points, labels).min(axis=1).sum()


def test_customers_share_one_cluster_when_all_features_are_identical(spark):
    rows = [(1, -2, 0, 5), (2, 0, 0, 5), (3, 0, 0, 5)]
    rows += [(None, 1, 1, 1), (4, 1, 1, 0), (5, 1, 1, None)]
    schema = "customer_key long, recency int, total_orders long, total_sales long"
    clusters_df = clusters.customer_clusters(create_literal_df(spark, rows, schema))
    assert_rows_equal(clusters_df, [(*row, 1) for row in rows[:3]])


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank()
    num_positives = labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def test_repeat_purchase_scores_beat_recency_and_constant_baselines(
    spark, larger_sample
):
    scores = queries.repeat_purchase_scores(spark, larger_sample).toPandas()
    labels = scores.bought_again
    assert scores.probability.between(0, 1).all()
    recency_auc = area_under_curve(scores.last_order_date.map(date.toordinal), labels)
    assert area_under_curve(scores.probability, labels) >= recency_auc
    assert ((scores.probability - labels) ** 2).mean() <= labels.var(ddof=0)


def test_future_orders_do_not_leak_into_scores(spark, larger_sample):
    sales_df = silver_sales(spark, larger_sample)
    full_data_scores, history_only_scores = (
        repeat_purchase_scores(df, CUTOFF).drop("bought_again").collect()
        for df in (
            sales_df,
            sales_df.where(f"sls_order_dt < '{CUTOFF}'").repartition(3),
        )
    )
    assert sort_rows(full_data_scores) == sort_rows(history_only_scores)


@pytest.mark.parametrize("cutoff", [CUTOFF, date(2021, 1, 1)])
def test_scores_every_customer_with_any_history(spark, odd, cutoff):
    sales_df = silver_sales(spark, odd)
    dates_by_customer = defaultdict(list)
    for customer_id, day in (
        sales_df.select("sls_cust_id", "sls_order_dt").dropna().collect()
    ):
        dates_by_customer[customer_id].append(day)
    expected = [
        (
            customer_id,
            max(past_dates),
            len(past_dates),
            any(day.year == cutoff.year for day in order_dates),
        )
        for customer_id, order_dates in dates_by_customer.items()
        if (past_dates := [day for day in order_dates if day < cutoff])
    ]
    scores_df = repeat_purchase_scores(sales_df, cutoff)
    assert_rows_equal(
        scores_df.where("probability BETWEEN 0 AND 1").drop("probability"), expected
    )


def get_products_by(star, key_column):
    """Return the set of products for each customer or order, grouped by ``key_column``."""
    products_by_key = defaultdict(set)
    for key, product in star.sales(key_column, "product_number").dropna().collect():
        products_by_key[key].add(product)
    return dict(products_by_key)


@pytest.mark.parametrize("name", ["repeat_purchase_scores"])
def test_empty_input_returns_empty_result(spark, empty, name):
    assert getattr(queries, name)(spark, empty).isEmpty()
