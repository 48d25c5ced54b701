"""Logistic regression for the probability that a customer buys again within a year.

The model is trained on features as of one year before the cutoff, labelled with purchases during
that year. It then scores features as of the cutoff. No data on or after the cutoff leaks into the
predictions, so the following year is a valid holdout period.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from starhouse.functions.sql import literal, aliased_columns
from starhouse.runtime import stage_with_metrics

REGULARISATION = 1e-3

# Weights are rounded to this many decimals, since further digits depend on summation order.
WEIGHT_DECIMALS = 5


def repeat_purchase_scores(sales_df: DataFrame, cutoff: date) -> DataFrame:
    """Score each customer with cleansed sales before ``cutoff`` and include the actual outcome."""
    cutoff_expr = literal(cutoff)
    train_cutoff = f"add_months({cutoff_expr}, -12)"
    holdout_end = f"add_months({cutoff_expr}, 12)"
    lines_df = sales_df.selectExpr("sls_cust_id AS customer_id", "sls_order_dt AS day")
    history_df = lines_df.groupBy("customer_id").agg(
        *aliased_columns(
            earlier=_purchase_history_expr(train_cutoff),
            bought_then=_purchased_between_expr(train_cutoff, cutoff_expr),
            current=_purchase_history_expr(cutoff_expr),
            bought_again=_purchased_between_expr(cutoff_expr, holdout_end),
        )
    )
    customers_df, label_counts = stage_with_metrics(
        history_df.filter("customer_id IS NOT NULL AND current.lines > 0"),
        returned="count_if(earlier.lines > 0 AND bought_then)",
        lapsed="count_if(earlier.lines > 0 AND NOT bought_then)",
    )
    if label_counts["returned"] and label_counts["lapsed"]:
        intercept, *weights = _fit_coefficients(
            customers_df, _build_feature_exprs("earlier", train_cutoff)
        )
    else:
        intercept, weights = (
            math.log((label_counts["returned"] + 1) / (label_counts["lapsed"] + 1)),
            [],
        )
    feature_exprs = _build_feature_exprs("current", cutoff_expr)
    terms = (
        f"{literal(weight)} * {expr}" for weight, expr in zip(weights, feature_exprs)
    )
    log_odds = " + ".join([literal(intercept), *terms])
    return customers_df.selectExpr(
        "customer_id",
        "current.last_day AS last_order_date",
        "current.lines AS history_lines",
        "bought_again",
        f"1 / (1 + exp(-({log_odds}))) AS probability",
    )


def _purchase_history_expr(cutoff_expr: str) -> str:
    before_cutoff = f"day < {cutoff_expr}"
    return (
        f"struct(min(day) FILTER (WHERE {before_cutoff}) AS first_day,"
        f" max(day) FILTER (WHERE {before_cutoff}) AS last_day,"
        f" count_if({before_cutoff}) AS lines,"
        f" count_if({before_cutoff} AND day >= add_months({cutoff_expr}, -12)) AS last_year,"
        f" count_if({before_cutoff} AND day >= add_months({cutoff_expr}, -3)) AS last_quarter)"
    )


def _purchased_between_expr(start: str, end: str) -> str:
    return f"count_if(day >= {start} AND day < {end}) > 0"


def _build_feature_exprs(history_col: str, cutoff_expr: str) -> list[str]:
    """Build recency, tenure and frequency features, scaled to generalise to longer histories."""
    recency_days = f"datediff({cutoff_expr}, {history_col}.last_day)"
    tenure_days = f"datediff({cutoff_expr}, {history_col}.first_day)"
    return [
        f"log1p({recency_days})",
        f"sqrt({recency_days})",
        f"log1p({tenure_days})",
        f"({recency_days} / {tenure_days})",
        f"log1p({history_col}.lines)",
        f"log1p({history_col}.last_year)",
        f"log1p({history_col}.last_quarter)",
    ]


def _fit_coefficients(customers_df: DataFrame, feature_exprs: list[str]) -> list[float]:
    """Fit the model and return the intercept followed by one weight per feature."""
    examples_df = customers_df.filter("earlier.lines > 0").selectExpr(
        f"array({', '.join(feature_exprs)}) AS point", "double(bought_then) AS label"
    )
    train_df = examples_df.select(array_to_vector("point").alias("features"), "label")
    model = LogisticRegression(regParam=REGULARISATION, tol=1e-5).fit(train_df)
    coefficients = (model.intercept, *model.coefficients)
    return [round(float(value), WEIGHT_DECIMALS) for value in coefficients]
