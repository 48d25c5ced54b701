"""Queries that train and apply the models on a folder of extracts or a loaded warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from starhouse.learning import clusters, forecast, repeat_purchase
from starhouse.model.layers import REPORTING_DATE, open_layers, open_star
from starhouse.sources.schemas import SALES


def category_sales_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Forecast twelve months of sales per category from its trend and seasonality."""
    return forecast.category_sales_forecast(open_star(spark, location))


def repeat_purchase_scores(
    spark: SparkSession, location: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score one-year repeat purchase probability, backtested on the last full year before as_of."""
    sales_df = open_layers(spark, location).silver[SALES]
    return repeat_purchase.repeat_purchase_scores(
        sales_df, cutoff=date(as_of.year - 1, 1, 1)
    )
