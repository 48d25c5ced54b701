"""Queries for the silver and gold tables, given a directory of extracts or a loaded warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.model.layers import REPORTING_DATE, open_layers, open_star
from starhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


def silver_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest CRM record per customer ID, with names trimmed and codes decoded."""
    return open_layers(spark, location).silver[CUSTOMERS]


def silver_products(spark: SparkSession, location: str) -> DataFrame:
    """Return all product versions with split keys, filled costs, line labels and new end dates."""
    return open_layers(spark, location).silver[PRODUCTS]


def silver_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return all order lines with parsed dates and repaired amounts and prices."""
    return open_layers(spark, location).silver[SALES]


def silver_demographics(
    spark: SparkSession, location: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return ERP demographics with keys and genders normalized and future birthdates nulled."""
    return open_layers(spark, location, as_of).silver[DEMOGRAPHICS]


def silver_locations(spark: SparkSession, location: str) -> DataFrame:
    """Return ERP locations with normalized customer numbers and country names."""
    return open_layers(spark, location).silver[LOCATIONS]


def silver_categories(spark: SparkSession, location: str) -> DataFrame:
    """Return the ERP category lookup table unchanged."""
    return open_layers(spark, location).silver[CATEGORIES]


def dim_customers(
    spark: SparkSession, location: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the customer dimension: CRM customers with ERP data and dense surrogate keys."""
    return open_star(spark, location, as_of).customers()


def dim_products(spark: SparkSession, location: str) -> DataFrame:
    """Return the product dimension: current versions with categories and dense surrogate keys."""
    return open_star(spark, location).products()


def fact_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return the sales fact: cleansed order lines with product and customer surrogate keys."""
    return open_star(spark, location).sales()
