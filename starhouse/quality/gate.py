"""Quality gate that routes each silver sales row to the trusted table or the quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starhouse.operators.joins import flag_matches
from starhouse.quality.checks import AMOUNT_MISMATCH_CONDITION, out_of_order_condition
from starhouse.sources.extracts import Tables
from starhouse.sources.schemas import CUSTOMERS, PRODUCTS, SALES
from starhouse.sources.warehouse import Warehouse

TRUSTED_SALES = "trusted_sales"
QUARANTINED_SALES = "quarantined_sales"

# Maps each rule name to its failure condition, in reporting order.
VALIDATION_RULES = {
    "no_order_date": "sls_order_dt IS NULL",
    "date_order": out_of_order_condition("sls_order_dt", ["sls_ship_dt", "sls_due_dt"]),
    "amounts": AMOUNT_MISMATCH_CONDITION,
    "unknown_product": "NOT _known_product",
    "unknown_customer": "NOT _known_customer",
}


def validate_sales(
    sales_df: DataFrame, products_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Add ``reasons``, a comma-separated list of failed rules that is empty for valid rows."""
    keys_by_flag = {
        "_known_product": products_df.selectExpr("prd_key AS sls_prd_key"),
        "_known_customer": customers_df.selectExpr("cst_id AS sls_cust_id"),
    }
    failed_rules_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)"
        for rule, condition in VALIDATION_RULES.items()
    )
    flagged_df = flag_matches(sales_df, keys_by_flag)
    return flagged_df.selectExpr(
        *sales_df.columns, f"concat_ws(',', {failed_rules_sql}) AS reasons"
    )


def apply_sales_quality_gate(silver: Tables, warehouse: Warehouse) -> None:
    """Overwrite the trusted and quarantine tables in a single pass over the sales rows."""
    validated_df = validate_sales(silver[SALES], silver[PRODUCTS], silver[CUSTOMERS])
    trusted, quarantined = warehouse.silver.write_split(
        TRUSTED_SALES, validated_df, aside="reasons != ''"
    )
    warehouse.control.publish(QUARANTINED_SALES, quarantined)
    warehouse.silver.publish(TRUSTED_SALES, trusted.only(silver[SALES].columns))
