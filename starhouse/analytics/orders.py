"""Order analytics: daily open order backlog and sales restatements from delta batches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from starhouse.functions.dates import month_start
from starhouse.functions.sql import with_columns, literal, aliased_columns
from starhouse.model.star import StarSchema
from starhouse.operators.joins import join_lookups, flag_matches
from starhouse.operators.summaries import cumulative_window, union_all
from starhouse.runtime import stage

_BACKLOG_MEASURES = ("orders", "lines", "valued_lines", "sales")


def open_order_backlog(star: StarSchema, as_of: date) -> DataFrame:
    """Return open orders, lines, sales and the longest wait per category and day up to ``as_of``.

    A line is open from its order date through the day before it ships, or indefinitely if it has
    no shipping date. To avoid exploding lines into one row per day, each interval emits a positive
    delta when it opens and a negative delta when it closes. Running sums give the daily totals.
    """
    sales = star.sales(
        "category",
        "order_number",
        "order_date",
        "shipping_date",
        dated=True,
        summed=["sales_amount", "lines", "valued_lines"],
    )
    close_date_expr = f"least(shipping_date, {literal(as_of + timedelta(days=1))})"
    order_intervals = (
        sales.filter(f"order_date < {close_date_expr}")
        .groupBy(
            "category",
            "order_number",
            *aliased_columns(opened="order_date", closed=close_date_expr),
        )
        .agg(
            *aliased_columns(
                **_build_sum_exprs("lines", "valued_lines"), sales="sum(sales_amount)"
            )
        )
    )
    # Count an order once per day: each interval only adds days its earlier intervals don't cover.
    order_count_expr = "count_if(alone < closed AND order_number IS NOT NULL)"
    intervals = stage(
        with_columns(
            order_intervals, alone=_first_uncovered_day_expr("category, order_number")
        )
        .groupBy("category", "opened", "closed", "alone")
        .agg(
            *aliased_columns(
                orders=order_count_expr, **_build_sum_exprs(*_BACKLOG_MEASURES[1:])
            )
        )
    )
    deltas = intervals.selectExpr(
        "category",
        "stack(3, opened, 0L, lines, valued_lines, sales, alone, orders, 0L, 0L, 0L,"
        " closed, -orders, -lines, -valued_lines, -sales)"
        f" AS (day, {', '.join(_BACKLOG_MEASURES)})",
    )
    # Likewise, assign each open day of a category to the earliest interval that covers it.
    earliest_intervals = with_columns(
        intervals, alone=_first_uncovered_day_expr("category")
    ).filter("alone < closed")
    open_days = earliest_intervals.selectExpr(
        "category", "opened", "explode(sequence(alone, closed - 1)) day"
    )

    daily_deltas = (
        deltas.unionByName(open_days, allowMissingColumns=True)
        .groupBy("category", "day")
        .agg(
            *aliased_columns(
                opened="min(opened)", **_build_sum_exprs(*_BACKLOG_MEASURES)
            )
        )
    )
    window = cumulative_window("day", restart="category")
    backlog = with_columns(
        daily_deltas, **{name: f"sum({name}) {window}" for name in _BACKLOG_MEASURES}
    )
    return backlog.filter("opened IS NOT NULL").selectExpr(
        "category",
        "day AS snapshot_date",
        "orders AS open_orders",
        "lines AS open_lines",
        "if(valued_lines > 0, sales, NULL) AS open_sales",
        "datediff(day, opened) AS longest_wait",
    )


def sales_restatements(sales: DataFrame, batches: Sequence[DataFrame]) -> DataFrame:
    """Compute how each delta batch of complete orders, applied in sequence, changes monthly sales.

    All inputs are cleansed order lines. No merge is executed: a line is valid from its ``arrival``
    batch until the next batch that contains its order, and that range determines which totals
    include it. Existing lines are scanned once, and those whose orders appear in no batch are
    aggregated to one row per month.
    """

    def tag_with_batch(df: DataFrame, batch_no: int) -> DataFrame:
        tag_cols = aliased_columns(
            arrival=str(batch_no), order_month=month_start("sls_order_dt")
        )
        return df.select(
            "sls_ord_num", *tag_cols, *aliased_columns(lines="1L", sales="sls_sales")
        )

    incoming = union_all(
        tag_with_batch(df, batch_no) for batch_no, df in enumerate(batches, 1)
    )
    incoming = incoming.filter("sls_ord_num IS NOT NULL")
    batches_by_order = incoming.groupBy("sls_ord_num").agg(
        *aliased_columns(arrivals="collect_set(arrival)")
    )
    versions = stage(
        join_lookups(
            tag_with_batch(sales, 0).unionByName(incoming),
            ("sls_ord_num", batches_by_order),
        )
        .groupBy(
            "arrival",
            "order_month",
            *aliased_columns(
                sls_ord_num="if(arrivals IS NULL, NULL, sls_ord_num)",
                first_delivery="array_min(arrivals)",
                removal="array_min(filter(arrivals, later -> later > arrival))",
            ),
        )
        .agg(*aliased_columns(**_build_sum_exprs("lines", "sales")))
    )
    flagged_versions = flag_matches(
        versions, {"stored": versions.filter("arrival = 0").select("sls_ord_num")}
    )
    batch_no_expr = (
        f"explode(sequence(greatest(arrival, 1), coalesce(removal, {len(batches)})))"
    )

    def sum_where(measure: str, condition: str) -> str:
        return f"coalesce(sum({measure}) FILTER (WHERE {condition}), 0)"

    is_valid_before = "arrival < delivery_no"
    is_valid_after = "NOT removal <=> delivery_no"
    is_new_order = "(arrival = first_delivery AND NOT stored)"
    return (
        with_columns(flagged_versions, delivery_no=batch_no_expr)
        .groupBy("delivery_no", "order_month")
        .agg(
            *aliased_columns(
                lines_before=sum_where("lines", is_valid_before),
                lines_after=sum_where("lines", is_valid_after),
                sales_before=sum_where("sales", is_valid_before),
                new_sales=sum_where(
                    "sales", f"arrival = delivery_no AND {is_new_order}"
                ),
                resent_sales=sum_where(
                    "sales", f"arrival = delivery_no AND NOT {is_new_order}"
                ),
                replaced_sales=sum_where("sales", "removal = delivery_no"),
                sales_after=sum_where("sales", is_valid_after),
            )
        )
    )


def _build_sum_exprs(*measures: str) -> dict[str, str]:
    return {name: f"sum({name})" for name in measures}


def _first_uncovered_day_expr(partition_by: str) -> str:
    """Build SQL for an interval's first day not covered by an earlier interval in its partition.

    For both callers, the partition size is bounded by the date range rather than the row count.
    """
    preceding_frame = (
        "ORDER BY opened, closed ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return f"greatest(opened, max(closed) OVER (PARTITION BY {partition_by} {preceding_frame}))"
