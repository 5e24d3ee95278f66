"""Track new, continuing, dropped and relisted products from day to day.

Rows are first aggregated to one per product and day, so the number of days bounds each product's
window partition however often it is listed. Unpartitioned windows run over one row per day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lead,
    min_by,
    sequence,
    unix_date,
    when,
)

from shelfscope.operators.skew import SaltedGroups
from shelfscope.plans.listings.names import (
    PRODUCT_DAY_KEY,
    filter_dated_rows,
    filter_named_rows,
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def filter_comparison_days(listing: DataFrame, as_of: date) -> DataFrame:
    """Filter the listing to ``as_of`` and the previous day."""
    return listing.filter(col("list_date").isin(as_of - timedelta(days=1), as_of))


def find_new_rows(listing: DataFrame) -> DataFrame:
    """Return rows whose product was not listed the previous day. Name matching is null-safe."""
    products = _group_by_product_day(listing)
    product_days = products.agg().withColumn("gap", _days_since_last_listed())
    rows = products.attach(product_days.filter(~col("gap").eqNullSafe(1)))
    return rows.select("row_no", *PRODUCT_DAY_KEY, "option_price")


def find_continuing_rows(listing: DataFrame) -> DataFrame:
    """Return rows whose product was listed the previous day, with its first price from that day."""
    products = _group_by_product_day(listing)
    product_days = products.agg(
        min_by("option_price", "row_no").alias("price")
    ).withColumns(
        {
            "gap": _days_since_last_listed(),
            "previous_price": lag("price").over(_product_date_window()),
        }
    )
    rows = products.attach(product_days.filter(col("gap") == 1))
    return rows.select("row_no", *PRODUCT_DAY_KEY, "option_price", "previous_price")


def find_relisted_rows(listing: DataFrame) -> DataFrame:
    """Return rows whose product was relisted after being absent for at least one day."""
    products = _group_by_product_day(listing)
    product_days = products.agg().withColumn("gap", _days_since_last_listed())
    return products.attach(product_days.filter(col("gap") > 1)).select(
        "row_no",
        *PRODUCT_DAY_KEY,
        date_sub("list_date", "gap").alias("last_listed"),
        (col("gap") - 1).alias("days_away"),
    )


def compare_with_previous_day(listing: DataFrame, as_of: date) -> DataFrame:
    """Classify products on ``as_of`` or the prior day as ``new``, ``continuing`` or ``dropped``."""
    is_current = col("list_date") == as_of
    products = (
        filter_named_rows(filter_comparison_days(listing, as_of))
        .groupBy("product_name")
        .agg(
            count_if(is_current).alias("n_rows"),
            count_if(~is_current).alias("n_rows_before"),
            min_by("option_price", when(is_current, col("row_no"))).alias("price"),
            min_by("option_price", when(~is_current, col("row_no"))).alias(
                "price_before"
            ),
        )
    )
    change = (
        when(col("n_rows_before") == 0, "new")
        .when(col("n_rows") == 0, "dropped")
        .otherwise("continuing")
    )
    return products.withColumn("change", change)


def compute_daily_churn(listing: DataFrame) -> DataFrame:
    """Count first-time, continuing, relisted and dropped products per calendar day."""
    gap = col("gap")
    product_days = (
        filter_named_rows(filter_dated_rows(listing))
        .select(*PRODUCT_DAY_KEY)
        .distinct()
    )
    counts = (
        product_days.withColumn("gap", _days_since_last_listed())
        .groupBy("list_date")
        .agg(
            count("*").alias("n_names"),
            count_if(gap.isNull()).alias("n_first"),
            count_if(gap == 1).alias("n_continuing"),
            count_if(gap > 1).alias("n_relisted"),
        )
    )
    filled_counts = _fill_missing_days(counts)
    previous_count = lag("n_names", default=0).over(Window.orderBy("list_date"))
    return filled_counts.withColumn("n_dropped", previous_count - col("n_continuing"))


def compute_listing_spells(listing: DataFrame) -> DataFrame:
    """Return one row per product and period of consecutive listed days (gaps and islands)."""
    rows = filter_named_rows(filter_dated_rows(listing))
    latest_date = rows.agg(F.max("list_date")).scalar()
    product_days = (
        rows.groupBy(*PRODUCT_DAY_KEY)
        .agg(count("*").alias("n_rows"))
        .withColumn("opens", ~_days_since_last_listed().eqNullSafe(1))
        .withColumn(
            "spell_no", count_if("opens").over(_product_date_window()).cast("int")
        )
    )
    periods = product_days.groupBy("product_name", "spell_no").agg(
        F.min("list_date").alias("first_day"),
        F.max("list_date").alias("last_day"),
        count("*").cast("int").alias("n_days"),
        F.sum("n_rows").alias("n_rows"),
    )
    return periods.withColumn("ongoing", col("last_day") == latest_date)


def estimate_assortment_size(listing: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct name counts from daily HLL sketches."""
    daily_sketches = (
        filter_named_rows(filter_dated_rows(listing))
        .groupBy("list_date")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("product_name", _SKETCH_PRECISION).alias("sketch"),
        )
        .withColumn("day_no", unix_date("list_date"))
    )

    def estimate_distinct_names(start_offset: int) -> Column:
        window = Window.orderBy("day_no").rangeBetween(start_offset, Window.currentRow)
        sketch = hll_union_agg("sketch").over(window)
        # Union the sketch with itself, since an unmerged sketch's estimate depends on row order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    return daily_sketches.select(
        "list_date",
        "n_rows",
        estimate_distinct_names(0).alias("names_day"),
        estimate_distinct_names(-6).alias("names_week"),
        estimate_distinct_names(Window.unboundedPreceding).alias("names_so_far"),
    )


def _group_by_product_day(listing: DataFrame) -> SaltedGroups:
    return SaltedGroups(
        filter_dated_rows(listing), PRODUCT_DAY_KEY, spread_by=["row_no"]
    )


def _product_date_window() -> WindowSpec:
    return Window.partitionBy("product_name").orderBy("list_date")


def _days_since_last_listed() -> Column:
    return datediff("list_date", lag("list_date").over(_product_date_window()))


def _fill_missing_days(counts: DataFrame) -> DataFrame:
    """Add zero-filled rows for the dates missing from a table of daily counts."""
    day_before_next = date_sub(lead("list_date").over(Window.orderBy("list_date")), 1)
    date_ranges = counts.withColumn("until", coalesce(day_before_next, "list_date"))
    days = date_ranges.withColumn("day", explode(sequence("list_date", "until")))
    has_rows = col("day") == col("list_date")
    return days.select(
        col("day").alias("list_date"),
        *(
            when(has_rows, col(name)).otherwise(0).alias(name)
            for name in counts.columns[1:]
        ),
    )
