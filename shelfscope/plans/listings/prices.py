"""Listing price trends, distributions and data quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    lag,
    log,
    min_by,
    percentile_approx,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from shelfscope.functions.numbers import extract_integer
from shelfscope.functions.prices import amount, discount_percent
from shelfscope.operators.ordered import OrderedGroups
from shelfscope.operators.projection import with_columns_no_inline
from shelfscope.operators.skew import SaltedGroups, skew_join
from shelfscope.plans.listings.names import filter_dated_rows, filter_named_rows
from shelfscope.session import materialize

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def filter_priced_rows(listing: DataFrame) -> DataFrame:
    """Parse ``option_price`` into a ``price`` column and drop rows where it cannot be parsed."""
    rows = with_columns_no_inline(listing, {"price": amount(col("option_price"))})
    return rows.dropna(subset=["price"])


def aggregate_daily_prices(listing: DataFrame) -> DataFrame:
    """Compute the first, min and max price, price change and prior 7-day low per product and day."""
    daily_prices = (
        filter_priced_rows(filter_named_rows(filter_dated_rows(listing)))
        .groupBy("product_name", "list_date")
        .agg(
            min_by("price", "row_no").alias("price"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
        .withColumn("day_no", unix_date("list_date"))
    )
    product_window = Window.partitionBy("product_name").orderBy("day_no")
    return daily_prices.withColumns(
        {
            "change": col("price") - lag("price").over(product_window),
            "week_low": F.min("low").over(product_window.rangeBetween(-7, -1)),
        }
    ).drop("day_no")


def price_index(listing: DataFrame) -> DataFrame:
    """Compute a daily chained price index with a base of 100.

    Each day's factor is the geometric mean of the price ratios of products also present on the
    previous day with prices, so added and removed products do not affect the index.
    """
    price = col("price")
    prev_price = col("before.price")
    lagged_prices = (
        aggregate_daily_prices(listing)
        .filter(price > 0)
        .withColumn(
            "before",
            lag(struct("list_date", "price")).over(
                Window.partitionBy("product_name").orderBy("list_date")
            ),
        )
    )
    # This leaves one row per date pair, so the date range bounds the unpartitioned windows below.
    date_pairs = lagged_prices.groupBy(
        "list_date", col("before.list_date").alias("since")
    ).agg(
        count("*").alias("n"),
        count_if(price > prev_price).alias("n_up"),
        count_if(price < prev_price).alias("n_down"),
        avg(log(price / prev_price)).alias("growth"),
    )
    date_window = Window.orderBy(unix_date("list_date"))
    prev_date = F.max("list_date").over(
        date_window.rangeBetween(Window.unboundedPreceding, -1)
    )

    def agg_matched(column: str) -> Column:
        return zeroifnull(F.max(when(col("since") == col("day_before"), col(column))))

    daily_stats = (
        date_pairs.withColumn("day_before", prev_date)
        .groupBy("list_date")
        .agg(
            F.sum("n").alias("n_priced"),
            agg_matched("n").alias("n_matched"),
            *(
                agg_matched(column).alias(column)
                for column in ("n_up", "n_down", "growth")
            ),
        )
    )
    index = 100 * exp(F.sum("growth").over(date_window))
    return daily_stats.withColumns(
        {"day_factor": exp("growth"), "price_index": index}
    ).drop("growth")


def check_discounts(listing: DataFrame) -> DataFrame:
    """Validate each advertised discount against the rate computed from list and sale prices."""
    computed_rate = discount_percent(
        amount(col("list_price")), amount(col("sale_price"))
    )
    rates = with_columns_no_inline(listing, {"computed_rate": computed_rate}).select(
        "row_no",
        "computed_rate",
        extract_integer(col("discount_rate"), "(-?[0-9]{1,9})%").alias("stated_rate"),
    )
    rate_diff = col("stated_rate") - col("computed_rate")
    finding = (
        when(col("stated_rate").isNull(), "unstated")
        .when(rate_diff == 0, "same")
        .when(F.abs(rate_diff) == 1, "rounding")
        .when(rate_diff > 0, "overstated")
        .otherwise("understated")
    )
    return rates.dropna(subset=["computed_rate"]).withColumn("finding", finding)


def find_price_outliers(
    listing: DataFrame, factor: int = 5, min_rows: int = 5
) -> DataFrame:
    """Return rows priced over ``factor`` times above or below their product's exact lower median.

    The median lies between the min and max, so a product can only have outliers if its max price
    exceeds ``factor`` times its min. Medians are computed for those products only.
    """
    rows = filter_priced_rows(filter_named_rows(listing)).select(
        "row_no", "product_name", "price"
    )
    product_groups = SaltedGroups(rows, ["product_name"], spread_by=["row_no"])
    product_stats = product_groups.agg(
        count("*").alias("n_rows"),
        (F.max("price") > factor * F.min("price")).alias("is_wide"),
    )
    candidate_products = product_stats.filter(
        col("is_wide") & (col("n_rows") >= min_rows)
    ).drop("is_wide")
    candidates = materialize(product_groups.attach(candidate_products))

    price = col("price")
    median = col("usual_price")
    direction = when(price > factor * median, "high").when(
        factor * price < median, "low"
    )
    with_medians = skew_join(
        candidates,
        _compute_lower_medians(candidates),
        ["product_name"],
        ["row_no"],
        "inner",
    )
    with_medians = with_medians.select(
        *rows.columns, "usual_price", direction.alias("direction")
    )
    return with_medians.dropna(subset=["direction"])


def estimate_price_quantiles(listing: DataFrame) -> DataFrame:
    """Estimate the daily price ``QUANTILES``; each estimate is a price observed on that day."""
    quantiles = percentile_approx("price", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        filter_priced_rows(filter_dated_rows(listing))
        .groupBy("list_date")
        .agg(
            count("*").alias("n_prices"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def _compute_lower_medians(rows: DataFrame) -> DataFrame:
    """Compute each product's lower median as ``usual_price``; requires its row count in ``n_rows``."""
    price_counts = rows.groupBy("product_name", "n_rows", "price").agg(
        count("*").alias("n")
    )
    ordered_groups = OrderedGroups(price_counts, ["product_name"], ["price"])
    cumulative_counts = ordered_groups.with_running_total("place", col("n"))
    upper_half = cumulative_counts.filter(2 * col("place") >= col("n_rows"))
    return upper_half.groupBy("product_name").agg(F.min("price").alias("usual_price"))
