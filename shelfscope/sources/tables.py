"""The Parquet input tables and their schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfscope.session import get_partition_count
from shelfscope.sources.folders import Folder


@dataclass(frozen=True)
class Table:
    """An input table. The explicit schema avoids schema inference from Parquet footers."""

    name: str
    schema: str
    has_bodies: bool = False

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its path under ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from ``path``.

        Markup compresses so well that a file too small to split can still be slow to parse. Tables
        with markup bodies are repartitioned across all cores unless they have enough input splits.
        """
        df = spark.read.schema(self.schema).parquet(path)
        parallelism = spark.sparkContext.defaultParallelism
        if self.has_bodies and 2 * get_partition_count(df) <= parallelism:
            return df.repartition(parallelism)
        return df

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read ``path``, either a folder of incoming files or a single file, as a stream."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Folder(spark, path).is_file():
            # The streaming file source accepts a single file only as a glob pattern.
            path = f"{path[:-1]}[{path[-1]}]"
        return reader.parquet(path)


# The product finder's twelve coded answers, in form order.
SEARCH_CODES = (
    "plays_games",
    "game_specs",
    "does_design_work",
    "design_specs",
    "works_outside",
    "weight_limit",
    "uses_3d_software",
    "preferred_game_specs",
    "screen_preference",
    "min_screen_size",
    "does_programming",
    "programming_type",
)

# Maps listing columns to their names in listing sheets and backend requests.
LISTING_HEADERS = {
    "list_date": "날짜",
    "product_name": "상품명",
    "option_name": "옵션 상품명",
    "option_price": "옵션별 가격",
    "kind": "구분",
    "list_price": "가격1",
    "discount_rate": "할인율",
    "sale_price": "가격2",
}
LISTING_ROW_SCHEMA = (
    "list_date date, product_name string, option_name string, option_price string, kind string, "
    "list_price string, discount_rate string, sale_price string"
)

# Sort key for finding the latest capture. Delivery is at-least-once, and ids follow arrival order.
CAPTURE_ORDER = ("captured_at", "capture_id")

_CAPTURE_SCHEMA = "capture_id bigint, captured_at timestamp_ntz"

LISTING_PAGES = Table(
    "listing_pages", f"{_CAPTURE_SCHEMA}, url string, body string", has_bodies=True
)
CATALOG_SNAPSHOT = Table(
    "catalog_snapshot",
    "model_name string, price_text string, image_url string, detail_url string, spec string",
)
SHEET_ROWS = Table(
    "sheet_rows", "book_id bigint, tab string, row_no bigint, cells array<string>"
)
CELL_WRITES = Table(
    "cell_writes",
    "write_id bigint, written_at timestamp_ntz, run_id bigint, book_id bigint, tab string, "
    "row_no bigint, col_no int, cell_value string",
)
OFFER_PAGES = Table(
    "offer_pages",
    f"{_CAPTURE_SCHEMA}, url string, seller string, body string",
    has_bodies=True,
)
SELLER_RULES = Table(
    "seller_rules",
    "seller string, price_path string, shipping_path string, header_path string, "
    "header_text string",
)
REVIEW_ANSWERS = Table(
    "review_answers",
    "book_id bigint, row_no bigint, attempt int, answered_at timestamp_ntz, answer string",
)
DAILY_LISTING = Table("daily_listing", f"row_no bigint, {LISTING_ROW_SCHEMA}")
OPTION_SCREENS = Table(
    "option_screens",
    f"{_CAPTURE_SCHEMA}, product_name string, list_date date, stage string, body string",
    has_bodies=True,
)
CARD_SCREENS = Table(
    "card_screens",
    "session_id bigint, seq bigint, captured_at timestamp_ntz, category string, body string",
    has_bodies=True,
)
SEARCH_PRODUCTS = Table(
    "search_products",
    "product_id bigint, product_title string, price bigint, "
    + ", ".join(f"{code} int" for code in SEARCH_CODES),
)
RESULT_PAGES = Table(
    "result_pages",
    f"{_CAPTURE_SCHEMA}, book_id bigint, row_no bigint, platform string, body string",
    has_bodies=True,
)
