"""CSS selectors and text labels used to parse a shop's pages and app screens."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import max_by, struct

from shelfscope.sources.outputs import VersionedTable

SAVED_ENTRY_SCHEMA = "setting string, entry string, n_matched bigint"


@dataclass(frozen=True)
class SiteProfile:
    """Per-shop parsing settings. Selectors may use tags, ids, classes, ``:nth-child`` and ``>``.

    ``excluded_terms`` identify products to exclude from the catalog: by default used, refurbished
    and out of stock. ``price_pattern`` is a regex that identifies the price token on an app card.
    The default also matches words like 원두 (coffee beans); ``[0-9]원`` does not.
    """

    # Listing pages: the product card and the fields within it.
    card_selector: str = "li.prod_item.prod_layer"
    name_selector: str = "p.prod_name > a"
    price_selector: str = "p.price_sect > a"
    image_selector: str = "div.thumb_image > a > img"
    link_selector: str = "div.thumb_image > a"
    spec_selector: str = "div.info > a"
    excluded_terms: Sequence[str] = ("중고", "리퍼비시", "재고 없음")

    # Result pages: the container, the title inside a slot, and the first slot after the headings.
    results_selector: str = "#root > div > div > div:nth-child(2) > div"
    title_selector: str = ":scope > div.card-body > div.card-title"
    first_result_slot: int = 5

    # App screens: the label for shop-delivered products, the shop's badge, and the "total" marker.
    delivery_label: str = "DELIVERY"
    badge: str = "BADGE"
    total_marker: str = "총"
    price_pattern: str = "원"

    # App captions: add to cart, buy, add, restock alert, sold out, and search results.
    cart_caption: str = "장바구니 담기"
    buy_caption: str = "구매하기"
    add_caption: str = "담기"
    restock_caption: str = "재입고 알림"
    sold_out_mark: str = "(품절)"
    results_heading: str = "검색 결과"

    # Captions of other app controls: decrease and increase quantity.
    control_captions: Sequence[str] = ("수량내리기", "수량올리기")

    @property
    def sold_out_prefix(self) -> str:
        """The name prefix of a sold-out option."""
        return f"{self.sold_out_mark} "


DEFAULT_PROFILE = SiteProfile()


def load_profile(spark: SparkSession, path: str) -> SiteProfile:
    """Load the profile saved by ``check_site_profile``.

    Each setting uses the entry that matched the most captures, or its default if none matched.
    """
    entries_table = VersionedTable(spark, path, SAVED_ENTRY_SCHEMA, "json")
    if not entries_table.versions():
        raise FileNotFoundError(f"no profile was saved in {path}")
    best_entry = max_by("entry", struct("n_matched", "entry"))
    settings = (
        entries_table.read().filter("n_matched > 0").groupBy("setting").agg(best_entry)
    )
    return SiteProfile(**dict(settings.collect()))
