"""Extract product cards from captured listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, posexplode, when

from shelfscope.functions.links import NO_LINK, image_url
from shelfscope.functions.text import contains_any, strip
from shelfscope.operators.keyed import latest_per_key
from shelfscope.operators.markup import HtmlField, extract_html_items
from shelfscope.operators.projection import with_columns_no_inline
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile

PRODUCT_KEY = ("model_name",)
PRODUCT_FIELDS = ("price_text", "image_url", "detail_url", "spec")
PRODUCT_COLUMNS = (*PRODUCT_KEY, *PRODUCT_FIELDS)
OBSERVATION_ORDER = ("captured_at", "capture_id", "card_pos")
REJECTED_STATUSES = ("missing_element", "bad_image")


def parse_pages(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Parse each input page into one row with its raw card fields in ``items``."""
    bodies = pages.select("capture_id", "captured_at", "body")
    return extract_html_items(bodies, profile.card_selector, _card_fields(profile))


def explode_cards(
    parsed_pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Explode ``parsed_pages`` into one cleaned row per card, with ``card_pos`` and ``status``.

    A card that lacks an element (``missing_element``) or has a relative image URL (``bad_image``)
    has null fields. Other cards are ``excluded`` if their name has an excluded term, else ``kept``.
    """
    page_columns = [name for name in parsed_pages.columns if name != "items"]
    card = col("card")
    raw = parsed_pages.select(*page_columns, posexplode("items").alias("index", "card"))
    cleaned = with_columns_no_inline(
        raw.withColumn("card_pos", col("index") + 1),
        {
            "model_name": strip(card["name"]),
            "price_text": strip(card["price"]),
            "image_url": image_url(card["lazy_image"], card["image"]),
            "detail_url": card["link"],
            "spec": strip(card["info"]),
            "complete": least(
                *(card[field].isNotNull() for field in _card_fields(profile))
            ),
        },
    )
    is_valid = col("complete") & col("image_url").isNotNull()
    status = (
        when(~col("complete"), "missing_element")
        .when(~is_valid, "bad_image")
        .when(contains_any(col("model_name"), profile.excluded_terms), "excluded")
        .otherwise("kept")
    )
    fields = (when(is_valid, col(name)).alias(name) for name in PRODUCT_COLUMNS)
    return cleaned.select(*page_columns, "card_pos", *fields, status.alias("status"))


def extract_distinct_cards(
    pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Extract cards from ``pages``, deduplicating redelivered captures by ``capture_id``."""
    return explode_cards(
        parse_pages(pages, profile).dropDuplicates(["capture_id"]), profile
    )


def extract_cards(
    pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Extract cards without deduplicating, which avoids a shuffle when duplicates are harmless."""
    return explode_cards(parse_pages(pages, profile), profile)


def kept(cards: DataFrame) -> DataFrame:
    """Return the valid, non-excluded cards, which count as product observations."""
    return cards.filter(col("status") == "kept").drop("status")


def rejected(cards: DataFrame) -> DataFrame:
    """Return the distinct invalid cards with their rejection ``reason``."""
    invalid_cards = cards.filter(col("status").isin(*REJECTED_STATUSES))
    return invalid_cards.select(
        "capture_id", "card_pos", col("status").alias("reason")
    ).distinct()


def get_latest_products(cards: DataFrame) -> DataFrame:
    """Return the latest observation of each product."""
    return latest_per_key(kept(cards), PRODUCT_KEY, OBSERVATION_ORDER)


def _card_fields(profile: SiteProfile) -> dict[str, HtmlField]:
    return {
        "name": HtmlField(profile.name_selector),
        "price": HtmlField(profile.price_selector),
        "lazy_image": HtmlField(profile.image_selector, "data-original"),
        "image": HtmlField(profile.image_selector, "src"),
        "link": HtmlField(profile.link_selector, "href", default=NO_LINK),
        "info": HtmlField(profile.spec_selector),
    }
