"""Parse product cards and the declared total from scrolled app screens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    left,
    posexplode_outer,
    position,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
)

from shelfscope.functions.numbers import parse_integer
from shelfscope.functions.text import contains_any, remove_phrases, trim_controls
from shelfscope.operators.markup import XmlField, extract_xml_attributes
from shelfscope.operators.projection import with_columns_no_inline
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile

SCREEN_KEY = ("session_id", "seq")

# The Korean "add" caption. Like the delivery label, it identifies a view as a product card.
ADD_CAPTION = "담기"

_XML_FIELDS = {
    "views": XmlField("content-desc", "android.view.View"),
    "captions": XmlField("text", "android.widget.TextView"),
}


def read_cards(dumps: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Parse screen dumps into one row per card, with ``card_pos``, card fields and ``status``.

    A screen without cards yields one row with a null ``card_pos``. Every row includes its screen's
    ``well_formed`` flag and ``total``, parsed from the concatenated digits of the first caption
    containing the total marker. A card's price is the first token that matches the profile's
    ``price_pattern``, and its title is the text before that token.
    """
    markers = (ADD_CAPTION, profile.delivery_label)
    card_views = F.filter("views", lambda view: contains_any(view, markers))
    descriptions = transform(
        card_views, lambda view: trim_controls(remove_phrases(view, markers))
    )
    total_captions = F.filter(
        "captions", lambda caption: caption.contains(profile.total_marker)
    )
    total = parse_integer(
        regexp_replace(get(total_captions, 0), "[^0-9]", ""), max_digits=9
    )
    screens = extract_xml_attributes(dumps, _XML_FIELDS).withColumn("total", total)

    screen_columns = [name for name in screens.columns if name not in _XML_FIELDS]
    cards = screens.select(
        *screen_columns, posexplode_outer(descriptions).alias("index", "text")
    )
    text, price = col("text"), col("price")
    price_regex = rf"(?:\A| )([^ ]*?(?:{profile.price_pattern})[^ ]*)"
    cards = with_columns_no_inline(
        cards, {"price": regexp_extract(text, price_regex, 1)}
    )
    title = trim_controls(left(text, position(price, text) - 1))
    is_valid = (price != "") & (price != text)
    return cards.select(
        *screen_columns,
        (col("index") + 1).alias("card_pos"),
        when(is_valid, title).alias("title"),
        when(is_valid, price).alias("price_text"),
        text.contains(profile.badge).alias("has_badge"),
        when(is_valid, "ok")
        .when(price == "", "no_price")
        .when(~is_valid, "only_price")
        .alias("status"),
    )


def deduplicate_sightings(cards: DataFrame) -> DataFrame:
    """Return the distinct cards on each screen, dropping screen-level metadata."""
    card_columns = ("card_pos", "title", "price_text", "has_badge", "status")
    return (
        cards.dropna(subset=["card_pos"]).select(*SCREEN_KEY, *card_columns).distinct()
    )


def filter_valid_cards(cards: DataFrame) -> DataFrame:
    """Return the cards that have a title and a price."""
    return cards.filter(col("status") == "ok")


def rejected(cards: DataFrame) -> DataFrame:
    """Return distinct malformed screens and invalid cards with their rejection ``reason``."""
    reason = when(col("well_formed"), col("status")).otherwise("malformed")
    classified = cards.select(*SCREEN_KEY, "card_pos", reason.alias("reason"))
    return classified.filter(col("reason") != "ok").distinct()


def department(category: Column) -> Column:
    """Extract the department from a category path of the form ``department > subcategory``."""
    return substring_index(category, " > ", 1)
