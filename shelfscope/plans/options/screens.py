"""Extract texts and buttons from app screen dumps.

Each screen's elements stay in one array until the final step, so numbering and adjacency checks
need no window functions. The only shuffle is the one that deduplicates captures.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    arrays_zip,
    col,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from shelfscope.functions.prices import mentions_price
from shelfscope.functions.text import (
    contains_any,
    has_text,
    is_full_match,
    empty_if_null,
)
from shelfscope.operators.markup import XmlField, extract_xml_attributes
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile

TEXT_FIELDS = {"texts": XmlField("text")}
_BUTTON_FIELDS = {
    "labels": XmlField("text", "node", {"class": "android.widget.Button"}),
    "bounds": XmlField("bounds", "node", {"class": "android.widget.Button"}),
}
_TITLE_FIELDS = {
    "titles": XmlField(
        "text", "node", {"class": "android.widget.TextView", "index": "3"}
    )
}


def is_noise(text: Column, phrases: Sequence[str]) -> Column:
    """Check whether a screen text is empty, digits only (e.g. a quantity) or a control's caption."""
    return is_full_match(text, "[0-9]*") | contains_any(text, phrases)


def classify_screens(
    screens: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Flag whether each capture is well-formed and whether it is an option panel or detail page."""
    body = empty_if_null(col("body"))
    flagged = screens.select(
        "capture_id",
        "stage",
        "body",
        body.contains(profile.cart_caption).alias("shows_cart"),
        body.contains(profile.buy_caption).alias("shows_buy"),
    )
    parsed = extract_xml_attributes(flagged, {}).distinct()
    return parsed.select(
        "capture_id", "stage", "well_formed", "shows_cart", "shows_buy"
    )


def extract_visible_texts(screens: DataFrame) -> DataFrame:
    """Return one row per non-empty text in each capture, numbered in document order."""
    texts = _parse_screens(screens, TEXT_FIELDS).select(
        "capture_id", posexplode(array_remove("texts", ""))
    )
    return texts.select(
        "capture_id",
        (col("pos") + 1).alias("pos"),
        col("col").alias("text"),
        mentions_price(col("col")).alias("mentions_price"),
    )


def extract_buttons(
    screens: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return one row per add or restock button that has valid bounds, with its tap coordinates."""
    buttons = _parse_screens(screens, _BUTTON_FIELDS).select(
        "capture_id", posexplode(_get_tap_targets(profile))
    )
    return buttons.select("capture_id", (col("pos") + 1).alias("pos"), "col.*")


def extract_result_tokens(
    screens: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Extract search screen texts after the first results heading (if any), excluding controls."""
    captions = profile.sold_out_mark, profile.restock_caption, profile.cart_caption
    noise_phrases = (*profile.control_captions, *captions)
    indexed_texts = transform(
        array_remove("texts", ""),
        lambda text, index: struct((index + 1).alias("pos"), text.alias("text")),
    )
    tokens = _parse_screens(_filter_search_screens(screens), TEXT_FIELDS).withColumn(
        "tokens",
        F.filter(indexed_texts, lambda token: ~is_noise(token.text, noise_phrases)),
    )
    start = array_position("tokens.text", profile.results_heading).cast("int") + 1
    result_tokens = tokens.select(
        "capture_id", posexplode(F.slice("tokens", start, size("tokens")))
    )
    return result_tokens.select(
        "capture_id", (col("pos") + 1).alias("token_no"), "col.*"
    )


def match_buttons(
    screens: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Find the first result on each search screen that contains the product name and has a button.

    Titles and buttons are paired by position.
    """
    searches = _filter_search_screens(screens).filter(has_text(col("product_name")))
    titles = transform(
        array_remove("titles", ""),
        lambda title, index: struct((index + 1).alias("pos"), title.alias("title")),
    )
    matching_titles = F.filter(
        titles, lambda result: result.title.contains(col("product_name"))
    )

    # Button positions are contiguous: if the first matching title has no button, no later one does.
    matches = (
        _parse_screens(searches, {**_TITLE_FIELDS, **_BUTTON_FIELDS}, "product_name")
        .withColumn("hit", get(matching_titles, 0))
        .withColumn("button", get(_get_tap_targets(profile), col("hit.pos") - 1))
    )
    has_button = col("button").isNotNull()
    status = (
        when(has_button, "matched")
        .when(col("hit").isNull(), "not_found")
        .otherwise("no_button")
    )
    matches = matches.withColumns(
        {"status": status, "hit": when(has_button, col("hit"))}
    )
    return matches.select("capture_id", "status", "hit.*", "button.*")


def _parse_screens(
    screens: DataFrame, fields: Mapping[str, XmlField], *columns: str
) -> DataFrame:
    parsed = extract_xml_attributes(
        screens.select("capture_id", *columns, "body"), fields
    )
    return parsed.filter("well_formed").dropDuplicates(["capture_id"])


def _filter_search_screens(screens: DataFrame) -> DataFrame:
    return screens.filter(col("stage") == "search")


def _get_tap_targets(profile: SiteProfile) -> Column:
    """Return the ``label`` and centre of each target button whose bounds have exactly four numbers."""
    target_captions = profile.add_caption, profile.restock_caption

    def is_valid_target(button: Column) -> Column:
        bounds_pattern = "[^0-9]*+(?:[0-9]{1,9}+[^0-9]++){3}[0-9]{1,9}+[^0-9]*+"
        return button.labels.isin(*target_captions) & is_full_match(
            button.bounds, bounds_pattern
        )

    def to_tap_target(button: Column) -> Column:
        edges = regexp_extract_all(button.bounds, lit("[0-9]+"), 0).cast("array<int>")
        x, y = (((edges[axis] + edges[axis + 2]) / 2).cast("int") for axis in (0, 1))
        return struct(button.labels.alias("label"), x.alias("x"), y.alias("y"))

    return transform(
        F.filter(arrays_zip("labels", "bounds"), is_valid_target), to_tap_target
    )
