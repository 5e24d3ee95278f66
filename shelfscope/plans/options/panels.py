"""Parse option names and prices from option panels.

A panel is a flat sequence of texts that ends in alternating names and prices. Texts are cleaned
and paired within one array per panel, using built-in functions and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from shelfscope.functions.numbers import parse_integer
from shelfscope.functions.prices import (
    discount_percent,
    split_price_text,
    starts_with_price,
)
from shelfscope.functions.text import SPACE, has_text, is_full_match, remove_phrases
from shelfscope.operators.keyed import latest_per_key
from shelfscope.operators.markup import extract_xml_attributes
from shelfscope.plans.listings.names import PRODUCT_DAY_KEY
from shelfscope.plans.options.screens import TEXT_FIELDS, is_noise
from shelfscope.profile import DEFAULT_PROFILE, SiteProfile
from shelfscope.sources.tables import CAPTURE_ORDER

OPTION_KIND = "옵션"

PRICED_COLUMNS = (
    "option_name",
    "option_price",
    "list_price",
    "discount_rate",
    "sale_price",
    "sold_out",
)
_CAPTURE_COLUMNS = (*CAPTURE_ORDER, *PRODUCT_DAY_KEY)


def is_option_panel(profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Check whether a capture is an option panel. Tapping add may open the detail page instead."""
    stage = col("stage")
    return (stage == "buy") | (
        (stage == "add") & col("body").contains(profile.cart_caption)
    )


def parse_dumps(
    screens: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Parse each input dump into one row with ``is_panel``, ``well_formed`` and ``texts``."""
    flagged = screens.select(
        *_CAPTURE_COLUMNS, is_option_panel(profile).alias("is_panel"), "body"
    )
    return extract_xml_attributes(flagged, TEXT_FIELDS)


def malformed_dumps(dumps: DataFrame) -> DataFrame:
    """Return the distinct malformed captures in the parsed ``dumps``."""
    return dumps.filter(~col("well_formed")).select(*_CAPTURE_COLUMNS).distinct()


def extract_panels(
    dumps: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return the well-formed panels in parsed ``dumps``, with cleaned ``texts`` and ``options``."""
    panels = dumps.filter(col("is_panel") & col("well_formed"))
    return with_options(panels.drop("is_panel", "well_formed"), profile)


def read_panels(
    screens: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Extract panels from raw ``screens``, filtering out non-panel dumps before parsing."""
    return extract_panels(
        parse_dumps(screens.filter(is_option_panel(profile)), profile), profile
    )


def with_options(
    parsed: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Clean ``texts`` and add ``options``, an array of ``option_name`` and ``price_text`` pairs.

    A sold-out marker becomes a prefix of the next text. Prices are expected at every second
    position counting from the end, since a panel may start with a heading.
    """

    def is_sold_out_marker(text: Column) -> Column:
        return is_full_match(text, rf"{SPACE}*\Q{profile.sold_out_mark}\E{SPACE}*")

    def normalize_text(text: Column, index: Column) -> Column:
        prefix = when(
            is_sold_out_marker(get("texts", index - 1)), profile.sold_out_prefix
        ).otherwise("")
        return when(
            ~is_sold_out_marker(text), concat(prefix, remove_phrases(text, ["*"]))
        )

    captions = profile.restock_caption, profile.cart_caption, profile.add_caption
    noise_phrases = (*profile.control_captions, *captions, profile.delivery_label)
    return (
        parsed.withColumn(
            "texts", F.filter("texts", lambda text: ~is_noise(text, noise_phrases))
        )
        .withColumn("texts", array_compact(transform("texts", normalize_text)))
        .withColumn("options", _pair_names_with_prices(texts_after=0))
    )


def get_latest_panels(panels: DataFrame) -> DataFrame:
    """Return the latest panel for each product and day, even if its ``options`` array is empty."""
    keyed_panels = panels.dropna(subset=list(PRODUCT_DAY_KEY)).drop("texts")
    return latest_per_key(keyed_panels, PRODUCT_DAY_KEY, CAPTURE_ORDER).drop(
        "captured_at"
    )


def explode_options(panels: DataFrame, options: Column) -> DataFrame:
    """Explode ``options`` into rows with a 1-based ``option_no`` and the panel-level columns."""
    panel_columns = [
        name for name in panels.columns if name not in ("options", "texts")
    ]
    exploded = panels.select(*panel_columns, posexplode(options))
    return exploded.select(*panel_columns, (col("pos") + 1).alias("option_no"), "col.*")


def parse_option_prices(profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Parse a panel's ``options`` into structs with the ``PRICED_COLUMNS`` fields.

    With two prices, the first is the sale price; a single one is the list price. Prices stay strings.
    """

    def split_prices(option: Column) -> Column:
        return struct(
            option.option_name, split_price_text(option.price_text).alias("pieces")
        )

    def to_priced_struct(option: Column) -> Column:
        first = get(option.pieces, 0)
        second = get(option.pieces, 1)
        amounts = (
            parse_integer(remove_phrases(price, [","])) for price in (second, first)
        )
        return struct(
            option.option_name,
            first.alias("option_price"),
            coalesce(second, first).alias("list_price"),
            concat(discount_percent(*amounts).cast("string"), lit("%")).alias(
                "discount_rate"
            ),
            when(second.isNotNull(), first).alias("sale_price"),
            option.option_name.startswith(profile.sold_out_prefix).alias("sold_out"),
        )

    return transform(transform("options", split_prices), to_priced_struct)


def explode_priced_options(
    panels: DataFrame, profile: SiteProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Return one row per option in ``panels``, with the ``PRICED_COLUMNS``."""
    return explode_options(panels, parse_option_prices(profile))


def label_option_pairs(panels: DataFrame) -> DataFrame:
    """Return each distinct panel's name/price pairs; ``group_kind`` flags multi-option panels."""
    kind = when(size("options") > 1, OPTION_KIND).otherwise("")
    deduplicated = panels.select("capture_id", "options").dropDuplicates(["capture_id"])
    pairs = explode_options(deduplicated.withColumn("group_kind", kind), col("options"))
    return pairs.select(
        "capture_id", "option_no", "option_name", "price_text", "group_kind"
    )


def find_missed_pairs(panels: DataFrame) -> DataFrame:
    """Find name/price pairs that were skipped because an extra text misaligned them."""

    def has_valid_name(pair: Column) -> Column:
        return has_text(pair.option_name) & ~starts_with_price(pair.option_name)

    missed_pairs = F.filter(_pair_names_with_prices(texts_after=1), has_valid_name)
    return panels.select("capture_id", inline(missed_pairs)).distinct()


def _pair_names_with_prices(texts_after: int) -> Column:
    """Pair each price with the preceding text if an even (0) or odd (1) number of texts follow."""

    def build_pair(text: Column, index: Column) -> Column:
        is_aligned = (index > 0) & ((size("texts") - index - 1) % 2 == texts_after)
        pair = struct(
            (index + 1).alias("text_no"),
            get("texts", index - 1).alias("option_name"),
            text.alias("price_text"),
        )
        return when(is_aligned & starts_with_price(text), pair)

    return array_compact(transform("texts", build_pair))
