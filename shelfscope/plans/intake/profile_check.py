"""Validate selectors and app keywords against saved captures before any job relies on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from shelfscope.functions.html import parse_css_selector
from shelfscope.operators.keyed import union_all
from shelfscope.operators.markup import (
    XmlField,
    count_html_matches,
    extract_xml_attributes,
)
from shelfscope.plans.census.sightings import SCREEN_KEY

# The ``SiteProfile`` settings that can be evaluated, grouped by source capture table.
SELECTOR_SETTINGS = {
    "listing_pages": (
        "card_selector",
        "name_selector",
        "price_selector",
        "image_selector",
        "link_selector",
        "spec_selector",
    ),
    "result_pages": ("results_selector", "title_selector"),
}
WORD_SETTINGS = {
    "option_screens": (
        "delivery_label",
        "cart_caption",
        "buy_caption",
        "add_caption",
        "restock_caption",
        "sold_out_mark",
        "results_heading",
    ),
    "card_screens": ("badge", "total_marker"),
}
SOURCE_OF_SETTING = {
    setting: source
    for source, settings in {**SELECTOR_SETTINGS, **WORD_SETTINGS}.items()
    for setting in settings
}

_TEXT_FIELDS = {"texts": XmlField("text"), "descriptions": XmlField("content-desc")}


def evaluate_candidates(
    candidates: Mapping[str, Sequence[str]], captures: Mapping[str, DataFrame]
) -> DataFrame:
    """Return match counts and the latest match time in ``captures`` for each source and entry.

    ``candidates`` maps each setting to its candidate entries. Each source is evaluated in a single
    pass. The ``status`` is ``invalid`` for a selector that cannot be parsed, ``unused`` for an
    entry with no matches, and ``ok`` otherwise.
    """
    if not any(candidates.values()) or candidates.keys() - SOURCE_OF_SETTING.keys():
        raise ValueError(
            f"give entries for some of these settings: {', '.join(SOURCE_OF_SETTING)}"
        )
    entries_by_source = {}
    for setting, setting_entries in candidates.items():
        entries_by_source.setdefault(SOURCE_OF_SETTING[setting], {}).update(
            dict.fromkeys(setting_entries)
        )
    return union_all(
        *(
            _summarize_matches(source, captures[source], list(entries))
            for source, entries in entries_by_source.items()
            if entries
        )
    )


def select_valid_entries(
    candidates: Mapping[str, Sequence[str]], report: DataFrame
) -> DataFrame:
    """Return the valid entries and ``n_matched`` for each ``setting``, in saved profile format."""

    def setting_if_candidate(setting: str) -> Column:
        is_candidate = col("entry").isin(list(candidates[setting]))
        return when(
            is_candidate & (col("source") == SOURCE_OF_SETTING[setting]), setting
        )

    setting = explode(
        array_compact(array(*map(setting_if_candidate, candidates)))
    ).alias("setting")
    return report.filter(col("status") != "invalid").select(
        setting, "entry", "n_matched"
    )


def _summarize_matches(
    source: str, captures: DataFrame, entries: list[str]
) -> DataFrame:
    key_columns = (
        ["capture_id"] if "capture_id" in captures.columns else list(SCREEN_KEY)
    )
    captures = captures.select(*key_columns, "captured_at", "body")
    if source in SELECTOR_SETTINGS:
        valid_entries = list(filter(_is_valid_selector, entries))
        match_counts = count_html_matches(captures, valid_entries)
    else:
        valid_entries, match_counts = entries, _count_word_matches(captures, entries)

    def summarize_entry(entry: str) -> Column:
        hits = (
            col("hits")[valid_entries.index(entry)]
            if entry in valid_entries
            else lit(0)
        )
        no_match_status = "unused" if entry in valid_entries else "invalid"
        return struct(
            lit(source).alias("source"),
            lit(entry).alias("entry"),
            count("*").alias("n_captures"),
            count_if(hits > 0).alias("n_matched"),
            zeroifnull(F.sum(hits)).alias("n_hits"),
            F.max(when(hits > 0, col("captured_at"))).alias("last_hit_at"),
            when(F.sum(hits) > 0, "ok").otherwise(no_match_status).alias("status"),
        )

    summaries = match_counts.distinct().agg(
        array(*map(summarize_entry, entries)).alias("summaries")
    )
    return summaries.select(inline("summaries"))


def _count_word_matches(dumps: DataFrame, words: Sequence[str]) -> DataFrame:
    """Replace ``body`` with ``hits``: per-word counts of elements matching on text or description."""

    def count_matching_elements(word: str) -> Column:
        match_flags = zip_with(
            *_TEXT_FIELDS, lambda text, desc: text.contains(word) | desc.contains(word)
        )
        return size(array_remove(match_flags, False))

    hits = array(*map(count_matching_elements, words))
    return (
        extract_xml_attributes(dumps, _TEXT_FIELDS)
        .withColumn("hits", hits)
        .drop(*_TEXT_FIELDS, "well_formed")
    )


def _is_valid_selector(entry: str) -> bool:
    try:
        parse_css_selector(entry)
    except ValueError:
        return False
    return True
