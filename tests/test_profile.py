"""Tests for running the jobs with a custom site profile. All captures are synthetic."""

import json
from datetime import date, datetime

import pytest

from shelfscope import cli
from shelfscope.plans.catalog.jobs import sync_catalog
from shelfscope.plans.census.jobs import take_census
from shelfscope.plans.intake.jobs import check_site_profile
from shelfscope.plans.intake.queries import site_profile_check
from shelfscope.plans.options import screens, variants
from shelfscope.plans.options.jobs import backfill_options, expand_day, option_table
from shelfscope.plans.search.jobs import reconcile_results
from shelfscope.profile import SiteProfile, load_profile
from shelfscope.sources import tables
from shelfscope.sources.outputs import VersionedTable
from shelfscope.streaming.options import follow_option_panels, follow_pending_lookups
from tests.support import create_df, collect_sorted_rows, save

NOON = datetime(2024, 3, 14, 12)
NIGHT = datetime(2024, 3, 14, 23)
TODAY = date(2024, 3, 14)

CUSTOM_PROFILE = SiteProfile(
    card_selector="div.tile",
    name_selector="h3",
    price_selector="b",
    image_selector="img",
    link_selector="a",
    spec_selector="small",
    excluded_terms=["used"],
    results_selector="#hits",
    title_selector="h2",
    first_result_slot=1,
    delivery_label="Express",
    badge="Exclusive",
    total_marker="found",
    price_pattern="[0-9]원",
    cart_caption="To basket",
    buy_caption="Buy now",
    add_caption="Take",
    restock_caption="Tell me",
    sold_out_mark="[gone]",
    results_heading="Hits",
    control_captions=["Fewer", "More"],
)

TILE_HTML = '<div class=tile><a href=d><img src="//i"></a><h3>{}</h3><b>5원</b><small>s</small></div>'
RESULTS_HTML = "<p id=hits><div><h2>Slim</h2></div>"
PANEL_XML = (
    '<n><n text="Small"/><n text="Express" content-desc="Express"/><n text="5원"/></n>'
)
CARD_SCREEN_XML = (
    '<n><android.widget.TextView text="1 found"/>'
    '<android.view.View content-desc="Express 원두 5원 Exclusive"/></n>'
)


@pytest.fixture
def captures(spark, tmp_path):
    """Write listing pages, result pages, option screens and card screens; return their paths."""
    listing_rows = [
        (1, NOON, "u", TILE_HTML.format("Slim") + TILE_HTML.format("used Slim"))
    ] * 2
    listing_rows += [(2, NIGHT, "u", f"<!-- {TILE_HTML} -->"), (3, NIGHT, "u", None)]
    panel_rows = [
        (1, NOON, "빵 옵션", TODAY, "buy", PANEL_XML),
        (2, NIGHT, None, None, "buy", PANEL_XML[:-1]),
    ]
    return (
        save(tmp_path, tables.LISTING_PAGES, listing_rows),
        save(tmp_path, tables.RESULT_PAGES, [(1, NOON, 1, 7, "edge", RESULTS_HTML)]),
        save(tmp_path, tables.OPTION_SCREENS, panel_rows),
        save(
            tmp_path,
            tables.CARD_SCREENS,
            [(1, seq, NOON, "c", CARD_SCREEN_XML) for seq in (1, 2, 2)],
        ),
    )


def test_catalog_sync_uses_custom_profile(spark, tmp_path, captures):
    synced_df = sync_catalog(
        spark, captures[0], f"{tmp_path}/snapshot", f"{tmp_path}/out", CUSTOM_PROFILE
    )
    assert collect_sorted_rows(synced_df) == [
        ("Slim", "5원", "https://i", "d", "s", "insert")
    ]


def test_reconciliation_uses_custom_profile(spark, tmp_path, captures):
    sheets_path = save(
        tmp_path, tables.SHEET_ROWS, [(1, "qa_edge", 7, ["", "9", *["0"] * 12])]
    )
    products_path = save(tmp_path, tables.SEARCH_PRODUCTS, [(1, "Slim", 5, *[0] * 12)])
    paths = sheets_path, products_path, captures[1], f"{tmp_path}/out"
    verdicts_df = reconcile_results(spark, *paths, CUSTOM_PROFILE)
    assert collect_sorted_rows(verdicts_df, "n_actual", "strict_verdict") == [
        (1, "일치")
    ]


def test_option_expansion_uses_custom_profile(spark, tmp_path, captures):
    rows = [
        (n, TODAY, name, "Express1L", *[""] * 5)
        for n, name in enumerate(["빵 옵션", "우유"])
    ]
    listing_path = save(tmp_path, tables.DAILY_LISTING, rows)
    expanded_df = expand_day(
        spark, listing_path, captures[2], f"{tmp_path}/out", TODAY, CUSTOM_PROFILE
    )
    assert collect_sorted_rows(expanded_df, "row_no", "option_name") == [
        (0, "Small"),
        (1, "1L"),
    ]

    backfill_options(
        spark, listing_path, captures[2], f"{tmp_path}/history", CUSTOM_PROFILE
    )
    history_df = option_table(spark, f"{tmp_path}/history").read()
    assert collect_sorted_rows(history_df, "option_name") == [("1L",), ("Small",)]


def make_screen_xml(*captions):
    button_template = (
        '<node class="android.widget.Button" text="{}" bounds="[0,0][2,4]"/>'
    )
    return f"<n>{''.join(map(button_template.format, captions))}</n>"


def test_panels_use_custom_captions(spark, tmp_path):
    panel_xml = make_screen_xml(
        "Small", "5원", "Fewer", "[gone]", "Large", "Tell me", "9원", "To basket"
    )
    dumps_path = save(
        tmp_path, tables.OPTION_SCREENS, [(1, NOON, "빵 옵션", TODAY, "add", panel_xml)]
    )
    listing_path = save(
        tmp_path, tables.DAILY_LISTING, [(1, TODAY, "빵 옵션", *[""] * 6)]
    )

    expanded_df = expand_day(
        spark, listing_path, dumps_path, f"{tmp_path}/out", TODAY, CUSTOM_PROFILE
    )
    assert collect_sorted_rows(expanded_df, "option_no", "option_name") == [
        (1, "Small"),
        (2, "[gone] Large"),
    ]
    stockouts_df = variants.summarize_stockouts(
        tables.OPTION_SCREENS.read(spark, dumps_path), CUSTOM_PROFILE
    )
    assert collect_sorted_rows(stockouts_df, "variant", "sold_out_now") == [
        ("Large", True),
        ("Small", False),
    ]

    streamed_df = follow_option_panels(
        spark, dumps_path, f"{tmp_path}/panels", profile=CUSTOM_PROFILE
    )
    assert collect_sorted_rows(streamed_df, "option_no", "sold_out") == [
        (1, False),
        (2, True),
    ]
    pending_df = follow_pending_lookups(
        spark, listing_path, dumps_path, f"{tmp_path}/queue", profile=CUSTOM_PROFILE
    )
    assert pending_df.isEmpty()


def test_search_screens_use_custom_captions(spark):
    body = make_screen_xml(
        "Buy now", "Hits", "Bread", "More", "[gone]", "Tell me", "Take"
    )
    dumps_df = create_df(
        spark, tables.OPTION_SCREENS, [(1, NOON, "Bread", TODAY, "search", body)]
    )
    assert collect_sorted_rows(
        screens.classify_screens(dumps_df, CUSTOM_PROFILE), "shows_cart", "shows_buy"
    ) == [(False, True)]
    assert collect_sorted_rows(
        screens.extract_buttons(dumps_df, CUSTOM_PROFILE), "label"
    ) == [("Take",), ("Tell me",)]
    assert collect_sorted_rows(
        screens.extract_result_tokens(dumps_df, CUSTOM_PROFILE), "text"
    ) == [("Bread",), ("Take",)]


def test_census_uses_custom_profile_via_api_and_cli(spark, tmp_path, captures):
    census_df = take_census(spark, captures[3], f"{tmp_path}/out", CUSTOM_PROFILE)
    assert collect_sorted_rows(census_df) == [(1, 1, "원두", "5원", "Yes", "c")]

    command = [
        "take_census",
        "--dumps-path",
        captures[3],
        "--output-path",
        f"{tmp_path}/out",
    ]
    command += ["--profile", json.dumps(vars(CUSTOM_PROFILE))]
    cli.main([*command, "--save-to", f"{tmp_path}/saved"])
    assert collect_sorted_rows(
        VersionedTable(spark, f"{tmp_path}/saved").read()
    ) == collect_sorted_rows(census_df)


def test_profile_candidates_are_reported_and_matches_saved(spark, tmp_path, captures):
    candidates = {
        "card_selector": ["div.tile", "li.tile", "div..tile"],
        "title_selector": ["h2 ["],
        "delivery_label": ["Express", "express"],
        "badge": ["Exclusive"],
    }
    assert collect_sorted_rows(
        check_site_profile(spark, candidates, *captures, f"{tmp_path}/out")
    ) == [
        ("card_screens", "Exclusive", 2, 2, 2, NOON, "ok"),
        ("listing_pages", "div..tile", 3, 0, 0, None, "invalid"),
        ("listing_pages", "div.tile", 3, 1, 2, NOON, "ok"),
        ("listing_pages", "li.tile", 3, 0, 0, None, "unused"),
        ("option_screens", "Express", 2, 1, 1, NOON, "ok"),
        ("option_screens", "express", 2, 0, 0, None, "unused"),
        ("result_pages", "h2 [", 1, 0, 0, None, "invalid"),
    ]
    expected_profile = SiteProfile(
        card_selector="div.tile", delivery_label="Express", badge="Exclusive"
    )
    assert cli.site_profile(f"{tmp_path}/out/profile") == expected_profile
    with pytest.raises(FileNotFoundError):
        load_profile(spark, f"{tmp_path}/mistyped")


def test_button_captions_are_validated_and_saved(spark, tmp_path, empty_tables):
    body = make_screen_xml("Buy now", "Bread", "[gone] Rye")
    save(tmp_path, tables.OPTION_SCREENS, [(1, NOON, "Bread", TODAY, "search", body)])
    capture_paths = [
        tables.LISTING_PAGES.path(empty_tables),
        tables.RESULT_PAGES.path(empty_tables),
        tables.OPTION_SCREENS.path(str(tmp_path)),
        tables.CARD_SCREENS.path(empty_tables),
    ]
    candidates = {
        "buy_caption": ["Order", "Buy now"],
        "sold_out_mark": ["[gone]"],
        "cart_caption": ["Basket"],
    }
    check_site_profile(spark, candidates, *capture_paths, f"{tmp_path}/out")
    expected_profile = SiteProfile(buy_caption="Buy now", sold_out_mark="[gone]")
    assert load_profile(spark, f"{tmp_path}/out/profile") == expected_profile


def test_all_entries_are_reported_without_captures(spark, empty_tables):
    report = collect_sorted_rows(
        site_profile_check(spark, empty_tables).drop("source", "entry")
    )
    assert report == [(0, 0, 0, None, "invalid"), *[(0, 0, 0, None, "unused")] * 8]
