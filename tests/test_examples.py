"""Test queries on small inputs against hand-computed results, covering every status and tie-break.

All screens, pages and sheets are synthetic, and some are deliberately malformed.
"""

from datetime import date, datetime

import pytest

from shelfscope import registry
from shelfscope.sources import tables
from tests.support import collect_sorted_rows, save

EARLY = datetime(2024, 3, 14, 9)
LATE = datetime(2024, 3, 14, 21)
MATCH, MISMATCH = "일치", "불일치"


def march_date(day):
    return date(2024, 3, day)


def make_card_screen_xml(caption, *descriptions):
    views = "".join(
        f'<android.view.View content-desc="{text}"/>' for text in descriptions
    )
    return f'<h><android.widget.TextView text="{caption}"/>{views}</h>'


def make_screen_xml(*nodes):
    return f"<h>{''.join(nodes)}</h>"


def text(value, index=3):
    return f'<node class="android.widget.TextView" index="{index}" text="{value}"/>'


def button(label, bounds):
    return f'<node class="android.widget.Button" text="{label}" bounds="{bounds}"/>'


def results(*titles):
    """Build the HTML for a search results page, rendering each None title as an ad."""
    card = '<div><div class="card-body"><div class="x card-title">{}</div></div></div>'
    slots = "".join(
        "<div>ad</div>" if title is None else card.format(title) for title in titles
    )
    return f"<div id=root><div><div><hr><div><div>{'<h2>heading</h2>' * 4}{slots}"


def make_scenario_row(platform, row_no, price_limit, first_code="1"):
    return 1, f"qa_{platform}", row_no, ["note", price_limit, first_code, *["0"] * 11]


def make_watchlist_row(row_no, price):
    return 1, "watchlist", row_no, ["", "", "t", "", "", price, "u"]


INPUTS = {
    tables.CARD_SCREENS: [
        (
            1,
            2,
            EARLY,
            "b",
            make_card_screen_xml("총 3개", "배 5원 담기", "배 6원 담기", "귤 7원 담기"),
        ),
        *[
            (
                1,
                1,
                LATE,
                "a",
                make_card_screen_xml(
                    "총 9개", "DELIVERY 배 5원 BADGE", "원두 8원담기", "광고 1원"
                ),
            )
        ]
        * 2,
        (1, 3, LATE, "b", make_card_screen_xml("총 개")),
        (
            2,
            1,
            EARLY,
            None,
            make_card_screen_xml(
                "총 12개 중 3개", "품절 담기", "9원 담기", "큰  감 2원 담기"
            ),
        ),
        (3, 1, EARLY, "a", make_card_screen_xml("총 1개", "배 5원 담기")[:-2]),
        (4, 1, EARLY, "a", make_card_screen_xml("총 0개", "배 5원 담기")),
    ],
    tables.OPTION_SCREENS: [
        (n, EARLY, name, march_date(14), stage, make_screen_xml(*nodes))
        for n, name, stage, *nodes in [
            (1, "배", "search", text("사과"), text("배 1kg"), text("배 2kg"))
            + (
                button("담기", "[0,0][5,9]"),
                button("담기", "[1,2]"),
                button("재입고 알림", "-2 4 6 8"),
            ),
            (2, "배", "search", text("배"), button("구매하기", "[0,0][2,2]")),
            (
                3,
                "배",
                "search",
                *(
                    text(t, 0)
                    for t in ("배", "검색 결과", "12", "(품절)", "귤", "검색 결과")
                ),
            ),
            (4, " ", "search"),
            (5, "빵 3종/팩", "buy", *map(text, ("식빵", "1원", "롤", "2원"))),
        ]
    ],
    tables.DAILY_LISTING: [
        (n, day and march_date(day), name, "", price, "", "", "", "")
        for n, day, name, price in [
            (1, 10, "배", "1"),
            (2, 13, "귤", None),
            (3, 13, "귤", "3"),
            (4, 13, None, "4"),
            (5, 13, "감", "5"),
            (6, 14, "배", "6"),
            (7, 14, "배", "7"),
            (8, 14, "귤", "8"),
            (9, 14, None, "9"),
            (10, 14, "빵 3종/팩", "10"),
            (11, None, "배", "11"),
        ]
    ],
    tables.SHEET_ROWS: [
        make_scenario_row("chrome", 6, "100"),
        make_scenario_row("chrome", 7, " 2.5 "),
        make_scenario_row("edge", 7, "2", "+1"),
        make_scenario_row("firefox", 7, "2"),
        make_scenario_row("chrome", 8, "21"),
        make_scenario_row("edge", 8, "1,000"),
        make_scenario_row("edge", 9, "x", ""),
        (1, "qa_edge", 10, None),
        make_scenario_row("edge", 11, "0"),
        *(
            make_watchlist_row(row_no, price)
            for row_no, price in enumerate(["100", "7", "7", "7"], 2)
        ),
    ],
    tables.SEARCH_PRODUCTS: [
        # The first two products have the same price; the last has different filter codes.
        *((n, f"p{n}", max(n, 2), 1, *[0] * 11) for n in range(1, 23)),
        (23, "foreign", 1, 2, *[0] * 11),
    ],
    tables.RESULT_PAGES: [
        (1, LATE, 1, 7, "chrome", results("stale")),
        (2, LATE, 1, 7, "Chrome", results(" p1\n", None, "<b>p</b>2")),
        (3, EARLY, 1, 7, "chrome", None),
        (4, EARLY, 1, 7, "edge", results("p2", "p1", "foreign", "a &amp;\u3000 b")),
        (
            5,
            EARLY,
            1,
            8,
            "chrome",
            results("p21", "p22", *[None] * 18, "past the page"),
        ),
    ],
    tables.OFFER_PAGES: [(1, EARLY, "u", "s", "<p id=a>100원<p id=b>무료")],
    tables.SELLER_RULES: [("s", '//*[@id="a"]', '//*[@id="b"]', None, None)],
    tables.REVIEW_ANSWERS: [
        (1, row_no, 1, LATE, answer)
        for row_no, answer in enumerate(["5", "9.5", "", "?"], 2)
    ],
}

EXPECTED = {
    "card_sightings": [
        (1, 1, 1, "배", "5원", True, "ok"),
        (1, 1, 2, "", "원두", False, "ok"),
        (1, 2, 1, "배", "5원", False, "ok"),
        (1, 2, 2, "배", "6원", False, "ok"),
        (1, 2, 3, "귤", "7원", False, "ok"),
        (2, 1, 1, None, None, False, "no_price"),
        (2, 1, 2, None, None, False, "only_price"),
        (2, 1, 3, "큰  감", "2원", False, "ok"),
        (4, 1, 1, "배", "5원", False, "ok"),
    ],
    "census_coverage": [
        (1, "a", LATE, 3, 0, 3, 4, "complete"),
        (2, None, EARLY, 1, 0, 123, 1, "short"),
        (3, "a", EARLY, 1, 1, None, 0, "no_total"),
        (4, "a", EARLY, 1, 0, 0, 1, "complete"),
    ],
    "card_census": [
        (1, 1, "배", "5원", "Yes", "a"),
        (1, 2, "", "원두", "No", "a"),
        (1, 3, "배", "6원", "No", "b"),
        (2, 1, "큰  감", "2원", "No", None),
    ],
    "screen_buttons": [(1, 1, "담기", 2, 4), (1, 2, "재입고 알림", 4, 6)],
    "product_button_match": [
        (1, "matched", 2, "배 1kg", "재입고 알림", 4, 6),
        (2, "no_button", None, None, None, None, None),
        (3, "not_found", None, None, None, None, None),
    ],
    "search_screen_tokens": [
        (1, 1, 1, "사과"),
        (1, 2, 2, "배 1kg"),
        (1, 3, 3, "배 2kg"),
        (1, 4, 4, "담기"),
        (1, 5, 5, "담기"),
        (2, 1, 1, "배"),
        (2, 2, 2, "구매하기"),
        (3, 1, 5, "귤"),
        (3, 2, 6, "검색 결과"),
    ],
    "new_since_yesterday": [
        (1, march_date(10), "배", "1"),
        (2, march_date(13), "귤", None),
        (3, march_date(13), "귤", "3"),
        (4, march_date(13), None, "4"),
        (5, march_date(13), "감", "5"),
        (6, march_date(14), "배", "6"),
        (7, march_date(14), "배", "7"),
        (10, march_date(14), "빵 3종/팩", "10"),
    ],
    "continuing_listings": [
        (8, march_date(14), "귤", "8", None),
        (9, march_date(14), None, "9", "4"),
    ],
    "relisted_products": [
        (6, march_date(14), "배", march_date(10), 3),
        (7, march_date(14), "배", march_date(10), 3),
    ],
    "listing_day_comparison": [
        ("감", 0, 1, None, "5", "dropped"),
        ("귤", 1, 2, "8", None, "continuing"),
        ("배", 2, 0, "6", None, "new"),
        ("빵 3종/팩", 1, 0, "10", None, "new"),
    ],
    "variant_pattern_yield": [
        ("alternatives", 1, 1, 1, 1, 1.0),
        ("n_kinds", 1, 1, 1, 1, 1.0),
        ("none", 7, 5, 0, 0, None),
    ],
    "scenario_load": [
        (1, 7, "chrome", 2.5, 1, *[0] * 11, "ok"),
        (1, 7, "edge", 2.0, 1, *[0] * 11, "ok"),
        (1, 7, "firefox", 2.0, 1, *[0] * 11, "ok"),
        (1, 8, "chrome", 21.0, 1, *[0] * 11, "ok"),
        (1, 8, "edge", *[None] * 13, "bad_number"),
        (1, 9, "edge", *[None] * 13, "incomplete"),
        (1, 10, "edge", *[None] * 13, "empty"),
        (1, 11, "edge", 0.0, 1, *[0] * 11, "ok"),
    ],
    "result_titles": [
        (1, 1, 5, "stale"),
        (2, 1, 5, "p1"),
        (2, 2, 7, "p2"),
        (4, 1, 5, "p2"),
        (4, 2, 6, "p1"),
        (4, 3, 7, "foreign"),
        (4, 4, 8, "a & b"),
        (5, 1, 5, "p21"),
        (5, 2, 6, "p22"),
    ],
    "result_reconciliation": [
        (1, 7, "chrome", 2, 2, 2, 0, MATCH, MATCH),
        (1, 7, "edge", 4, 2, 4, 2, MISMATCH, MISMATCH),
        (1, 7, "firefox", None, 2, 0, 0, MATCH, MISMATCH),
        (1, 8, "chrome", 5, 20, 2, 2, MISMATCH, MISMATCH),
        (1, 11, "edge", None, 0, 0, 0, MATCH, MATCH),
    ],
    "result_fault_causes": [
        (1, 7, "edge", 1, "p2", "misplaced"),
        (1, 7, "edge", 2, "p1", "misplaced"),
        (1, 7, "edge", 3, "foreign", "not_matching"),
        (1, 7, "edge", 4, "a & b", "unknown"),
        (1, 8, "chrome", 1, "p21", "beyond_page"),
        (1, 8, "chrome", 2, "p22", "over_limit"),
    ],
    "verdict_cells": [
        (1, "check_data", 7, 15, MISMATCH),
        (1, "check_data", 8, 15, MISMATCH),
        (1, "check_data", 11, 15, MATCH),
    ],
    "verified_price_cells": [
        (1, "watchlist", 2, 9, "100"),
        (1, "watchlist", 3, 9, "9.5"),
        (1, "watchlist", 4, 9, ""),
    ],
}


@pytest.fixture(scope="module")
def examples(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("examples")
    for table, rows in INPUTS.items():
        save(data_dir, table, rows)
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, examples, name):
    assert (
        collect_sorted_rows(registry.queries()[name](spark, examples)) == EXPECTED[name]
    )
