"""Tests for batch job outputs and for recovery when a job is interrupted and rerun.

All pages, dumps and review answers are synthetic, and some are intentionally malformed.
"""

import json
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from shelfscope.plans.audit.jobs import audit_watchlist
from shelfscope.plans.catalog.jobs import (
    product_table,
    replay_catalog_runs,
    roll_back_catalog,
    sync_catalog,
    update_product_table,
)
from shelfscope.plans.census.jobs import report_test_runs, take_census
from shelfscope.plans.intake.jobs import import_listing_sheets, quarantine_inputs
from shelfscope.plans.options.jobs import (
    backfill_options,
    expand_day,
    expand_listing_sheets,
    imported_listing_table,
    option_table,
)
from shelfscope.plans.search.jobs import reconcile_results
from shelfscope.sources import tables
from shelfscope.sources.databases import SqlTable
from shelfscope.sources.outputs import VersionedTable
from shelfscope.sources.snapshots import LEGACY_FIELDS, catalog_snapshot_table
from shelfscope.statements import load_statement
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    save,
    stopped_at,
)

MORNING = datetime(2024, 3, 14, 9)
EVENING = datetime(2024, 3, 14, 21)
TODAY = date(2024, 3, 14)


def read_output(spark, path, schema=None, file_format="parquet"):
    return VersionedTable(spark, str(path), schema, file_format).read()


def card(name, price, image_url="//img.example/1.jpg"):
    return (
        f'<li class="prod_item prod_layer"><div class="thumb_image"><a href="d"><img src="{image_url}">'
        f'</a></div><p class="prod_name"><a> {name} </a></p><div class="info"><a>s</a></div>'
        f'<p class="price_sect"><a><strong>{price}</strong>원</a></p></li>'
    )


def product(name, price):
    return name, f"{price}원", "https://img.example/1.jpg", "d", "s"


@pytest.fixture
def shop(spark, tmp_path):
    """Return ``sync_catalog`` path arguments for inputs that produce each change type once."""
    existing_rows = [product("same", 1), product("cheaper", 9), product("gone", 5)]
    catalog_df = tables.CATALOG_SNAPSHOT.read(
        spark, save(tmp_path, tables.CATALOG_SNAPSHOT, existing_rows)
    )
    catalog_snapshot_table(spark, str(tmp_path / "snapshot")).publish(catalog_df)
    pages = [
        (
            1,
            EVENING,
            "u",
            card("cheaper", 7) + card("new 중고", 1) + card("x", 1, "/relative.jpg"),
        ),
        (2, MORNING, "u", card("same", 1) + card("cheaper", 8) + card("new", 3)),
    ]
    pages_path = save(tmp_path, tables.LISTING_PAGES, pages * 2)
    return pages_path, str(tmp_path / "snapshot"), str(tmp_path / "out")


def test_sync_upserts_only_changes_and_is_idempotent(spark, tmp_path, shop):
    assert collect_sorted_rows(
        sync_catalog(spark, *shop), "model_name", "price_text", "change"
    ) == [
        ("cheaper", "7원", "update"),
        ("gone", "5원", "unseen"),
        ("new", "3원", "insert"),
        ("same", "1원", "unchanged"),
    ]
    expected_upserts = [
        (*product("cheaper", 7), EVENING),
        (*product("new", 3), MORNING),
    ]
    assert (
        collect_sorted_rows(product_table(spark, str(tmp_path / "out/products")).read())
        == expected_upserts
    )
    assert collect_sorted_rows(read_output(spark, tmp_path / "out/rejected_cards")) == [
        (1, 3, "bad_image")
    ]

    assert {row.change for row in sync_catalog(spark, *shop).collect()} == {
        "unchanged",
        "unseen",
    }
    assert VersionedTable(spark, str(tmp_path / "out/products")).versions() == [0]
    snapshots = catalog_snapshot_table(spark, shop[1])
    assert collect_sorted_rows(snapshots.read(1)) == collect_sorted_rows(
        snapshots.read(2)
    )
    assert product("cheaper", 9) in collect_sorted_rows(snapshots.read(0))


def test_sync_writes_to_sql_table_with_legacy_columns(spark, shop, database):
    column_types = ", ".join(f"`{name}` varchar(99)" for name in LEGACY_FIELDS.values())
    options = {"createTableColumnTypes": column_types}
    legacy_df = (
        catalog_snapshot_table(spark, shop[1]).read().withColumnsRenamed(LEGACY_FIELDS)
    )
    legacy_df.write.jdbc(database, "products", properties=options)

    table = SqlTable(
        spark, database, "products", ["model_name"], options, LEGACY_FIELDS
    )
    published_df = sync_catalog(spark, *shop, table=table)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        published_df.drop("change")
    )


@pytest.mark.parametrize("step", ["products/version=0", "snapshot/version=1"])
def test_interrupted_sync_recovers_without_data_loss(spark, tmp_path, shop, step):
    with stopped_at(step):
        sync_catalog(spark, *shop)
    assert catalog_snapshot_table(spark, shop[1]).versions() == [0]

    sync_catalog(spark, *shop)
    upserted_df = product_table(spark, str(tmp_path / "out/products")).read()
    assert collect_sorted_rows(upserted_df, "model_name") == [("cheaper",), ("new",)]


def test_sync_treats_missing_snapshot_as_empty_but_fails_if_corrupt(
    spark, tmp_path, shop
):
    pages_path, snapshot_path, output_dir = shop
    initial_df = sync_catalog(
        spark, pages_path, str(tmp_path / "elsewhere"), output_dir
    )
    assert collect_sorted_rows(initial_df, "change") == [("insert",)] * 3

    # Corrupt the snapshot with a truncated JSON file.
    (tmp_path / "snapshot/version=0/cut.json").write_text('{"model_name": "a", "pri')
    with pytest.raises(Py4JJavaError):
        sync_catalog(spark, *shop)
    assert catalog_snapshot_table(spark, snapshot_path).versions() == [0]


def test_product_table_update_is_atomic_and_idempotent(spark, tmp_path, shop, caplog):
    args = shop[0], tables.CATALOG_SNAPSHOT.path(str(tmp_path)), shop[2]
    with stopped_at("products/version=1"):
        update_product_table(spark, *args)
    unchanged_df = product_table(spark, f"{shop[2]}/products").read()
    assert collect_sorted_rows(unchanged_df, "updated_at") == [(None,)] * 3

    caplog.set_level("INFO", "shelfscope")
    for _ in range(2):
        assert collect_sorted_rows(update_product_table(spark, *args)) == [
            (*product("cheaper", 7), EVENING),
            (*product("gone", 5), None),
            (*product("new", 3), MORNING),
            (*product("same", 1), MORNING),
        ]
    assert "upserted 3 products" in caplog.text


@pytest.mark.parametrize("after_it", [False, True])
def test_rollback_skips_incomplete_versions_and_applies_once(
    spark, tmp_path, shop, after_it
):
    snapshots = catalog_snapshot_table(spark, shop[1])
    products_path = f"{shop[2]}/products"
    with pytest.raises(ValueError, match="no earlier complete version"):
        roll_back_catalog(spark, shop[1], products_path)
    assert snapshots.versions() == [0] and not (tmp_path / "out").exists()

    sync_catalog(spark, *shop)
    snapshots.read().limit(1).write.json(f"{shop[1]}/version=2")
    with stopped_at("snapshot/version=3", after_it):
        roll_back_catalog(spark, shop[1], products_path)
    assert collect_sorted_rows(roll_back_catalog(spark, shop[1], products_path)) == [
        (*product("cheaper", 9), "reverted"),
        (*product("gone", 5), "kept"),
        ("new", None, None, None, None, "removed"),
        (*product("same", 1), "kept"),
    ]
    assert snapshots.versions() == [0, 1, 3]
    assert collect_sorted_rows(snapshots.read()) == collect_sorted_rows(
        snapshots.read(0)
    )
    assert collect_sorted_rows(product_table(spark, products_path).read()) == [
        (*product("cheaper", 9), None)
    ]


def test_restarted_replay_records_each_run_exactly_once(spark, tmp_path, shop):
    args = shop[0], tables.CATALOG_SNAPSHOT.path(str(tmp_path)), shop[2]
    with stopped_at("snapshot/version=0"):
        replay_catalog_runs(spark, *args)
    report_df = replay_catalog_runs(spark, *args)

    assert collect_sorted_rows(report_df) == [
        (MORNING, 1, 0, 0, 1, 1, 1, 4),
        (EVENING, 1, 1, 1, 0, 1, 0, 4),
    ]
    changes_df = read_output(
        spark, tmp_path / "out/changes", "run_at timestamp_ntz, price_text string"
    )
    expected = [(MORNING, "3원"), (MORNING, "8원"), (EVENING, "7원")]
    assert collect_sorted_rows(changes_df, "run_at", "price_text") == expected
    snapshot_df = catalog_snapshot_table(spark, str(tmp_path / "out/snapshot")).read()
    assert collect_sorted_rows(snapshot_df) == collect_sorted_rows(
        sync_catalog(spark, *shop).drop("change")
    )


def test_audit_populates_column_i_and_can_resume(spark, tmp_path):
    def make_offer_row(capture_id, seller, price):
        body = f"<p id=price>{price}원</p><p id=ship>배송비 2,500원</p>"
        return capture_id, MORNING, f"u{capture_id}", seller, body

    def make_row(row_no, price, url):
        return (
            1,
            "watchlist",
            row_no,
            ["", None, "t", "", "", price, url, "", "old", "note"],
        )

    sheet_rows = [
        make_row(2, "3500", "u1"),
        make_row(3, "1", "u1"),
        make_row(4, "1", "u1"),
        make_row(5, "1", "u1"),
    ]
    sheet_rows += [
        make_row(6, "1", "u2"),
        make_row(7, "1", "u3"),
        make_row(8, "1", "u4"),
        make_row(9, "1,0", "u1"),
    ]
    answers = [
        (1, 2, 1, MORNING, "7"),
        (1, 3, 1, MORNING, "abc"),
        (1, 3, 2, MORNING, "1.5e7"),
    ]
    offers = [
        make_offer_row(1, "s", "1,000"),
        make_offer_row(2, "other", 1),
        make_offer_row(3, "s", "문의"),
    ]
    rule = ("s", '//*[@id="price"]', '//*[@id="ship"]', None, None)
    args = (
        save(tmp_path, tables.SHEET_ROWS, sheet_rows),
        save(tmp_path, tables.OFFER_PAGES, offers),
        save(tmp_path, tables.SELLER_RULES, [rule]),
        save(tmp_path, tables.REVIEW_ANSWERS, [*answers, (1, 4, 1, MORNING, "")]),
        str(tmp_path / "out"),
    )

    def read_column_i():
        patched_rows = [
            cells
            for *_, cells in collect_sorted_rows(
                read_output(spark, tmp_path / "out/sheets")
            )
        ]
        for new_cells, (*_, old_cells) in zip(patched_rows, sheet_rows, strict=True):
            assert (new_cells[:8], new_cells[9:]) == (old_cells[:8], old_cells[9:])
        return [cells[8] for cells in patched_rows]

    statuses = [row[-1] for row in collect_sorted_rows(audit_watchlist(spark, *args))]
    assert statuses[:4] == ["confirmed", "corrected", "blanked", "review"]
    assert statuses[4:] == ["unsupported", "rejected", "no_capture", "rejected"]
    assert read_column_i() == ["3500", "15000000", "", *["old"] * 5]
    reasons = collect_sorted_rows(
        read_output(spark, tmp_path / "out/rejected_rows"), "row_no", "reason"
    )
    assert reasons == [(6, "unsupported"), (7, "unreadable_price"), (9, "bad_price")]

    save(tmp_path, tables.REVIEW_ANSWERS, [(1, 5, 1, EVENING, "99.5")])
    assert audit_watchlist(spark, *args, start_row=5).count() == 5
    assert read_column_i() == ["3500", "15000000", "", "99.5", *["old"] * 4]
    audit_watchlist(spark, *args, start_row=8)
    assert (
        collect_sorted_rows(
            read_output(spark, tmp_path / "out/rejected_rows"), "row_no", "reason"
        )
        == reasons
    )
    with pytest.raises(ValueError):
        audit_watchlist(spark, *args, start_row=1)


@pytest.mark.parametrize(("start_row", "first_cell"), [(2, "typed"), (4, "100")])
def test_audit_rerun_does_not_write_stale_prices(
    spark, tmp_path, start_row, first_cell
):
    def make_row(row_no, price):
        return 1, "watchlist", row_no, ["", "", "t", "", "", price, "u", "", "typed"]

    rules = [
        ("s", '//*[@id="a"]', '//*[@id="b"]', None, None),
        ("t", "#a", "", None, None),
    ]
    common_args = (
        save(
            tmp_path,
            tables.OFFER_PAGES,
            [(1, MORNING, "u", "s", "<p id=a>100원<p id=b>무료")],
        ),
        save(tmp_path, tables.SELLER_RULES, rules),
        save(tmp_path, tables.REVIEW_ANSWERS, []),
        str(tmp_path / "out"),
    )
    original_path = save(
        tmp_path / "first", tables.SHEET_ROWS, [make_row(n, "100") for n in (2, 3, 4)]
    )
    audit_watchlist(spark, original_path, *common_args)
    edited_path = save(
        tmp_path / "second", tables.SHEET_ROWS, [make_row(2, "7"), make_row(4, "7")]
    )
    audit_watchlist(spark, edited_path, *common_args, start_row)

    column_i_df = read_output(spark, tmp_path / "out/sheets").selectExpr(
        "row_no", "cells[8]"
    )
    assert collect_sorted_rows(column_i_df) == [(2, first_cell), (4, "typed")]
    invalid_rules = collect_sorted_rows(
        read_output(spark, tmp_path / "out/invalid_rules")
    )
    assert invalid_rules == [("t", "price_path", "#a"), ("t", "shipping_path", "")]


def make_panel_row(capture_id, captured_at, name, *texts):
    nodes = "".join(f'<node text="{text}"/>' for text in texts)
    return (
        capture_id,
        captured_at,
        name,
        TODAY,
        "buy",
        f"<hierarchy>{nodes}</hierarchy>",
    )


def make_listing_row(row_no, list_date, name, price="100"):
    return row_no, list_date, name, "", price, "", "", "", ""


def test_expansion_appends_rows_and_writes_outbox(spark, tmp_path):
    names = ["과일 3종", "우유", "우유", "빵 옵션", "떡 옵션", " "]
    listing_rows = [
        (n, TODAY, name, None, f"{n}00", "", "", "", "")
        for n, name in enumerate(names, 1)
    ]
    panel_texts = [
        "옵션 선택",
        "*사과",
        "7,100원 10,000원",
        "(품절)",
        "수량올리기",
        "1",
        "배",
        "5,000원",
    ]
    screens = [
        make_panel_row(1, MORNING, "과일 3종", *panel_texts),
        make_panel_row(3, MORNING, "빵 옵션", "식빵", "1원"),
    ]
    screens += [make_panel_row(4, EVENING, "과일 3종", "A & B", "1원")] * 2
    args = (
        save(tmp_path, tables.DAILY_LISTING, listing_rows),
        save(
            tmp_path,
            tables.OPTION_SCREENS,
            [*screens, make_panel_row(2, EVENING, "빵 옵션", "안내")],
        ),
        str(tmp_path / "out"),
    )
    with stopped_at("outbox"):
        expand_day(spark, *args, TODAY)
    rows = collect_sorted_rows(expand_day(spark, *args, TODAY))

    assert rows == [
        (1, 1, TODAY, "과일 3종", "사과", "7,100", "옵션", "10,000", "28%", "7,100"),
        (1, 2, TODAY, "과일 3종", "(품절) 배", "5,000", "옵션", "5,000", None, None),
        (2, 0, TODAY, "우유", "", "200", "", "", "", ""),
        (3, 0, TODAY, "우유", "", "200", "", "", "", ""),
    ]
    assert set(collect_sorted_rows(option_table(spark, args[2]).read())) == {
        row[2:] for row in rows
    }
    rejected_df = read_output(spark, tmp_path / f"out/rejected_rows/{TODAY}")
    assert collect_sorted_rows(rejected_df, "row_no", "reason") == [
        (4, "no_pairs"),
        (5, "no_panel"),
    ]
    malformed_df = read_output(spark, tmp_path / f"out/malformed_dumps/{TODAY}")
    assert collect_sorted_rows(malformed_df, "capture_id") == [(4,)]
    products = json.loads(
        read_output(spark, tmp_path / f"out/outbox/{TODAY}").first().body
    )["products"]
    assert products[1] == dict(
        zip(tables.LISTING_HEADERS.values(), ("2024-03-14", *rows[1][3:]))
    )

    expand_day(spark, *args, TODAY)
    assert option_table(spark, args[2]).read().count() == 2 * len(rows)


def test_restarted_backfill_has_no_duplicate_or_missing_partitions(
    spark, tmp_path, odd_tables
):
    input_paths = tables.DAILY_LISTING.path(odd_tables), tables.OPTION_SCREENS.path(
        odd_tables
    )
    table = option_table(spark, str(tmp_path))
    with stopped_at("list_date=2024-03-06"):
        backfill_options(spark, *input_paths, str(tmp_path))
    assert table.days() == ["2024-02-29", "2024-03-01", "2024-03-02", "2024-03-03"]

    report_df = backfill_options(spark, *input_paths, str(tmp_path))
    assert_matches_sql(report_df, load_statement("option_backfill"), odd_tables)
    expected_sql = f"SELECT * EXCLUDE (row_no, option_no) FROM ({load_statement('expanded_listing')})"
    assert_matches_sql(table.read(), expected_sql, odd_tables)


def test_backfill_rewrites_only_partitions_with_late_arriving_data(spark, tmp_path):
    unchanged_date = date(2024, 3, 12)
    updated_date = date(2024, 3, 13)
    listing_rows = [
        make_listing_row(1, unchanged_date, "우유"),
        make_listing_row(2, updated_date, "우유"),
        make_listing_row(3, TODAY, "빵 옵션"),
    ]
    input_paths = (
        save(tmp_path, tables.DAILY_LISTING, listing_rows),
        save(
            tmp_path,
            tables.OPTION_SCREENS,
            [make_panel_row(1, MORNING, "빵 옵션", "식빵", "1원")],
        ),
    )
    backfill_options(spark, *input_paths, str(tmp_path / "out"))
    save(tmp_path, tables.DAILY_LISTING, [make_listing_row(4, updated_date, "우유")])
    save(
        tmp_path,
        tables.OPTION_SCREENS,
        [make_panel_row(2, EVENING, "빵 옵션", "식빵", "2원")],
    )

    report_df = backfill_options(spark, *input_paths, str(tmp_path / "out"))
    assert collect_sorted_rows(report_df, "list_date", "n_written") == [
        (unchanged_date, 1),
        (updated_date, 2),
        (TODAY, 1),
    ]
    prices = collect_sorted_rows(
        option_table(spark, str(tmp_path / "out")).read(), "list_date", "option_price"
    )
    assert prices == [
        (unchanged_date, "100"),
        (updated_date, "100"),
        (updated_date, "100"),
        (TODAY, "2"),
    ]
    rewritten_partitions = sorted(
        path.parent.name for path in tmp_path.glob("out/options/*/version=1")
    )
    assert rewritten_partitions == [f"list_date={updated_date}", f"list_date={TODAY}"]


def test_backfill_handles_blank_undated_and_duplicate_rows(spark, tmp_path):
    blank_row_date = date(2024, 3, 13)
    names = ["우유", "우유", "빵 옵션", "떡 옵션", None]
    listing_rows = [
        make_listing_row(n, TODAY, name) for n, name in enumerate(names, 1)
    ] * 2
    listing_rows += [
        make_listing_row(6, None, "우유"),
        make_listing_row(7, None, "빵 옵션"),
        make_listing_row(8, blank_row_date, " "),
    ]
    report_df = backfill_options(
        spark,
        save(tmp_path, tables.DAILY_LISTING, listing_rows),
        save(
            tmp_path,
            tables.OPTION_SCREENS,
            [make_panel_row(1, MORNING, "빵 옵션", "식빵", "1원")] * 2,
        ),
        str(tmp_path / "out"),
    )
    assert collect_sorted_rows(report_df) == [
        (blank_row_date, 1, 1, 0, 0, 0, 0, 0, None),
        (TODAY, 10, 2, 4, 2, 2, 0, 6, 75.0),
    ]
    options_df = option_table(spark, str(tmp_path / "out")).read()
    assert (
        collect_sorted_rows(options_df, "product_name")
        == [("빵 옵션",)] * 2 + [("우유",)] * 4
    )
    rejected_df = read_output(spark, tmp_path / "out/rejected_rows/backfill")
    assert collect_sorted_rows(rejected_df, "row_no", "reason") == [(4, "no_panel")] * 2


def test_workbook_import_continues_row_numbering_and_is_idempotent(spark, tmp_path):
    def make_workbook_rows(book_id, *names):
        rows = [
            ["날짜", "상품명", "옵션별 가격"],
            *([str(TODAY), name, "900"] for name in names),
            ["?"],
        ]
        return [
            (book_id, "listing", n, ["", "", *cells]) for n, cells in enumerate(rows, 4)
        ]

    sheet_rows = make_workbook_rows(2, "우유", "떡 옵션") + make_workbook_rows(
        1, "빵 옵션", " "
    )
    screens = [make_panel_row(1, MORNING, "빵 옵션", "식빵", "1원", "롤", "2원")]
    output_dir = str(tmp_path / "out")
    sheets_path, *common_args = (
        save(tmp_path, tables.SHEET_ROWS, sheet_rows),
        save(tmp_path, tables.DAILY_LISTING, [make_listing_row(40, TODAY, "우유")]),
        save(tmp_path, tables.OPTION_SCREENS, screens),
        output_dir,
    )
    with stopped_at("outbox"):
        expand_listing_sheets(spark, sheets_path, *common_args)
    result_df = expand_listing_sheets(spark, sheets_path, *common_args)
    assert collect_sorted_rows(
        result_df, *result_df.columns[:4], "option_price", "outcome"
    ) == [
        (41, 1, 1, 5, "1", "expanded"),
        (41, 2, 1, 5, "2", "expanded"),
        (42, 0, 1, 6, None, "blank"),
        (43, 0, 2, 5, "100", "plain"),
        (44, 0, 2, 6, None, "no_panel"),
    ]
    outbox_df, invalid_df, rejected_df = (
        read_output(spark, next(tmp_path.glob(f"out/{name}/import-*")))
        for name in ("outbox", "invalid_sheet_rows", "rejected_rows")
    )
    assert [
        p["옵션별 가격"] for p in json.loads(outbox_df.first().body)["products"]
    ] == ["1", "2", "100"]
    assert collect_sorted_rows(invalid_df, "book_id", "reason") == [
        (1, "bad_date"),
        (2, "bad_date"),
    ]
    assert collect_sorted_rows(rejected_df, "row_no", "reason") == [
        (42, "blank"),
        (44, "no_panel"),
    ]

    expand_listing_sheets(
        spark,
        save(tmp_path / "b", tables.SHEET_ROWS, make_workbook_rows(3, "물")),
        *common_args,
    )
    imported_df = imported_listing_table(spark, output_dir).read_all()
    assert collect_sorted_rows(imported_df, "row_no") == [
        (41,),
        (42,),
        (43,),
        (44,),
        (45,),
    ]
    assert option_table(spark, output_dir).read().count() == 4
    expanded_df = expand_day(
        spark, f"{output_dir}/listing", common_args[1], str(tmp_path / "again"), TODAY
    )
    assert collect_sorted_rows(expanded_df, "row_no", "option_no") == [
        (41, 1),
        (41, 2),
        (43, 0),
        (45, 0),
    ]


def test_census_report_matches_extracted_cards(
    spark, tmp_path, odd_tables, empty_tables
):
    for data_dir in (empty_tables, odd_tables):
        census_df = take_census(
            spark, tables.CARD_SCREENS.path(data_dir), str(tmp_path)
        )

    schema = "session bigint, title string, price string, badge string, category string"
    report_df = read_output(spark, tmp_path / "report", schema, "csv")
    assert collect_sorted_rows(report_df) == collect_sorted_rows(
        census_df.drop("card_no")
    )
    first_file = next(tmp_path.glob("report/version=1/*.csv"))
    assert first_file.read_text("utf-8").startswith(
        "session,title,price,badge,category\n"
    )

    coverage_df = read_output(spark, tmp_path / "coverage")
    assert_matches_sql(coverage_df, load_statement("census_coverage"), odd_tables)
    reason_counts = dict(
        collect_sorted_rows(
            read_output(spark, tmp_path / "rejects").groupBy("reason").count()
        )
    )
    assert (
        reason_counts.pop("malformed")
        == coverage_df.agg(F.sum("n_malformed")).first()[0]
    )
    status_counts_sql = f"SELECT status, count(*) FROM ({load_statement('card_sightings')}) GROUP BY ALL"
    assert reason_counts == dict(
        connect_duckdb(odd_tables)
        .sql(f"{status_counts_sql} HAVING status <> 'ok'")
        .fetchall()
    )


def test_report_test_runs_writes_results_as_text(spark, tmp_path):
    steps = [
        (1, EVENING, 4, "True"),
        (2, MORNING, 4, "False"),
        (3, EVENING, 5, "False"),
    ]
    writes = [
        (write_id, written_at, 7, 1, "test", 2, column, text)
        for write_id, written_at, column, text in steps
    ]
    report_test_runs(
        spark, save(tmp_path, tables.CELL_WRITES, writes), str(tmp_path / "out")
    )
    report_df = read_output(spark, tmp_path / "out/report", file_format="csv").drop(
        "started_at"
    )
    assert collect_sorted_rows(report_df) == [
        ("7", "True", "False", None, None, "False")
    ]


def test_reconciliation_records_verdicts_in_column_o(spark, tmp_path, odd_tables):
    input_tables = (tables.SHEET_ROWS, tables.SEARCH_PRODUCTS, tables.RESULT_PAGES)
    input_paths = [table.path(odd_tables) for table in input_tables]
    verdicts = reconcile_results(spark, *input_paths, str(tmp_path)).collect()

    expected = {
        row[:3]: row[3]
        for row in collect_sorted_rows(tables.SHEET_ROWS.load(spark, odd_tables))
    }
    for verdict in sorted(verdicts, key=lambda row: row.n_mismatch):
        key = (verdict.book_id, "check_data", verdict.row_no)
        expected[key] = ((expected.get(key) or []) + [""] * 14)[:14] + [verdict.verdict]
    assert {
        row[:3]: row[3]
        for row in collect_sorted_rows(read_output(spark, tmp_path / "sheets"))
    } == expected

    mismatches_sql = (
        f"SELECT * EXCLUDE (kind) FROM ({load_statement('result_mismatches')})"
    )
    mismatches_df = read_output(spark, tmp_path / "mismatches")
    assert_matches_sql(
        mismatches_df, f"{mismatches_sql} WHERE kind = 'differs'", odd_tables
    )
    rejected_sql = f"""
        SELECT book_id, row_no, platform, status AS reason
        FROM ({load_statement("scenario_load")}) WHERE status <> 'ok'"""
    assert_matches_sql(
        read_output(spark, tmp_path / "rejected_scenarios"), rejected_sql, odd_tables
    )


def test_sheet_import_splits_valid_and_rejected_rows(spark, tmp_path, odd_tables):
    imported_df = import_listing_sheets(
        spark, tables.SHEET_ROWS.path(odd_tables), str(tmp_path)
    )
    valid_df = imported_df.filter("status = 'ok'").drop("status")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "listing")), *valid_df.columns
    ) == collect_sorted_rows(valid_df)
    assert list(tmp_path.glob("listing/list_date=2024-*"))
    rejected_df = read_output(spark, tmp_path / "rejected_rows")
    assert collect_sorted_rows(rejected_df) == collect_sorted_rows(
        imported_df.filter("status <> 'ok'")
    )


def test_reject_table_matches_quarantined_records(spark, tmp_path, odd_tables):
    summary_df = quarantine_inputs(spark, odd_tables, str(tmp_path)).filter(
        "quarantined"
    )
    rejected_df = read_output(spark, tmp_path / "rejects")
    counts_df = rejected_df.distinct().groupBy("source", "reason").count()
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        summary_df, "source", "status", "n_records"
    )
    record_key = json.loads(
        rejected_df.filter("source = 'listing_cards'").first().record_key
    )
    assert list(record_key) == ["capture_id", "card_pos"]
