"""Check that streams match batch results regardless of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfscope.sources import tables
from shelfscope.statements import load_statement
from shelfscope.streaming import catalog, census, options, prices, results
from shelfscope.streaming.queries import stream_first_seen_cards
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    collect_sorted_rows,
    save,
    stopped_at,
)

# Stream name -> (job, streaming inputs, static inputs, output table name).
STREAMS = {
    "stream_catalog_sync": (
        catalog.follow_listing_pages,
        [tables.LISTING_PAGES],
        [tables.CATALOG_SNAPSHOT],
        "catalog",
    ),
    "stream_census_progress": (
        census.follow_census_progress,
        [tables.CARD_SCREENS],
        [],
        "progress",
    ),
    "stream_price_watch": (
        prices.follow_offer_prices,
        [tables.OFFER_PAGES],
        [tables.SELLER_RULES, tables.SHEET_ROWS],
        "alerts",
    ),
    "stream_option_rows": (
        options.follow_option_panels,
        [tables.OPTION_SCREENS],
        [],
        "options",
    ),
    "stream_pending_lookups": (
        options.follow_pending_lookups,
        [tables.DAILY_LISTING, tables.OPTION_SCREENS],
        [],
        "queue",
    ),
    "stream_result_verdicts": (
        results.follow_result_pages,
        [tables.RESULT_PAGES],
        [tables.SHEET_ROWS, tables.SEARCH_PRODUCTS],
        "verdicts",
    ),
}


def run_with_restarts(
    spark, data_dir, work_dir, job, streaming_inputs, static_inputs, output_name
):
    """Stream each input as three files, interrupting once before and once after a batch write."""
    paths = [table.path(str(work_dir)) for table in streaming_inputs] + [
        t.path(data_dir) for t in static_inputs
    ]

    def write_input_part(part):
        for table, path in zip(streaming_inputs, map(Path, paths)):
            arrow_table = pq.read_table(table.path(data_dir))
            path.mkdir(exist_ok=True)
            pq.write_table(
                arrow_table.take(list(range(part, len(arrow_table), 3))),
                path / f"{part}.parquet",
            )

    def run_job():
        return job(spark, *paths, str(work_dir / "out"), files_per_batch=1)

    write_input_part(0)
    write_input_part(1)
    with stopped_at(f"{output_name}/version=0"):
        run_job()
    with stopped_at(f"{output_name}/version=1", after_it=True):
        run_job()
    write_input_part(2)
    return run_job()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_restarts(spark, odd_tables, tmp_path, name):
    result_df = run_with_restarts(spark, odd_tables, tmp_path, *STREAMS[name])
    assert_matches_sql(result_df, load_statement(name), odd_tables)

    if name == "stream_catalog_sync":
        assert catalog.catalog_version_table(
            spark, str(tmp_path / "out")
        ).versions() == [0, 1, 2]
        rejected_sql = f"""
            SELECT capture_id, card_pos, status AS reason
            FROM ({load_statement("listing_cards")}) WHERE model_name IS NULL"""
        rejected_df = catalog.rejected_cards(spark, str(tmp_path / "out")).read()
        assert_matches_sql(rejected_df, rejected_sql, odd_tables)


def test_running_price_stream_opens_and_closes_alert(spark, tmp_path):
    def write_offer_page(capture_id, hour, price):
        page_row = (
            capture_id,
            datetime(2024, 3, 1, hour),
            "u",
            "s",
            f"<p id=a>{price}<p id=b>무료",
        )
        return save(tmp_path, tables.OFFER_PAGES, [page_row])

    def ingest_and_get_alerts(*page_args):
        write_offer_page(*page_args)
        spark.streams.active[0].processAllAvailable()
        alerts_df = prices.alert_table(spark, paths[-1]).read()
        return collect_sorted_rows(alerts_df, "landed_price", "lowest_price", "is_open")

    paths = (
        write_offer_page(1, 9, "100원"),
        save(
            tmp_path,
            tables.SELLER_RULES,
            [("s", '//*[@id="a"]', '//*[@id="b"]', None, None)],
        ),
        save(
            tmp_path, tables.SHEET_ROWS, [(1, "watchlist", 2, [*[""] * 5, "100", "u"])]
        ),
        str(tmp_path / "out"),
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(prices.follow_offer_prices, spark, *paths, poll_seconds=1)
        try:
            while not spark.streams.active and not future.done():
                time.sleep(0.1)
            assert ingest_and_get_alerts(2, 11, "120원") == [(120, 100, True)]
            assert ingest_and_get_alerts(3, 10, "90원") == [(120, 90, True)]
            assert ingest_and_get_alerts(4, 12, "100원") == [(100, 90, False)]
        finally:
            for stream in spark.streams.active:
                stream.stop()
    assert future.result().collect() == []


def assert_cards_emitted_once(emitted_df, data_dir):
    columns = ", ".join(emitted_df.columns)
    sightings = (
        connect_duckdb(data_dir)
        .sql(f"SELECT {columns} FROM ({load_statement('usable_sightings')})")
        .fetchall()
    )
    cards = collect_sorted_rows(emitted_df)
    assert [card[:3] for card in cards] == sorted(
        {sighting[:3] for sighting in sightings}
    )
    assert set(cards) <= set(sightings)


def test_cards_are_emitted_exactly_once_across_restarts(spark, odd_tables, tmp_path):
    stream_spec = census.follow_new_cards, [tables.CARD_SCREENS], [], "cards"
    assert_cards_emitted_once(
        run_with_restarts(spark, odd_tables, tmp_path, *stream_spec), odd_tables
    )


def test_sample_cards_are_emitted_exactly_once(spark, sample_tables):
    assert_cards_emitted_once(
        stream_first_seen_cards(spark, sample_tables), sample_tables
    )
