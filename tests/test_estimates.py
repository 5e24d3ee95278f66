"""Tests for the error bounds of approximate queries and for model predictions on unseen data."""

import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import geometric_mean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, rand, when

from shelfscope import registry
from shelfscope.plans.audit import offers, path_learning
from shelfscope.plans.census.jobs import train_department_model
from shelfscope.plans.census.titles import classify_titles
from shelfscope.plans.listings.presence import estimate_assortment_size
from shelfscope.plans.options.jobs import train_variant_model
from shelfscope.plans.options.variants import score_names
from shelfscope.plans.search import price_model
from shelfscope.plans.search.jobs import train_price_model
from shelfscope.sources import tables
from shelfscope.sources.outputs import VersionedTable
from shelfscope.statements import load_statement, statement_files
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
)

QUERIES = registry.queries()
QUERIES_WITHOUT_SQL = QUERIES.keys() - statement_files().keys()


@pytest.fixture(params=["large_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_output(spark, path, file_format="parquet"):
    return VersionedTable(spark, str(path), file_format=file_format).read()


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL - {"site_profile_check"}))
def test_empty_input_returns_no_rows(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).collect() == []


def test_assortment_sizes_are_within_five_percent(spark, data_dir):
    listings = (
        connect_duckdb(data_dir).sql(load_statement("variant_worklist")).fetchall()
    )
    estimates = collect_sorted_rows(QUERIES["approx_assortment_size"](spark, data_dir))
    assert [row[0] for row in estimates] == sorted({row[0] for row in listings})
    for day, n_rows, *sizes in estimates:
        assert n_rows == sum(row[2] for row in listings if row[0] == day)
        for size, window_days in zip(sizes, (1, 7, 10_000)):
            names = {
                row[1] for row in listings if 0 <= (day - row[0]).days < window_days
            }
            assert size == pytest.approx(len(names), rel=0.05, abs=2)


def test_assortment_estimate_ignores_duplicates_and_row_order(spark):
    listing = spark.range(20_000, numPartitions=1).selectExpr(
        "DATE '2024-03-14' AS list_date", "string(id) AS product_name"
    )
    shuffled = (
        listing.union(listing).coalesce(1).sortWithinPartitions(rand(1)).checkpoint()
    )
    expected = estimate_assortment_size(listing).withColumn("n_rows", col("n_rows") * 2)
    assert collect_sorted_rows(
        estimate_assortment_size(shuffled)
    ) == collect_sorted_rows(expected)


def test_price_quantiles_are_within_rank_error_bound(spark, data_dir):
    prices_sql = f"({load_statement('listing_amounts')}) WHERE price IS NOT NULL AND list_date IS NOT NULL"
    daily_sql = (
        f"SELECT list_date, list(price ORDER BY price) FROM {prices_sql} GROUP BY ALL"
    )
    prices_by_day = dict(connect_duckdb(data_dir).sql(daily_sql).fetchall())
    estimates = collect_sorted_rows(QUERIES["approx_price_quantiles"](spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(
        (day, len(p)) for day, p in prices_by_day.items()
    )
    for day, n, *quantiles in estimates:
        for price, probability in zip(quantiles, (0.1, 0.5, 0.9, 0.99)):
            ranks = range(
                bisect_left(prices_by_day[day], price) + 1,
                bisect_right(prices_by_day[day], price) + 1,
            )
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.005 * n + 1


def test_price_index_chains_geometric_means(spark, data_dir):
    prices_sql = f"SELECT list_date, product_name, price FROM ({load_statement('listing_daily_prices')})"
    prices_by_day = defaultdict(dict)
    for day, name, price in (
        connect_duckdb(data_dir).sql(f"{prices_sql} WHERE price > 0").fetchall()
    ):
        prices_by_day[day][name] = price

    expected, prev_prices, index = [], {}, 100
    for day, prices in sorted(prices_by_day.items()):
        ratios = [
            prices[name] / prev_prices[name]
            for name in prices.keys() & prev_prices.keys()
        ]
        factor = geometric_mean(ratios or [1])
        prev_prices, index = prices, index * factor
        counts = (
            len(prices),
            len(ratios),
            sum(r > 1 for r in ratios),
            sum(r < 1 for r in ratios),
        )
        expected.append((day, *counts, pytest.approx(factor), pytest.approx(index)))
    assert (
        collect_sorted_rows(QUERIES["listing_price_index"](spark, data_dir)) == expected
    )


def brute_force_similar_pairs(left_texts, right_texts, threshold):
    def get_trigrams(text):
        normalized = "".join(unicodedata.normalize("NFKC", text).lower().split())
        return {normalized[start : start + 3] for start in range(len(normalized) - 2)}

    right_sizes = {right: len(get_trigrams(right)) for right in right_texts}
    inverted_index = defaultdict(list)
    for right in right_texts:
        for gram in get_trigrams(right):
            inverted_index[gram].append(right)
    for left, left_grams in zip(left_texts, map(get_trigrams, left_texts)):
        for right, overlap in Counter(
            text for gram in left_grams for text in inverted_index[gram]
        ).items():
            if (
                similarity := overlap / (len(left_grams) + right_sizes[right] - overlap)
            ) >= threshold:
                yield left, right, similarity


def column(data_dir, name, source):
    values = connect_duckdb(data_dir).sql(
        f"SELECT DISTINCT {name} FROM {source} WHERE {name} IS NOT NULL"
    )
    return {row[0] for row in values.fetchall()}


def test_similar_model_names_match_brute_force(spark, data_dir):
    names = column(data_dir, "model_name", "catalog_snapshot")
    expected = sorted(
        pair
        for pair in brute_force_similar_pairs(names, names, 0.8)
        if pair[0] < pair[1]
    )
    assert (
        collect_sorted_rows(QUERIES["similar_model_names"](spark, data_dir)) == expected
    )


def test_suggested_names_match_brute_force(spark, data_dir):
    names = column(data_dir, "product_name", "daily_listing")
    titles = column(data_dir, "title", f"({load_statement('card_sightings')})") - names
    expected = sorted(brute_force_similar_pairs(titles, names, 0.75))
    assert (
        collect_sorted_rows(QUERIES["app_title_matching"](spark, data_dir)) == expected
    )


def test_variant_model(spark, large_tables, tmp_path):
    predictions = train_variant_model(
        spark, tables.OPTION_SCREENS.path(large_tables), str(tmp_path)
    )
    labels_sql = f"""
        SELECT product_name,
            last(option_no > 1 ORDER BY captured_at, capture_id, option_no) AS has_variants
        FROM ({load_statement("option_pairs")}) JOIN option_screens USING (capture_id)
        WHERE product_name IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(predictions.drop("score"), labels_sql, large_tables)

    scores_pdf = predictions.toPandas()
    positives, negatives = (
        scores_pdf.score[scores_pdf.has_variants == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert roc_auc >= 0.75
    reported_auc = read_output(spark, tmp_path / "quality", "json").first().roc_area
    assert reported_auc == pytest.approx(roc_auc, abs=0.001)

    unseen_df = create_df(
        spark, "product_name string", [("새 과자 1팩/봉",), ("새 과자 골라담기",)]
    )
    single_variant, multi_variant = collect_sorted_rows(
        score_names(unseen_df, read_output(spark, tmp_path / "model"))
    )
    assert 0 < single_variant[1] < 0.5 < multi_variant[1] < 1


def test_department_model(spark, large_tables, tmp_path):
    predictions = train_department_model(
        spark, tables.CARD_SCREENS.path(large_tables), str(tmp_path)
    )
    labels_sql = f"""
        SELECT title, split(category, ' > ')[1] AS department
        FROM ({load_statement("usable_sightings")})
        WHERE title <> '' AND category IS NOT NULL GROUP BY title, department
        QUALIFY row_number() OVER (
            PARTITION BY title ORDER BY count(DISTINCT session_id) DESC, department) = 1"""
    assert_matches_sql(
        predictions.select("title", "department"), labels_sql, large_tables
    )

    accuracy = np.mean(
        [row.predicted == row.department for row in predictions.collect()]
    )
    assert accuracy >= 0.75
    assert read_output(
        spark, tmp_path / "quality", "json"
    ).first().accuracy == pytest.approx(accuracy)
    unseen_df = create_df(spark, "title string", [("새 시금치 1kg",)])
    assert (
        classify_titles(unseen_df, read_output(spark, tmp_path / "model"))
        .first()
        .predicted
        == "채소"
    )


def test_price_model(spark, large_tables, tmp_path):
    predictions = train_price_model(
        spark, tables.SEARCH_PRODUCTS.path(large_tables), str(tmp_path)
    )
    products_sql = "SELECT product_id, price FROM search_products"
    assert_matches_sql(
        predictions.select("product_id", "price"), products_sql, large_tables
    )

    prices_pdf = predictions.toPandas()
    assert (prices_pdf.expected_price > 0).all()
    log_prices = np.log(
        prices_pdf.loc[prices_pdf.price > 0, ["price", "expected_price"]]
    )
    log_mae = (log_prices.price - log_prices.expected_price).abs().mean()
    assert log_mae <= 0.7 * (log_prices.price - log_prices.price.median()).abs().mean()
    assert read_output(
        spark, tmp_path / "quality", "json"
    ).first().log_error == pytest.approx(log_mae)

    model = PipelineModel.load(str(tmp_path / "model/version=0"))
    unseen_df = create_df(
        spark, tables.SEARCH_PRODUCTS, [(1, None, None, None, 99, *[0] * 10)]
    )
    assert (
        1e5
        < price_model.with_expected_price(unseen_df, model).first().expected_price
        < 1e7
    )


def test_price_does_not_leak_into_its_own_prediction(spark, odd_tables):
    products = tables.SEARCH_PRODUCTS.load(spark, odd_tables)
    price_with_outlier = when(col("product_id") == 0, 10**12).otherwise(col("price"))
    before, after = (
        collect_sorted_rows(
            price_model.fit_and_cross_predict(df)[1], "product_id", "expected_price"
        )
        for df in (
            products,
            products.withColumn("price", price_with_outlier).repartition(5),
        )
    )
    assert before[0] == after[0]
    assert before != after


def test_price_model_handles_single_training_row(spark):
    rows = [(1, "a", 500, *[None] * 12), (2, "b", 0, *[1] * 12)]
    _, predictions = price_model.fit_and_cross_predict(
        create_df(spark, tables.SEARCH_PRODUCTS, rows)
    )
    assert [row.expected_price > 0 for row in predictions.collect()] == [True, True]


def test_path_learning_recovers_held_out_seller_rules(spark, large_tables):
    pages = tables.OFFER_PAGES.load(spark, large_tables)
    rules = tables.SELLER_RULES.load(spark, large_tables)
    sheets = (
        QUERIES[name](spark, large_tables)
        for name in ("watchlist_load", "review_outcomes")
    )
    learned_paths = path_learning.learn_seller_paths(
        pages, rules.where("seller = '*'"), path_learning.collect_known_totals(*sheets)
    )
    learned_rules = rules.drop("price_path", "shipping_path").join(
        learned_paths.where("trusted"), "seller"
    )

    def get_landed_prices(seller_rules):
        latest_offers = offers.get_latest_offers(pages, seller_rules)
        return dict(
            collect_sorted_rows(
                latest_offers.where("rule <> '*'")
                .select("url", "landed_price")
                .dropna()
            )
        )

    expected = get_landed_prices(rules)
    actual = get_landed_prices(learned_rules.checkpoint())
    common_urls = expected.keys() & actual.keys()
    assert len(common_urls) >= 0.9 * len(expected)
    assert all(expected[url] == actual[url] for url in common_urls)


def test_paths_are_proposed_for_unsupported_and_redesigned_sellers(spark, large_tables):
    proposals = (
        QUERIES["seller_path_learning"](spark, large_tables).where("trusted").collect()
    )
    assert {proposal.reason for proposal in proposals} == {"unsupported", "redesigned"}
    assert len({proposal.seller for proposal in proposals}) == len(proposals)
