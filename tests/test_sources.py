"""Tests for readers and writers, including round trips and table state after a failed write."""

import csv
import json
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, spark_partition_id

from shelfscope.plans.catalog.jobs import migrate_legacy_catalog
from shelfscope.plans.intake.jobs import ingest_captures
from shelfscope.plans.search import jobs, matching, queries
from shelfscope.sources.databases import SqlTable, build_upsert_statement
from shelfscope.sources.outputs import DailyTable, KeyedTable, VersionedTable, publish
from shelfscope.sources.snapshots import (
    LEGACY_FIELDS,
    catalog_snapshot_table,
    read_legacy_catalog,
)
from shelfscope.sources.tables import RESULT_PAGES, SEARCH_PRODUCTS, SHEET_ROWS
from shelfscope.statements import load_statement
from tests.support import (
    assert_matches_sql,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    settings,
)

SPARK_ERRORS = (PySparkException, Py4JJavaError)
EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'a "quoted", text',
    "two\nlines",
    "c\r\nr",
    "back\\",
    "😀한",
]


def inject_failure(df):
    return df.filter(assert_true(spark_partition_id() < 0).isNull())


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_edge_case_strings_round_trip(spark, tmp_path, file_format):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    texts_df = create_df(spark, "n int, t string", rows)
    assert collect_sorted_rows(publish(texts_df, str(tmp_path), file_format)) == rows


def test_csv_output_is_readable_by_standard_parser(spark, tmp_path):
    texts_df = create_df(spark, "n int, t string", enumerate(EDGE_CASE_TEXTS))
    publish(texts_df.coalesce(1), str(tmp_path), "csv")
    with next(tmp_path.glob("version=0/*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        assert [row["t"] for row in csv.DictReader(file)] == [
            text or "" for text in EDGE_CASE_TEXTS
        ]


def test_versions_are_retained_and_failed_write_is_cleaned_up(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), "id bigint")
    assert collect_sorted_rows(table.read()) == []
    assert table.publish(spark.range(1)) == 0
    table.publish_batch(spark.range(2), batch_no=7)
    with pytest.raises(SPARK_ERRORS):
        table.publish(inject_failure(spark.range(3)))
    table.publish_batch(spark.range(9), batch_no=7)

    assert sorted(path.name for path in (tmp_path / "t").iterdir()) == [
        "version=0",
        "version=1",
    ]
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert collect_sorted_rows(table.read(0)) == [(0,)]


def test_uncommitted_version_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.publish(spark.range(3))
    spark.range(1).write.parquet(str(tmp_path / "version=1"))
    assert (table.versions(), table.read().count(), table.read_all().count()) == (
        [0],
        3,
        3,
    )
    with pytest.raises(FileNotFoundError):
        table.read(1)
    assert (table.publish(spark.range(2)), table.versions()) == (2, [0, 2])


def test_version_committed_by_concurrent_writer_is_not_overwritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")

    def write_with_concurrent_commit(output_dir):
        spark.range(5).write.parquet(output_dir)
        table.publish(spark.range(1))

    with pytest.raises(FileExistsError):
        table.publish_files(write_with_concurrent_commit)
    assert collect_sorted_rows(table.read()) == [(0,)]


def test_directory_with_unrelated_files_is_rejected(spark, tmp_path):
    (tmp_path / "products.json").write_text("[]")
    with pytest.raises(ValueError, match="not a versioned table"):
        catalog_snapshot_table(spark, str(tmp_path)).read()


def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path):
    schema = "k string, v int"
    table = KeyedTable(spark, str(tmp_path), schema, ["k"])
    assert table.upsert(create_df(spark, schema, [("a", 1), ("b", 2)])) == 2
    assert table.upsert(create_df(spark, schema, [("a", None), ("a ", 3)])) == 2
    assert table.upsert(create_df(spark, schema, [])) == 0
    assert len(list(tmp_path.iterdir())) == 2
    assert collect_sorted_rows(table.read()) == [("a", None), ("a ", 3), ("b", 2)]
    assert (
        table.upsert(
            create_df(spark, schema, [("c", 4)]), create_df(spark, "k string", [("b",)])
        )
        == 2
    )
    assert collect_sorted_rows(table.read()) == [("a", None), ("a ", 3), ("c", 4)]


def test_keyed_table_reads_from_latest_full_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "WHOLE_EVERY", 2)
    schema = "k string, v int"
    table = KeyedTable(spark, str(tmp_path), schema, ["k"])
    for value, key in enumerate(["a", None, None, "b"]):
        table.upsert(create_df(spark, schema, [(key, value)]))
    assert collect_sorted_rows(table.read()) == [(None, 2), ("a", 0), ("b", 3)]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "version=2",
        "version=3",
    }


def test_daily_table_appends_overwrites_and_prunes_partitions(spark, tmp_path):
    schema = "list_date date, v int"
    first_day = date(2024, 3, 1)
    second_day = date(2024, 3, 2)
    table = DailyTable(spark, str(tmp_path / "t"), schema)
    assert collect_sorted_rows(table.read()) == []
    for _ in range(2):
        table.append(create_df(spark, schema, [(first_day, 1)]))
        table.append(
            create_df(spark, schema, [(first_day, 2), (second_day, 3)]), label="once"
        )
    assert collect_sorted_rows(table.read()) == [
        (first_day, 1),
        (first_day, 1),
        (first_day, 2),
        (second_day, 3),
    ]
    table.replace_days(create_df(spark, schema, [(first_day, 4)]))
    assert collect_sorted_rows(table.read()) == [(first_day, 4), (second_day, 3)]
    second_day_df = table.read().filter(col("list_date") == second_day)
    assert "PartitionFilters: [isnotnull(list_date" in get_query_plan(second_day_df)


def test_capture_files_are_read_byte_for_byte(spark, tmp_path):
    bodies = {
        "1.html": "\N{BYTE ORDER MARK} 가\r\n\n",
        "a/b=c/20.html": "x",
        "index.html": "y",
    }
    for name, body in {**bodies, "3.txt": "other"}.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(body.encode())
    captures_df = ingest_captures(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    expected = [(None, "y", 1), (1, bodies["1.html"], 10), (20, "x", 1)]
    assert collect_sorted_rows(captures_df.drop("path")) == expected


def write_legacy_file(path, products, **json_options):
    path.parent.mkdir(exist_ok=True)
    records = [dict(zip(LEGACY_FIELDS.values(), row)) for row in products]
    path.write_text(json.dumps(records, **json_options), encoding="utf-8")


def test_legacy_catalog_is_migrated_without_loss(spark, tmp_path):
    products = [
        (f"북 {n}", text, "N/A", None, "긴 " * 5000)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    write_legacy_file(tmp_path / "legacy" / "a.json", products[:3])
    write_legacy_file(tmp_path / "legacy" / "b.json", products[3:])
    migrated_df = migrate_legacy_catalog(
        spark, str(tmp_path / "legacy"), str(tmp_path / "snapshot")
    )
    assert collect_sorted_rows(migrated_df) == products


@pytest.mark.parametrize("indent", [None, 2])
@pytest.mark.parametrize("escaped", [True, False])
def test_large_legacy_file_is_split_across_partitions(spark, tmp_path, escaped, indent):
    json_like_values = [
        "{",
        "}, {",
        '"}]',
        "[",
        '[{"가격": "1"}]',
        json.dumps([{"가격": "1"}]),
    ]
    products = [
        (f"북 {n:04}", *(json_like_values * 2)[n % 6 :][:4]) for n in range(2000)
    ]
    write_legacy_file(
        tmp_path / "all.json", products, ensure_ascii=escaped, indent=indent
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4099"}):
        legacy_df = read_legacy_catalog(spark, str(tmp_path / "all.json"))
        assert legacy_df.select(spark_partition_id()).distinct().count() > 50
        assert collect_sorted_rows(legacy_df) == products


def test_reads_legacy_files_with_varied_json_formatting(spark, tmp_path):
    (tmp_path / "empty.json").write_text("[]")
    (tmp_path / "indented.json").write_text(
        json.dumps([{"제품모델명": n} for n in "ab"], indent=2)
    )
    (tmp_path / "plain.json").write_text(
        '[{"가격": "1", "제품모델명": "c"}]', encoding="utf-8"
    )
    assert collect_sorted_rows(
        read_legacy_catalog(spark, str(tmp_path)), "model_name"
    ) == list(zip("abc"))


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        ('[{"제품모델명": "a"}, {"제품', ValueError),
        (json.dumps([{"제품모델명": "a"}]).replace("]", ", "), ValueError),
        ("busy", ValueError),
        ("", ValueError),
        (json.dumps([{"제품모델명": "a"}] * 2).replace(",", ""), SPARK_ERRORS),
        ('[{"제품모델명": a}]', SPARK_ERRORS),
        ('[{"name": "a"}]', SPARK_ERRORS),
    ],
)
def test_malformed_legacy_file_aborts_migration(spark, tmp_path, damaged, error):
    write_legacy_file(tmp_path / "legacy" / "a.json", [("a", "1", "i", "d", "s")])
    (tmp_path / "legacy" / "b.json").write_text(damaged, encoding="utf-8")
    with pytest.raises(error):
        migrate_legacy_catalog(
            spark, str(tmp_path / "legacy"), str(tmp_path / "snapshot")
        )
    assert catalog_snapshot_table(spark, str(tmp_path / "snapshot")).versions() == []


def test_search_predicates_are_pushed_down_to_database(spark, odd_tables, database):
    products_df = SEARCH_PRODUCTS.load(spark, odd_tables)
    products_df.write.jdbc(database, "products")
    table = SqlTable(spark, database, "products", connections=3)
    search_args = queries.DEFAULT_PRICE_LIMIT, queries.DEFAULT_CODES

    result_df = jobs.search_products(spark, table, *search_args)
    assert (
        collect_sorted_rows(result_df)
        == collect_sorted_rows(matching.search(products_df, *search_args))
        != []
    )
    assert result_df.rdd.getNumPartitions() == 3
    assert "*LessThanOrEqual(price,700000)" in get_query_plan(result_df)


def test_results_are_reconciled_against_jdbc_source(
    spark, odd_tables, database, tmp_path
):
    SEARCH_PRODUCTS.load(spark, odd_tables).write.jdbc(database, "products")
    sheets_path = SHEET_ROWS.path(odd_tables)
    pages_path = RESULT_PAGES.path(odd_tables)
    table = SqlTable(spark, database, "products", connections=2)
    verdicts_df = jobs.reconcile_results(
        spark, sheets_path, table, pages_path, str(tmp_path / "out")
    )
    assert_matches_sql(verdicts_df, load_statement("result_reconciliation"), odd_tables)


def test_sql_upserts_are_atomic(spark, database):
    schema = "name string, price int, seen timestamp_ntz"
    seen_at = datetime(2024, 3, 1, 9)
    existing_df = create_df(
        spark, schema, [("a", 1, None), ("b", 2, None)]
    ).withColumnRenamed("name", "이름")
    existing_df.write.jdbc(
        database, "t", properties={"createTableColumnTypes": "`이름` varchar(3)"}
    )
    options = {
        "createTableColumnTypes": "`이름` varchar(99)",
        "preferTimestampNTZ": "true",
    }
    column_mapping = {"name": "이름", "price": "price", "seen": "seen"}
    table = SqlTable(spark, database, "t", ["name"], options, column_mapping)
    expected = [("A", 3, seen_at), ("a", None, seen_at), ("b", 2, None)]

    assert table.upsert(create_df(spark, schema, [])) == 0
    assert table.upsert(create_df(spark, schema, expected[:2])) == 2
    table.upsert(
        create_df(spark, schema, expected[:2] * 2).withColumn("unmapped", lit(1))
    )
    with pytest.raises(SPARK_ERRORS):
        table.upsert(
            create_df(spark, schema, [("b", 9, seen_at), ("too long", 9, seen_at)])
        )
    assert collect_sorted_rows(table.read()) == expected
    assert (
        table.upsert(
            create_df(spark, schema, []), create_df(spark, "name string", [("b",)])
        )
        == 1
    )
    assert collect_sorted_rows(table.read()) == expected[:2]
    user_tables_df = (
        SqlTable(spark, database, "sys.systables").read().filter("tabletype = 'T'")
    )
    assert collect_sorted_rows(user_tables_df, "tablename") == [("T",)]


def test_mysql_upsert_uses_on_duplicate_key_update():
    assert build_upsert_statement(
        "jdbc:mysql://db.example/shop", "t", "new", ["k", "v"], ["k"]
    ) == (
        "INSERT INTO t (`k`, `v`) SELECT s.`k`, s.`v` FROM new s "
        "ON DUPLICATE KEY UPDATE t.`v` = s.`v`"
    )
