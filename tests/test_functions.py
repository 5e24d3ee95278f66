"""Edge case tests for column expressions."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, regexp_replace, struct

from shelfscope.functions import cells, links, numbers, prices, text
from shelfscope.plans.listings.names import suggests_variants
from tests.odd_tables import NO_BREAK, WIDE
from tests.support import create_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that ``function`` maps each key of ``cases`` to its value."""

    def assert_cases(function, cases, schema="value string"):
        input_df = create_df(
            spark, schema, [key if isinstance(key, tuple) else (key,) for key in cases]
        )
        results = input_df.select(function(*map(col, input_df.columns))).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return assert_cases


def test_strip_handles_unicode_whitespace(check):
    padded = f"{WIDE}\t a  b{NO_BREAK}\n"
    check(text.strip, {padded: "a  b", "\x00a": "\x00a", WIDE: "", None: None})


def test_whitespace_constant_matches_unicode_property(spark):
    characters = "".join(chr(code_point) for code_point in range(0xD800))
    whitespace = regexp_replace(lit(characters), text.NON_SPACE, "")
    assert spark.range(1).select(whitespace).first()[0] == text.WHITE_SPACE


def test_trim_controls_preserves_full_width_spaces(check):
    check(text.trim_controls, {"\x01\n a \t": "a", f"{WIDE}a ": f"{WIDE}a"})


def test_has_text_is_false_for_null_or_blank(check):
    check(text.has_text, {None: False, "": False, f" {WIDE}\n": False, " a": True})


def test_phrases_are_matched_literally_and_removed_in_one_pass(check):
    check(
        lambda value: text.remove_phrases(value, ["ab", "*"]),
        {"aabb*": "ab", "a*b": "ab"},
    )
    check(
        lambda value: text.contains_any(value, ["a.", "B"]),
        {"ab": False, "a.": True, "B": True},
    )


def test_amount_parsing(check):
    valid = {"12,900원": 12900, f"{WIDE}900 원": 900, "007": 7, "9" * 15: 10**15 - 1}
    invalid = ["12,900원~", "", "원", "-5", "1 000", "1.5", "１２", "9" * 16, None]
    check(prices.amount, valid | dict.fromkeys(invalid))


def test_shipping_fee_parsing(check):
    cases = {
        "무료배송": (0, "free"),
        "배송비 3,000원": (3000, "parsed"),
        "3,000원 (50,000원 이상 무료)": (0, "free"),
        "2 일 이내 2,500원": (2, "parsed"),
        "30,00원 또는 500": (500, "parsed"),
        "배송비3,000원": (0, "default"),
        "": (0, "default"),
        "9" * 16: (None, "parsed"),
    }
    check(
        lambda value: struct(prices.shipping_fee(value), prices.fee_source(value)),
        cases,
    )


def test_discount_percent_truncates_toward_zero(check):
    cases = {(12000, 9900): 17, (10000, 7100): 28, (9000, 10000): -11, (0, 100): None}
    check(prices.discount_percent, cases, "full bigint, sale bigint")


def test_price_detection(check):
    check(prices.mentions_price, {"정가 900원": True, "900 원": False, "원두": False})
    check(
        prices.starts_with_price,
        {" 900원 부터": True, "1,원": True, "정가 900원": False, " ": False},
    )


def test_finite_decimal_rejects_non_finite_and_malformed_values(check):
    invalid = [
        "nan",
        "inf",
        "Infinity",
        "12d",
        "1,000",
        "1e999",
        "0x1p3",
        ".",
        "",
        "1\n",
    ]
    check(
        numbers.finite_decimal,
        {"1.": 1.0, "-.5": -0.5, "+1E3": 1000.0} | dict.fromkeys(invalid),
    )


def test_plain_decimal_uses_shortest_round_trip_representation(check):
    rng = random.Random(0)
    values = [15000000.0, 0.1, -0.5, 1e-9, 1e22, 2.0**60, 999999999999999.9, -0.0]
    values += [
        float(f"{rng.randrange(10 ** rng.randint(1, 15))}.{rng.randrange(10**digits)}")
        for digits in list(range(1, 20)) * 300
    ]
    expected = {value: np.format_float_positional(value, trim="0") for value in values}
    check(numbers.plain_decimal, expected, "value double")


def test_image_url_normalization(check):
    cases = {
        ("//img.example/a.jpg?s=1", "/blank.gif"): "https://img.example/a.jpg",
        ("", "http://img.example/a//b.jpg"): "https://img.example/a",
        (None, "/a.jpg"): None,
        (None, None): "N/A",
    }
    check(links.image_url, cases, "lazy string, src string")


def test_iso_date_requires_valid_date_in_strict_format(check):
    invalid = [
        "2023-02-29",
        "2024-3-5",
        " 2024-03-05",
        "2024-03-05T",
        "0000-01-01",
        "2024",
    ]
    check(cells.iso_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid))


def test_column_number_parses_column_letters():
    assert [cells.column_number(letters) for letters in ("A", "o", "Z", "AA")] == [
        1,
        15,
        26,
        27,
    ]
    with pytest.raises(ValueError):
        cells.column_number("A1")


def test_variant_detection_in_product_names(check):
    variant_names = [
        "옵션",
        "택1",
        "3종",
        "2송이",
        "선택",
        "골라담기",
        "1~2kg",
        "BEST 5",
        "BEST5",
        "1kg/box",
    ]
    plain_names = ["사과", "best5", "택배", "종합", "택１", "BEST"]
    check(
        suggests_variants,
        dict.fromkeys(variant_names, True) | dict.fromkeys(plain_names, False),
    )
