"""Column expressions for Korean won amounts, shipping fees and discounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, regexp_extract, split, try_divide, when

from shelfscope.functions.numbers import extract_integer
from shelfscope.functions.text import NON_SPACE, SPACE, remove_phrases, strip

# The currency suffix, and the keyword that marks free shipping.
WON = "원"
FREE = "무료"

# A standalone numeric token, with optional thousands separators and currency suffix.
_FEE_TOKEN_PATTERN = (
    rf"(?:\A| )((?:[0-9]+|[0-9]{{1,3}}(?:,[0-9]{{3}})++){WON}?)(?= |\z)"
)


def amount(text: Column) -> Column:
    """Parse an amount such as ``12,900원``; null unless the number is 1 to 15 ASCII digits."""
    return extract_integer(
        remove_phrases(text, (",", WON)), f"{SPACE}*([0-9]{{1,15}}){SPACE}*"
    )


def fee_source(shipping_text: Column) -> Column:
    """Classify the shipping fee's source as ``free``, ``parsed``, or ``default`` if not stated.

    Any mention of free shipping counts, even a conditional one.
    """
    return (
        when(shipping_text.contains(FREE), "free")
        .when(shipping_text.rlike(_FEE_TOKEN_PATTERN), "parsed")
        .otherwise("default")
    )


def shipping_fee(shipping_text: Column) -> Column:
    """Parse the first numeric token as the fee; 0 if shipping is free or no fee is stated."""
    parsed_fee = amount(regexp_extract(shipping_text, _FEE_TOKEN_PATTERN, 1))
    return when(fee_source(shipping_text) == "parsed", parsed_fee).otherwise(0)


def mentions_price(text: Column) -> Column:
    """Check whether ``text`` contains a digit immediately followed by the currency suffix."""
    return text.rlike(f"[0-9]{WON}")


def starts_with_price(text: Column) -> Column:
    """Check whether the first token of ``text`` contains a price."""
    return text.rlike(rf"\A{SPACE}*+{NON_SPACE}*?[0-9],?{WON}")


def split_price_text(price_text: Column) -> Column:
    """Split text like ``9,900원 12,000원`` on the currency suffix into trimmed, non-empty parts."""
    return array_remove(split(strip(price_text), f"{SPACE}*{WON}{SPACE}*"), "")


def discount_percent(list_price: Column, sale_price: Column) -> Column:
    """Compute the integer discount percentage as the shop does; null if the list price is 0.

    The shop uses floating-point division and truncates, so 10,000 to 7,100 gives 28, not 29.
    """
    return (try_divide(list_price - sale_price, list_price) * 100).cast("bigint")
