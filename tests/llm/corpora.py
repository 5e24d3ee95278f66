"""Small synthetic corpora and shared helpers for the LLM tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import duckdb
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfscope.llm.tables import DOCUMENTS, PAGES
from tests.support import assert_same_rows, create_df

SYLLABLES = {
    "north": ("th", "an", "ing", "er", "st", "ou", "wh", "ly", "ble"),
    "south": ("ción", "que", "ado", "ñi", "ll", "os", "ja", "ue", "mi"),
    "east": ("ка", "ло", "ни", "ще", "ру", "зы", "до", "мя", "ст"),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "bucket",
        "draw",
        "row",
        "key",
        "model",
        "text_hash",
        "fingerprint",
        "root",
        "words",
    ),
    *(
        "weight",
        "hash",
        "block",
        "matches",
        "keep",
        "score",
        "digest",
        "page",
        "host",
        "_salt",
    ),
)


def generate_text(seed: object, n_words: int = 60, language: str = "north") -> str:
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


# Covers null, empty and very long texts, null and duplicate ids, and duplicate texts and rows.
EDGE_CASE_DOCS = [
    (1, None, "north"),
    (2, "", None),
    (3, " \t\n\v\f\r", "north"),
    (4, "One", "north"),
    (5, " Two\u00a0É  WORDS\n", None),
    (6, "12345 !!! 😀 \x00", "south"),
    (7, generate_text(7, 200_000), "north"),
    (8, generate_text(8), "north"),
    (8, generate_text(8), "north"),
    (9, generate_text(8), "north"),
    (10, generate_text(10, language="south"), "south"),
    (10, generate_text(10, language="east"), "east"),
    (None, generate_text(11), "north"),
    (None, generate_text(8), "north"),
    (-12, "<s> </s> <|endoftext|>", "north"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, lang]) rows, adding conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, DOCUMENTS, [(*row, None, None, None)[:5] for row in rows])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other")))


def split_words(text: str | None) -> list[str]:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def reference_simhash(
    text: str | None, shingle_size: int, weight_fn=lambda term: 1
) -> int:
    words = split_words(text)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    weights = {}
    for term in (" ".join(words[start : start + shingle_size]) for start in starts):
        term_hash = xxhash.xxh64_intdigest(term.encode(), 42)
        weights[term_hash] = weights.get(term_hash, 0) + weight_fn(term)
    bit_sums = [
        sum(w if term_hash >> bit & 1 else -w for term_hash, w in weights.items())
        for bit in range(64)
    ]
    return signed(sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0))


def signed(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % (1 << 64)).bit_count()


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate random fingerprints, short random walks from each, and one dense cluster."""
    rng = random.Random(seed)
    values = {0, 7, (1 << 64) - 1, 1 << 63}
    for _ in range(150):
        value = rng.getrandbits(64)
        for _ in range(5):
            values.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
    variable_bits = rng.sample(range(64), 12)
    values |= {
        value ^ sum(1 << bit for bit in rng.sample(variable_bits, 5))
        for _ in range(150)
    }
    return sorted(map(signed, values))


def assert_pages_match_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    connection.register("pages", PAGES.load(result_df.sparkSession, data_dir).toArrow())
    cursor = connection.execute(sql)
    assert result_df.columns == [column[0] for column in cursor.description]
    assert_same_rows(result_df.collect(), cursor.fetchall())
