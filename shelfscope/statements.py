"""DuckDB statements that give the same results as the queries, in the plainest way.

They lie in the ``sql`` folder beside each query's code, and the tests hold the queries against
them. A statement reads the input tables, and other statements, by name. The files belong to the
source tree and are not installed.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """The file of each statement, by name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """The named statement, ready to run on the input tables."""
    return prepend_dependency_ctes(f"SELECT * FROM {name}")


def prepend_dependency_ctes(sql: str) -> str:
    """``sql``, made whole by a ``WITH`` clause of the statements that it builds on."""
    parts: dict[str, str] = {}

    def add_sources(text: str) -> None:
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", text):
            if source in statement_files() and source not in parts:
                own = statement_files()[source].read_text(encoding="utf-8")
                add_sources(own)
                parts[source] = own

    add_sources(sql)
    clauses = ",\n".join(
        f"{part} AS MATERIALIZED (\n{text})" for part, text in parts.items()
    )
    return f"WITH {clauses}\nSELECT * FROM ({sql})"
