"""The shop's data pipelines, one package per domain.

In each package, ``jobs`` handles reads and writes, ``queries`` runs everything over one directory
of input tables, and ``sql`` provides equivalent DuckDB queries as a reference for the tests. The
remaining modules contain DataFrame transformations.
"""

from datetime import date

# Default reporting date for queries. Nothing here reads the system clock.
DEFAULT_AS_OF = date(2024, 3, 14)
