"""The Parquet input tables of a corpus."""

from shelfscope.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    has_bodies=True,
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")
URL_RULES = Table("url_rules", "verdict string, host string, path string")
