"""Tests for HTML and XML parsing. All markup is synthetic, and much is intentionally malformed."""

import time
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_max, concat, inline, lit, repeat, size

from shelfscope.functions.html import ParsedPages, parse_css_selector, parse_id_path
from shelfscope.operators import markup
from shelfscope.operators.markup import HtmlField, XmlField
from tests.support import create_df, collect_sorted_rows

FRAGMENTS = [
    *(
        "<div>",
        "<DIV class='x  y'>",
        "<div id=a>",
        '<div title="a>b" id="a">',
        "</div>",
        "</DIV >",
    ),
    *(
        "<span>",
        "<span class=x>",
        '<span class="xy">',
        "</span>",
        "<span/>",
        "<br>",
        "<img src=/>",
    ),
    *(
        "<!-- <span>no</span> -->",
        "<script>if (1<2) '</div><span>'</script>",
        "<!DOCTYPE html>",
    ),
    *("</b>", "가", " a &amp; b ", "&#x1F600;", "1 < 2", "\n"),
]


class ReferenceTreeParser(HTMLParser):
    """Standard library reference parser that builds an element tree with text nodes as elements."""

    def __init__(self, body):
        super().__init__()
        self.open = [Element("page")]
        self.root = self.open[0]
        self.feed(body)
        self.close()

    def handle_starttag(self, tag, attributes):
        element = SubElement(self.open[-1], tag, dict(attributes))
        element.set("has_x", str("x" in element.get("class", "").split()))
        if tag not in ("br", "img"):
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        del self.open[depths[-1] if depths else len(self.open) :]

    def handle_data(self, data):
        if self.open[-1].tag != "script":
            SubElement(self.open[-1], "text").text = data

    def texts_at(self, path):
        matches = set(self.root.findall(path))
        return [
            "".join(element.itertext())
            for element in self.root.iter()
            if element in matches
        ]


def select(steps, *bodies):
    pages = ParsedPages(pa.array(bodies, pa.string()))
    page_indices, elements = pages.select(steps, pages.roots)
    return [
        pages.texts(elements[page_indices == page_index])
        for page_index in range(len(bodies))
    ]


@pytest.mark.parametrize(
    ("steps", "path"),
    [
        (parse_css_selector("div > span"), ".//div/span"),
        (parse_css_selector(".x"), ".//*[@has_x='True']"),
        (
            parse_css_selector("div.x > span.x"),
            ".//div[@has_x='True']/span[@has_x='True']",
        ),
        (parse_id_path('//*[@id="a"]/span[2]'), ".//*[@id='a']/span[2]"),
        (parse_id_path("//*[@id='a']/div/span[1]"), ".//*[@id='a']/div/span[1]"),
    ],
)
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), min_size=15).map("".join), min_size=1)
)
def test_malformed_html_parsing_matches_standard_library(steps, path, bodies):
    assert select(steps, *bodies) == [
        ReferenceTreeParser(body).texts_at(path) for body in bodies
    ]


def test_list_items_are_implicitly_closed():
    menu = "<ul id=m><li>홈<li>노트북<ul><li>15</ul><li>기획전</ul>끝"
    assert select(parse_css_selector("#m > li"), menu) == [["홈", "노트북15", "기획전"]]


def test_li_td_and_tr_are_closed_by_next_sibling():
    assert select(parse_id_path('//*[@id="m"]/li[2]'), "<ul id=m><li><span>1<li>2") == [
        ["2"]
    ]
    table = "<table id=t><tr><td><b>1<td>2<table><tr><td>in</table><tr><td>3"
    assert select(parse_id_path('//*[@id="t"]/tr[2]'), table) == [["3"]]
    assert select(parse_css_selector("#t > tr > td"), table) == [["1", "2in", "3"]]


def test_unmatched_end_tags_are_parsed_in_linear_time():
    start = time.process_time()
    assert select(
        parse_css_selector("i"), "<b>" * 100_000 + "</u>" * 100_000 + "<i>end"
    ) == [["end"]]
    assert time.process_time() - start < 5


def test_nth_child_counts_all_elements_and_xpath_index_counts_same_tag():
    page = "<p id=a><hr><!-- c --><b>1</b>text<b>2</b></p>"
    assert select(parse_css_selector("#a > b:nth-child(2)"), page) == [["1"]]
    assert select(parse_id_path('//*[@id="a"]/b[2]'), page) == [["2"]]


def test_truncated_page_does_not_affect_next_page():
    bodies = ["<b>1<i", "<b>2<!-- x", "<b>3<script>", None, "", "</b><b>4"]
    assert select(parse_css_selector("b"), *bodies) == [
        ["1"],
        ["2"],
        ["3"],
        [],
        [],
        ["4"],
    ]


def test_unsupported_selectors_are_rejected():
    with pytest.raises(ValueError):
        parse_css_selector("div span")
    assert parse_id_path("//div/text()") is None


def test_extract_html_items_distinguishes_missing_element_from_missing_attribute(spark):
    body = '<li><a HREF="?a=1&copy=2&amp;b">x</a><a>y</a></li><li><a href></a></li><li><a></li><li>'
    pages_df = create_df(spark, "id int, body string", [(1, body), (2, None)])
    fields = {"text": HtmlField("a"), "link": HtmlField("a", "href", default="none")}
    assert collect_sorted_rows(markup.extract_html_items(pages_df, "li", fields)) == [
        (1, [("x", "?a=1&copy=2&b"), ("", ""), ("", "none"), (None, None)]),
        (2, []),
    ]


def test_pages_exceeding_slice_size_are_not_truncated(spark):
    pages_df = spark.range(3, numPartitions=1).select(
        concat(repeat(lit(f"<li>{'x' * 96}"), 50_000), lit("<li><b>last")).alias("body")
    )
    items_df = markup.extract_html_items(pages_df, "li", {"text": HtmlField("b")})
    summary_df = items_df.select(size("items"), array_max("items.text"))
    assert collect_sorted_rows(summary_df) == [(50001, "last")] * 3


def test_extract_html_texts_uses_per_row_xpath(spark):
    body = "<p id=a><b>1</b><i>2</i></p>"
    paths = ['//*[@id="a"]/b', '//*[@id="a"]/i', '//*[@id="b"]', "nonsense", None]
    pages_df = create_df(spark, "n int, path string", enumerate(paths)).withColumn(
        "body", lit(body)
    )
    texts_df = markup.extract_html_texts(pages_df, {"text": "path"})
    assert collect_sorted_rows(texts_df) == [
        (0, "1"),
        (1, "2"),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_extracted_xpaths_resolve_to_original_text(spark):
    body = "<h1>out</h1><div id=a><div><b>1</b><b>2<i>3</i></b></div><p id=b>4</div>"
    pages_df = create_df(spark, "body string", [(body,), (None,)])
    paths_df = markup.extract_html_paths(pages_df).select(
        inline("elements"), lit(body).alias("body")
    )
    texts_df = markup.extract_html_texts(paths_df, {"again": "path"})
    assert collect_sorted_rows(texts_df) == [
        ("1", "1"),
        ("23", "23"),
        ("3", "3"),
        ("4", "4"),
    ]


def test_html_extractors_handle_all_null_batch(spark):
    pages_df = create_df(
        spark, "body string, path string", [(None, '//*[@id="a"]/b[1]')]
    )
    items_df = markup.extract_html_items(
        pages_df, "li.x", {"link": HtmlField("a", "href")}, container="#a"
    )
    assert (
        collect_sorted_rows(items_df, "items")
        == collect_sorted_rows(markup.extract_html_paths(pages_df), "elements")
        == [([],)]
    )
    assert collect_sorted_rows(
        markup.extract_html_texts(pages_df, {"text": "path"})
    ) == [(None,)]


def test_malformed_xml_is_flagged_and_yields_no_values(spark):
    malformed_bodies = [
        None,
        "",
        "busy",
        "<a t='1'>",
        "<a t='1'></b>",
        "<a t='&'/>",
        "<a/>x",
        "<a/><a/>",
    ]
    valid_body = "<?xml version='1.0' encoding='EUC-KR'?><a t='가&#10;'><!-- <a t='c'/> --><a/></a>"
    dumps_df = create_df(
        spark, "body string", [(body,) for body in [*malformed_bodies, valid_body]]
    )
    parsed_df = markup.extract_xml_attributes(dumps_df, {"texts": XmlField("t")})
    assert collect_sorted_rows(parsed_df) == [(False, [])] * len(malformed_bodies) + [
        (True, ["가\n", ""])
    ]


def test_invalid_utf8_does_not_fail_task(spark):
    pages_df = spark.range(1).select(
        lit(b"<b><i>a\xffb</i></b>").cast("string").alias("body")
    )
    items_df = markup.extract_html_items(pages_df, "b", {"text": HtmlField("i")})
    assert collect_sorted_rows(items_df) == [([("a\N{REPLACEMENT CHARACTER}b",)],)]
