"""Parse the ``body`` column of captured pages and screen dumps into text columns.

Each operator is one narrow Arrow stage: a body is parsed once, in the task that scanned it, and is
then dropped, so that later shuffles move only the extracted text. Other columns pass through;
Catalyst cannot prune columns or push filters across the stage, so select and filter first.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple
from xml.parsers import expat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from shelfscope.functions import html
from shelfscope.functions.html import ParsedPages, parse_css_selector, parse_id_path

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(html)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate bytes of markup parsed at a time, which bounds worker memory.
_SLICE_BYTES = 4 << 20


class HtmlField(NamedTuple):
    """The text or an attribute of an item's first element that matches ``selector``.

    The value is null if no element matches, and ``default`` if the element lacks the attribute.
    """

    selector: str
    attribute: str | None = None
    default: str = ""


class XmlField(NamedTuple):
    """An attribute to extract from elements, optionally filtered by ``tag`` and ``having``."""

    attribute: str
    tag: str | None = None
    having: Mapping[str, str] | None = None


def extract_html_items(
    pages: DataFrame,
    item_selector: str,
    fields: Mapping[str, HtmlField],
    container: str | None = None,
) -> DataFrame:
    """Replace ``body`` with ``items``: one struct of ``fields`` per match of ``item_selector``.

    If a ``container`` selector is given, the search is limited to its first match, and each item
    also has a ``slot``, its position among its parent's child elements.
    """
    selectors = {field.selector for field in fields.values()}
    steps = {
        selector: parse_css_selector(selector)
        for selector in (item_selector, container, *selectors)
        if selector
    }

    def parse(bodies: pa.Array) -> list[pa.Array]:
        parsed = ParsedPages(bodies)
        page_indices = np.arange(len(bodies))
        scopes = parsed.roots
        if container:
            page_indices, scopes = parsed.first(steps[container], scopes)
        scope_indices, items = parsed.select(steps[item_selector], scopes)
        matches = {
            selector: parsed.first(steps[selector], items) for selector in selectors
        }

        field_arrays = (
            {"slot": pa.array(parsed.places()[items], pa.int32())} if container else {}
        )
        for name, (selector, attribute, default) in fields.items():
            item_indices, elements = matches[selector]
            values = np.full(len(items), None)
            if attribute:
                values[item_indices] = parsed.attributes(
                    elements,
                    attribute,
                    lambda value: default if value is None else value,
                )
            else:
                values[item_indices] = parsed.texts(elements)
            field_arrays[name] = pa.array(values, pa.string())
        offsets = np.searchsorted(
            page_indices[scope_indices], np.arange(len(bodies) + 1)
        )
        structs = pa.StructArray.from_arrays(
            list(field_arrays.values()), list(field_arrays)
        )
        return [pa.ListArray.from_arrays(offsets, structs)]

    field_ddls = (["slot int"] if container else []) + [
        f"{name} string" for name in fields
    ]
    return _parse_bodies(
        pages, [], parse, f"items array<struct<{', '.join(field_ddls)}>>"
    )


def extract_html_texts(pages: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Extract text using per-row paths; ``paths`` maps output columns to path columns.

    The result is null if the path is null, is not id-anchored or matches nothing.
    """

    def extract_texts(parsed: ParsedPages, path_column: pa.Array) -> pa.Array:
        texts = np.full(len(path_column), None)
        encoded = path_column.fill_null("").dictionary_encode()
        for code, path in enumerate(encoded.dictionary.to_pylist()):
            if steps := parse_id_path(path):
                page_indices = np.flatnonzero(encoded.indices.to_numpy() == code)
                match_indices, elements = parsed.first(
                    steps, parsed.roots[page_indices]
                )
                texts[page_indices[match_indices]] = parsed.texts(elements)
        return pa.array(texts, pa.string())

    def parse(bodies: pa.Array, *path_columns: pa.Array) -> list[pa.Array]:
        parsed = ParsedPages(bodies)
        return [extract_texts(parsed, column) for column in path_columns]

    output_ddl = ", ".join(f"{name} string" for name in paths)
    return _parse_bodies(pages, list(paths.values()), parse, output_ddl)


def count_html_matches(pages: DataFrame, selectors: Sequence[str]) -> DataFrame:
    """Replace ``body`` with ``hits``: the number of matching elements for each selector."""
    selector_steps = [parse_css_selector(selector) for selector in selectors]

    def parse(bodies: pa.Array) -> list[pa.Array]:
        parsed = ParsedPages(bodies)
        counts = np.zeros((len(bodies), len(selector_steps)), np.int64)
        for i, steps in enumerate(selector_steps):
            counts[:, i] = np.bincount(
                parsed.select(steps, parsed.roots)[0], minlength=len(bodies)
            )
        return [
            pa.ListArray.from_arrays(
                np.arange(len(bodies) + 1) * len(selector_steps), counts.ravel()
            )
        ]

    return _parse_bodies(pages, [], parse, "hits array<bigint>")


def extract_html_paths(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with ``elements``: the ``path`` and ``text`` of each element under an id.

    Elements that only wrap other elements are excluded, as they add no text of their own.
    """

    def parse(bodies: pa.Array) -> list[pa.Array]:
        parsed = ParsedPages(bodies)
        paths = np.array(parsed.paths(), dtype=object)
        elements = np.flatnonzero(paths)
        text_lengths = np.array(
            [len("".join(text.split())) for text in parsed.texts(elements)]
        )
        child_lengths = np.bincount(parsed.parents[elements], text_lengths, len(paths))[
            elements
        ]
        elements = elements[text_lengths > child_lengths]
        field_values = paths[elements], parsed.texts(elements)
        field_arrays = [pa.array(values, pa.string()) for values in field_values]
        offsets = np.append(np.searchsorted(elements, parsed.roots), len(elements))
        structs = pa.StructArray.from_arrays(field_arrays, ["path", "text"])
        return [pa.ListArray.from_arrays(offsets, structs)]

    return _parse_bodies(
        pages, [], parse, "elements array<struct<path string, text string>>"
    )


def extract_xml_attributes(
    dumps: DataFrame, fields: Mapping[str, XmlField]
) -> DataFrame:
    """Replace ``body`` with ``well_formed`` and an array of values per field, in document order.

    A missing attribute yields an empty string, so that fields over the same elements stay
    aligned. Malformed XML yields empty arrays, whereas Spark's ``xpath`` would fail the task;
    ``xpath`` would also reparse each dump for every field.
    """

    def parse_elements(body: str | None) -> list[tuple[str, dict]] | None:
        elements = []
        parser = expat.ParserCreate()
        if fields:
            parser.StartElementHandler = lambda *element: elements.append(element)
        try:
            parser.Parse(body or "", True)
        except expat.ExpatError:
            return None
        return elements

    def get_values(elements: list[tuple[str, dict]], field: XmlField) -> list[str]:
        attribute, tag, having = field
        if tag:
            elements = [element for element in elements if element[0] == tag]
        for name, value in (having or {}).items():
            elements = [
                element for element in elements if element[1].get(name) == value
            ]
        return [attributes.get(attribute, "") for _, attributes in elements]

    def parse(bodies: pa.Array) -> list[pa.Array]:
        rows = [
            (
                elements is not None,
                *(get_values(elements or [], field) for field in fields.values()),
            )
            for elements in map(parse_elements, bodies.to_pylist())
        ]
        well_formed, *columns = zip(*rows)
        return [
            pa.array(well_formed),
            *(pa.array(c, pa.list_(pa.string())) for c in columns),
        ]

    field_ddls = ["well_formed boolean", *(f"{name} array<string>" for name in fields)]
    return _parse_bodies(dumps, [], parse, ", ".join(field_ddls))


def _parse_bodies(
    captures: DataFrame,
    arg_cols: Sequence[str],
    parse: Callable[..., list[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Replace ``body`` and ``arg_cols`` with the ``output_ddl`` columns returned by ``parse``."""
    input_cols = ["body", *arg_cols]
    passthrough_fields = [
        field for field in captures.schema if field.name not in input_cols
    ]
    schema = StructType(passthrough_fields + StructType.fromDDL(output_ddl).fields)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_per_chunk = len(batch) * _SLICE_BYTES // (batch.nbytes + 1) + 1
            for start in range(0, len(batch), rows_per_chunk):
                chunk = batch.slice(start, rows_per_chunk)
                columns = chunk.drop_columns(input_cols).columns + parse(
                    *map(chunk.column, input_cols)
                )
                yield pa.record_batch(columns, names=schema.names)

    return captures.withColumn("body", make_valid_utf8("body")).mapInArrow(
        parse_batches, schema
    )
