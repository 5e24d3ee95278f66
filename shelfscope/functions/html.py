"""Parse and query an Arrow batch of HTML pages, tolerating malformed markup.

Spark's ``xpath`` functions require well-formed XML and constant paths, so this step runs in Arrow
and NumPy. All further processing of the extracted text uses column expressions.
The module is pickled by value for the executors and must not import the rest of the package.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from functools import cache
from html import unescape
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Quoted attribute values may contain ">". A whole script, style or comment block matches as one tag.
_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*"""
_TAG = (
    rf"(?is)<(?:script(?:\s{_ATTRIBUTES})?>.*?(?:</script[^>]*>|\z)"
    rf"|style(?:\s{_ATTRIBUTES})?>.*?(?:</style[^>]*>|\z)"
    rf"|!--.*?(?:-->|\z)|/?[a-z]{_ATTRIBUTES}>|[!?/a-z][^>]*>?)"
)
# Tags that cannot have children: void elements, script and style blocks, and self-closing tags.
_NON_CONTAINER_TAG = (
    r"(?i)^<(?:area|base|br|col|embed|hr|img|input|link|meta|source|track|wbr|script|style)[\s/>]"
    r"""|(?:^<\w+|[\s"'])/>$"""
)
# Implied end tags: a sibling's start tag closes the element, unless a container opened in between.
_SIBLINGS_AND_CONTAINERS = (
    (("li",), ("ul", "ol", "menu", "table")),
    (("p",), ("div", "ul", "ol", "table", "button")),
    (("option",), ("select",)),
    (("dt", "dd"), ("dl", "table")),
    (("td", "th"), ("tr", "table")),
    (("tr",), ("table",)),
    (("thead", "tbody", "tfoot"), ("table",)),
)
_IMPLIED_END_TAG_RULES = {
    name: rule for rule in _SIBLINGS_AND_CONTAINERS for name in rule[0]
}
# This byte never occurs in UTF-8.
_SEPARATOR = b"\xff"

_ATTRIBUTE = re.compile(
    r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&#?\w+;", re.ASCII)
_CSS_STEP = re.compile(r"([\w-]*)(?:#([\w-]+))?((?:\.[\w-]+)*)(?::nth-child\((\d+)\))?")
ID_PATH = re.compile(r"""//\*\[@id=(["'])(.*?)\1\]((?:/[\w-]+(?:\[\d+\])?)*)""")
_PATH_STEP = re.compile(r"/([\w-]+)(?:\[(\d+)\])?")


class SelectorStep(NamedTuple):
    """Match criteria for one element in a parent-child selector chain."""

    name: str = ""
    id: str | None = None
    classes: frozenset[str] = frozenset()
    nth_child: int | None = None
    nth_of_name: int | None = None
    is_scope: bool = False


def parse_css_selector(selector: str) -> list[SelectorStep]:
    """Parse a CSS selector. Supports ``:scope``, tags, ids, classes, ``:nth-child`` and ``>``."""
    steps = []
    for part in map(str.strip, selector.split(">")):
        if part == ":scope":
            steps.append(SelectorStep(is_scope=True))
        elif part and (match := _CSS_STEP.fullmatch(part)):
            name, element_id, classes, nth = match.groups()
            classes = frozenset(classes.split(".")[1:])
            steps.append(
                SelectorStep(
                    name.lower(), element_id, classes, int(nth) if nth else None
                )
            )
        else:
            raise ValueError(f"unsupported selector: {selector!r}")
    return steps


def parse_id_path(path: str) -> list[SelectorStep] | None:
    """Parse an XPath like ``//*[@id="goods"]/div[2]/span``; return None for any other form."""
    if not (match := ID_PATH.fullmatch(path)):
        return None
    return [SelectorStep(id=match[2])] + [
        SelectorStep(name.lower(), nth_of_name=int(nth) if nth else None)
        for name, nth in _PATH_STEP.findall(match[3])
    ]


class ParsedPages:
    """The tags of a batch of pages in document order. Elements are identified by start tag index.

    ``roots`` holds one synthetic root element per page, and ``parents`` each tag's parent index.
    """

    def __init__(self, bodies: pa.Array):
        self._name_tags(self._split(bodies))
        self._nest_tags()
        self._places = {}

    def select(
        self, steps: list[SelectorStep], scopes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the descendants of ``scopes`` that match the selector ``steps``, in document order.

        Returns two arrays: each match's index in ``scopes``, and the matching elements.
        """
        sizes = np.maximum(self._ends[scopes] - scopes - 1, 0)
        scope_idx = np.repeat(np.arange(len(scopes)), sizes)
        matches = nodes = (
            np.arange(len(scope_idx)) + (scopes + 1 + sizes - sizes.cumsum())[scope_idx]
        )
        for step in reversed(steps):
            keep = (
                nodes == scopes[scope_idx]
                if step.is_scope
                else self._fitting(nodes, step)
            )
            scope_idx = scope_idx[keep]
            matches = matches[keep]
            nodes = self.parents[nodes[keep]]
        return scope_idx, matches

    def first(
        self, steps: list[SelectorStep], scopes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``select``, but return only the first match in each scope that has one."""
        scope_idx, matches = self.select(steps, scopes)
        scope_idx, first_idx = np.unique(scope_idx, return_index=True)
        return scope_idx, matches[first_idx]

    def texts(self, elements: np.ndarray) -> list[str]:
        """Return each element's text with entities decoded, excluding scripts and comments."""
        starts = self._text_starts[elements]
        ends = self._text_starts[self._ends[elements]]
        return [
            unescape(self._text[a:b].decode())
            for a, b in zip(starts.tolist(), ends.tolist())
        ]

    def attributes(
        self, elements: np.ndarray, name: str, convert: Callable = lambda value: value
    ) -> np.ndarray:
        """Apply ``convert`` to each element's attribute, or None. A bare ``&`` in a URL is kept."""
        distinct, inverse = np.unique(self._spelling[elements], return_inverse=True)
        tags = self._spellings.take(distinct).to_pylist()
        return np.array(
            [convert(_get_attribute(tag, name)) for tag in tags], dtype=object
        )[inverse]

    def places(self, same_name: bool = False) -> np.ndarray:
        """Return each element's 1-based position among its siblings, or its same-name siblings."""
        if same_name not in self._places:
            kind = self._name if same_name else self.is_element
            group_key = self.parents * (len(self._names) + 1) + kind
            order = np.argsort(group_key, kind="stable")
            positions = self._places[same_name] = np.empty_like(order)
            positions[order] = (
                np.arange(len(order)) - np.searchsorted(*[group_key[order]] * 2) + 1
            )
        return self._places[same_name]

    def paths(self) -> list[str | None]:
        """Return each element's XPath from its nearest ancestor-or-self with an id, or None."""
        paths = [None] * len(self.parents)
        elements = np.flatnonzero(self.is_element)
        for element, element_id in zip(elements, self.attributes(elements, "id")):
            if element_id is not None:
                paths[element] = f'//*[@id="{element_id}"]'
            elif parent_path := paths[self.parents[element]]:
                name = self._names[self._name[element]]
                position = self.places(True)[element]
                paths[element] = f"{parent_path}/{name}[{position}]"
        return paths

    def _split(self, bodies: pa.Array) -> pa.Array:
        """Tokenize each page into an empty root tag, then alternating text and tags; return the tags.

        Text nodes are stored in one contiguous buffer, so an element's text is a single slice.
        """
        encoded = bodies.fill_null("").cast(pa.large_binary())
        delimited = pc.replace_substring_regex(
            encoded, _TAG, _SEPARATOR + rb"\0" + _SEPARATOR
        )
        tokens = pc.split_pattern(
            pc.binary_replace_slice(delimited, 0, 0, _SEPARATOR), _SEPARATOR
        )
        self.roots = tokens.offsets.to_numpy()[:-1].astype(np.int64) // 2

        tag_indices = np.arange(0, len(tokens.values), 2)
        texts = tokens.values.take(tag_indices + 1)
        self._text = texts.buffers()[2].to_pybytes()
        self._text_starts = np.append(0, pc.binary_length(texts).to_numpy().cumsum())
        return tokens.values.take(tag_indices)

    def _name_tags(self, tags: pa.Array) -> None:
        """Dictionary-encode each tag's raw text into ``_spellings`` and its name into ``_names``.

        Names look like ``div`` or ``/div``, and are empty for roots and comments. Most tags are
        duplicates, so each distinct tag string is parsed only once.
        """
        tags = tags.dictionary_encode()
        self._spellings, self._spelling = (
            tags.dictionary.cast(pa.string()),
            tags.indices.to_numpy(),
        )
        names = pc.extract_regex(
            self._spellings, r"^<(?P<name>/?[a-zA-Z][^\s/>]*)"
        ).flatten()[0]
        names = pc.utf8_lower(names.fill_null("")).dictionary_encode()
        self._names = np.array(names.dictionary.to_pylist(), dtype=object)
        self._name = names.indices.to_numpy()[self._spelling]
        self.is_element = np.array([name[:1].isalpha() for name in self._names])[
            self._name
        ]

    def _nest_tags(self) -> None:
        """Compute each tag's parent and end. Pages with the same structure share a cached tree."""
        is_non_container = np.array(
            pc.match_substring_regex(self._spellings, _NON_CONTAINER_TAG)
        )
        empty_name_id = self._name[self.roots[0]]
        name_ids = np.where(is_non_container[self._spelling], empty_name_id, self._name)
        get_tree = cache(
            lambda page: _build_tag_tree(
                self._names[np.frombuffer(page, name_ids.dtype)]
            )
        )
        spans = pairwise([*self.roots.tolist(), len(name_ids)])
        trees = [
            get_tree(name_ids[start:end].tobytes()) + start for start, end in spans
        ]
        self.parents, self._ends = np.concatenate(trees, axis=1)

    def _fitting(self, tags: np.ndarray, step: SelectorStep) -> np.ndarray:
        """Return the indices of the ``tags`` matching ``step``. Costly attribute checks run last."""
        mask = (
            (self._names == step.name)[self._name[tags]]
            if step.name
            else self.is_element[tags]
        )
        indices = np.flatnonzero(mask)
        for position, same_name in ((step.nth_child, False), (step.nth_of_name, True)):
            if position is not None:
                indices = indices[self.places(same_name)[tags[indices]] == position]
        if step.id is not None:
            indices = indices[self.attributes(tags[indices], "id") == step.id]
        if step.classes:
            has_classes = self.attributes(
                tags[indices],
                "class",
                lambda value: step.classes.issubset((value or "").split()),
            )
            indices = indices[has_classes.astype(bool)]
        return indices


def _build_tag_tree(names: np.ndarray) -> np.ndarray:
    """Return the parent and end index of each tag in a page. Non-container tags have empty names.

    An end tag closes the nearest open element with its name, along with its descendants; unmatched
    end tags are ignored. Keeping a stack of open elements per name avoids scanning ancestors.
    """
    names = names.tolist()
    parents = [0] * len(names)
    ends = [len(names), *range(1, len(names))]
    open_by_name = defaultdict(lambda: [0])

    def find_innermost_open(group: tuple[str, ...]) -> int:
        return max(open_by_name[name][-1] for name in group)

    current = 0
    for tag, name in enumerate(names):
        is_end_tag = name[:1] == "/"
        to_close = open_by_name[name[1:]][-1] if is_end_tag else 0
        if name in _IMPLIED_END_TAG_RULES:
            sibling, container = map(find_innermost_open, _IMPLIED_END_TAG_RULES[name])
            to_close = sibling if sibling > container else 0
        while to_close and current >= to_close:
            open_by_name[names[current]].pop()
            ends[current], current = tag, parents[current]
        if not is_end_tag:
            parents[tag] = current
            if name:
                open_by_name[name].append(tag)
                ends[tag], current = len(names), tag
    return np.array([parents, ends])


def _get_attribute(tag: str, name: str) -> str | None:
    for attr_name, *value_groups in _ATTRIBUTE.findall(tag):
        if attr_name.lower() == name:
            return _ENTITY.sub(
                lambda entity: unescape(entity[0]), "".join(value_groups)
            )
    return None
