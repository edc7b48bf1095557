"""Table text extraction from captured HTML, the only ingest step with no built-in Spark function.

This module only extracts text. Row pairing, validation and casting are done on the DataFrame.
"""

import html
import re
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from xml.etree.ElementTree import Element, SubElement

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from oddsmill.schemas import STRING, schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# CSS classes and attribute values used to select elements on sportsbook and leaderboard pages.
ODDS_TABLE_CLASS = "sportsbook-table"
DATE_CLASS = "sportsbook-table-header__title"
ROW_FIELD_CLASSES = {
    "event-cell__name-text": "team",
    "event-cell__start-time": "start_time",
    "event-cell__pitcher": "pitcher",
}
LINE_TEST_ID = "sportsbook-outcome-cell-line"
PRICE_TEST_ID = "sportsbook-odds"
STATS_CONTAINER_ID = "sortable_stats"
STATS_CLASS = "table-savant"

TEAM_ROW_SCHEMA = schema(
    team=STRING,
    start_time=STRING,
    pitcher=STRING,
    lines=ArrayType(STRING),
    prices=ArrayType(STRING),
    total=STRING,
)
BATTER_ROW_SCHEMA = schema(player_name=STRING, cells=ArrayType(STRING))

# HTML void elements, and the open elements that each start tag implicitly closes.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CELLS = ("td", "th")
_ROW_GROUPS = ("thead", "tbody", "tfoot")
_IMPLICITLY_CLOSED_TAGS = {
    **dict.fromkeys(_CELLS, _CELLS),
    "tr": (*_CELLS, "tr"),
    **dict.fromkeys(_ROW_GROUPS, (*_CELLS, "tr", *_ROW_GROUPS)),
}

_MARKUP_PATTERN = re.compile(
    r"""(<(?: !--.*?(?:-->|\Z)
            | script[\s>].*?(?:</script\s*>|\Z)
            | style[\s>].*?(?:</style\s*>|\Z)
            | [!?][^>]*+>?
            | /?[a-z](?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>? ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME_PATTERN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/>=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))"""
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal ones to eight digits (already out of Unicode range)."""
    return (
        html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _parse_tag(markup: str) -> tuple[str | None, dict[str, str] | None, bool]:
    """Return the name (None for ignored markup), attributes (None for an end tag) and self-closing flag."""
    match = _TAG_NAME_PATTERN.match(markup)
    name = match[2].lower() if match else None
    if name in (None, "script", "style"):
        return None, None, True
    if match[1]:
        return name, None, False
    pairs = reversed(_ATTRIBUTE_PATTERN.findall(markup, match.end()))
    attributes = {
        key.lower(): _decode_entities("".join(value)) for key, *value in pairs
    }
    return (
        name,
        attributes,
        name in _VOID_TAGS or _ATTRIBUTE_PATTERN.sub("", markup).endswith("/>"),
    )


def parse_page(body: str) -> Element:
    """Parse HTML into an element tree, dropping comments, scripts and styles.

    Pages repeat a few tags thousands of times. Caching each distinct parsed tag makes this several
    times faster than `html.parser`, and parsing dominates the cost of ingest.
    """
    parse_tag_cached = lru_cache(maxsize=None)(_parse_tag)
    root = Element("#page")
    stack = [root]
    last_closed = None
    depths_by_tag = defaultdict(list)

    def pop_to_depth(depth: int) -> Element:
        while len(stack) > depth:
            depths_by_tag[(element := stack.pop()).tag].pop()
        return element

    tokens = _MARKUP_PATTERN.split(body)
    for markup, text in zip(tokens[1::2], tokens[2::2]):
        name, attributes, is_self_closing = parse_tag_cached(markup)
        if attributes is not None:
            for tag_to_close in _IMPLICITLY_CLOSED_TAGS.get(name, ()):
                if depths_by_tag[tag_to_close][-1:] > depths_by_tag["table"][-1:]:
                    pop_to_depth(depths_by_tag[tag_to_close][-1])
            last_closed = SubElement(stack[-1], name, attributes)
            if not is_self_closing:
                depths_by_tag[name].append(len(stack))
                stack.append(last_closed)
                last_closed = None
        elif depths_by_tag[name]:
            last_closed = pop_to_depth(depths_by_tag[name][-1])
        if text and last_closed is None:
            stack[-1].text = (stack[-1].text or "") + _decode_entities(text)
        elif text:
            last_closed.tail = (last_closed.tail or "") + _decode_entities(text)
    return root


def _find_descendants(
    parents: Iterable[Element], tag: str | None = None
) -> Iterator[Element]:
    return (
        element
        for parent in parents
        for element in parent.iter(tag)
        if element is not parent
    )


def _filter_by_class(elements: Iterable[Element], name: str) -> Iterator[Element]:
    return (element for element in elements if name in element.get("class", "").split())


def _get_body_rows(table: Element) -> list[Element]:
    return list(dict.fromkeys(_find_descendants(table.iter("tbody"), "tr")))


def _get_trimmed_text(element: Element) -> str:
    return "".join(element.itertext()).strip()


def _get_normalized_text(element: Element) -> str:
    return " ".join("".join(element.itertext()).split())


def _parse_team_row(row: Element) -> dict:
    fields = {"lines": [], "prices": []}
    total_cell_elements = set(_find_descendants(list(row.iter("td"))[1:2]))
    for element in _find_descendants([row]):
        test_id = element.get("data-testid")
        if test_id == PRICE_TEST_ID:
            fields["prices"].append(_get_normalized_text(element))
        elif test_id == LINE_TEST_ID:
            fields["lines"].append(_get_normalized_text(element))
            if element in total_cell_elements:
                fields.setdefault("total", fields["lines"][-1])
        for class_name in element.get("class", "").split():
            if class_name in ROW_FIELD_CLASSES:
                fields.setdefault(
                    ROW_FIELD_CLASSES[class_name], _get_normalized_text(element)
                )
    return fields


def extract_odds_tables(body: str) -> list[dict]:
    """Extract the date heading and team rows from each odds table on a sportsbook page."""
    tables = []
    for table in _filter_by_class(parse_page(body).iter("table"), ODDS_TABLE_CLASS):
        headings = _find_descendants(
            _find_descendants(
                _filter_by_class(_find_descendants([table]), DATE_CLASS), "span"
            ),
            "span",
        )
        label = next(map(_get_normalized_text, headings), None)
        tables.append(
            {
                "label": label,
                "records": [_parse_team_row(row) for row in _get_body_rows(table)],
            }
        )
    return tables


def _parse_batter_row(row: Element) -> dict:
    cells = list(row.iter("td"))
    name_candidates = [*_find_descendants(cells[1:2], "a"), *cells[1:2]]
    name = _get_trimmed_text(name_candidates[0]) if name_candidates else None
    return {"player_name": name, "cells": [_get_trimmed_text(cell) for cell in cells]}


def extract_stats_table(body: str) -> list[dict]:
    """Extract the rows of a leaderboard's stats table, trying selectors from most to least specific."""
    page = parse_page(body)
    for candidates in (
        _find_descendants(page.iterfind(f".//*[@id='{STATS_CONTAINER_ID}']"), "table"),
        _find_descendants(_filter_by_class(page.iter("div"), STATS_CLASS), "table"),
        _filter_by_class(page.iter("table"), STATS_CLASS),
        page.iter("table"),
        page.iter("tbody"),
    ):
        for table in candidates:
            return [
                {
                    "label": None,
                    "records": [
                        _parse_batter_row(row) for row in _get_body_rows(table)
                    ],
                }
            ]
    return []


def _parse_html_tables(
    extractor: Callable[[str], list[dict]], row_schema: StructType, body: Column
) -> Column:
    return_type = ArrayType(schema(label=STRING, records=ArrayType(row_schema)))
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def extract_tables(bodies: pa.Array) -> pa.Array:
        tables_per_page = (
            extractor(page.as_py()) if page.is_valid else None for page in bodies
        )
        return pa.array(
            [page_tables or None for page_tables in tables_per_page], arrow_type
        )

    return extract_tables(make_valid_utf8(body))


def odds_tables(body: Column) -> Column:
    """Parse a sportsbook page's tables as (label, `TEAM_ROW_SCHEMA` records); null if it has none."""
    return _parse_html_tables(extract_odds_tables, TEAM_ROW_SCHEMA, body)


def stats_table(body: Column) -> Column:
    """Parse a leaderboard's single table as (label, `BATTER_ROW_SCHEMA` records); null if it has none."""
    return _parse_html_tables(extract_stats_table, BATTER_ROW_SCHEMA, body)
