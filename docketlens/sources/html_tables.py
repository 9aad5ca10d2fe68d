"""Extract tables from saved HTML pages.

Real pages are not well-formed XML, so Spark's XML functions cannot parse them. Tables, rows and
cells are extracted in the JVM; only cells that may contain an HTML entity are sent to Python.
"""

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
    zip_with,
)

from docketlens.operators.frames import with_expensive_column

_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_REST_OF_TAG = rf"(?:[^>=]++|=\s*+{_ATTRIBUTE_VALUE})*+>"
_TAG_NAME = r"/?[a-z][^\s/>]*+"
_COMMENT = r"<!--.*?(?:-->|\z)|<[!?][^>]*+>"
_SCRIPT_OR_STYLE = r"<script\b.*?(?:</script|\z)|<style\b.*?(?:</style|\z)"
_HTML_TOKEN = rf"(?:[^<]++|{_COMMENT}|{_SCRIPT_OR_STYLE}|<{_TAG_NAME}{_REST_OF_TAG}|<)"
_NORMALIZED_TAG = "<![^>]*>"


def _extract_table_content(page: Column, css_class: str) -> Column:
    """Return the inner HTML of the first table with exactly these classes, or ``''`` if none."""
    class_names = [re.escape(name) for name in css_class.split()]
    classes = r"\s+".join(class_names)
    class_patterns = [rf'"\s*{classes}\s*"', rf"'\s*{classes}\s*'"]
    if len(class_names) == 1:
        class_patterns.append(rf"{classes}(?=[\s>])")
    other_attribute = rf"[\s/]*+[^\s/>=]++(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
    start_tag = (
        rf"<table(?=[\s/])(?:{other_attribute})*?[\s/]*+"
        rf"class\s*=\s*(?-i:{'|'.join(class_patterns)}){_REST_OF_TAG}"
    )
    # Match token by token to skip tables inside comments, scripts and attribute values.
    regex = rf"(?is)\A(?:(?!{start_tag}){_HTML_TOKEN})*+{start_tag}((?:(?!</table[\s>]){_HTML_TOKEN})*+)"
    return regexp_extract(page, regex, 1)


def _normalize_tags(markup: Column) -> Column:
    """Normalize tags to ``<!name>`` and comments to ``<!>``, which cannot occur in text."""
    return regexp_replace(
        markup, rf"(?is)<({_TAG_NAME}){_REST_OF_TAG}|{_COMMENT}", "<!$1>"
    )


def _extract_elements(markup: Column, tag: str, stop_tags: str) -> Column:
    """Extract each ``tag`` element's content, up to the next start or end tag in ``stop_tags``."""
    regex = rf"(?i)<!{tag}>((?:[^<]++|<(?!!/?(?:{stop_tags})>))*+)"
    return regexp_extract_all(markup, lit(regex), 1)


def _extract_cell_texts(cells: Column) -> Column:
    """Strip normalized tags from each cell and decode its HTML entities."""

    @arrow_udf("array<string>")
    def decode_cells(rows: pa.Array) -> pa.Array:
        encoded = rows.values.dictionary_encode()
        texts = [
            "".join(map(html.unescape, re.split(_NORMALIZED_TAG, cell)))
            for cell in encoded.dictionary.to_pylist()
        ]
        return pa.ListArray.from_arrays(
            rows.offsets, pa.array(texts, pa.string()).take(encoded.indices)
        )

    def get_cell_text(cell: Column, decoded: Column) -> Column:
        return coalesce(decoded, regexp_replace(cell, _NORMALIZED_TAG, ""))

    cells_with_entities = transform(cells, lambda cell: when(cell.contains("&"), cell))
    return zip_with(cells, decode_cells(cells_with_entities), get_cell_text)


def extract_html_table(pages: DataFrame, css_class: str) -> DataFrame:
    """Extract the rows of each page's first table matching ``css_class``, skipping the first row.

    Replaces ``html`` with a 1-based ``row_pos`` and ``cells``, the text of each ``td`` with
    whitespace preserved. The classes must match exactly and in order. Pages without a matching
    table produce no rows. Nested tables are not distinguished from the outer table.
    """
    page_columns = [column for column in pages.columns if column != "html"]
    table = _normalize_tags(_extract_table_content(col("html"), css_class))
    rows = pages.select(
        *page_columns,
        posexplode(_extract_elements(table, "tr", "tr")).alias("row_pos", "_row"),
    ).filter(col("row_pos") > 0)
    rows = with_expensive_column(
        rows, "_cells", _extract_elements(col("_row"), "td", "td|th")
    )
    return with_expensive_column(
        rows, "cells", _extract_cell_texts(col("_cells"))
    ).drop("_row", "_cells")
