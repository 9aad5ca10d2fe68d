"""Parse the published list of district courts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from docketlens.functions.courts import state_from_court_name
from docketlens.functions.text import strip_text
from docketlens.sources.html_tables import extract_html_table

# The current list's URL, its table's CSS class, and the names of the first five columns.
CURRENT_LIST_URL = "https://courts.example/list"
LIST_CSS_CLASS = "wikitable sortable"
LIST_COLUMNS = ("court_name", "citation", "circuit", "established", "judges")


def project_courts(df: DataFrame) -> DataFrame:
    """Replace the ``cells`` array with trimmed court columns and a derived ``state_name``.

    Values remain strings. Missing cells become null, and cells after the fifth are ignored.
    """
    fields = {
        name: strip_text(get("cells", index)) for index, name in enumerate(LIST_COLUMNS)
    }
    return df.withColumns(fields).select(
        *(column for column in df.columns if column != "cells"),
        state_from_court_name("court_name").alias("state_name"),
        *LIST_COLUMNS,
    )


def scan_court_lists(pages: DataFrame) -> DataFrame:
    """Extract one raw court record per row of each page's court table."""
    return project_courts(extract_html_table(pages, LIST_CSS_CLASS))
