"""Parse paginated JSON responses from the case service.

A page is *usable* if its entire payload is a valid JSON object with a ``results`` array. Each
element of that array is a case, and ``next`` is the URL of the next page.

A type mismatch affects only the mismatched value: it is cast to the declared type if possible and
set to null otherwise. A non-object element therefore becomes a case whose fields are all null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from docketlens.functions.text import concat_opinions
from docketlens.operators.frames import with_expensive_column

# Schema fragments for a case. Callers pass the fields they need, and the parser skips the rest.
SOURCE_ID = "id bigint"
NAMES = "name string, name_abbreviation string"
DATE = "decision_date string"
COURT = "court struct<name_abbreviation string>"
OPINIONS = (
    "casebody struct<data struct<opinions array<struct<type string, text string>>>>"
)
OPINIONS_WITHOUT_TEXT = (
    "casebody struct<data struct<opinions array<struct<type string, author string>>>>"
)
ALL_CASE_FIELDS = (SOURCE_ID, NAMES, DATE, COURT, OPINIONS)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_pages(pages: DataFrame, fields: Sequence[str] = (SOURCE_ID,)) -> DataFrame:
    """Parse each payload, adding ``verdict`` and, for usable pages, ``next_url`` and ``results``.

    ``verdict`` is the parse status: ``ok``, ``empty``, ``not_json`` or ``no_results``.
    """
    payload = col("payload")
    # Spark ignores anything after the first JSON value, so wrap the payload in an array between two
    # sentinels. Only a single complete value yields a three-element array. A payload cannot forge
    # the sentinel, because it contains the payload's own hash.
    payload_hash = xxhash64(payload)
    sentinel = format_string('{"seal":%d}', payload_hash)
    framed = concat(lit("["), sentinel, lit(","), payload, lit(","), sentinel, lit("]"))
    page_schema = (
        f"struct<next string, results array<struct<{', '.join(fields)}>>, seal bigint>"
    )
    wrapped = concat(lit('{"page":'), framed, lit("}"))
    parsed = from_json(
        wrapped, f"page array<{page_schema}>, unparsed string", _STRICT_JSON_OPTIONS
    )

    def is_framed_by(items: Column, marker: Column) -> Column:
        return (
            (array_size(items) == 3)
            & (get(items, 0) == marker)
            & (get(items, 2) == marker)
        )

    # The parser flags both type mismatches and syntax errors as corrupt records. Reparse only those
    # pages: once to validate the syntax, then as a variant so each value is cast independently.
    has_valid_syntax = is_framed_by(
        from_json(framed, "array<string>", _STRICT_JSON_OPTIONS), sentinel
    )
    has_sentinels = is_framed_by(col("_json.page.seal"), payload_hash)
    is_corrupt = isnotnull("_json.unparsed")
    is_json = when(is_corrupt, has_valid_syntax).otherwise(has_sentinels)
    variant_fallback = try_variant_get(try_parse_json(payload), "$", page_schema)
    content = coalesce(when(is_corrupt, variant_fallback), get("_json.page", 1))
    parse_status = (
        when(payload.isNull() | (payload == ""), "empty")
        .when(~is_json.eqNullSafe(True), "not_json")
        .when(content["results"].isNull(), "no_results")
        .otherwise("ok")
    )
    parsed_pages = with_expensive_column(
        with_expensive_column(pages, "_json", parsed), "verdict", parse_status
    )
    return parsed_pages.select(
        *pages.columns,
        "verdict",
        when(is_usable(), content["next"]).alias("next_url"),
        when(is_usable(), content["results"]).alias("results"),
    )


def is_usable() -> Column:
    """Return a predicate matching usable pages in the output of ``parse_pages``."""
    return col("verdict") == "ok"


def filter_usable_pages(
    pages: DataFrame, fields: Sequence[str] = (SOURCE_ID,)
) -> DataFrame:
    """Return the usable pages with their ``next_url`` and ``results``."""
    return parse_pages(pages, fields).filter(is_usable()).drop("verdict")


def scan_case_pages(
    pages: DataFrame, fields: Sequence[str] = ALL_CASE_FIELDS
) -> DataFrame:
    """Explode usable pages into cases, replacing ``payload`` with 0-based ``pos`` and ``case``."""
    page_columns = [column for column in pages.columns if column != "payload"]
    cases = posexplode("results").alias("pos", "case")
    return parse_pages(pages, fields).select(*page_columns, cases)


def get_opinions(case: Column) -> Column:
    """Return a parsed case's opinions array, or null if its text was withheld."""
    return case["casebody"]["data"]["opinions"]


def project_cases(parsed_cases: DataFrame) -> DataFrame:
    """Flatten the full ``case`` struct into ID, name, date, court and body columns."""
    return parsed_cases.select(
        *(column for column in parsed_cases.columns if column != "case"),
        col("case.id").alias("source_id"),
        col("case.name").alias("case_name"),
        col("case.name_abbreviation").alias("case_abbr"),
        col("case.decision_date").alias("decision_date"),
        col("case.court.name_abbreviation").alias("court_abbr"),
        concat_opinions(get_opinions(col("case"))).alias("body"),
    )
