"""Builders for small test input tables. All names, texts and URLs are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from docketlens.schemas import TABLES
from docketlens.sources.tables import get_declared_types

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def append_table_file(folder, name: str, rows: list[tuple]) -> None:
    """Append the rows to a table as a new Parquet part file."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in get_declared_types(name).items()
        }
    )
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_file)


def write_tables(folder, **tables: list[tuple]) -> str:
    """Write all declared tables to a folder, empty unless their rows are given."""
    for name in TABLES:
        append_table_file(folder, name, tables.pop(name, []))
    assert not tables, f"undeclared tables: {list(tables)}"
    return str(folder)


def timestamp_at_hour(hours: float) -> datetime:
    return datetime(2019, 4, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_incompressible_text(seed: int) -> str:
    """Generate 4 KB of random text that compresses poorly."""
    return random.Random(seed).randbytes(2_000).hex(" ", 100)


def state(state_id, name, abbr, region="North", division="Lakes") -> tuple:
    return state_id, name, abbr, "", region, division, "1"


def court(
    court_id, state_id, name="District", citation="D.", circuit="1", judges=2
) -> tuple:
    return court_id, state_id, name, citation, circuit, 1900, judges


def case(case_id, body, court_id=None, date="2016-01-05", abbr=None) -> tuple:
    return case_id, f"Case {case_id}", abbr or f"C{case_id}", date, court_id, body


def make_state_line(name, abbr, region="North") -> str:
    fields = ["7", name, abbr, *[""] * 7, "Pr.", "", "", region, "", "Lakes", "3"]
    return ",".join('"' + field.replace('"', '""') + '"' for field in fields)


def result(
    source_id, texts=("text",), court_abbr="D.", date="2016-01-05", abbr=None
) -> dict:
    """Build a page's case record with up to three opinions; ``texts=None`` gives a null body."""
    types = ("majority", "dissent", None)
    authors = ("Ames, Judge", "Ames, Judge", None)
    opinions = [
        {"type": opinion_type, "text": text, "author": author}
        for text, opinion_type, author in zip(texts or (), types, authors)
    ]
    return {
        "id": source_id,
        "name": f"Case {source_id}",
        "name_abbreviation": abbr or f"C{source_id}",
        "decision_date": date,
        "court": {"name_abbreviation": court_abbr},
        "casebody": {"data": None if texts is None else {"opinions": opinions}},
    }


def payload(*results, next_url=None) -> str:
    return json.dumps({"next": next_url, "results": list(results)})


def make_court_list_html(*rows) -> str:
    """Build a court list HTML page from rows of cell markup."""
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}\n</td>" for cell in row) + "</tr>" for row in rows
    )
    return f'<html><table class="wikitable sortable"><tr><th>Court</th></tr>{body}</table></html>'
