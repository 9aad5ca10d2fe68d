"""Schemas of the jobs' input tables."""

TABLES = {
    # Core tables for queries: a case belongs to a court, and a court to a state.
    "states": (
        "state_id bigint, state_name string, state_abbr string, press_abbr string, "
        "census_region string, census_division string, state_circuit string"
    ),
    "courts": (
        "court_id bigint, state_id bigint, court_name string, citation string, "
        "court_circuit string, established int, num_judges int"
    ),
    "cases": (
        "case_id bigint, case_name string, case_abbr string, decision_date string, "
        "court_id bigint, body string"
    ),
    # Raw landing tables.
    "state_lines": "line_no bigint, line string",
    "court_pages": "url string, revised_at timestamp, html string",
    "case_pages": (
        "page_no bigint, url string, jurisdiction string, fetched_at timestamp, payload string"
    ),
    "fetched_pages": (
        "fetch_id bigint, url string, account string, fetched_at timestamp, payload string"
    ),
    # User requests.
    "harvests": "harvest_id bigint, start_url string",
    "search_terms": "term_id bigint, term string",
    "command_lines": "command_id bigint, line string",
}
