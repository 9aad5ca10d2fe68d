"""DuckDB SQL fragments shared by the ``*_SQL`` statements of several jobs."""

import string

_WHITESPACE_CHARS = (
    r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)


def fold(text: str) -> str:
    """Build an expression that lowercases ASCII letters only."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def strip(text: str) -> str:
    """Build an expression that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def tokens(text: str) -> str:
    """Build an expression that splits text on whitespace; null yields an empty list."""
    return f"regexp_extract_all(coalesce({text}, ''), '[^{_WHITESPACE_CHARS}]+')"


def words(text: str) -> str:
    """Build an expression that extracts ASCII-lowercased words; null yields an empty list."""
    return rf"regexp_extract_all(coalesce({fold(text)}, ''), '[\p{{L}}\p{{Nd}}]+')"


def matches_wildcard(text: str, pattern: str) -> str:
    """Build a predicate for a full wildcard match, ignoring ASCII case."""
    return f"({fold(text)} LIKE {fold(pattern)})"


def has(word: str, text: str = "body") -> str:
    """Build a predicate for a literal substring match on ASCII-lowercased text; false for null."""
    return f"coalesce(contains({fold(text)}, '{word}'), false)"


def has_term(folded_text: str, term: str) -> str:
    """Build a linear-time predicate for a wildcard substring match on already case-folded text."""
    regex = rf"replace(replace(regexp_escape({fold(term)}), '\%', '.*'), '_', '.')"
    return f"regexp_matches({folded_text}, '(?s)' || {regex})"


def try_parse_int(text: str) -> str:
    """Build an expression that parses a 32-bit integer literal; invalid input yields null."""
    return f"TRY_CAST(regexp_extract({text}, '^[+-]?[0-9]+$') AS INTEGER)"


TOKENS = tokens("body")
WORDS = words("body")
YEAR = "TRY_CAST(regexp_extract(decision_date, '^[0-9]{4}') AS INTEGER)"
MONTH = "nullif(regexp_extract(decision_date, '^[0-9]{4}-(0[1-9]|1[0-2])'), '')"
DAY = """CASE WHEN regexp_full_match(decision_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND decision_date >= '0001' THEN TRY_CAST(decision_date AS DATE) END"""

GEOLOCATED_CASES = (
    "(SELECT * FROM cases JOIN courts USING (court_id) JOIN states USING (state_id))"
)
CASES_WITH_MONTH = f"(SELECT *, {MONTH} AS month FROM cases WHERE {MONTH} IS NOT NULL)"


def word_counts(word_list: list[str]) -> str:
    """Build a subquery of hits, total tokens and lowest case id per word and decision date."""
    return f"""(
    SELECT word_pos, word, decision_date, min(case_id) AS first_case_id,
           sum(len(list_filter(tokens, lambda t: t = word)))::BIGINT AS n_hits,
           sum(len(tokens))::BIGINT AS n_tokens
    FROM (SELECT case_id, decision_date, {TOKENS} AS tokens, unnest({word_list}) AS word,
                 unnest(range({len(word_list)}))::INTEGER AS word_pos FROM cases)
    GROUP BY ALL)"""


def parsed_pages(pages: str) -> str:
    """Build a subquery that adds the JSON ``doc``, a ``usable`` flag and ``next_url`` to pages."""
    return f"""(
    SELECT *, coalesce(json_type(doc, '$.results') = 'ARRAY', false) AS usable,
           json_extract_string(doc, '$.next') AS next_url
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM {pages}))"""


def page_cases(pages: str = "case_pages") -> str:
    """Build a subquery that explodes usable pages into one row per case, keeping page metadata."""
    return f"""(
    SELECT *, TRY_CAST(json_extract_string(item, '$.id') AS BIGINT) AS source_id,
           json_extract_string(item, '$.name') AS case_name,
           json_extract_string(item, '$.name_abbreviation') AS case_abbr,
           json_extract_string(item, '$.decision_date') AS decision_date,
           json_extract_string(item, '$.court.name_abbreviation') AS court_abbr,
           CASE WHEN json_type(item, '$.casebody.data.opinions') = 'ARRAY' THEN coalesce(
               array_to_string(json_extract_string(item, '$.casebody.data.opinions[*].text'), ''),
               '') END AS body
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item,
                 (generate_subscripts(items, 1) - 1)::INTEGER AS pos
          FROM (SELECT * EXCLUDE (doc, payload), json_extract(doc, '$.results[*]') AS items
                FROM {parsed_pages(pages)} WHERE usable)))"""


def loaded_cases(courts: str = "courts") -> str:
    """Build a subquery of cached cases with a load-order ``case_id`` and resolved ``court_id``."""
    return f"""(
    SELECT *, row_number() OVER (ORDER BY page_no, pos) AS case_id,
           (SELECT min(court_id) FROM {courts} WHERE {matches_wildcard("citation", "court_abbr")}) AS court_id
    FROM {page_cases()})"""


def latest_deliveries(condition: str = "true") -> str:
    """Build a subquery of each source case's latest delivery among pages matching ``condition``."""
    filtered_pages = f"""(
    FROM (SELECT fetched_at, false AS is_download, page_no AS row_id, payload FROM case_pages
          UNION SELECT fetched_at, true, fetch_id, payload FROM fetched_pages) WHERE {condition})"""
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY source_id) AS n_deliveries
    FROM {page_cases(filtered_pages)} WHERE source_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_id
        ORDER BY fetched_at DESC, is_download DESC, row_id DESC, pos DESC) = 1)"""


# LIST_ROWS and COURT_RECORDS only parse simple HTML and decode a limited set of named entities.
LIST_ROWS = r"""(
    SELECT url, revised_at, row_pos, list_transform(
        regexp_extract_all(markup, '(?is)<td[^>]*>(.*?)</td>', 1),
        lambda cell: coalesce(array_to_string(list_transform(
            regexp_extract_all(regexp_replace(cell, '<(?:"[^"]*"|[^>"])*>', '', 'g'),
                               '&#?\w+;|[^&]+|&'),
            lambda part: CASE WHEN regexp_full_match(part, '&#[0-9]+;')
                THEN chr(TRY_CAST(part[3:-2] AS INTEGER))
                ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"',
                                   '&nbsp;': chr(160), '&eacute;': chr(233)}[part], part) END
        ), ''), '')) AS cells
    FROM (SELECT url, revised_at, unnest(table_rows) AS markup,
                 (generate_subscripts(table_rows, 1) - 1)::INTEGER AS row_pos
          FROM (SELECT url, revised_at, regexp_extract_all(regexp_extract(
                    regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
                    '(?is)<table[^>]*\sclass=["'']wikitable sortable["''][^>]*>(.*?)</table>', 1
                ), '(?is)<tr[^>]*>(.*?)</tr>', 1) AS table_rows FROM court_pages))
    WHERE row_pos > 0)"""

COURT_RECORDS = f"""(
    SELECT url, revised_at, row_pos,
           CASE WHEN name_words[-1] = 'Columbia' THEN 'District of Columbia'
                WHEN name_words[-2] = 'of' THEN name_words[-1]
                ELSE name_words[-2] || ' ' || name_words[-1] END AS state_name,
           {strip("cells[1]")} AS court_name, {strip("cells[2]")} AS citation,
           {strip("cells[3]")} AS circuit, {strip("cells[4]")} AS established,
           {strip("cells[5]")} AS judges
    FROM (SELECT *, {tokens("cells[1]")} AS name_words FROM {LIST_ROWS}))"""


def linked_courts(states: str) -> str:
    """Build a subquery of typed court records from all pages, linked to the given states."""
    return f"""(
    SELECT url, state_name, row_pos::BIGINT AS court_id,
           CASE WHEN {fold("court_name")} = 'district of columbia' THEN 51
                ELSE (SELECT min(state_id) FROM {states} s
                      WHERE {matches_wildcard("s.state_name", "r.state_name")}) END AS state_id,
           court_name, citation, trim(circuit, '{string.ascii_lowercase}') AS court_circuit,
           {try_parse_int("established")} AS established, {try_parse_int("judges")} AS num_judges
    FROM {COURT_RECORDS} r)"""
