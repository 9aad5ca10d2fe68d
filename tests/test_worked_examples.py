"""Job tests on small inputs with hand-computed results, covering nulls, ties and boundary values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from math import hypot, log, sqrt

import pytest

from docketlens.catalog import jobs
from docketlens.sources.court_list import CURRENT_LIST_URL
from tests.building import (
    case,
    court,
    make_court_list_html,
    timestamp_at_hour,
    payload,
    result,
    state,
    make_state_line,
    write_tables,
)
from tests.comparing import to_sorted_rows

EXAMPLES = []


def example(job_name, tables, *expected_rows, **job_params):
    EXAMPLES.append((job_name, tables, expected_rows, job_params))


def page(page_no, url, content, jurisdiction="us"):
    return page_no, url, jurisdiction, timestamp_at_hour(0), content


DIMENSION_TABLES = {
    "states": [
        state(1, "Aa", "AA"),
        state(2, "Bb", "BB", "", ""),
        state(3, "Cc", "CC"),
    ],
    "courts": [
        court(1, 1, citation="D. A."),
        court(2, 2, citation="D. B.", judges=1),
        court(3, None, citation="D. C.", circuit="2", judges=0),
        court(4, 3, citation="D. D."),
    ],
}
DOCKET_TABLES = DIMENSION_TABLES | {
    "cases": [
        case(1, "A Woman (D. B. 2016) (D. B. 2017)", 1, "2016-01-05", "Ames v. Bell"),
        case(2, None, 1, "2017-01", " AMES v. ames"),
        case(3, "womanly (D. B.)", 2, "2017", "Dorn v. Cole"),
        case(4, "woman\u00a0(D. A. x", 3, None),
        case(5, "woman", 9, "2016-02-30"),
        case(6, "", None, "16"),
    ],
    "search_terms": [(1, "wom_n"), (2, ""), (3, None), (4, "zz")],
}
example("count_cases", DOCKET_TABLES, (3,))
example("count_by_state", DOCKET_TABLES, ("AA", "Aa", 2), ("BB", "Bb", 1))
example(
    "cases_named_like",
    DOCKET_TABLES,
    (1, "Ames v. Bell", "2016-01-05", 1),
    pattern="aMES v_ %",
)
example(
    "preview_search_terms",
    DOCKET_TABLES
    | {
        "search_terms": list(enumerate(["WOM_n", "", None, "manly%(d.", "a%b", "mane"]))
    },
    *[(0, "WOM_n", 4), (1, "", 5), (2, None, 0)],
    *[(3, "manly%(d.", 1), (4, "a%b", 5), (5, "mane", 0)],
)
example(
    "word_list_frequency",
    DOCKET_TABLES
    | {
        "command_lines": list(
            enumerate(["time_plot B.\twoman B.", "TIME_PLOT A", None])
        )
    },
    *[
        ("B.", "2016-01", 2, 0.25),
        ("B.", "2017-01", 0, None),
        ("B.", "2016-02", 0, 0.0),
    ],
    *[
        ("woman", "2016-01", 0, 0.0),
        ("woman", "2017-01", 0, None),
        ("woman", "2016-02", 1, 1.0),
    ],
)
example(
    "filter_token_equals",
    DOCKET_TABLES,
    (4, None, 0, "woman"),
    (5, "2016-02-30", 0, "woman"),
)
example(
    "tokens_by_date",
    DOCKET_TABLES,
    *[
        ("2016-01-05", 8),
        ("2017-01", 0),
        ("2017", 3),
        (None, 4),
        ("2016-02-30", 1),
        ("16", 0),
    ],
)
example(
    "caseload_rollup",
    DOCKET_TABLES,
    *[
        ("state", "North", "Lakes", "AA", 2, 1, 2 / 3),
        ("state", "", "", "BB", 1, 1, 1 / 3),
    ],
    *[
        ("division", "North", "Lakes", None, 2, 1, 2 / 3),
        ("division", "", "", None, 1, 1, 1 / 3),
    ],
    *[
        ("region", "North", None, None, 2, 1, 2 / 3),
        ("region", "", None, None, 1, 1, 1 / 3),
    ],
    ("all", None, None, None, 3, 2, 1.0),
)
example(
    "cases_per_judge",
    DOCKET_TABLES,
    *[(1, "1", "AA", 2, 1.0, 1), (2, "1", "BB", 1, 1.0, 1)],
    *[(3, "2", None, 1, None, None), (4, "1", "CC", 0, 0.0, 3)],
)
example(
    "monthly_caseload_by_circuit",
    DOCKET_TABLES,
    *[("1", f"2016-{month:02}", int(month == 1), 1, None) for month in range(1, 13)],
    ("1", "2017-01", 1, 2, 0),
)
example(
    "frequent_litigants",
    DOCKET_TABLES,
    *[("AA", 1, "ames", 2, 2), ("AA", 2, "bell", 1, 0)],
    *[("BB", 1, "cole", 1, 0), ("BB", 2, "dorn", 1, 1)],
)
example(
    "match_rate_by_state_year",
    DOCKET_TABLES,
    *[("AA", 2016, 1, 1.0, 1.0, None), ("AA", 2017, 1, 0.0, 0.5, 1.0)],
    ("BB", 2017, 1, 1.0, 0.5, None),
)
example(
    "resolution_coverage",
    DOCKET_TABLES,
    (2016, 2, 2, 1, 0.5),
    (2017, 2, 2, 2, 1.0),
    (None, 2, 1, 0, 0.0),
)
example("court_mention_matrix", DOCKET_TABLES, (1, 2, 1, 0.5), (3, 1, 1, 1.0))
example(
    "matched_word_forms",
    DOCKET_TABLES,
    *[("woman", "Woman", 1, 1, False), ("woman", "womanly", 1, 1, False)],
    ("woman", "woman", 2, 2, True),
)
example(
    "stream_state_dashboard",
    DOCKET_TABLES,
    *[("AA", 2, 2 / 3, 1, 0.5), ("BB", 1, 1 / 3, 1, 1.0)],
    word="woman",
)
example(
    "stream_word_frequency",
    {"cases": [case(1, "a A a a"), case(2, "b"), case(3, None, date=None)]},
    *[("a", "2016-01-05", 3, 5, 0.6), ("a", None, 0, 0, None)],
    words=["a"],
)
example("stream_search_alerts", DOCKET_TABLES, (1, 4, 1, 5), (2, 5, 1, 6))
example(
    "validate_database",
    {
        "states": [state(n, "S", "S") for n in range(50)],
        "courts": [court(n, {91: None, 92: None, 93: 99}.get(n, 0)) for n in range(94)],
        "cases": [case(n, None, 0 if n < 100 else None) for n in range(999)],
    },
    *[("states", 50, True), ("courts", 94, True), ("courts_with_state", 91, True)],
    *[("cases", 999, False), ("cases_with_court", 100, True)],
    *[("dangling_state_ids", 1, False), ("dangling_court_ids", 0, True)],
)

WILSON_HALF_WIDTH = 1.96 * sqrt(2.5 + 1.96**2 / 4) / (10 + 1.96**2)
TEN_CASES_PER_COURT = (
    [(1, "woman")] * 10 + [(2, None)] * 10 + [(4, "woman"), (4, "man")] * 5
)
example(
    "match_rate_intervals",
    DIMENSION_TABLES
    | {
        "cases": [
            case(n, body, court_id)
            for n, (court_id, body) in enumerate(TEN_CASES_PER_COURT)
        ]
    },
    ("AA", 10, 10, 10 / 13.8416, 1.0, "above"),
    ("BB", 10, 0, 0.0, 3.8416 / 13.8416, "below"),
    ("CC", 10, 5, 0.5 - WILSON_HALF_WIDTH, 0.5 + WILSON_HALF_WIDTH, "alike"),
)

WORD_COUNT_TABLES = {
    "cases": [case(1, "a b"), case(2, "B, a"), case(3, "a a a c c"), case(4, None)]
}
example(
    "ranked_search",
    WORD_COUNT_TABLES | {"search_terms": [(1, "b"), (2, "c C"), (3, None)]},
    *[(1, 1, 1, log(1.6) * 2.2 / 1.9), (1, 2, 2, log(1.6) * 2.2 / 1.9)],
    (2, 1, 3, log(8 / 3) * 4.4 / 3.8),
)
example(
    "indexed_phrase_search",
    WORD_COUNT_TABLES | {"search_terms": [(1, "A%a"), (2, "b"), (3, None), (4, "b b")]},
    *[(1, 1, 2, 3), (2, 2, 2, 1), (3, 0, 0, None), (4, 0, 0, None)],
)
EXPECTED_COSINE = (
    log(4 / 3) ** 2 / hypot(log(4), log(4 / 3)) / hypot(log(4 / 3), log(2))
)
SIMILAR_TEXTS = ["gender x", "x y", "x y", "z", None]
example(
    "similar_cases",
    DIMENSION_TABLES
    | {"cases": [case(n, body, 1) for n, body in enumerate(SIMILAR_TEXTS, 1)]},
    *[(1, 1, 2, EXPECTED_COSINE), (1, 2, 3, EXPECTED_COSINE)],
)
example(
    "phrase_frequency_by_date",
    {
        "cases": [case(1, "a a\na b", date="d1"), case(2, None, date=None)],
        "search_terms": [(1, "a  a"), (2, "a")],
    },
    *[(1, "d1", 2, 0.5), (1, None, 0, None)],
)
DAILY_TEXTS = [
    ("a b", "2016-01-01"),
    ("a", "2016-01-04"),
    ("a", "2016-01"),
    (None, None),
]
example(
    "rolling_word_frequency",
    {"cases": [case(n, body, date=day) for n, (body, day) in enumerate(DAILY_TEXTS)]},
    *[("a", date(2016, 1, 1), 1, 2, 0.5), ("a", date(2016, 1, 2), 1, 2, 0.5)],
    *[("a", date(2016, 1, 3), 0, 0, None), ("a", date(2016, 1, 4), 1, 1, 1.0)],
    words=["a"],
    days=2,
)

MONTHLY_TEXTS = [
    ("a b c c", "2016-01"),
    ("a a c c", "2016-02-30"),
    ("b b c c", "2016-04"),
    ("a", None),
]
TREND_TABLES = {
    "cases": [
        case(n, body, date=month) for n, (body, month) in enumerate(MONTHLY_TEXTS)
    ],
    "search_terms": list(enumerate(["a", "b", "c", "a", " a", None])),
}
example(
    "word_trend_slopes",
    TREND_TABLES,
    *[("a", 3, 2.5e5, -3e6 / 28), ("b", 3, 2.5e5, 3e6 / 28), ("c", 6, 5e5, 0.0)],
    min_hits=3,
)
example(
    "word_bursts",
    TREND_TABLES,
    *[("a", "2016-02", 1, 0.5, 0.125), ("b", "2016-04", 1, 0.5, 0.125)],
    factor=4,
    min_cases=1,
)
example(
    "word_series_correlation",
    TREND_TABLES,
    ("a", "b", -1.0),
    ("a", "c", None),
    ("b", "c", None),
)
example(
    "distinctive_words_by_state",
    DIMENSION_TABLES
    | {
        "cases": [
            *(case(n, "a b B", 1) for n in range(3)),
            case(3, "a c", 2),
            case(4, "b"),
        ]
    },
    *[("AA", 1, "B", 3, 1.0), ("AA", 2, "b", 3, 1.0), ("AA", 3, "a", 3, 0.5)],
)
example(
    "word_collocates",
    {"cases": [case(1, "a w b c"), case(2, "b"), case(3, None)]},
    *[("w", 1, "a", 1, 2.5), ("w", 2, "b", 1, 1.25)],
    words=["w"],
    radius=1,
    min_pairs=1,
)

CITATION_TABLES = DIMENSION_TABLES | {
    "cases": [
        case(1, "A v. B gender", 1, abbr="A v. B"),
        case(2, "A v. B, A v. B; C v. D X v. Y gender", 1, abbr="A v. B"),
        case(3, None, 1, abbr="C v. D"),
        case(4, "C v. D X v. Y X v. Y gender", 1),
    ]
}
example(
    "case_references",
    CITATION_TABLES,
    (2, 1, "A v. B", 2),
    (2, 3, "C v. D", 1),
    (4, 3, "C v. D", 1),
)
example("missing_precedents", CITATION_TABLES, ("X v. Y", 2, 3, 2))
example("co_cited_cases", CITATION_TABLES, (1, 1, 3, 1, 0.5), (3, 1, 1, 1, 0.5))
example(
    "co_cited_cases",
    {
        "cases": [
            *(case(n, None, abbr=f"{party} v. X") for n, party in enumerate("ABCD", 1)),
            *(case(5, "A v. X B v. X C v. X D v. X"), case(6, "A v. X D v. X D v. X")),
        ]
    },
    *[(1, 1, 4, 2, 1.0), (1, 2, 2, 1, 0.5), (4, 1, 1, 2, 1.0), (4, 2, 2, 1, 0.5)],
    *[(2, 1, 1, 1, 0.5), (2, 2, 3, 1, 1.0), (3, 1, 1, 1, 0.5), (3, 2, 2, 1, 1.0)],
    top=2,
)
CITATION_CHECKS = [
    *[
        ("Éa v. B", "D. A.", "2016", "ok", 2),
        ("Éa v. B", "D. A.", "2017", "wrong_year", 1),
    ],
    ("Éa v. B", "D. B.", "2016", "wrong_court", 2),
    ("Éa v. B", "D. B.", "1999", "wrong_both", 1),
    *[
        ("Éa v. B", "9th\nCir. 1900", "2017", "ok", 4),
        ("Éa v. B", "d. a.", "2018", "ok", 5),
    ],
    *[
        ("xÉa v. B", "D. A.", "2016", "unknown", None),
        ("Éa v. B", "D. A.", "2016", "ok", 2),
    ],
]
example(
    "check_citations",
    {
        "courts": DIMENSION_TABLES["courts"],
        "cases": [
            case(
                1,
                "Éa v. B (2016) Éa v. B (D. (A.) 2016) Éa v. B (D. A. 16)",
                1,
                None,
                "Éa v. B",
            ),
            *(case(n, None, 1, "2016-02", "Éa v. B") for n in (3, 2)),
            *(case(4, "", None, "2017", "Éa v. B"), case(5, "", 99, "2018", "Éa v. B")),
            case(
                6,
                "".join(
                    "Z v. {} ({} {})".format(*citation[:3])
                    for citation in CITATION_CHECKS
                ),
            ),
        ],
    },
    *[
        (6, citation_no, *citation)
        for citation_no, citation in enumerate(CITATION_CHECKS, 1)
    ],
)
example(
    "leading_cases_matching",
    CITATION_TABLES,
    ("AA", 1, 1, "A v. B", "D. A.", 1, 1.425 * 4 / 5.7),
    ("AA", 2, 2, "A v. B", "D. A.", 0, 4 / 5.7),
    top=2,
)

FIRST_RESULT = result(1, ["WOMAN", None, "x"], "d. a.", "2016-01-01")
LATER = payload(result(3, ["women"], "D. B.", "2016-02"))
CORRECTED = payload(result(1, None))
CASE_PAGE_TABLES = DIMENSION_TABLES | {
    "case_pages": [
        page(
            1, "a", payload(result(2, [], date="2016-01"), FIRST_RESULT, next_url="b")
        ),
        page(2, "b", LATER, jurisdiction=None),
        page(3, "broken", "{"),
        page(4, "round", payload(next_url="round")),
    ],
    "fetched_pages": [
        *[(7, "new", None, timestamp_at_hour(0), CORRECTED)] * 2,
        (6, "new", None, timestamp_at_hour(-0.01), None),
        (8, "a", None, timestamp_at_hour(23.99), payload()),
    ],
    "harvests": list(enumerate(["a", "broken", "round", "new"], 1)),
}
example("filter_corpus", CASE_PAGE_TABLES, (1, 1, 1, "C1", "2016-01-01"))
example("assign_ids", CASE_PAGE_TABLES, (1, 1, "a", 0), (2, 1, "a", 1), (3, 2, "b", 0))
example(
    "resolve_case_court",
    CASE_PAGE_TABLES,
    (1, 0, "D.", None),
    (1, 1, "d. a.", 1),
    (2, 0, "D. B.", 2),
)
COURT_ABBR_PAYLOAD = payload(
    *(result(1, court_abbr=abbr) for abbr in ("d. b.", "d. b.", "D. _.", "D.")), {}
)
example(
    "resolve_court_abbreviations",
    DIMENSION_TABLES
    | {"case_pages": [page(1, "a", COURT_ABBR_PAYLOAD), page(2, "b", "{")]},
    *[("d. b.", 2, 1, 2), ("D. _.", 1, 4, 1), ("D.", 1, 0, None), (None, 1, 0, None)],
)
example(
    "number_page_chains",
    CASE_PAGE_TABLES,
    (1, 1, "a", 1),
    (1, 2, "b", 2),
    (3, 1, "round", 4),
)
example(
    "limit_page_chain",
    CASE_PAGE_TABLES,
    *[(1, 1, "a"), (1, 2, "b"), (3, 1, "round"), (3, 2, "round"), (3, 3, "round")],
    max_pages=3,
)
example(
    "lookup_responses",
    CASE_PAGE_TABLES | {"harvests": [(1, "broken"), (2, "new"), (3, "new"), (4, "B")]},
    *[("b", True, 2, LATER), ("broken", True, 3, "{"), ("new", False, None, None)],
    *[("round", True, 4, payload(next_url="round")), ("B", False, None, None)],
)
example(
    "opinions_by_author",
    CASE_PAGE_TABLES,
    ("Ames, Judge", 3, 1, 1 / 3),
    (None, 1, 0, 0.0),
)
example(
    "match_rate_by_opinion_type",
    CASE_PAGE_TABLES,
    *[("majority", 2, 1, 0.5), ("dissent", 1, 0, 0.0), (None, 1, 0, 0.0)],
)
example(
    "harvest_resume_points",
    CASE_PAGE_TABLES,
    *[(1, "complete", None, 2, 3), (2, "unusable", "broken", 0, 0)],
    *[(3, "loop", None, 1, 0), (4, "missing", "new", 0, 0)],
)
example(
    "union_case_batches",
    CASE_PAGE_TABLES,
    ("case_pages", 1, 0, "Case 2", "C2", "2016-01", "D.", ""),
    ("case_pages", 1, 1, "Case 1", "C1", "2016-01-01", "d. a.", "WOMANx"),
    ("case_pages", 2, 0, "Case 3", "C3", "2016-02", "D. B.", "women"),
    ("fetched_pages", 7, 0, "Case 1", "C1", "2016-01-05", "D.", None),
)
example(
    "upsert_case_versions",
    CASE_PAGE_TABLES,
    (1, timestamp_at_hour(0), "Case 1", "C1", "2016-01-05", None, 2),
    (2, timestamp_at_hour(0), "Case 2", "C2", "2016-01", "", 1),
    (3, timestamp_at_hour(0), "Case 3", "C3", "2016-02", "women", 1),
)
example(
    "stream_load_cases",
    CASE_PAGE_TABLES,
    (1, 0, "Case 2", "C2", "2016-01", None, ""),
    (1, 1, "Case 1", "C1", "2016-01-01", 1, "WOMANx"),
    (2, 0, "Case 3", "C3", "2016-02", 2, "women"),
)
example(
    "stream_response_cache",
    CASE_PAGE_TABLES,
    ("new", 7, timestamp_at_hour(0), CORRECTED),
)
example(
    "stream_daily_quota",
    {
        "fetched_pages": [
            *CASE_PAGE_TABLES["fetched_pages"],
            (9, "c", "x", timestamp_at_hour(24), LATER),
        ]
    },
    *[
        (None, date(2019, 3, 31), 1, 1, 0, False),
        (None, date(2019, 4, 1), 2, 0, 0, False),
    ],
    ("x", date(2019, 4, 2), 1, 0, 1, True),
    allowance=0,
)


def decided(*days, next_url=None):
    return payload(
        *(result(1, date=f"2016-01-{day:02}") for day in days), next_url=next_url
    )


example(
    "harvest_date_coverage",
    {
        "case_pages": [
            *(
                page(1, "a", decided(3, 32, next_url="b")),
                page(2, "b", decided(1, next_url="c")),
            ),
            *(page(3, "c", decided(9), None), page(4, "d", decided(5, 4))),
            *(page(5, "e", decided(7)), page(6, "e", decided(20))),
        ],
        "harvests": list(enumerate("aadez")),
    },
    ("us", date(2016, 1, 1), date(2016, 1, 5), True, 3),
    ("us", date(2016, 1, 6), date(2016, 1, 6), False, 0),
    ("us", date(2016, 1, 7), date(2016, 1, 7), True, 1),
    (None, date(2016, 1, 9), date(2016, 1, 9), True, 2),
)


def make_list_from_citations(*citations):
    return make_court_list_html(
        *(("District of Aa", citation, "1st", "1900", "2") for citation in citations)
    )


EDITION_TABLES = {
    "state_lines": list(
        enumerate(["header", make_state_line("Bb", "BB"), make_state_line("Aa", "AA")])
    ),
    "court_pages": [
        ("old", timestamp_at_hour(0), make_list_from_citations("D. A.", "D. C.")),
        ("lost", timestamp_at_hour(1), None),
        (
            CURRENT_LIST_URL,
            timestamp_at_hour(2),
            make_list_from_citations("d. b.", "D. A.", "D. B."),
        ),
    ],
}
example(
    "load_states",
    EDITION_TABLES,
    *[
        (1, "Bb", "BB", "Pr.", "North", "Lakes", "3"),
        (2, "Aa", "AA", "Pr.", "North", "Lakes", "3"),
    ],
)
EDGE_CASE_COURT_LIST = make_court_list_html(
    ("Eastern District of BB", " E.D. ", "11th", "1900", "2[a]"),
    ("District of Columbia", "D.C.", "D.C.", "May", "+3"),
    ("District of Far Away", "F."),
)
COURT_PAGE_TABLES = DIMENSION_TABLES | {
    "court_pages": [
        (CURRENT_LIST_URL, timestamp_at_hour(0), EDGE_CASE_COURT_LIST),
        ("lost", timestamp_at_hour(1), None),
    ]
}
example(
    "load_courts",
    COURT_PAGE_TABLES,
    (1, 2, "Eastern District of BB", "E.D.", "11", 1900, None),
    (2, 51, "District of Columbia", "D.C.", "D.C.", None, 3),
    (3, None, "District of Far Away", "F.", None, None, None),
)
example(
    "scrape_court_lists",
    COURT_PAGE_TABLES,
    (
        CURRENT_LIST_URL,
        1,
        "BB",
        "Eastern District of BB",
        "E.D.",
        "11th",
        "1900",
        "2[a]",
    ),
    (CURRENT_LIST_URL, 2, *["District of Columbia"] * 2, "D.C.", "D.C.", "May", "+3"),
    (CURRENT_LIST_URL, 3, "Far Away", "District of Far Away", "F.", None, None, None),
)
example(
    "court_list_changes",
    EDITION_TABLES,
    *[
        (CURRENT_LIST_URL, timestamp_at_hour(2), citation, "added")
        for citation in ("d. b.", "D. B.")
    ],
    (CURRENT_LIST_URL, timestamp_at_hour(2), "D. C.", "removed"),
)
example(
    "relink_cases",
    DOCKET_TABLES | EDITION_TABLES,
    *[(1, 1, "AA", 2, "AA", "kept"), (2, 1, "AA", 2, "AA", "kept")],
    *[(3, 2, "BB", 1, "AA", "state_changed"), (4, 3, None, None, None, "unlisted")],
    *[(5, 9, None, None, None, "no_court"), (6, None, None, None, None, "no_court")],
)
example(
    "harvest_to_reports",
    CASE_PAGE_TABLES | EDITION_TABLES | {"harvests": [(1, "a"), (2, "b"), (3, "new")]},
    *[("all_cases", None, "AA", 3.0), ("map_matching", "women", "AA", 0.67)],
    ("cases_matching", "anx", "AA", 1.0),
    *[
        ("time_plot", "women", "2016-01", None),
        ("time_plot", "women", "2016-01-01", 0.0),
    ],
    *[
        ("time_plot", "women", "2016-02", 1.0),
        ("time_plot", "women", "2016-01-05", None),
    ],
    table_word="anx",
    plot_words=["women"],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since a single example leaves most cores idle."""

    def run_example(index, data_dir):
        job_name, tables, _, job_params = EXAMPLES[index]
        return job_registry[job_name](
            spark, write_tables(data_dir, **tables), **job_params
        ).toArrow()

    items = [item for item in request.session.items if item.path == request.path]
    job_registry, pool = jobs(), ThreadPoolExecutor(6)
    selected_indices = [item.callspec.params["number"] for item in items]
    yield {
        index: pool.submit(run_example, index, tmp_path_factory.mktemp("example"))
        for index in selected_indices
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "number", range(len(EXAMPLES)), ids=[job_name for job_name, *_ in EXAMPLES]
)
def test_job_returns_expected_rows(results, number):
    actual_rows = to_sorted_rows(results[number].result())
    expected_rows = EXAMPLES[number][2]
    assert len(actual_rows) == len(expected_rows)
    for row in expected_rows:
        assert (
            tuple(
                pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in row
            )
            in actual_rows
        )
