"""A small test dataset with many edge cases and hot keys.

All data is synthetic, including the deliberately malformed payloads and dates.
"""

import random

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
)

_TOKENS = [
    *"the the the The THE of has purchased woman woman women WOMAN, Women gender".split(),
    *"engendered employer employer discrimination due process process appeal motion denied".split(),
    *"École école \u212aelvin kelvin \u0130z 50% 505 a\\b a_b (a)(1) \U0001d41a 法院".split(),
    '"quoted"',
    *[
        "zero\u200bwidth",
        "e\u0301",
        "gendergender",
        "women-employer",
        "due process",
        "ha ha ha",
    ],
]
_WHITESPACE = [" "] * 8 + [
    "\n",
    "\t",
    "\u00a0",
    "\u2028",
    "\u3000",
    "\x1f",
    "\x85",
    "  ",
]
_DATES = [
    *(
        "2016-01-04",
        "2016-01-04",
        "2016-01-05",
        "2016-02-29",
        "2016-04-30",
        "2017-01-15",
    ),
    *(
        "2017-02-01",
        "2019-03-01",
        "2015-12-31",
        "2016-01",
        "2016",
        "2016-02-30",
        "2016-13-01",
    ),
    *(
        "2016-1-5",
        "2016-01-04\n",
        " 2016-01-04",
        "\u0662\u0660\u0661\u0666-01-04",
        "",
        None,
    ),
]
_TERMS = [
    *(
        "woman",
        "woman",
        "WOMAN",
        " woman ",
        "wom_n",
        "woman%employer",
        "%",
        "_",
        "",
        None,
        "50%",
    ),
    *(
        "École",
        "école",
        "kelvin",
        "a\\b",
        "a_b",
        "(a)(1)",
        '"quoted"',
        "due  process",
        "ha ha",
    ),
    *(
        "the the the",
        "qqzx",
        "motion%denied%appeal%qqzx",
        "\U0001d41a",
        "_\U0001d41a_",
        "the",
        "§",
    ),
]
_STATES = [
    state(1, "Arden", "AR"),
    state(2, "New Arden", "NA", "South", "Coast"),
    state(3, "Évora", "ÉV", "South", "Hills"),
    state(4, "Ardent", "AR", "South", "Coast"),
    state(5, "Far Outer Isles", "FI", "", ""),
    state(6, "ARDEN", "ar"),
    state(7, "", "NO"),
    state(51, "Capital City", "DC"),
]
_COURTS = [
    court(1, 1, "Northern District of Arden", "N.D. Ard.", judges=4),
    court(2, 1, "Middle District of Arden", "M.D. Ard.", judges=0),
    court(3, 2, "District of New Arden", "n.d. ard.", "2", judges=None),
    court(4, 3, "District of Évora", "D. Év.", "2"),
    court(5, 4, "District of Ardent", "N.D. Ard.", "10"),
    court(6, None, "District of the FAR OUTER ISLES", "D. (F.I.)", "10"),
    court(7, None, "Old District of New Arden", "N.D.", "10", judges=-1),
    court(8, 99, "District of Arden", "D. N\\w.", "D.C."),
    court(9, 5, "Isles ", "D. F.I.", "3"),
    court(10, 6, "District of Arden", "", "3"),
    court(11, 51, "District of Columbia", "D.D.C.", "4"),
    court(12, None, "Arden", "D. \U0001d41a.", "4"),
]
_COURT_IDS = [1] * 7 + [2, 3, 4, 5, 6, 7, 8, 9, 10, 77, None, None]
_ABBREVIATIONS = [
    *(
        "N.D. Ard.",
        "N.D. Ard.",
        "n.d. ARD.",
        "_.D. Ard.",
        "%",
        "%ard%",
        "D. %.",
        "N.D.Ard.",
        "",
    ),
    *(
        " N.D. Ard.",
        "D. év.",
        "D. Ev.",
        "D. N\\w.",
        "D. _.",
        "9th Cir.",
        "D.C.D.",
        "x",
        None,
    ),
]
_CASE_NAMES = [
    f"{plaintiff} v. {defendant}"
    for plaintiff in ("Union", "Éa", "Bo")
    for defendant in "CDEFGHJ"
]
_IRREGULAR_CASE_NAMES = [
    None,
    "In re Bo",
    "Bo v. bo",
    " v. Bo",
    "A V. B",
    "A v. B v. C",
    "UNION V. \nX",
]
_MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "<html>down</html>",
        '{"detail": "wait"}',
        '{"results": null}',
        "null",
        "7",
    ),
    *('{"results": {}}', '[{"results": []}]', '{"results": []} x', "{'results': []}"),
    *(
        '{"results": []',
        '{"next": "page/1", "results": [{"id": 1}, {"id',
        '{"results": []}}',
    ),
]
_MISTYPED_RESULTS = [
    *(
        1,
        result(70, ["women"], "N.D. Ard."),
        "text",
        [],
        result(71) | {"court": "D. Év."},
    ),
    *(
        result(72) | {"id": "none", "name": 7, "casebody": [1]},
        result(73, ["gender"], "D. Év."),
    ),
]
_COMMANDS = [
    *(
        "all_cases",
        "all_cases now",
        "ALL_CASES",
        "help",
        "exit now",
        "",
        None,
        " ",
        "plot the",
    ),
    *("cases_matching", "map_matching", "time_plot", "cases_matching woman women"),
    *(
        "map_matching\twom_n",
        "map_matching qqzx",
        "cases_matching\u00a0qqzx",
        "cases_matching %",
    ),
    *(
        "time_plot the The the qqzx",
        " time_plot woman",
        "map_matching a\\b",
        "cases_matching 50%",
    ),
]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(20)
    return {
        "states": _STATES,
        "courts": _COURTS,
        "cases": _generate_cases(rng),
        "state_lines": _generate_state_lines(),
        "court_pages": _generate_court_pages(rng),
        "case_pages": _generate_case_pages(rng),
        "fetched_pages": _generate_fetched_pages(rng),
        "harvests": list(
            enumerate(f"page/{n}" for n in [0, 0, 0, 0, *range(0, 80, 3), 41, 43])
        ),
        "search_terms": list(enumerate(_TERMS)),
        "command_lines": list(enumerate(_COMMANDS + ["map_matching woman"] * 9)),
    }


def _generate_text(rng: random.Random) -> str:
    tokens = rng.choices(_TOKENS, k=rng.choice([1, 3, 20, 60]))
    tokens += rng.choices(["patent", "", "", ""])
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        name = rng.choice(
            [_CASE_NAMES[0], *rng.choices([*_CASE_NAMES, "No v. Such", "bo v. C"], k=2)]
        )
        tokens.append(f"see {name} ({rng.choice(_COURTS)[3]} 2016)")
    rng.shuffle(tokens)
    return "".join(token + rng.choice(_WHITESPACE) for token in tokens).removesuffix(
        " "
    )


def _generate_cases(rng: random.Random) -> list[tuple]:
    rows = [
        (
            case_id,
            rng.choice([None, f"Case {case_id}"]),
            rng.choice(_CASE_NAMES + _IRREGULAR_CASE_NAMES),
            rng.choice(_DATES),
            rng.choice(_COURT_IDS),
            (
                rng.choice([None, "", "\u3000", "..."])
                if case_id % 7 == 0
                else _generate_text(rng)
            ),
        )
        for case_id in rng.sample(range(-20, 400), 160)
    ]
    rows += [case(500 + n, "sudden gender", 4, "2016-04-02") for n in range(6)]
    return [
        *rows,
        case(600, None, 9, "2016-06-06"),
        case(2**40, "Bo v. C v. Éa v. D", 1),
    ]


def _generate_state_lines() -> list[tuple]:
    valid_lines = [
        make_state_line("Arden", "AR"),
        make_state_line('The "Long", Shore\\', " L "),
        "a" + ",b" * 16,
    ]
    lines = [
        valid_lines[0],
        *valid_lines,
        "",
        valid_lines[0].rpartition(",")[0],
        valid_lines[0] + ',"x"',
        "," * 16,
    ]
    lines += [
        make_state_line("New Arden", "NA", ""),
        '"a,b"' + ",c" * 15,
        "#" + ",é" * 17 + ",",
    ]
    return [(3 * i + 5, line) for i, line in enumerate(lines)][::-1]


def _generate_court_pages(rng: random.Random) -> list[tuple]:
    def generate_revision():
        def random_judge_count():
            return rng.choice(["3", "3", "4", "1[a]", "", "+7", "2147483648", "2.0"])

        return make_court_list_html(
            [
                '<a title="a > b">Northern District of&nbsp;ARDEN</a>',
                "N.D. Ard.",
                "11th",
                1824,
                3,
            ],
            [
                "District of New Arden",
                "D. N.A.<!-- x -->",
                "2nd",
                "May 1814",
                random_judge_count(),
            ],
            ["District of New Arden", "D. N.A.", "2nd", 1814, random_judge_count()],
            [
                "district of COLUMBIA",
                rng.choice(["D.D.C.", "D.C."]),
                "D.C.",
                -1,
                random_judge_count(),
            ],
            ["District of &#201;vora", "D. Év.", "", "", random_judge_count()],
            ["District of Ard_n%", "", "first", 1900, random_judge_count(), "seat"],
            ["Columbia", "C."],
            ["Arden"],
            [],
        )

    pages = [
        (f"{CURRENT_LIST_URL}?rev={n}", timestamp_at_hour(n % 5), generate_revision())
        for n in range(14)
    ]
    pages += [
        ("none", timestamp_at_hour(1), None),
        ("other", timestamp_at_hour(2), "<table><tr><td>x</td></tr></table>"),
    ]
    return [*pages, (CURRENT_LIST_URL, timestamp_at_hour(3), generate_revision())]


def _generate_payload(rng: random.Random, next_page: int | None) -> str:
    def generate_case():
        texts = rng.choice(
            [
                None,
                [],
                [None, _generate_text(rng)],
                [_generate_text(rng) for _ in range(3)],
            ]
        )
        source_id = rng.choice([None, 1, 1, rng.randrange(40)])
        record = result(
            source_id, texts, rng.choice(_ABBREVIATIONS), rng.choice(_DATES)
        )
        return rng.choice([record] * 10 + [{}, None])

    cases = [generate_case() for _ in range(rng.choice([0, 1, 2, 6]))]
    return payload(*cases, next_url=None if next_page is None else f"page/{next_page}")


def _generate_case_pages(rng: random.Random) -> list[tuple]:
    # Pagination links cover a long chain, a path into a cycle, a self-loop and broken chains.
    links = {n: n + 1 for n in range(45)} | {33: None, 40: 37, 41: 41, 42: 50, 44: 70}
    payloads = {n: _generate_payload(rng, next_page) for n, next_page in links.items()}
    payloads |= dict(enumerate(_MALFORMED_PAYLOADS, 50))
    page_numbers = rng.sample(range(-5, 300), len(payloads))
    refetched_pages = [
        (300 + n, f"page/{n}", "us", timestamp_at_hour(9), _generate_payload(rng, 0))
        for n in (2, 50)
    ]
    mistyped_page = (
        400,
        "page/48",
        "us",
        timestamp_at_hour(2),
        payload(*_MISTYPED_RESULTS, next_url="page/33"),
    )
    return [*refetched_pages, mistyped_page] + [
        (
            page_no,
            f"page/{n}",
            rng.choice(["us", "us", "US", None]),
            timestamp_at_hour(n % 4),
            text,
        )
        for page_no, (n, text) in zip(page_numbers, payloads.items())
    ]


def _generate_fetched_pages(rng: random.Random) -> list[tuple]:
    rows = []
    for fetch_id in rng.sample(range(100), 40):
        page = rng.choice([70, 70, 70, 71, 72, 73, 75, 50, 3])
        valid_payload = _generate_payload(rng, {73: 70}.get(page, page + 1))
        text = rng.choice(
            [valid_payload, valid_payload, rng.choice(_MALFORMED_PAYLOADS)]
        )
        fetched_at = timestamp_at_hour(rng.choice([0, 3, 23.999, 24, -0.001, 800]))
        rows.append(
            (fetch_id, f"page/{page}", rng.choice(["a", "b", None]), fetched_at, text)
        )
    over_quota_payload = payload(*(result(None, []) for _ in range(501)))
    return [
        *rows,
        *rows[:6],
        (200, "page/78", "c", timestamp_at_hour(1), ""),
        (201, "big", "c", timestamp_at_hour(1), over_quota_payload),
    ]
