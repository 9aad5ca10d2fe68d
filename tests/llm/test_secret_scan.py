"""All credentials, hosts and usernames in these tests are fake."""

import hashlib
import random
import re

from docketlens.llm import jobs
from docketlens.llm.secret_scan import DETECTORS, SECRET, find_secrets, redact_secrets
from docketlens.sources.tables import write_table
from tests.comparing import assert_rows, listed
from tests.llm import corpus

ACCESS = "AKIA" + "MADEUP00" * 2
RANDOM = "q7Zx/Lm2+Vb9TtR4kW8pYs3NdE6uHj1C"
SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
STRONG_PATTERNS = {
    "assign": (
        rf"(?i)(?:{SECRET_KEYWORD_PATTERN})[\"']? *[:=] *[\"']?([a-z0-9+/_.=-]+)",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def _reference_summary(text):
    spans = sorted(
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, min_length)) in enumerate(
            STRONG_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = (sum(span[2] == kind for span in spans) for kind in STRONG_PATTERNS)
    return *counts, hashlib.sha256(serialized.encode()).hexdigest()


def test_strong_findings_match_reference(spark, out_dir):
    rng = random.Random(7)
    fragments = [
        ACCESS,
        ACCESS[:-1],
        "0a1b2c3d4e5f",
        *"TOKEN api_Key toKen ſecret 12345 🙂é".split(),
    ]
    fragments += ["passwd=", *"=:\"'  \n"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        "é" * 600_000 + " token=" + "ab" * 20,
        f"user=a {ACCESS} pwd=12345 " * 5_000,
    ]
    rows = corpus.make_edge_case_rows() + list(enumerate(texts, 100))
    write_table(corpus.documents(spark, rows), out_dir, "documents")
    findings_df = jobs.secret_findings(spark, out_dir).drop("spans")
    assert_rows(findings_df, [(n, *_reference_summary(text)) for n, text in rows])


def test_assignment_span_starts_at_keyword(spark, out_dir):
    expected = {
        f'🙂 Token = "{"0f" * 12}"': (1, 0, 1, "assign:2:35,hex:11:35"),
        f"{'0f' * 12}api_key:{ACCESS}": (1, 1, 1, "hex:0:25,assign:24:52,access:32:52"),
        "password=12345": (0, 0, 0, ""),
    }
    write_table(corpus.documents(spark, enumerate(expected)), out_dir, "documents")
    rows = [
        (n, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for n, (*counts, spans) in enumerate(expected.values())
    ]
    assert_rows(jobs.secret_findings(spark, out_dir), rows)


def _reference_spans(text):
    """Compute all reported spans by comparing candidate matches pairwise."""
    boundaries = [
        m.start()
        for m in re.finditer(r"\n(?=[ \t\r]*\n|\[[^\[\]\n]+\][ \t\r]*\n)", text)
    ]
    candidates = [
        (match.start(last_group), priority, match.end(last_group), detector)
        for priority, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[(last_group := match.re.groups)]) >= detector.min_length
        if detector.is_plausible(match[last_group])
    ]
    reported = [candidate for candidate in candidates if not candidate[3].needs]
    for start, priority, end, detector in candidates:
        for other_start, _, other_end, other_detector in (
            candidates if detector.role == SECRET else list(reported)
        ):
            is_near = 0 <= max(other_start - end, start - other_end) <= 300
            crosses_boundary = any(
                min(start, other_start) < boundary <= max(start, other_start)
                for boundary in boundaries
            )
            is_new = all(
                (start, end) != (finding[0], finding[2]) for finding in reported
            )
            if (
                other_detector.role in detector.needs
                and is_near
                and is_new
                and not crosses_boundary
            ):
                reported.append((start, priority, end, detector))
    assignments = re.finditer(STRONG_PATTERNS["assign"][0], text, re.ASCII)
    keyword_starts = {
        ("assign", match.start(1)): match.start() for match in assignments
    }
    spans = [
        (keyword_starts.get((detector.kind, offset), offset), n, end, detector)
        for offset, n, end, detector in reported
    ]
    return ",".join(
        f"{detector.kind}:{start}:{end}" for start, _, end, detector in sorted(spans)
    )


def test_all_spans_match_pairwise_reference(spark, out_dir):
    rng = random.Random(28)
    fragments = [
        ACCESS,
        RANDOM,
        f"AS{ACCESS[2:]}",
        "user=ann",
        "pwd=t0p!",
        "password=letmein",
        "🙂",
    ]
    fragments += [
        "host=db.example",
        "pg://ann:t0p@db.example",
        "0f" * 12,
        "\n",
        "\n\n",
        "\n[next]\n",
    ]
    fragments += [". " * n for n in (40, 70, 145, 149)]
    texts = [
        " ".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1_000)
    ]
    write_table(corpus.documents(spark, enumerate(texts)), out_dir, "documents")
    expected = list(map(_reference_spans, texts))
    assert all(
        any(f"{detector.kind}:" in spans for spans in expected)
        for detector in DETECTORS
    )
    assert_rows(
        jobs.secret_findings(spark, out_dir).select("doc_id", "spans"),
        enumerate(expected),
    )


def test_weak_matches_require_nearby_supporting_match(spark):
    expected = {
        RANDOM: [],
        "user: ann, host=db.example:5432": [],
        "pwd=t0p!": [],
        f"see https://example.org/{RANDOM} and {RANDOM}": [],
        f"{ACCESS} {RANDOM}": [ACCESS, RANDOM],
        f"{ACCESS} Donaudampfschifffahrtsgesellschaft": [ACCESS],
        f"{RANDOM}{' ' * 300}{ACCESS}": [RANDOM, ACCESS],
        f"{RANDOM}{' ' * 301}{ACCESS}": [ACCESS],
        f"{ACCESS}\n \n{RANDOM}": [ACCESS],
        "[one]\nuser=ann\n[two]\npwd=t0p!\n": [],
        "🙂 DB_USER=ann\nDB_PWD=t0p!\nDB_HOST=db.example:5432": [
            "ann",
            "t0p!",
            "db.example:5432",
        ],
        "login=ann password=letmein": ["ann", "letmein"],
        "postgres://ann:t0p@db.example/shop": ["ann", "t0p", "db.example/shop"],
    }
    texts = list(expected)
    actual = listed(find_secrets(corpus.documents(spark, enumerate(texts))))
    assert {
        texts[n]: [texts[n][f.start : f.end] for f in findings]
        for n, findings in actual
    } == expected


def test_redaction_replaces_only_findings(spark):
    cases = {
        f'é token = "{"0f" * 20}" end': 'é token = "[REDACTED]" end',
        f"{ACCESS},{RANDOM}": "[REDACTED],[REDACTED]",
        "user=ann password=letmein!#x;": "user=[REDACTED] password=[REDACTED];",
    }
    df = corpus.documents(
        spark, corpus.make_edge_case_rows() + list(enumerate(cases, 100))
    )
    redacted_df = redact_secrets(df)
    assert redacted_df.dtypes == df.dtypes
    expected = corpus.make_edge_case_rows() + list(enumerate(cases.values(), 100))
    assert_rows(redacted_df.select("doc_id", "text"), expected)
    assert not any(findings for _, findings in listed(find_secrets(redacted_df)))


def test_empty_input_returns_no_rows(spark):
    assert listed(find_secrets(redact_secrets(corpus.documents(spark, [])))) == []
