"""Detect credentials, including those whose components look harmless in isolation.

A credential has up to three components: an identifier, a secret and an endpoint. *Strong* matches
are always reported. *Weak* matches, such as a user name or a high-entropy string, are reported only
if there is a complementary match nearby in the same *scope*, which is a paragraph or a config file
section. This is an interval join. Scopes never span documents, so the join runs on sorted spans in
the task that reads the text, without a shuffle.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from docketlens.llm.batches import make_text_udf

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_DISTANCE = 300
PLACEHOLDER = "[REDACTED]"

_MIN_ENTROPY_BITS = 3.5


def _is_high_entropy(word: str) -> bool:
    probabilities = [n / len(word) for n in Counter(word).values()]
    has_mixed_chars = all(
        re.search(char_class, word) for char_class in ("[0-9]", "[a-z]", "[A-Z]")
    )
    return (
        has_mixed_chars
        and -sum(p * math.log2(p) for p in probabilities) >= _MIN_ENTROPY_BITS
    )


class Detector(NamedTuple):
    """A detection rule for one kind of credential component.

    The reported span is the last capture group of the pattern, which must also be RE2-compatible.
    A weak match requires a nearby match with one of the roles in ``needs``; a strong one does not.
    If ``is_named``, the text matched before that group is the name, and is also reported.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    needs: tuple[str, ...] = ()
    is_plausible: Callable[[str], bool] = bool
    is_named: bool = False


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([\w+/.=-]+)",
        min_length=6,
        is_named=True,
    ),
    Detector("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})"),
    Detector("hex", SECRET, r"([0-9a-f]{24,})"),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?i)(?:\b|_)(password|passwd|pass|pwd|secret|key|auth){_ASSIGNMENT_PATTERN}([^\s"',;\[]+)""",
        min_length=4,
        needs=(IDENTIFIER, ENDPOINT),
    ),
    Detector(
        "url_password",
        SECRET,
        r"://[^\s/:@]*:([^\s/@\[]+)@",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    Detector(
        "random",
        SECRET,
        r"([\w+/-]{20,}=*)",
        needs=(IDENTIFIER,),
        is_plausible=_is_high_entropy,
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:\b|_)(user|user_?name|login|account|(?:client|app|key)_?id){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
        needs=(SECRET,),
    ),
    Detector("url_user", IDENTIFIER, r"://([^\s/:@\[]+):[^\s/@]+@", needs=(SECRET,)),
    Detector("session_access", IDENTIFIER, r"(ASIA[A-Z0-9]{16,})", needs=(SECRET,)),
    Detector("url", ENDPOINT, r"""://(?:[^\s/@]*@)?([^\s"'<>\[]+)""", needs=(SECRET,)),
    Detector(
        "host",
        ENDPOINT,
        rf"(?i)(?:\b|_)(host|server){_ASSIGNMENT_PATTERN}([\w.-]+(?::\d+)?)",
        needs=(SECRET,),
    ),
)
KINDS = tuple(detector.kind for detector in DETECTORS)
STRONG_KINDS = tuple(detector.kind for detector in DETECTORS if not detector.needs)

_SCOPE_BOUNDARY_PATTERN = re.compile(r"\n(?=[ \t\r]*\n|\[[^\[\]\n]+\][ \t\r]*\n)")
_FINDINGS_SCHEMA = (
    "array<struct<kind string, role string, start bigint, end bigint, scope bigint, "
    "name_start bigint>>"
)


class _DetectorMatch(NamedTuple):
    start: int
    detector: int
    end: int
    scope: int
    name_start: int


def _interval_join(
    matches: Iterable[_DetectorMatch], others: list[_DetectorMatch], max_distance: int
) -> list[_DetectorMatch]:
    """Keep matches within ``max_distance`` of a non-overlapping, same-scope match in ``others``."""
    starts = sorted((other.scope, other.start) for other in others)
    ends = sorted((other.scope, other.end) for other in others)

    def any_between(offsets, scope, low, high):
        return bisect_left(offsets, (scope, low)) < bisect_right(offsets, (scope, high))

    return [
        match
        for match in matches
        if any_between(ends, match.scope, match.start - max_distance, match.start)
        or any_between(starts, match.scope, match.end, match.end + max_distance)
    ]


def _find_matches(text: str, detector_indices: Iterable[int]) -> list[_DetectorMatch]:
    boundaries = [
        boundary.start() for boundary in _SCOPE_BOUNDARY_PATTERN.finditer(text)
    ]
    matches = []
    for index in detector_indices:
        detector = DETECTORS[index]
        for match in re.finditer(detector.pattern, text, re.ASCII):
            start, end = match.span(match.re.groups)
            if end - start >= detector.min_length and detector.is_plausible(
                text[start:end]
            ):
                name_start = match.start() if detector.is_named else start
                matches.append(
                    _DetectorMatch(
                        start, index, end, bisect_right(boundaries, start), name_start
                    )
                )
    return matches


def _confirm_matches(
    matches: list[_DetectorMatch], max_distance: int
) -> list[_DetectorMatch]:
    """Return strong matches and weak ones with a nearby complement, sorted by start, then detector.

    Any identifier or endpoint can confirm a secret, but only a confirmed secret can confirm them.
    """
    confirmed = [match for match in matches if not DETECTORS[match.detector].needs]
    context = [match for match in matches if DETECTORS[match.detector].role != SECRET]
    for index, detector in enumerate(DETECTORS):
        if detector.needs and (
            weak := [match for match in matches if match.detector == index]
        ):
            evidence = context if detector.role == SECRET else confirmed
            complements = [
                m for m in evidence if DETECTORS[m.detector].role in detector.needs
            ]
            confirmed_spans = {(match.start, match.end) for match in confirmed}
            candidates = (
                match
                for match in weak
                if (match.start, match.end) not in confirmed_spans
            )
            confirmed += _interval_join(candidates, complements, max_distance)
    return sorted(confirmed)


def _scan(
    texts: pa.Array, max_distance: int
) -> dict[int, tuple[str, list[_DetectorMatch]]]:
    """Map the index of each candidate text to that text and its confirmed matches."""
    # Arrow quickly checks which detectors match each text. Python only locates those matches.
    has_kind = np.column_stack(
        [pc.match_substring_regex(texts, d.pattern) for d in DETECTORS]
    )
    triggers_scan = [
        detector.role == SECRET or not detector.needs for detector in DETECTORS
    ]
    results = {}
    for index in np.flatnonzero(has_kind[:, triggers_scan].any(axis=1)).tolist():
        text = texts[index].as_py()
        matches = _find_matches(text, np.flatnonzero(has_kind[index]).tolist())
        results[index] = text, _confirm_matches(matches, max_distance)
    return results


def find_secrets(documents: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return ``doc_id`` and the ``findings`` in each row's full ``text``.

    A finding has a ``kind``, ``role``, ``start``, ``end`` and ``scope`` index. Offsets are
    zero-based code point positions, with an exclusive end. Findings are sorted by start, then in
    ``DETECTORS`` order, and different kinds may overlap. ``max_distance`` is the maximum number of
    characters between two components of a credential.

    ``start`` is where the sensitive value begins. For an ``assign`` finding like ``token=abc123``,
    ``name_start`` is where the whole assignment begins; for all other kinds it equals ``start``.

    Null or empty text has no findings. Each input row yields one output row, even if its id is null
    or duplicated. Empty input yields no rows. Other columns are ignored.
    """
    int_fields = dict.fromkeys(("start", "end", "scope", "name_start"), pa.int64())
    finding_type = pa.struct({"kind": pa.string(), "role": pa.string(), **int_fields})

    def scan_batch(texts):
        findings = [[]] * len(texts)
        for index, (_, matches) in _scan(texts, max_distance).items():
            findings[index] = [
                (DETECTORS[detector].kind, DETECTORS[detector].role, start, *rest)
                for start, detector, *rest in matches
            ]
        return pa.array(findings, pa.list_(finding_type))

    findings = make_text_udf(_FINDINGS_SCHEMA, lambda: scan_batch)("text")
    return documents.select("doc_id", findings.alias("findings"))


def redact_secrets(
    documents: DataFrame,
    max_distance: int = MAX_DISTANCE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each finding in ``text`` with the placeholder, preserving all other columns.

    Overlapping findings are merged. Texts without findings, including nulls, are left unchanged.
    """

    def redact_batch(texts):
        redacted = [None] * len(texts)
        for index, (text, matches) in _scan(texts, max_distance).items():
            segments, last_end = [], 0
            for match in matches:
                if match.start >= last_end:
                    segments.append(text[last_end : match.start])
                last_end = max(last_end, match.end)
            if matches:
                redacted[index] = placeholder.join([*segments, text[last_end:]])
        return pa.array(redacted, pa.string())

    redacted_text = make_text_udf("string", lambda: redact_batch)("text")
    return documents.withColumn("text", coalesce(redacted_text, "text"))
