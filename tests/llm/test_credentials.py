"""Tests for secret scanning against a regex reference implementation. All credentials and hosts are fake."""

import re
from collections import Counter
from random import Random

from adgauge.llm.credentials import HIGH_CONFIDENCE_KINDS, find_secrets, redact_secrets
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, collect_multiset, make_documents
from tests.plans import get_physical_plan

ACCESS_ID = "AKIA" + "TEST" * 4
KEY = "Zz9Yy8Xx7W" * 4
HEX = "0123456789abcdef" * 2


def find_high_confidence_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_findings(spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    rows = find_secrets(make_documents(spark, texts)).orderBy("doc_id").collect()
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for row, text in zip(rows, texts)
    ]


def test_high_confidence_spans_match_regex_reference(spark):
    random = Random(1)
    fragments = [
        "token",
        "Api_Key",
        "PASSWORD",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "abcde",
        "x",
        "😀",
        "é",
    ]
    fragments += [ACCESS_ID, ACCESS_ID[:-1], HEX[:23], HEX[:24], "token=", "token: "]
    texts = [
        "".join(random.choices(fragments, k=random.randint(0, 25))) for _ in range(800)
    ]
    rows = find_secrets(make_documents(spark, texts)).orderBy("doc_id").collect()
    findings = [
        [tuple(span) for span in row.spans if span.kind in HIGH_CONFIDENCE_KINDS]
        for row in rows
    ]
    assert findings == [find_high_confidence_spans(text) for text in texts]
    assert min(Counter(span[0] for spans in findings for span in spans).values()) > 100


def test_low_confidence_matches_require_complementary_credential_part(spark):
    access, key = ("access", ACCESS_ID), ("key", KEY)
    cases = {
        f"just {KEY} alone": [],
        "user=ada host=db.example.test https://example.test/page": [],
        f"pwd: hunter2 and {KEY}": [],
        f"{ACCESS_ID} {KEY}": [access, key],
        f"{KEY} 😀 https://api.example.test:8443/v1": [
            key,
            ("url_host", "api.example.test:8443"),
        ],
        "login: ada\npwd: hunter2": [
            ("user", "login: ada"),
            ("password", "pwd: hunter2"),
        ],
        "host=db.test password=longenough": [
            ("host", "host=db.test"),
            ("assign", "password=longenough"),
        ],
        "pg://ada:s3cr@db.test/x": [
            ("url_user", "ada"),
            ("url_password", "s3cr"),
            ("url_host", "db.test"),
        ],
        f"{ACCESS_ID}{' ' * 200}{KEY}": [access, key],
        f"{KEY}{' ' * 200}{ACCESS_ID}": [key, access],
        f"{ACCESS_ID}{' ' * 201}{KEY}": [access, key],
        f"{ACCESS_ID}\n \n{KEY}": [access],
        f"[one]\n{ACCESS_ID}\n[two]\n{KEY}": [access],
    }
    assert dict(zip(cases, collect_findings(spark, list(cases)))) == cases


def test_links_credential_parts_at_any_distance_only_within_same_scope(spark):
    # The configuration and its credentials are fake.
    settings = "retries = 3\n" * 1000
    access_line = f"AWS_ACCESS_KEY_ID: {ACCESS_ID}\n"
    secret_line = f"AWS_SECRET_ACCESS_KEY={KEY}\n"
    texts = [
        access_line + settings + secret_line,
        secret_line + settings + access_line,
        f"{access_line}{settings}[other]\n{secret_line}",
    ]
    assert [
        ("key", KEY) in findings for findings in collect_findings(spark, texts)
    ] == [True, True, False]
    redacted = redact_secrets(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [KEY in row.text for row in redacted] == [False, False, True]
    assert all(settings in row.text and ACCESS_ID not in row.text for row in redacted)


def test_redaction_merges_overlapping_spans(spark):
    texts = [
        f'é token = "{HEX}" and {ACCESS_ID}.',
        f"{HEX}",
        "nothing here",
        "user=ada password=abcdef!rest end",
    ]
    redacted = redact_secrets(make_documents(spark, texts), marker="#").orderBy(
        "doc_id"
    )
    assert [row.text for row in redacted.collect()] == [
        'é #" and #.',
        "#",
        "nothing here",
        "# # end",
    ]


def test_reports_all_findings_in_text_with_many_credential_parts(spark):
    (findings,) = collect_findings(spark, [f"user=ada {KEY} " * 5000])
    assert Counter(kind for kind, _ in findings) == {"user": 5000, "key": 5000}


def test_handles_edge_case_rows(spark):
    rows_with_secrets = [(7, f"{LONG_TEXT} {HEX}"), (None, HEX), (None, HEX)]
    docs = make_documents(spark, EDGE_CASE_ROWS + rows_with_secrets)
    findings = Counter(
        (row.doc_id, *map(tuple, row.spans)) for row in find_secrets(docs).collect()
    )
    assert findings == Counter(
        (doc_id, *find_high_confidence_spans(text or ""))
        for doc_id, text in EDGE_CASE_ROWS + rows_with_secrets
    )
    redacted = redact_secrets(docs, marker="#")
    assert redacted.columns == docs.columns
    expected = Counter(
        (doc_id, text and text.replace(HEX, "#"), "row")
        for doc_id, text in EDGE_CASE_ROWS + rows_with_secrets
    )
    assert collect_multiset(redacted, "doc_id", "text", "row") == expected


def test_empty_table(spark):
    assert redact_secrets(make_documents(spark, [])).count() == 0


def test_physical_plan_has_no_python_udfs(spark):
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(redact_secrets(make_documents(spark, [HEX, "clean"]))),
    )


def test_redaction_preserves_surrounding_text_with_many_findings(spark):
    # The checksums are fake. Each is followed by a byte order mark and a non-BMP character.
    line_template = "\ufeff😀 é {}"
    listing = "".join(line_template.format(f"{i:040x}") for i in range(20_000))
    docs = make_documents(
        spark, [listing, "f" * 24, f"token={'0' * 30}Z and {'1' * 30}\ufeff"]
    )
    expected = [line_template.format("#") * 20_000, "#", "# and #\ufeff"]
    assert [
        row.text for row in redact_secrets(docs, marker="#").orderBy("doc_id").collect()
    ] == expected
