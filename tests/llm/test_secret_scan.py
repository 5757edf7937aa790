"""All credentials in this file are fake test data."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import checksums
from millrace.llm.jobs import secret_spans
from millrace.llm.secret_scan import BASE_DETECTORS, DETECTORS, Scanner, find_secrets
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import collect_tuples, write_tables

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "passwd",
        "API_KEY",
        "apikey",
        "ſecret",
        "to\u212aen",
        "AKIA",
        "akia",
    ],
    *["ABCDEF", "0123456789abcdef", *"=: \"'xé😀İ\n"],
]


def reference_secret_spans(text: str) -> list[tuple]:
    spans = [
        *(
            ("assign", *m.span())
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 8
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 16
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 32
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** position % len(alphabet)]
        for position in reversed(range(width))
    )


def make_token_with_checksum(prefix: str) -> str:
    body = "MadeUpForTheTest" + "x" * 14
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)


def wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    return encode_base_n(int.from_bytes(payload + checksum), checksums.BASE58, 111)


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert Scanner(BASE_DETECTORS).scan(text) == reference_secret_spans(text)


def test_rejected_match_still_consumes_input():
    text = "token=secret: abcdefghij"
    assert Scanner(DETECTORS).scan(text) == reference_secret_spans(text) == []


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github_token", make_token_with_checksum("ghp_")),
        ("npm_token", make_token_with_checksum("npm_")),
        ("wallet_key", wallet_key()),
        ("age_key", "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"),
        ("card_number", "Card number: 4111 1111 1111 1111"),
    ],
)
def test_detects_only_secrets_with_valid_checksums(kind, secret):
    scanner = Scanner(DETECTORS)
    invalid_secret = secret[:-1] + ("2" if secret[-1] != "2" else "3")
    assert scanner.scan(f"é {secret}.") == [(kind, 2, 2 + len(secret))]
    assert scanner.scan(f"é {invalid_secret}.") == []


def test_private_key_requires_matching_end_marker():
    key_prefix = "-----BEGIN TEST PRIVATE KEY-----\n" + "MadeUp+/" * 8
    assert [
        kind
        for kind, *_ in Scanner(DETECTORS).scan(
            f"{key_prefix}\n-----END TEST PRIVATE KEY-----"
        )
    ] == ["private_key"]
    assert Scanner(DETECTORS).scan(f"{key_prefix}\n-----END PUBLIC KEY-----") == []


def test_edge_case_rows(spark):
    rows = make_edge_case_rows(
        f"{generate_text(1, 300_000)} 😀 passwd: 'made-up-value' {'f' * 100_000}"
    )
    actual = [
        (row.doc_id, list(map(tuple, row.secrets)))
        for row in find_secrets(documents(spark, rows)).collect()
    ]
    assert (
        actual
        == [(doc_id, reference_secret_spans(text or "")) for doc_id, text in rows]
        and sum(len(spans) for _, spans in actual) == 2
    )
    assert find_secrets(documents(spark, [])).isEmpty()


def test_report_digest_covers_only_base_detectors(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=[
            {
                "doc_id": 1,
                "text": f"{make_token_with_checksum('ghp_')} token={'a' * 32}",
            }
        ],
    )
    base_spans = "assign:41:79,hex:47:79"
    expected = (
        1,
        1,
        0,
        1,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"github_token:0:40,{base_spans}",
    )
    assert collect_tuples(secret_spans(spark, data_dir)) == [expected]
