"""Detect credentials in text using a keyword prefilter, anchored regex matching and checksum validation.

A single Aho-Corasick pass finds the keywords of all detectors, regardless of their number. Each pattern is tried
only at offsets where one of its keywords starts, so no regex runs on text without keywords.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm import checksums
from millrace.llm.batches import map_column, to_python_list
from millrace.llm.columns import text_or_empty

# Placeholder keyword for any 32 lowercase hex digits, since a bare key has no fixed prefix.
HEX_RUN = "<hex>"

_HEX_DIGITS_AS_ZERO = bytes.maketrans(b"123456789abcdef", b"0" * 15)
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must begin with one of the lowercase ASCII ``keywords``, ignoring case. ``is_valid``
    receives the ``value`` capture group, or the full match if there is no such group, and returns whether to report it.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    is_valid: Callable[[str], bool] = bool


BASE_DETECTORS = (
    Detector(
        "assign",
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 8,
    ),
    Detector("access", ["akia"], r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", [HEX_RUN], r"[0-9a-f]{32,}"),
)

DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "github_token",
        ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
        r"gh[pousr]_(?P<value>[A-Za-z0-9]{36})",
        checksums.ends_in_crc32,
    ),
    Detector(
        "npm_token",
        ["npm_"],
        r"npm_(?P<value>[A-Za-z0-9]{36})",
        checksums.ends_in_crc32,
    ),
    Detector(
        "wallet_key",
        ["xprv", "yprv", "zprv"],
        f"[xyz]prv[{checksums.BASE58}]{{107}}",
        checksums.is_base58check,
    ),
    Detector(
        "age_key",
        ["age-secret-key-1"],
        f"AGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}",
        checksums.is_bech32,
    ),
    Detector(
        "card_number",
        ["card"],
        r"(?i:card(?:[ _]?(?:number|no\.?))?)[\"' :=#]{1,5}(?P<value>[2-6](?:[ -]?\d){12,18})(?!\d)",
        checksums.passes_luhn,
    ),
    Detector(
        "private_key",
        ["-----begin "],
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]{32,}+-----END \1-----",
    ),
)


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return one row per input row with ``doc_id`` and ``secrets``, an array of (``kind``, ``start``, ``end``) spans.

    Offsets are zero-based, in code points, and ``end`` is exclusive. Each detector takes the leftmost non-overlapping
    matches and then drops the invalid ones; matches of different kinds may overlap. Secrets are sorted by start
    offset, then by detector order. Null or empty text yields no secrets, and text is never truncated. Rows are
    processed independently, so null and duplicate ids pass through unchanged.
    """

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        scanner = Scanner(detectors)
        return [
            pa.array(
                [scanner.scan(text) for text in to_python_list(texts)], pa.list_(_SPAN)
            )
        ]

    schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return map_column(docs, ["doc_id"], text_or_empty(), scan_batch, schema)


class Scanner:
    def __init__(self, detectors: Sequence[Detector]):
        self._detectors = detectors
        self._patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        self._automaton = ahocorasick.Automaton()
        for keyword in {
            keyword for detector in detectors for keyword in detector.keywords
        }:
            self._automaton.add_word(keyword, (len(keyword), self._users(keyword)))
        self._automaton.make_automaton()
        self._hex_users = self._users(HEX_RUN)

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        spans, resume_at = [], [0] * len(self._detectors)
        for start, detector_index in sorted(set(self._hits(text))):
            if start >= resume_at[detector_index] and (
                match := self._patterns[detector_index].match(text, start)
            ):
                resume_at[detector_index] = match.end()
                detector = self._detectors[detector_index]
                if detector.is_valid(match.groupdict().get("value", match[0])):
                    spans.append((detector.kind, start, match.end()))
        return spans

    def _users(self, keyword: str) -> list[int]:
        return [
            i
            for i, detector in enumerate(self._detectors)
            if keyword in detector.keywords
        ]

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield (start offset, detector index) for each keyword match and each detector that uses the keyword."""
        # Encode one byte per code point so that offsets are preserved and lowercasing affects only A-Z.
        ascii_bytes = text.encode("ascii", "replace")
        for last_index, (length, detector_indices) in self._automaton.iter(
            ascii_bytes.lower().decode()
        ):
            yield from ((last_index + 1 - length, i) for i in detector_indices)
        masked_bytes = ascii_bytes.translate(_HEX_DIGITS_AS_ZERO)
        zero_run = b"0" * 32
        start = masked_bytes.find(zero_run)
        while start >= 0:
            yield from ((start, i) for i in self._hex_users)
            start = masked_bytes.find(zero_run, start + len(zero_run))
