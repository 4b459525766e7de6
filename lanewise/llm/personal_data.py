"""Detect and redact personally identifiable information (PII).

Four regex patterns with validation match the standard formats. A character-level tagger also scans
each text in full and adds what they miss: national phone numbers, mistyped card numbers, obfuscated
email addresses, IPv6 addresses and social security numbers.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from lanewise.llm.batches import map_texts
from lanewise.llm.span_tagger import Span, SpanTagger, TaggerParams, train_tagger
from lanewise.llm.surrogates import generate_synthetic_examples

# Tie-break order for spans with the same start. Every kind except the last has a regex pattern.
PII_KINDS = ("email", "ip", "card", "phone", "ssn")

# To avoid rescanning a long run from every character, the email pattern consumes a run of address
# characters even if no domain follows, and the IP pattern only matches at the start of a digit run.
PII_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Minimum number of digits required in a tagger span, by kind.
MIN_DIGITS = {"ip": 4, "card": 12, "phone": 7, "ssn": 9}

FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
FINDINGS_TYPE = "ARRAY<STRUCT<kind STRING, start INT, end INT, by_pattern BOOLEAN>>"

_DIGIT_OR_AT = re.compile("[0-9@]")
_AT_SIGN = re.compile(r"\w ?(?:@|[(\[]at[)\]]) ?\w", re.IGNORECASE)


def train_on_synthetic_data(
    docs: DataFrame, params: TaggerParams = TaggerParams()
) -> SpanTagger:
    """Train a tagger on synthetic examples generated from ``docs (text)``.

    If you have hand-labelled data, use ``train_tagger`` instead.
    """
    examples = generate_synthetic_examples(
        docs, params.max_snippets, params.snippet_chars
    )
    return train_tagger(examples, PII_KINDS, params)


def with_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add ``personal_data``, the PII spans ``(kind, start, end, by_pattern)`` in the full ``text``.

    Offsets are zero-based code points with an exclusive end, and spans are sorted by start and
    kind. The result has every valid regex match, plus the tagger spans they do not fully cover.

    Null or empty text yields no spans, duplicate rows are preserved, and an existing
    ``personal_data`` column is overwritten. Does not shuffle.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_pii(texts.to_pylist(), tagger), pa.list_(FINDING_ARROW_TYPE)
        )

    return docs.withColumn(
        "personal_data", map_texts("text", detect_batch, FINDINGS_TYPE)
    )


def redact_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first. Null text becomes an empty string.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        return pa.array(map(_redact, texts, _detect_pii(texts, tagger)), pa.string())

    return docs.withColumn("text", map_texts("text", redact_batch, "string"))


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches, dropping any that fail validation."""
    if not _DIGIT_OR_AT.search(text):
        return []
    return [
        (*match.span(), kind)
        for kind, pattern in PII_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _is_valid(kind, match[0])
    ]


def _is_valid(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = _extract_digits(value)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_plausible(kind: str, value: str) -> bool:
    """Sanity-check a tagger span so that rare false positives do not accumulate over a corpus."""
    if kind == "email":
        return bool(_AT_SIGN.search(value))
    return len(_extract_digits(value)) >= MIN_DIGITS.get(kind, 0)


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if "0" <= char <= "9"]


def _detect_pii(
    texts: list[str], tagger: SpanTagger
) -> list[list[tuple[str, int, int, bool]]]:
    kinds = (*PII_KINDS, *tagger.kinds)
    findings = []
    for text, tagger_spans in zip(texts, tagger.spans(texts)):
        spans = [
            (kind, start, end, True) for start, end, kind in find_pattern_spans(text)
        ]
        if tagger_spans:
            is_covered = bytearray(len(text))
            for _, start, end, _ in spans:
                is_covered[start:end] = b"\1" * (end - start)
            spans += [
                (kind, start, end, False)
                for start, end, kind in tagger_spans
                if not all(is_covered[start:end])
                and _is_plausible(kind, text[start:end])
            ]
        findings.append(
            sorted(spans, key=lambda span: (span[1], kinds.index(span[0]), span[2]))
        )
    return findings


def _redact(text: str, findings: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
