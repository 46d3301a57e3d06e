"""Detection and redaction of credentials, including those under nested encodings."""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from foldwise.llm.batches import annotate
from foldwise.llm.decoding import DecodingLimits, Span, decode_layers


class SecretRule(NamedTuple):
    """A detection rule: leftmost, non-overlapping ``pattern`` matches whose ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: re.Pattern
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> Iterator[Span]:
        return (
            match.span()
            for match in self.pattern.finditer(text)
            if len(match[self.group]) >= self.min_length
        )


class Finding(NamedTuple):
    """A secret at code points ``start:end``, detected after decoding ``encodings``."""

    kind: str
    start: int
    end: int
    encodings: list[str]


# Match assignments to credential-like names, AWS access key ids and long hexadecimal keys.
DEFAULT_RULES = (
    SecretRule(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.A | re.I,
        ),
        group=2,
        min_length=6,
    ),
    SecretRule("access", re.compile("AKIA[A-Z0-9]{16,}")),
    SecretRule("hex", re.compile("[0-9a-f]{24,}")),
)
# Finding kind for a span that exceeds the decoding limits and cannot be fully scanned.
OPAQUE_KIND = "opaque"
_FINDINGS_SCHEMA = (
    "secrets array<struct<kind string, start long, end long, encodings array<string>>>"
)


def find_secrets(
    text: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    limits: DecodingLimits = DecodingLimits(),
) -> list[Finding]:
    """Return the secrets in all decoding layers of a text, sorted by start offset and then by rule order.

    A finding in a decoded layer is dropped if another finding of the same kind covers its span.
    """
    findings = []
    for layer in decode_layers(text, limits):
        matches = (
            [(OPAQUE_KIND, (0, 0))]
            if layer.opaque
            else [(r.kind, span) for r in rules for span in r.spans(layer.text)]
        )
        findings += [
            Finding(kind, *layer.origin(*span), layer.path()) for kind, span in matches
        ]
    kinds = [*(rule.kind for rule in rules), OPAQUE_KIND]
    deduplicated = []
    max_end_by_kind = dict.fromkeys(kinds, 0)
    for finding in sorted(findings, key=lambda f: (f.start, -f.end, len(f.encodings))):
        if not finding.encodings or finding.end > max_end_by_kind[finding.kind]:
            deduplicated.append(finding)
            max_end_by_kind[finding.kind] = max(
                max_end_by_kind[finding.kind], finding.end
            )
    return sorted(deduplicated, key=lambda f: (f.start, kinds.index(f.kind), f.end))


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    limits: DecodingLimits = DecodingLimits(),
) -> DataFrame:
    """Add a ``secrets`` column with the findings in each full ``text``. Spans are code point offsets.

    URL and Unicode escapes, character references, homoglyphs, base64 and compression are decoded in any
    nesting order. A finding without ``encodings`` is in the plain text. An escaped secret has the exact span
    of its characters, while a base64-encoded or compressed one spans the whole encoded payload. A payload that
    exceeds ``limits`` is scanned up to the limit and then reported as a finding of kind ``opaque``.

    Null and empty texts have no findings, and empty input gives empty output. Rows are scanned independently,
    without a shuffle.
    """
    scan_text = partial(find_secrets, rules=rules, limits=limits)
    return annotate(
        docs,
        lambda texts: {"secrets": list(map(scan_text, texts.to_pylist()))},
        _FINDINGS_SCHEMA,
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
    limits: DecodingLimits = DecodingLimits(),
) -> DataFrame:
    """Replace each :func:`scan_secrets` finding in ``text`` with ``mask``, merging overlapping findings.

    No rows are dropped. Texts without findings, including nulls, are unchanged.
    """
    redacted = annotate(
        docs,
        partial(_redact_batch, rules=rules, mask=mask, limits=limits),
        "__redacted string",
    )
    return redacted.withColumn("text", coalesce("__redacted", "text")).drop(
        "__redacted"
    )


def _redact_batch(
    texts: pa.Array, rules: Sequence[SecretRule], mask: str, limits: DecodingLimits
) -> dict:
    def redact_text(text: str) -> str | None:
        parts, cursor = [], 0
        for finding in find_secrets(text, rules, limits):
            if finding.start >= cursor:
                parts += [text[cursor : finding.start], mask]
            cursor = max(cursor, finding.end)
        return "".join([*parts, text[cursor:]]) if parts else None

    return {"__redacted": [redact_text(text) for text in texts.to_pylist()]}
