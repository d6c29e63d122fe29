"""Secret detection rules, and column expressions that locate and mask secrets in text."""

import hashlib
import json
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    concat,
    decode,
    encode,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from herdflow.llm.frames import let

FINDINGS_SCHEMA = "array<struct<start: long, rule: string, kind: string, secret_start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A Java regular expression whose leftmost non-overlapping matches are reported as findings.

    ``group`` is the capture group holding the secret and must end where the match ends. Secrets
    shorter than ``min_length`` characters are ignored. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        digest = hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()
        return f"{self.kind}@{digest[:12]}"


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}KEY-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=3),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("google_key", r"AIza[\w-]{35}"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by stride doubling, avoiding the quadratic cost of repeated appends."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def apply_strides(values: Column) -> Column:
        exponents = sequence(lit(0), log2(F.size(values)).cast("int"))
        return aggregate(exponents, values, add_shifted)

    return let(numbers, apply_strides)


def findings(text: Column, rule: Rule) -> Column:
    """Return a rule's findings in non-null text, as zero-based, end-exclusive code point offsets."""

    def get_lengths(parts: Column) -> Column:
        return transform(parts, lambda part: length(part).cast("long"))

    def to_finding(match: Column) -> Column:
        end = match["end"]
        rule_fields = lit(rule.version), lit(rule.kind)
        return struct(end - match["whole"], *rule_fields, end - match["secret"], end)

    match_lengths, secret_lengths = (
        get_lengths(regexp_extract_all(text, lit(rule.pattern), group))
        for group in (0, rule.group)
    )
    # End offsets are cumulative gap and match lengths. The last gap has no match, so it yields null.
    deltas = zip_with(
        get_lengths(split(text, rule.pattern)),
        match_lengths,
        lambda gap, size: gap + size,
    )
    matches = arrays_zip(
        _prefix_sums(deltas).alias("end"),
        match_lengths.alias("whole"),
        secret_lengths.alias("secret"),
    )
    valid_matches = F.filter(matches, lambda match: match["secret"] >= rule.min_length)
    rule_findings = transform(valid_matches, to_finding).cast(FINDINGS_SCHEMA)
    return when(text.rlike(rule.pattern), rule_findings).otherwise(
        array().cast(FINDINGS_SCHEMA)
    )


def mask_secrets(text: Column, secret_spans: Column, mask: str) -> Column:
    """Replace each secret, or run of overlapping secrets, with a single ``mask``."""
    # With starts and ends sorted separately, unmasked text runs from each end to the next start.
    gaps = arrays_zip(
        array_prepend(sort_array(secret_spans["end"]), 0).alias("start"),
        array_append(sort_array(secret_spans["secret_start"]), length(text)).alias(
            "end"
        ),
    )
    unmasked_gaps = F.filter(gaps, lambda gap: gap["start"] <= gap["end"])
    # UTF-32 is fixed-width, so indexing needs no scan. Decoding consumes one byte-order mark.
    bom = lit("\ufeff".encode("utf-32-be"))

    def extract_gap(utf32_text: Column, gap: Column) -> Column:
        start = gap["start"].cast("int")
        end = gap["end"].cast("int")
        gap_bytes = substring(utf32_text, 4 * start + 1, 4 * (end - start))
        return decode(concat(bom, gap_bytes), "UTF-32")

    def extract_unmasked(utf32_text: Column) -> Column:
        return transform(unmasked_gaps, lambda gap: extract_gap(utf32_text, gap))

    return array_join(let(encode(text, "UTF-32"), extract_unmasked), mask)
