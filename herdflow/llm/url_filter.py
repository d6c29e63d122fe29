"""URL filtering with explicit allow/block rules, falling back to host reputation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from herdflow.llm import urls
from herdflow.llm.frames import with_struct_fields
from herdflow.llm.host_reputation import Reputation

ALLOW, BLOCK = "allow", "block"


class UrlRule(NamedTuple):
    """An allow/block rule matching a lowercase host (including subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    result_type = "struct<rule: string, verdict: string>"
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(result_type),
        )
        for rule in ranked
    )
    return coalesce(*matches, lit(None).cast(result_type))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    reputation: Reputation,
    *,
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's posterior bad share.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches,
    a URL is blocked when its host's bad share exceeds ``max_bad_share`` at the given
    ``confidence``. A null URL, or one without ``://``, has an empty host and path, matches no rule,
    and is treated as an unknown host.

    Duplicate rows get identical results, empty input gives empty output, and existing columns with
    the same names are overwritten.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    url = col(url_col)
    scored = reputation.with_posterior(pages, confidence, url_col=url_col)
    parsed = scored.withColumns({"host": urls.host(url), "path": urls.path(url)})
    with_rule = with_struct_fields(
        parsed, _longest_matching_rule(rules, col("host"), col("path"))
    )
    fallback_verdict = when(col("bad_share_bound") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    return with_rule.withColumn("verdict", coalesce("verdict", fallback_verdict))
