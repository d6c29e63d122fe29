"""Estimate each host's bad-page rate using empirical Bayes over the domain-name hierarchy.

A host's bad-page rate has a beta prior centred on the estimate for its registered domain. The
domain's prior is centred on its public suffix, and the suffix's on the global rate. This shrinkage
keeps a few labelled pages from flagging a host, and gives an unseen subdomain an estimate based on
its siblings. Each level's prior strength is estimated from the variance between siblings. Every
step is an aggregation or a join of counts.
"""

from collections.abc import Collection
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sqrt, zeroifnull

from herdflow.llm import urls
from herdflow.llm.frames import look_up
from herdflow.sources.tables import materialize

LEVELS = ("suffix", "domain", "host")
# Prior strength in pseudo-counts of labelled pages. The default applies when sibling data is lacking.
MIN_STRENGTH = 2.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1000.0


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    domain, suffix = urls.domain_and_suffix(col("host"), suffixes)
    return hosts.withColumns({"domain": domain, "suffix": suffix})


def _sum_page_counts(counts: DataFrame, *keys: str | Column) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
    )


def _estimate_concentration(member_counts: DataFrame) -> float:
    """Estimate the beta-binomial concentration from the variance of siblings' bad-page rates.

    Uses the ANOVA estimator of the intraclass correlation between pages of the same member
    (Kleinman, 1973), pooled over all values of ``parent``.
    """
    pages = col("pages").cast("double")
    bad = col("bad").cast("double")
    parent_stats = member_counts.groupBy("parent").agg(
        count("*").alias("members"),
        F.sum(pages).alias("pages"),
        (F.sum(bad * bad / pages) - F.sum(bad) ** 2 / F.sum(pages)).alias("between"),
        F.sum(bad - bad * bad / pages).alias("within"),
        (F.sum(pages) - F.sum(pages * pages) / F.sum(pages)).alias("weight"),
    )
    sums = (F.sum(name).alias(name) for name in parent_stats.columns[1:])
    totals = (
        parent_stats.filter("members > 1")
        .agg(count("*").alias("families"), *sums)
        .first()
    )
    if not totals.families or totals.pages == totals.members:
        return DEFAULT_STRENGTH
    within_var = totals.within / (totals.pages - totals.members)
    between_var = (
        totals.between - (totals.members - totals.families) * within_var
    ) / totals.weight
    return (
        min(max(within_var / between_var, MIN_STRENGTH), MAX_STRENGTH)
        if between_var > 0
        else MAX_STRENGTH
    )


@dataclass(frozen=True)
class Reputation:
    """Per-host labelled and bad page counts, the global bad-page rate, and per-level prior strengths."""

    counts: DataFrame
    overall: float
    strengths: dict[str, float]
    suffixes: Collection[str]

    @classmethod
    def fit(
        cls, outcomes: DataFrame, suffixes: Collection[str] = urls.PUBLIC_SUFFIXES
    ) -> "Reputation":
        """Fit the model on all labelled pages, one per row, with a ``url`` and a boolean ``bad``.

        Rows with a null label or no host are ignored. If there are no labels, every host gets a
        bad-page rate of 0.5 and a lower bound well below that.
        """
        host_counts = (
            outcomes.filter(col("bad").isNotNull())
            .groupBy(urls.host_name(col("url")).alias("host"))
            .agg(count("*").alias("pages"), count_if("bad").alias("bad"))
            .filter("host != ''")
        )
        counts = materialize(
            _with_domain_and_suffix(host_counts, suffixes), "host-outcomes"
        )
        n_pages, n_bad = _sum_page_counts(counts).first()
        parents = (lit(""), col("suffix"), col("domain"))
        strengths = {
            level: _estimate_concentration(
                _sum_page_counts(counts, parent.alias("parent"), level)
            )
            for parent, level in zip(parents, LEVELS, strict=True)
        }
        return cls(
            counts, ((n_bad or 0) + 1) / ((n_pages or 0) + 2), strengths, suffixes
        )

    def _rate(self, hosts: DataFrame, confidence: float) -> DataFrame:
        """Compute the posterior mean and lower bound for each (suffix, domain, host) row."""
        for level in LEVELS:
            level_counts = _sum_page_counts(self.counts, level).toDF(
                "name", f"{level}_pages", f"{level}_bad"
            )
            hosts = look_up(hosts, level_counts, "left", name=level)

        def get_count(level: str | None, metric: str) -> Column:
            return zeroifnull(f"{level}_{metric}") if level else lit(0)

        # Exclude the child containing the host from each level's update to avoid double counting.
        # The parent's posterior uncertainty widens the child's prior.
        mean = lit(self.overall)
        uncertainty = lit(0.0)
        for level, child_level in zip(LEVELS, [*LEVELS[1:], None], strict=True):
            strength = self.strengths[level]
            prior_weight = (strength + 1) / (1 + strength * uncertainty) - 1
            weight = (
                prior_weight
                + get_count(level, "pages")
                - get_count(child_level, "pages")
            )
            mean = (
                prior_weight * mean
                + get_count(level, "bad")
                - get_count(child_level, "bad")
            ) / weight
            uncertainty = 1 / (weight + 1)

        posteriors = hosts.select(
            "host", mean.alias("bad_share"), weight.alias("weight")
        )
        mean = col("bad_share")
        z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / col("weight")
        margin = sqrt(z2_over_n * mean * (1 - mean) + z2_over_n * z2_over_n / 4)
        lower_bound = (mean + z2_over_n / 2 - margin) / (1 + z2_over_n)
        return posteriors.select("host", mean, lower_bound.alias("bad_share_bound"))

    def with_posterior(
        self, pages: DataFrame, confidence: float = 0.95, *, url_col: str = "url"
    ) -> DataFrame:
        """Add the posterior mean ``bad_share`` and ``bad_share_bound`` for each URL's host.

        ``bad_share_bound`` is the one-sided lower bound at the given ``confidence`` (Wilson's
        approximation of the beta quantile). Unlabelled hosts are supported. Each distinct host is
        scored once, so the pages themselves are never grouped by suffix or domain.
        """
        url = col(url_col)
        hosts = pages.select(urls.host_name(url).alias("host")).distinct()
        posteriors = self._rate(
            _with_domain_and_suffix(hosts, self.suffixes), confidence
        )
        return look_up(pages, posteriors, "left", host=urls.host_name(url))
