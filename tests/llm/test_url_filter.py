import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from herdflow.llm import queries, url_filter, urls
from herdflow.llm.host_reputation import Reputation
from herdflow.llm.url_filter import UrlRule
from tests.llm.helpers import collect_by_id, write_tables


def make_urls_df(spark, page_urls):
    return spark.createDataFrame(pa.table({"url": list(page_urls)}))


def make_outcomes_df(spark, counts_by_host):
    rows = [
        {"url": f"http://{host}/{page}", "bad": bool(page < num_bad)}
        for host, (num_bad, num_pages) in counts_by_host.items()
        for page in range(num_pages)
    ]
    rows_with_nulls = [
        {"url": None, "bad": True},
        {"url": "http://unlabelled.org/", "bad": None},
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows + rows_with_nulls))


def test_verdict_uses_longest_matching_rule_with_reputation_fallback(spark, tmp_path):
    expected = {
        "https://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.net/fr/://b.com/": ("É.net", "/fr/://b.com/", "net/fr/", "block"),
        "http://a.net/FR/": ("a.net", "/FR/", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://new.spam.org/": ("new.spam.org", "/", None, "block"),
        "http://spam.com/": ("spam.com", "/", "com/", "allow"),
        "http://a.org/" + "x" * 10**6: ("a.org", "/" + "x" * 10**6, None, "allow"),
    }
    hosts = [
        "a.spam.org",
        "b.spam.org",
        "spam.com",
        *(f"site{i}.org" for i in range(7)),
    ]
    page_urls = [
        *expected,
        *(f"http://{hosts[i % 10]}/de/{i}.html" for i in range(200)),
    ]
    labels = [(i, int(i % 10 >= 2), int(i % 10 == 2)) for i in range(200)]
    data_dir = write_tables(tmp_path, pages=enumerate(page_urls), labels=labels)
    actual = collect_by_id(queries.url_verdicts(spark, data_dir), "page_id")
    assert [tuple(actual[i].values())[1:5] for i in range(len(expected))] == list(
        expected.values()
    )


def test_extracts_host_registered_domain_and_public_suffix(spark):
    expected = {
        "http://me:x@A.b.Example.co.uk.:8080/": (
            "a.b.example.co.uk",
            "example.co.uk",
            "co.uk",
        ),
        "http://www.example.com": ("www.example.com", "example.com", "com"),
        "http://10.0.0.1/": ("10.0.0.1", "10.0.0.1", ""),
        "http://[::1]:80/": ("[::1]", "[::1]", ""),
    }
    host_col = urls.host_name(col("url"))
    domain_cols = urls.domain_and_suffix(host_col, urls.PUBLIC_SUFFIXES)
    actual = (
        make_urls_df(spark, expected).select("url", host_col, *domain_cols).collect()
    )
    assert {row[0]: row[1:] for row in actual} == expected


def test_posterior_recovers_simulated_host_rates(spark):
    rng = np.random.default_rng(0)
    rate_by_host = {}
    counts_by_host = {}
    for domain in range(400):
        domain_rate = np.clip(rng.beta(0.3 * 4, 0.7 * 4), 0.01, 0.99)
        for host in (f"h{i}.d{domain}.org" for i in range(5)):
            rate_by_host[host], num_pages = rng.beta(
                domain_rate * 20, (1 - domain_rate) * 20
            ), int(rng.integers(1, 25))
            counts_by_host[host] = (
                rng.binomial(num_pages, rate_by_host[host]),
                num_pages,
            )
    reputation = Reputation.fit(make_outcomes_df(spark, counts_by_host))
    assert reputation.strengths["host"] == pytest.approx(20, rel=0.3)
    assert reputation.strengths["domain"] == pytest.approx(4, rel=0.3)

    actual = collect_by_id(
        reputation.with_posterior(
            make_urls_df(spark, map("x://{}".format, rate_by_host))
        ),
        "url",
    )
    posterior_means, lower_bounds = np.array(
        [list(actual[f"x://{host}"].values())[1:] for host in rate_by_host]
    ).T
    true_rates = np.array(list(rate_by_host.values()))
    observed_rates = np.array(
        [num_bad / num_pages for num_bad, num_pages in counts_by_host.values()]
    )
    assert np.mean((posterior_means - true_rates) ** 2) < 0.5 * np.mean(
        (observed_rates - true_rates) ** 2
    )
    assert np.mean(true_rates >= lower_bounds) == pytest.approx(0.95, abs=0.05)


def test_allows_hosts_with_few_labels_and_blocks_on_rule_ties(spark):
    counts_by_host = {f"site{i}.org": (i % 6, 20) for i in range(30)} | {
        "unlucky.org": (2, 2),
        "spam.org": (45, 50),
    }
    rules = [UrlRule("allow", "tie.org", "/"), UrlRule("block", "tie.org", "/")]
    hosts = ["unlucky.org", "unlabelled.org", "spam.org", "tie.org"]
    pages_df = make_urls_df(spark, map("http://{}/".format, hosts))
    reputation = Reputation.fit(make_outcomes_df(spark, counts_by_host))
    actual = collect_by_id(
        url_filter.classify_urls(pages_df, rules, reputation), "host"
    )
    assert [actual[host]["verdict"] for host in hosts] == [
        "allow",
        "allow",
        "block",
        "block",
    ]
