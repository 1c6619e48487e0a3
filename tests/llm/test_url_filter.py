import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from flowscope.llm import queries, queries_sql
from flowscope.llm.url_filter import Rule, beta_lower_bound, classify_urls
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns

# All hosts in these tests are synthetic.
COLUMNS = "page_id long, url string, is_bad boolean"


def test_rule_verdicts_match_reference_sql(spark, medium_dir):
    result_df = queries.url_verdicts(spark, medium_dir)
    actual_df = result_df.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) verdict"
    )
    assert_matches_sql(actual_df, queries_sql.RULE_VERDICTS, medium_dir)


def test_reputation_is_shared_within_domain_and_blocking_requires_evidence(table):
    rng = random.Random(0)
    bad_rates = {f"good{i}.co.uk": 0.05 for i in range(12)} | {
        "spam.co.uk": 0.95,
        "junk.net": 0.9,
    }
    host_labels = [
        (f"h{i % 6}.{domain}", rng.random() < bad_rate)
        for domain, bad_rate in bad_rates.items()
        for i in range(120)
    ]
    host_labels += [
        ("unlucky.good0.co.uk", True),
        *150 * [("hacked.good1.co.uk", True)],
    ]
    host_labels += [
        (host, None)
        for host in ("me@new.spam.co.uk.:8080", "unknown.co.uk", "10.0.0.1")
    ]
    pages = [
        (i, f"http://{host}/", is_bad) for i, (host, is_bad) in enumerate(host_labels)
    ]
    pages += 200 * [(-1, "http://repeated.good2.co.uk/", True)]

    result_df = classify_urls(table(COLUMNS, pages), [Rule("allow", "h0.junk.net")])
    by_host = {row.host: row for row in result_df.collect()}
    blocked_hosts = {host for host, row in by_host.items() if row.verdict == "block"}
    spam_hosts = {
        f"h{i}.{domain}" for i in range(6) for domain in ("spam.co.uk", "junk.net")
    }
    assert blocked_hosts == spam_hosts - {"h0.junk.net"} | {"hacked.good1.co.uk"}
    assert by_host["me@new.spam.co.uk.:8080"].bad_share > 0.85
    assert by_host["unknown.co.uk"].bad_share < 0.3


def test_beta_lower_bound_matches_posterior_quantile(table):
    shapes = [
        (a, b) for a in (0.01, 1.0, 3.0, 40.0, 1e6) for b in (1.0, 2.0, 25.0, 1e6)
    ]
    bound = beta_lower_bound(col("a"), col("b"), 0.95)
    bounds_df = table("a double, b double", shapes).select(bound)
    expected = [
        np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05)
        for a, b in shapes
    ]
    assert [bound for (bound,) in bounds_df.collect()] == pytest.approx(
        expected, abs=0.015
    )


def test_classifies_edge_case_urls(table):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "HTTP://É.EXAMPLE.org/es/A?b#c": (
            "É.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://a.com?to=http://b.com/de/": ("a.com", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "x\n://com/de/\n"
        + "y" * 200_000: ("com", "/de/\n" + "y" * 200_000, "com/de/", "block"),
    }
    pages_df = with_conflicting_columns(
        table(COLUMNS, 2 * [(None, url, None) for url in cases])
    )
    result_df = classify_urls(pages_df, queries.URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert_same_rows(result_df.collect(), 2 * list(cases.values()))


def test_block_rule_takes_precedence_on_tie(table):
    rules = [Rule("allow", "a.net", "/"), Rule("block", "net", "/xy")]
    assert (
        classify_urls(table(COLUMNS, [(1, "http://a.net/xy", None)]), rules)
        .first()
        .verdict
        == "block"
    )


def test_empty_input_returns_no_rows(table):
    assert classify_urls(table(COLUMNS, [])).collect() == []
