"""URL filtering by explicit rules, falling back to host reputation when no rule matches.

A host's reputation is a beta posterior for its share of bad pages. Priors are hierarchical: a
host's is centred on the rest of its registered domain, a domain's on the rest of its suffix, and a
suffix's on the rest of the crawl. Each level's prior strength is estimated from the crawl itself
(empirical Bayes). A host is blocked only if the posterior's lower bound exceeds the threshold, so
one bad page alone is not enough, while a new host under a spam domain inherits its reputation.
"""

import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from flowscope.llm.skew import skew_aware_left_join
from flowscope.llm.storage import store

MAX_BAD_SHARE = 0.5
CONFIDENCE = 0.95

# Common two-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

# Minimum and maximum prior pseudo-count, in pages. The minimum is also the default without data.
_PRIOR_CONCENTRATION_BOUNDS = (2.0, 1000.0)
_LEVELS = ("crawl", "suffix", "domain", "site")


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_bad_share: float = MAX_BAD_SHARE,
    confidence: float = CONFIDENCE,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Allow or block each row of ``page_id``, ``url`` and ``is_bad`` (null if not labelled).

    Returns one row per input row: ``page_id``, ``host``, ``path``, the matched ``rule`` (null if
    reputation was used), ``verdict``, and the host's posterior ``bad_share`` and
    ``bad_share_bound``. The longest matching rule takes precedence, and block rules win ties.

    A URL that is null or lacks ``://`` has an empty host and path. Reputation ignores a host's
    userinfo, port and trailing dot. Rows with the same id and URL count as one page, which is bad
    if any of them is. Without any labels, reputation allows everything. Extra columns are ignored,
    and empty input produces empty output.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be 'allow' or 'block'")
    host, path = (_extract_url_part(group_idx) for group_idx in (1, 2))
    parsed_df = pages.select(
        "page_id",
        col("is_bad").cast("int"),
        xxhash64("page_id", "url").alias("page"),
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    )
    site = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    parsed_df = store(parsed_df.withColumn("site", site))
    reputations_df = _compute_site_reputations(
        _count_pages_by_site(parsed_df, compound_suffixes), confidence
    )

    rule = _match_best_rule(rules)
    reputation_verdict = when(
        col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    return skew_aware_left_join(parsed_df, reputations_df, "site", "n_rows").select(
        "page_id",
        "host",
        "path",
        rule["rule"].alias("rule"),
        coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate a beta distribution's one-sided lower bound at ``confidence``, in closed form.

    Relies on the cube root of a gamma variable being nearly normal (Paulson, 1942). At 95% it is
    accurate to within 0.015 for shape parameters of 1 or more, and underestimates for smaller ones.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.5))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    margin = mean_a**2 - z**2 * var_a
    root = margin / (mean_a * mean_b + z * sqrt(margin * var_b + mean_b**2 * var_a))
    odds = alpha / beta * root**3
    return when((mean_a > 0) & (margin > 0), odds / (1 + odds)).otherwise(0.0)


def _extract_url_part(group_idx: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group_idx)


def _match_best_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = (col("host") == rule.host) | col("host").endswith(
            f".{rule.host}"
        )
        is_match = host_matches & col("path").startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        return when(is_match, struct(name.alias("rule"), verdict.alias("verdict")))

    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == "allow")
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, ranked_rules), no_match)


def _count_pages_by_site(
    parsed_df: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    """Materialize per-site counts of rows, labelled (``n``) and ``bad`` pages, with parent keys."""
    pages = parsed_df.groupBy("site", "page").agg(
        F.max("is_bad").alias("is_bad"), count("*").alias("n_rows")
    )
    sites = pages.groupBy("site").agg(
        F.sum("n_rows").alias("n_rows"),
        count("is_bad").alias("n"),
        zeroifnull(F.sum("is_bad")).alias("bad"),
    )
    last_one, last_two, last_three = (
        substring_index("site", ".", -n) for n in (1, 2, 3)
    )
    is_ip_address = col("site").rlike(r"^([0-9.]+|\[.*\])\z")
    is_compound = last_two.isin(list(compound_suffixes))
    suffix = when(is_ip_address, "").when(is_compound, last_two).otherwise(last_one)
    domain = (
        when(is_ip_address, col("site"))
        .when(is_compound, last_three)
        .otherwise(last_two)
    )
    # A level's key includes its ancestors' keys, so that every node has exactly one parent.
    domain = struct(suffix.alias("suffix"), domain.alias("name"))
    return store(
        sites.withColumns({"crawl": lit(0), "suffix": suffix, "domain": domain})
    )


def _compute_site_reputations(sites: DataFrame, confidence: float) -> DataFrame:
    """Propagate posteriors from the crawl level down to each ``site`` and materialize them."""

    def aggregate_level(depth: int) -> DataFrame:
        n_children = (
            count_distinct(_LEVELS[depth + 1])
            if _LEVELS[depth + 1 :]
            else F.sum("n_rows")
        )
        totals = (F.sum(name).alias(name) for name in ("n", "bad"))
        return sites.groupBy(*_LEVELS[: depth + 1]).agg(
            *totals, n_children.alias("n_below")
        )

    def compute_posterior(
        nodes: DataFrame, level: str, prior_mean: Column, concentration: float
    ) -> DataFrame:
        alpha = concentration * prior_mean + col("bad")
        mass = concentration + col("n")
        columns = {"alpha": alpha, "mass": mass, "n_rows": col("n_below")}
        return store(nodes.withColumns(columns).select(level, *columns))

    posterior_df = compute_posterior(
        aggregate_level(0), _LEVELS[0], lit(0.5), _PRIOR_CONCENTRATION_BOUNDS[0]
    )
    for depth in range(1, len(_LEVELS)):
        nodes = skew_aware_left_join(
            store(aggregate_level(depth)), posterior_df, _LEVELS[depth - 1], "n_rows"
        )
        # Exclude a node's own pages from its parent's posterior to avoid double counting.
        leave_one_out_mean = (col("alpha") - col("bad")) / (col("mass") - col("n"))
        nodes = nodes.withColumn("prior_mean", greatest(leave_one_out_mean, lit(1e-9)))
        posterior_df = compute_posterior(
            nodes,
            _LEVELS[depth],
            col("prior_mean"),
            _estimate_prior_concentration(nodes),
        )

    alpha = col("alpha")
    beta = col("mass") - col("alpha")
    return posterior_df.select(
        "site",
        "n_rows",
        (alpha / col("mass")).alias("bad_share"),
        beta_lower_bound(alpha, beta, confidence).alias("bad_share_bound"),
    )


def _estimate_prior_concentration(nodes: DataFrame) -> float:
    """Estimate the concentration of a level's beta-binomial prior by the method of moments.

    Two pages of the same node have correlation ``1 / (1 + concentration)``. It is estimated from
    each node's page pairs, weighted so that a very large node cannot dominate the estimate.
    """
    n = col("n").cast("double")
    bad = col("bad").cast("double")
    mean = col("prior_mean")
    covariance = bad * (bad - 1) / (n * (n - 1)) - 2 * mean * bad / n + mean**2
    weight = n / (n + 10)
    correlation = try_divide(
        F.sum(weight * covariance), F.sum(weight * mean * (1 - mean))
    )
    correlation = nodes.filter("n > 1").agg(correlation).first()[0]
    lower_bound, upper_bound = _PRIOR_CONCENTRATION_BOUNDS
    if correlation is None:
        return lower_bound
    return round(max(1 / max(correlation, 1 / (1 + upper_bound)) - 1, lower_bound), 6)
