"""Allow or block URLs by explicit rules and host reputation, using only built-in DataFrame functions.

Reputation is a hierarchical beta-binomial model of the bad-page rate. A suffix's rate is drawn from a beta
distribution around the global rate, a registered domain's around its suffix's, and a host's around its domain's.
The prior strength at each level is estimated from the labels (empirical Bayes). A host with few labels is
therefore shrunk towards the rate of related hosts, while one with many stays close to its observed rate.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.llm.tasks import checkpoint_dataframe
from meterloom.operators.relational import join_lookup

# Common two-label public suffixes. For any other host, the suffix is its last label.
TWO_LABEL_SUFFIXES = tuple(
    "ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.es com.hk com.mx"
    " com.sg com.tr com.tw edu.au gob.es gov.au gov.uk ne.jp net.au or.jp org.au org.uk".split()
)

# The (child, parent) levels of the hierarchy, from the bottom up.
_LEVELS = (("site", "domain"), ("domain", "suffix"), ("suffix", "everything"))


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class ReputationConfig:
    """Settings for blocking hosts by reputation.

    Attributes:
        max_bad_rate: the maximum fraction of bad pages allowed for a host.
        credibility: the posterior probability of exceeding ``max_bad_rate`` required to block a host.
        strengths: the minimum, default and maximum prior strength, in labelled pages. The default applies when
            a level's strength cannot be estimated from the labels, such as when each domain has only one host.
        suffixes: the multi-label public suffixes.
    """

    max_bad_rate: float = 0.5
    credibility: float = 0.95
    strengths: tuple[float, float, float] = (2.0, 10.0, 200.0)
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


DEFAULT_REPUTATION_CONFIG = ReputationConfig()


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: ReputationConfig = DEFAULT_REPUTATION_CONFIG,
) -> DataFrame:
    """Classify pages (``page_id``, ``url``) by rule, falling back to host reputation.

    Reputation is estimated from the labelled ``outcomes`` (``url``, ``is_bad``). The host follows the first
    ``://`` and has A-Z lower-cased; a null url, or one without ``://``, has an empty host and path. The longest
    matching rule takes precedence, with ties broken by rule order.

    Returns one row per input row, regardless of id: ``page_id``, ``host``, ``path``, the matched ``rule`` if any,
    the ``verdict`` (allow or block), and the host's posterior ``bad_rate`` with its lower bound ``bad_rate_low``.
    Unlabelled outcomes are ignored, and outcomes are not deduplicated. With no labels, only rules can block.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"a rule's verdict must be allow or block, not {sorted(invalid_verdicts)}"
        )
    parsed = pages.select("page_id", _host().alias("host"), _url_part(2).alias("path"))
    parsed = parsed.withColumn("site", _normalize_host(F.col("host")))
    labelled = outcomes.select(
        _normalize_host(_host()).alias("site"), F.col("is_bad").cast("boolean")
    )
    sites = compute_site_reputations(
        labelled.unionByName(parsed.select("site"), allowMissingColumns=True), config
    )

    reputation_verdict = F.when(
        F.col("bad_rate_low") > config.max_bad_rate, "block"
    ).otherwise("allow")
    scored = parsed.join(checkpoint_dataframe(sites, "reputations"), "site").withColumn(
        "winner", _best_matching_rule(rules)
    )
    verdict = F.coalesce("winner.verdict", reputation_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "winner.rule", verdict, "bad_rate", "bad_rate_low"
    )


def compute_site_reputations(
    observations: DataFrame, config: ReputationConfig = DEFAULT_REPUTATION_CONFIG
) -> DataFrame:
    """Compute the posterior ``bad_rate`` and ``bad_rate_low`` per host (``site``) from nullable ``is_bad`` labels.

    The bottom-up pass aggregates discounted label counts into each parent, so that one huge host cannot dominate
    its suffix. The top-down pass derives each child's prior from its parent, excluding the child's own contribution.
    """
    n = F.col("n")
    bad = F.col("bad")
    alpha = F.col("alpha")
    beta = F.col("beta")
    counts = observations.groupBy("site").agg(
        F.count("is_bad").alias("n"), F.count_if("is_bad").alias("bad")
    )
    level_dfs = [
        checkpoint_dataframe(
            _with_domain_and_suffix(counts, config.suffixes), "site-counts"
        )
    ]
    strengths = []
    for level, (_, parent) in enumerate(_LEVELS):
        strengths.append(_estimate_prior_strength(level_dfs[level], parent, config))
        by_parent = level_dfs[level].groupBy(
            *[ancestor for _, ancestor in _LEVELS[level:]]
        )
        evidence = [
            F.sum(_discount_factor(strengths[level]) * F.col(name)).alias(name)
            for name in ("n", "bad")
        ]
        level_dfs.append(
            checkpoint_dataframe(by_parent.agg(*evidence), f"{parent}-counts")
        )

    # Use the Jeffreys prior for the global rate.
    posterior = level_dfs[-1].select(
        "everything", (bad + 0.5).alias("alpha"), (n - bad + 0.5).alias("beta")
    )
    for (child, parent), children, strength in reversed(
        list(zip(_LEVELS, level_dfs[:-1], strengths, strict=True))
    ):
        discount = _discount_factor(strength)
        parent_strength = alpha + beta - discount * n
        prior_rate = (alpha - discount * bad) / parent_strength
        # Widen the prior to account for uncertainty in the parent's rate.
        weight = strength * parent_strength / (strength + parent_strength + 1)
        posterior = join_lookup(children, posterior, on=parent).select(
            child,
            (weight * prior_rate + bad).alias("alpha"),
            (weight * (1 - prior_rate) + n - bad).alias("beta"),
        )
    lower_bound = beta_lower_bound(alpha, beta, config.credibility)
    return posterior.select(
        "site",
        (alpha / (alpha + beta)).alias("bad_rate"),
        lower_bound.alias("bad_rate_low"),
    )


def beta_lower_bound(alpha: Column, beta: Column, credibility: float) -> Column:
    """Return the one-sided lower credible bound of Beta(alpha, beta), using Paulson's cube-root approximation.

    It underestimates by up to 0.011 for shape parameters of 1, and by less for larger ones. For shapes near zero,
    where the approximation breaks down, the bound is underestimated further.
    """
    z = NormalDist().inv_cdf(credibility)
    min_shape = max(1.0, z * z / 3)
    beta = F.greatest(beta, F.lit(min_shape))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    spread = z * F.sqrt(a * (1 - b) ** 2 + b * (1 - a) ** 2 - z * z * a * b)
    odds = (
        alpha / beta * (((1 - a) ** 2 - z * z * a) / ((1 - a) * (1 - b) + spread)) ** 3
    )
    return F.when(alpha >= min_shape, odds / (1 + odds)).otherwise(0.0)


def _estimate_prior_strength(
    children: DataFrame, parent_col: str, config: ReputationConfig
) -> float:
    """Estimate the prior strength from the overdispersion of sibling rates.

    Uses the method of moments, pooled over all parents (Kleinman, 1973).
    """
    min_strength, default_strength, max_strength = config.strengths
    rate = F.col("bad") / F.col("n")
    discount = _discount_factor(default_strength)
    weight = discount * F.col("n")
    total = F.sum(weight)
    mean = F.sum(weight * rate) / total
    observed_ss = F.sum(weight * rate * rate) - total * mean * mean
    expected_ss, max_ss = (
        mean * (1 - mean) * (F.sum(x) - F.sum(x * weight) / total)
        for x in (discount, weight)
    )
    by_parent = children.filter(F.col("n") > 0).groupBy(parent_col)
    moments = by_parent.agg(
        (observed_ss - expected_ss).alias("excess"),
        (max_ss - expected_ss).alias("room"),
        F.try_divide(2 * expected_ss * expected_ss, F.count("*") - 1).alias("variance"),
    )
    excess, max_excess, variance = moments.agg(
        F.sum("excess"), F.sum("room"), F.sum("variance")
    ).first()
    if max_excess is None or max_excess < 1:
        return default_strength
    # With few labels, the observed sum of squares can fall below that expected from sampling noise. Use the mean
    # of the excess under a normal truncated at zero, so that siblings are not treated as having identical rates.
    z = max(excess / variance**0.5, -5.0)
    excess = variance**0.5 * (z + NormalDist().pdf(z) / NormalDist().cdf(z))
    return min(max(max_excess / excess - 1, min_strength), max_strength)


def _discount_factor(strength: float) -> Column:
    """Return the weight of each of a child's ``n`` labels as evidence for its parent's rate."""
    return (strength + 1) / (strength + F.greatest("n", F.lit(1)))


def _with_domain_and_suffix(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``domain`` and ``suffix``. An IP address is its own domain, and all IP addresses share one suffix."""
    site = F.col("site")
    domain = F.substring_index(site, ".", -2)
    suffix = F.substring_index(site, ".", -1)
    for n_labels in sorted({entry.count(".") + 1 for entry in suffixes}):
        candidate = F.substring_index(site, ".", -n_labels)
        is_public_suffix = candidate.isin(
            [entry for entry in suffixes if entry.count(".") + 1 == n_labels]
        )
        domain = F.when(
            is_public_suffix, F.substring_index(site, ".", -n_labels - 1)
        ).otherwise(domain)
        suffix = F.when(is_public_suffix, candidate).otherwise(suffix)
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])$")
    return sites.withColumns(
        {
            "domain": F.when(is_ip_address, site).otherwise(domain),
            "suffix": F.when(is_ip_address, "[address]").otherwise(suffix),
            "everything": F.lit(0),
        }
    )


def _url_part(group: int) -> Column:
    return F.coalesce(
        F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", group), F.lit("")
    )


def _host() -> Column:
    return F.translate(_url_part(1), string.ascii_uppercase, string.ascii_lowercase)


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot, so that variants of a host share one reputation."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host = F.col("host")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
