import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom.llm.queries import URL_RULES
from meterloom.llm.url_filters import (
    beta_lower_bound,
    classify_urls,
    compute_site_reputations,
)
from tests.compare import rows
from tests.llm.corpora import with_conflicting_columns


def run_url_filters(spark, urls, outcomes=(), rules=URL_RULES):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    )
    outcomes = with_conflicting_columns(
        spark.createDataFrame(outcomes, "url string, is_bad boolean")
    )
    return classify_urls(pages_df, outcomes, rules)


def make_labelled_urls(host, n_bad, n_good):
    return [(f"http://{host}/", is_bad) for is_bad in [True] * n_bad + [False] * n_good]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/x?a=/#b",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://telecom/de/", "telecom", "/de/", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (
            "x://É.com/fr/y://b.com/de/",
            "É.com",
            "/fr/y://b.com/de/",
            "com/fr/",
            "allow",
        ),
        (
            "://a.com/de/" + "x" * 100_000,
            "a.com",
            "/de/" + "x" * 100_000,
            "com/de/",
            "block",
        ),
        ("a.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    results = rows(
        run_url_filters(spark, [url for url, *_ in cases]),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[1:] for row in results] == [case[1:] for case in cases]


def test_hosts_inherit_domain_reputation_only_when_labels_are_sparse(spark):
    # All hostnames in this test are fictional.
    outcomes = [
        row
        for d in range(12)
        for h in range(3)
        for row in make_labelled_urls(f"h{h}.fine{d}.co.uk", 1 + h, 20)
    ]
    outcomes += [
        row for h in range(14) for row in make_labelled_urls(f"h{h}.junk.co.uk", 19, 1)
    ]
    outcomes += make_labelled_urls("unlucky.fine0.co.uk", 3, 0) + make_labelled_urls(
        "young.junk.co.uk", 3, 0
    )
    outcomes += make_labelled_urls("honest.junk.co.uk", 2, 60)
    outcomes += make_labelled_urls("huge.fine1.co.uk", 2000, 20) + [
        (None, True),
        ("http://honest.junk.co.uk/", None),
    ]
    expected_verdicts = {
        "http://h0.junk.co.uk/": "block",
        "http://user@H0.junk.co.uk.:8080/": "block",
        "http://young.junk.co.uk/": "block",
        "http://honest.junk.co.uk/": "allow",
        "http://unlucky.fine0.co.uk/": "allow",
        "http://huge.fine1.co.uk/": "block",
        "http://unseen.fine1.co.uk/": "allow",
        "http://unseen.co.uk/": "allow",
        "http://192.0.2.1/": "allow",
    }
    classified_df = run_url_filters(
        spark, [*expected_verdicts, "http://unseen.junk.co.uk/"], outcomes, ()
    )
    *results, unseen_host_row = rows(classified_df, "page_id", "verdict", "bad_rate")
    assert [verdict for _, verdict, _ in results] == list(expected_verdicts.values())
    # One of the domain's 16 labelled hosts is good, so the unseen host is likely bad but below the 95% confidence threshold.
    assert unseen_host_row[1] == "allow" and unseen_host_row[2] > 0.8


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    raw_rates = {}
    observations = []
    for domain, domain_rate in enumerate(rng.beta(2, 4, 30)):
        for host, rate in enumerate(
            rng.beta(30 * domain_rate, 30 * (1 - domain_rate), 8)
        ):
            site, outcomes = f"h{host}.d{domain}.example", rng.random(6) < rate
            true_rates[site], raw_rates[site] = rate, outcomes.mean()
            observations += [(site, is_bad) for is_bad in outcomes.tolist()]
    reputations = rows(
        compute_site_reputations(
            spark.createDataFrame(observations, "site string, is_bad boolean")
        )
    )
    assert (
        sum((rate - true_rates[site]) ** 2 for site, rate, _ in reputations)
        < sum((raw_rates[s] - true_rates[s]) ** 2 for s in raw_rates) / 2
    )
    assert (
        0.88
        < np.mean(
            [true_rates[site] > lower_bound for site, _, lower_bound in reputations]
        )
        < 0.995
    )


def test_lower_bound_approximates_beta_quantile(spark):
    shape_params = [
        (1.0, 1.0),
        (2.0, 9.0),
        (9.0, 2.0),
        (40.0, 25.0),
        (3000.0, 7000.0),
        (0.001, 5.0),
    ]
    params_df = spark.createDataFrame(shape_params, "a double, b double")
    for a, b, lower_bound in params_df.select(
        "*", beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    ).collect():
        error = (
            np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05)
            - lower_bound
        )
        assert -0.005 < error < (0.011 if a == 1 else 0.005)


@pytest.mark.parametrize(
    "table", [[], [(None, "x://org/"), (1, "x://org/"), (1, "x://org/")]]
)
def test_classifies_every_row_including_null_and_duplicate_ids(spark, table):
    pages_df = spark.createDataFrame(table, "page_id bigint, url string")
    classified_df = classify_urls(
        pages_df, pages_df.withColumn("is_bad", F.lit(True)), URL_RULES
    )
    assert rows(classified_df, "page_id", "verdict") == [
        (page_id, "allow") for page_id, _ in table
    ]
