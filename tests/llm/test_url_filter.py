"""Test URL rules, link extraction and rank propagation. All hosts and pages are synthetic."""

import numpy as np
import pytest

from fillrate.llm.queries import URL_RULES
from fillrate.llm.url_filter import (
    PropagationConfig,
    UrlRule,
    apply_rules,
    extract_host_links,
    compute_host_ranks,
    classify_pages,
)
from tests.builders import index_by
from tests.comparison import capture_executed_plans
from tests.llm.corpus import with_conflicting_columns

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def test_longest_matching_rule_takes_precedence(build):
    cases = {
        "https://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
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
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/fr/a://b\n/": ("net", "/fr/a://b\n/", "net/fr/", "block"),
        "http://a.net/es": ("a.net", "/es", None, None),
        "http://a.com?to=/en/": ("a.com", "", None, None),
        "http://É.com:80/": ("É.com:80", "/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = build.table(
        PAGE_SCHEMA, *((page_id, url, None) for page_id, url in enumerate(cases))
    )
    rows = sorted(apply_rules(pages, URL_RULES).collect())
    assert [row[1:] for row in rows] == list(cases.values())


def test_extracts_only_cross_host_anchor_links(build):
    html = (
        """<a href="/own"><A class=x HREF='HTTP://B.test/p'><a href=//c.test><a href="//b.test">"""
        """<a href="https://a.test/"><img src="http://d.test/"><a data-href="http://e.test/">"""
    )
    pages = build.table(
        PAGE_SCHEMA, (1, "http://a.test/", "<a " * 100_000 + html), (2, None, html)
    )
    assert sorted(extract_host_links(pages).collect()) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]


def test_ranks_match_exact_personalised_pagerank(build):
    rng = np.random.default_rng(0)
    adjacency = (rng.random((12, 12)) < 0.2) & ~np.eye(12, dtype=bool)
    adjacency[1:, 0] = True
    seeds = {"trust": np.eye(12)[3] + np.eye(12)[4] / 2, "distrust": np.eye(12)[0]}
    hosts = [f"h{i}" for i in range(12)]
    edges = ((hosts[a], hosts[b]) for a, b in zip(*np.nonzero(adjacency)))
    ranks = compute_host_ranks(
        build.table("source STRING, target STRING", *edges),
        build.table(
            "host STRING, trust DOUBLE, distrust DOUBLE", *zip(hosts, *seeds.values())
        ),
        PropagationConfig(damping=0.4, tolerance=1e-3),
    )
    ranks = index_by("host", ranks)
    for rank_col, graph in (("trust", adjacency), ("distrust", adjacency.T)):
        transition_matrix = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(12) - 0.4 * transition_matrix.T, seeds[rank_col]
        )
        actual = [ranks[host][rank_col] if host in ranks else 0 for host in hosts]
        assert actual == pytest.approx(expected, abs=1e-3)


def test_unmatched_hosts_are_classified_by_rank_without_python_udfs(spark, build):
    def make_page(host, *targets):
        return f"http://{host}/", "".join(
            f'<a href="http://{target}/">' for target in targets
        )

    sites = [
        make_page("spam.test"),
        make_page("farm.test", "spam.test"),
        make_page("feeder.test", "farm.test"),
        make_page("scam.test"),
        make_page("good.test", "news.test"),
        make_page("www.good.test", "news.test"),
        make_page("news.test", "scam.test"),
        make_page("island.test"),
        (None, None),
    ]
    page_rows = [(page_id, *site) for page_id, site in enumerate(sites)]
    pages = build.table(PAGE_SCHEMA, *page_rows, page_rows[1], (None, *sites[2]))
    pages = with_conflicting_columns(pages, "host", "rule", "verdict", "trust")
    rules = [
        UrlRule("block", "spam.test"),
        UrlRule("block", "scam.test"),
        UrlRule("allow", "good.test"),
    ]
    rows = []
    plans = capture_executed_plans(
        spark, lambda: rows.extend(classify_pages(pages, rules).collect())
    )

    assert len(rows) == 11 and {row.verdict for row in rows} == {"allow", "block"}
    assert {(row.host, row.rule) for row in rows if row.verdict == "block"} == {
        ("spam.test", "spam.test/"),
        ("scam.test", "scam.test/"),
        ("farm.test", None),
        ("feeder.test", None),
    }
    assert "Join" in plans and "Python" not in plans and "InArrow" not in plans


def test_handles_empty_pages_and_rules(build):
    assert classify_pages(build.table(PAGE_SCHEMA), []).collect() == []
