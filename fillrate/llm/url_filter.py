"""URL filtering with rules and trust propagation on the host graph, using only DataFrame functions.

Rules classify the pages they match and seed two personalised PageRanks. Trust propagates forward
along links from allowed hosts, since good sites rarely link to bad ones. Distrust propagates
backward from blocked hosts, since sites that link to a bad site tend to be bad. Pages that match no
rule are classified by the two ranks of their host.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    translate,
    when,
)

from fillrate.toolkit.joins import broadcast_if_small, lookup_join, union_by_name
from fillrate.toolkit.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for rank propagation and the blocking threshold.

    Each host is seeded with the fraction of its pages that rules allow or block, so ranks do not
    shrink as the graph grows. Each hop propagates the incoming rank scaled by ``damping``, until at
    most ``tolerance`` of the seed rank is still propagating. A host is blocked if its distrust is
    at least ``block_at`` and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    block_at: float = 0.5

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "damping must lie in [0, 1), and tolerance must be positive."
            )


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.
    ``pages`` must have ``page_id``, ``url`` and ``html``; other columns are ignored. A URL that is
    null or lacks ``://`` gets an empty host and path and is allowed, as are hosts with no rank.
    Null HTML yields no links. Duplicate rows and null ids are classified like any other row.
    """
    rule_results = materialize(apply_rules(pages, rules))
    seeds = rule_results.groupBy("host").agg(
        (count_if(col("verdict") == ALLOW) / count("*")).alias("trust"),
        (count_if(col("verdict") == BLOCK) / count("*")).alias("distrust"),
    )
    ranks = compute_host_ranks(extract_host_links(pages), seeds, config)
    ranked_pages = lookup_join(rule_results, broadcast_if_small(ranks), "host").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (col("distrust") >= config.block_at) & (
        col("distrust") > col("trust")
    )
    rank_verdict = when(is_distrusted, BLOCK).otherwise(ALLOW)
    return ranked_pages.withColumn("verdict", coalesce("verdict", rank_verdict))


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, and the longest matching ``rule`` and ``verdict``.

    The last two are null if no rule matches. Block rules win ties between rules of equal length.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    parsed_urls = pages.select(
        "page_id", _page_host().alias("host"), _url_part(2).alias("path")
    )
    return parsed_urls.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``source`` to ``target`` edges between different hosts from anchor tags."""
    linked_hosts = regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1)
    # explode_outer avoids the inferred filter that would make Spark evaluate the regex twice.
    links = pages.select(
        _page_host().alias("source"), explode_outer(linked_hosts).alias("target")
    )
    links = links.withColumn("target", _ascii_lower(col("target")))
    return links.where("source != '' AND source != target").distinct()


def compute_host_ranks(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for the hosts reached from ``seeds``.

    Ranks are sums over walks of all lengths. Each hop propagates only the rank received in the
    previous hop and is materialized, so query plans stay short and losing an executor recomputes at
    most one hop. Rank is not redistributed from dangling nodes, which differs from the usual
    teleport to the seeds only by a scale factor.
    """
    edges = materialize(links).selectExpr(
        "stack(2, 'trust', source, target, 'distrust', target, source) AS (kind, host, receiver)"
    )
    out_degrees = materialize(
        edges.groupBy("kind", "host").agg(count("*").alias("receivers"))
    )
    seed_ranks = seeds.unpivot("host", ["trust", "distrust"], "kind", "rank").where(
        "rank > 0"
    )
    hops = [materialize(seed_ranks)]
    residuals = seed_totals = _sum_rank_by_kind(hops[0])
    while any(
        rank > config.tolerance * seed_totals[kind] for kind, rank in residuals.items()
    ):
        rank_per_edge = config.damping * col("rank") / col("receivers")
        outgoing_ranks = (
            hops[-1]
            .join(out_degrees, ["kind", "host"])
            .withColumn("rank", rank_per_edge)
        )
        contributions = lookup_join(edges, outgoing_ranks, "kind", "host", how="inner")
        by_receiver = contributions.groupBy("kind", col("receiver").alias("host"))
        hops.append(materialize(by_receiver.agg(F.sum("rank").alias("rank"))))
        residuals = _sum_rank_by_kind(hops[-1])
    return (
        union_by_name(hops)
        .groupBy("host")
        .agg(
            expr("sum(if(kind = 'trust', rank, 0))").alias("trust"),
            expr("sum(if(kind = 'distrust', rank, 0))").alias("distrust"),
        )
    )


def _sum_rank_by_kind(hop: DataFrame) -> dict[str, float]:
    return dict(hop.groupBy("kind").sum("rank").collect())


def _page_host() -> Column:
    return _ascii_lower(_url_part(1))


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
