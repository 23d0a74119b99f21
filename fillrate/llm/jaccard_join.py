"""Exact Jaccard self-join on word n-grams using vertical partitioning (Rong et al., 2017).

N-grams are sorted in a global order, rarest first. Pivots divide that order into equally loaded
fragments, which splits each set into segments. A pair's overlap is computed per fragment and then
summed to decide whether the pair is linked. Candidate pairs are pruned with lossless filters:

* Documents with identical sets are collapsed to one representative, the leader.
* Documents with too many unique n-grams cannot reach the threshold and are skipped.
* Prefix and positional filters require a shared prefix n-gram with enough n-grams after it.

N-grams are compared as 58-bit hashes, and whole sets as 128-bit digests.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    max_by,
    min_by,
    posexplode,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fillrate.llm.components import connected_components
from fillrate.llm.frames import deduplicate_by_id, with_group_leader, exclude_doc_ids
from fillrate.llm.shingles import GRAM_BITS, shingle_sets
from fillrate.toolkit.joins import broadcast_if_small, lookup_join, with_keys_of
from fillrate.toolkit.scratch import materialize

# N-grams in fewer sets than this are treated as equally rare, to keep the frequency table small.
_FREQUENT = 8

# An n-gram's global sort key stores its frequency class in the bits above its hash.
_LAST_CLASS = 2 ** (63 - GRAM_BITS) - 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard join.

    Two sets of ``width``-word n-grams are linked if their intersection is at least ``percent``
    percent of their union. ``fragments`` and ``tile`` (the side length of the tiles used to self-join
    long posting lists) affect only performance.
    """

    width: int = 5
    percent: int = 80
    fragments: int = 8
    tile: int = 512

    def __post_init__(self) -> None:
        if (
            min(self.width, self.fragments, self.tile) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, and percent must lie between 1 and 100."
            )

    def reached_by(self, overlap: Column, total_size: Column) -> Column:
        """Check if ``overlap`` meets the threshold for two sets with a combined ``total_size``."""
        return 100 * overlap >= self.percent * (total_size - overlap)


class JaccardJoin:
    """Lazily evaluated similarity self-join of ``docs``, which has ``doc_id`` and ``text`` columns.

    A text that is null or has no words has an empty set and matches nothing. Rows with a null ID
    are dropped, the rest are deduplicated by ID, and other columns do not affect matching.
    """

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
    ) -> None:
        self._docs = deduplicate_by_id(docs)
        self._similarity = config

    @cached_property
    def members(self) -> DataFrame:
        """One row per document with ``doc_id``, set ``size``, ``leader`` and ``group_size``.

        The leader is the smallest ID with an identical set, and represents its group in ``links``.
        """
        sets = materialize(
            shingle_sets(self._docs, self._similarity.width, share=0).drop("grams")
        )
        group_key = when(col("size") > 0, col("digest")).otherwise(
            col("doc_id").cast("string")
        )
        grouped = with_group_leader(
            sets.withColumn("digest", group_key), ["size", "digest"]
        )
        return materialize(grouped.select("doc_id", "size", "leader", "group_size"))

    @cached_property
    def links(self) -> DataFrame:
        """All linked pairs of leaders, as ``doc_id``, the larger ``other_id`` and ``jaccard``."""
        singletons = self._postings.withColumn("component_id", col("doc_id"))
        return self._linked(self._pairs_across_components(singletons))

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the number of documents it is linked to."""
        edges = self.links.selectExpr(
            "stack(2, doc_id, other_id, other_id, doc_id) AS (leader, doc_id)"
        )
        neighbours = lookup_join(
            edges, self.members.select("doc_id", "group_size"), "doc_id"
        )
        external_counts = neighbours.groupBy("leader").agg(
            F.sum("group_size").alias("outside")
        )
        return lookup_join(
            self.members, broadcast_if_small(external_counts), "leader"
        ).selectExpr("doc_id", "group_size - 1 + nvl(outside, 0) AS n_links")

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest connected ID.

        This avoids enumerating the quadratic number of links within a near-duplicate cluster. Sets
        are first compared with two hubs per posting list, which connects most of each cluster. All
        pairs that could still merge two components are then compared, so the result is exact.
        """
        hub_components = connected_components(
            self._linked(self._pairs_with_hubs()).drop("jaccard")
        )
        postings = lookup_join(self._postings, hub_components, "doc_id").withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )
        cross_edges = self._linked(self._pairs_across_components(postings)).drop(
            "jaccard"
        )
        merged = connected_components(
            hub_components.union(cross_edges)
        ).withColumnRenamed("doc_id", "leader")
        return lookup_join(
            self.members, broadcast_if_small(merged), "leader"
        ).selectExpr(
            "doc_id", "size AS n_shingles", "nvl(component_id, leader) AS component_id"
        )

    def one_per_component(self) -> DataFrame:
        """Return the row with the smallest ID in each component, with all columns unchanged."""
        return exclude_doc_ids(
            self._docs, self.components().where("doc_id != component_id")
        )

    def _possible_leaders(self) -> DataFrame:
        """Return the IDs of leaders that could still reach the similarity threshold.

        A linked set shares at least ``percent`` percent of its n-grams, so a set is pruned if more
        than the remainder appear in no other document. For most sets, scanning a prefix of the hash
        range finds enough unique n-grams.
        """
        percent = self._similarity.percent
        sets = shingle_sets(
            self._docs, self._similarity.width, min((102 - percent) / 60, 1)
        )
        by_gram = sets.select("doc_id", explode("grams").alias("gram")).groupBy("gram")
        unique_grams = by_gram.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n")
        ).where("n = 1")
        unique_counts = unique_grams.groupBy("doc_id").agg(count("*").alias("own"))
        leaders = self.members.where("doc_id = leader AND size > 0").join(
            unique_counts, "doc_id", "left"
        )
        return leaders.where(f"100 * (size - nvl(own, 0)) >= {percent} * size").select(
            "doc_id"
        )

    @cached_property
    def _ordered(self) -> DataFrame:
        """``doc_id``, ``size`` and ``grams``, with n-grams encoded as ascending global sort keys."""
        leaders = broadcast_if_small(self._possible_leaders())
        leader_docs = self._docs.join(leaders, "doc_id", "left_semi")
        sets = materialize(
            shingle_sets(leader_docs, self._similarity.width).drop("digest")
        )
        grams = sets.select("doc_id", explode("grams").alias("gram"))
        frequency_class = least(floor(log2("count")), lit(_LAST_CLASS))
        frequent = (
            grams.groupBy("gram")
            .count()
            .where(col("count") >= _FREQUENT)
            .select(
                "gram",
                (shiftleft(frequency_class, GRAM_BITS) + col("gram")).alias("place"),
            )
        )
        frequent_by_doc = lookup_join(
            grams, broadcast_if_small(frequent), "gram", how="inner"
        ).groupBy("doc_id")
        doc_keys = frequent_by_doc.agg(
            sort_array(collect_list("place")).alias("places")
        )
        frequent_keys = coalesce("places", array())
        rare = array_except(
            "grams", transform(frequent_keys, lambda key: key % 2**GRAM_BITS)
        )
        ordered = sets.join(doc_keys, "doc_id", "left").withColumn(
            "grams", concat(rare, frequent_keys)
        )
        return materialize(ordered.drop("places"))

    @cached_property
    def _postings(self) -> DataFrame:
        """Inverted index of prefix n-grams, where ``rest`` counts the n-grams from that one onward.

        The prefix holds every n-gram that can be a linked pair's first shared one. At that n-gram,
        the smaller set has enough remaining to match a set of its own size. A posting is kept only
        if its list has other entries and it could match the smallest such set in the list.
        """
        prefix = f"slice(grams, 1, size * {100 - self._similarity.percent} DIV 100 + 1)"
        postings = self._ordered.selectExpr(
            "*", f"posexplode({prefix}) AS (before, gram)"
        )
        postings = postings.selectExpr(
            "gram", "doc_id", "size", "size - before AS rest"
        )
        meets_threshold = self._similarity.reached_by
        size = col("size")
        remaining = col("rest")
        min_sizes = postings.groupBy("gram").agg(
            when(
                count("*") > 1, F.min(when(meets_threshold(remaining, 2 * size), size))
            ).alias("smallest")
        )
        shared = lookup_join(postings, min_sizes.dropna(), "gram", how="inner")
        return materialize(
            shared.where(meets_threshold(remaining, size + col("smallest"))).drop(
                "smallest"
            )
        )

    @cached_property
    def _pivots(self) -> list[int]:
        """Fragment boundaries: quantiles of the global order, weighted by n-gram frequency."""
        fragments = self._similarity.fragments
        grams = self._ordered.select(explode("grams").alias("gram"))
        quantiles = grams.approxQuantile(
            "gram", [n / fragments for n in range(fragments)], 0.01
        )[1:]
        return sorted({0, *map(int, quantiles), (_LAST_CLASS + 1) << GRAM_BITS})

    def _pairs_with_hubs(self) -> DataFrame:
        """Pair each posting with its list's hubs: the highest ``rest / size`` and a hash-based pick."""
        posting = struct("doc_id", "size", "rest")
        list_stats = self._postings.groupBy("gram").agg(
            min_by(posting, struct(-col("rest") / col("size"), "doc_id")).alias(
                "central"
            ),
            min_by(posting, xxhash64("doc_id")).alias("drawn"),
            count("*").alias("n"),
        )
        hubs = list_stats.where("n > 1").selectExpr(
            "gram", "array_distinct(array(central, drawn)) AS hubs"
        )
        posting_pairs = lookup_join(self._postings, hubs, "gram", how="inner").select(
            "*", inline("hubs").alias("other_id", "other_size", "other_rest")
        )
        return self._candidates(posting_pairs.where("doc_id != other_id"))

    def _pairs_across_components(self, postings: DataFrame) -> DataFrame:
        """Return candidate pairs that share a posting list but belong to different components.

        Only sets outside a list's largest component are on the probe side, so that component is
        never compared with itself. Long lists are split into tiles, each with its own join key.
        """
        list_stats = (
            postings.groupBy("gram", "component_id")
            .count()
            .groupBy("gram")
            .agg(
                max_by("component_id", "count").alias("largest"),
                ceil((F.sum("count") - F.max("count")) / self._similarity.tile).alias(
                    "rows"
                ),
                ceil(F.sum("count") / self._similarity.tile).alias("columns"),
            )
        )
        multi_component = materialize(
            lookup_join(postings, list_stats.where("rows > 0"), "gram", how="inner")
        )
        probes = multi_component.where("component_id != largest").selectExpr(
            "*",
            "pmod(xxhash64(doc_id), rows) AS i",
            "explode(sequence(0, columns - 1)) AS j",
        )
        targets = multi_component.selectExpr(
            "gram",
            "doc_id AS other_id",
            *(f"{name} AS other_{name}" for name in ("size", "rest", "component_id")),
            "explode(sequence(0, rows - 1)) AS i",
            "pmod(xxhash64(doc_id), columns) AS j",
        )
        posting_pairs = probes.join(targets, ["gram", "i", "j"])
        return self._candidates(
            posting_pairs.where(
                "other_component_id = largest OR component_id < other_component_id"
            )
        )

    def _candidates(self, posting_pairs: DataFrame) -> DataFrame:
        """Apply the positional filter and return the distinct document pairs that pass it."""
        total_size = col("size") + col("other_size")
        filtered = posting_pairs.where(
            self._similarity.reached_by(least("rest", "other_rest"), total_size)
        )
        pairs = filtered.select(
            least("doc_id", "other_id").alias("doc_id"),
            greatest("doc_id", "other_id").alias("other_id"),
            total_size.alias("sizes"),
        )
        return materialize(pairs.distinct())

    def _linked(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        segment_exprs = [
            f"filter(grams, g -> g >= {a}L AND g < {b}L)"
            for a, b in pairwise(self._pivots)
        ]
        pair_fragments = pairs.withColumn(
            "fragment", explode(lit(list(range(len(segment_exprs)))))
        )
        for id_col, segment_col in (
            ("other_id", "other_segment"),
            ("doc_id", "segment"),
        ):
            sets = with_keys_of(
                self._ordered.withColumnRenamed("doc_id", id_col), pairs, id_col
            )
            segments = posexplode(array(*map(expr, segment_exprs))).alias(
                "fragment", segment_col
            )
            pair_fragments = pair_fragments.join(
                sets.select(id_col, segments), [id_col, "fragment"]
            )
        partial_overlap = F.size(array_intersect("segment", "other_segment"))
        overlaps = pair_fragments.groupBy("doc_id", "other_id", "sizes").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        linked = overlaps.where(
            self._similarity.reached_by(col("overlap"), col("sizes"))
        )
        return materialize(
            linked.selectExpr(
                "doc_id", "other_id", "overlap / (sizes - overlap) AS jaccard"
            )
        )
