"""Test the Jaccard join and connected components against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from fillrate.llm.components import connected_components
from fillrate.llm.jaccard_join import JaccardJoin, SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
    split_words,
)


def make_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[i : i + width]) for i in starts}


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_overlapping_corpus(seed):
    """Generate a near-duplicate cluster, an edit chain, and texts sharing a passage or tiny vocabulary."""
    rng = random.Random(seed)

    def apply_random_edits(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            i = rng.randrange(len(words))
            words[i : i + rng.randint(0, 1)] = generate_random_text(
                rng, rng.randint(0, 1)
            ).split()
        return " ".join(words)

    base = generate_random_text(rng, 120)
    passage = generate_random_text(rng, 60)
    chain = [generate_random_text(rng, 80)]
    for _ in range(30):
        chain.append(apply_random_edits(chain[-1], 1))
    texts = [
        *(apply_random_edits(base, rng.randint(0, 4)) for _ in range(90)),
        *chain,
        *(
            f"{passage} {generate_random_text(rng, rng.randint(1, 30))}"
            for _ in range(40)
        ),
        *(" ".join(rng.choices("abC", k=rng.randint(1, 60))) for _ in range(60)),
        *[base.upper(), "É", "é", "ONE", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 90),
        SimilarityConfig(5, 80, fragments=3, tile=7),
        SimilarityConfig(1, 50, fragments=1),
    ],
    ids=lambda config: f"{config.width} words, {config.percent}%",
)
def test_links_counts_and_components_match_brute_force(spark, similarity):
    texts = make_overlapping_corpus(similarity.width)
    shingles = [make_shingles(text, similarity.width) for text in texts]
    expected_links = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= similarity.percent * len(shingles[a] | shingles[b])
    }
    join = JaccardJoin(documents(spark, texts), similarity)

    labels = label_connected_components(range(len(shingles)), expected_links)
    assert sorted(join.components().collect()) == [
        (doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in labels
    ]
    canonical_ids = {
        doc_id
        for doc_id, doc_shingles in enumerate(shingles)
        if shingles.index(doc_shingles) == doc_id
    }
    canonical_links = {
        pair: jaccard
        for pair, jaccard in expected_links.items()
        if set(pair) <= canonical_ids
    }
    assert {row[:2]: row.jaccard for row in join.links.collect()} == canonical_links
    degrees = Counter(doc_id for pair in expected_links for doc_id in pair)
    assert dict(join.link_counts().collect()) == {
        doc_id: degrees[doc_id] for doc_id in labels
    }


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_range_text(start, end):
        return " ".join(map(str, range(start, end)))

    texts = [
        make_range_text(0, 10),
        make_range_text(0, 9),
        make_range_text(100, 200),
        make_range_text(100, 189),
    ]
    texts += [
        make_range_text(1000, 201_000),
        make_range_text(1000, 181_000),
        make_range_text(1000, 162_999),
    ]
    join = JaccardJoin(documents(spark, texts), SimilarityConfig(width=1, percent=90))
    rows = sorted(join.components().collect())
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 4, 4, 6]


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    text = generate_random_text(random.Random(1), 100)
    texts = [text, text, f"{text} more", None, None, text]
    docs = documents(spark, texts, doc_id=[5, 5, 2, 3, 4, None])
    docs = with_conflicting_columns(docs, "size", "grams", "component_id", "leader")
    deduplicated_df = JaccardJoin(docs).one_per_component()
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.collect()) == sorted(
        docs.where("doc_id < 5").collect()
    )


def test_empty_corpus_has_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_components_are_merged_across_tasks(build):
    rng = random.Random(0)
    path = rng.sample(range(-500, 500), 120)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(990, 1060)),
        (2000, 2000),
    ]
    edges += [(rng.randrange(3000, 3100), rng.randrange(3000, 3100)) for _ in range(60)]
    components_df = connected_components(
        build.table("a BIGINT, b BIGINT", *edges), edges_per_task=40
    )
    labels = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(components_df.collect()) == sorted(labels.items())
