"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tests.helpers import assert_tables_equal, multiset, rows
from tests.llm.corpora import (
    ascii_lower,
    assert_extras_unchanged,
    make_documents,
    run_duckdb_on_documents,
    edge_case_rows,
    random_text,
    words,
)
from tracklake.llm.duckdb_sql import NEAR_DUPLICATES_SQL
from tracklake.llm.minhash import SimilarityConfig
from tracklake.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tracklake.llm.queries import near_duplicates


def brute_force(texts, similarity):
    width, shingle_sets = similarity.shingle_words, []
    for tokens in (words(ascii_lower(text)) for text in texts):
        shingle_sets.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, 1))
                if tokens
            }
        )
    components = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            components[i] != components[j]
            and left
            and 100 * len(left & right) >= similarity.percent * len(left | right)
        ):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return multiset(
        *(
            (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
            for doc_id, component in enumerate(components)
        )
    )


def make_near_duplicates(count, seed):
    """Generate variants by changing a few words of earlier texts, so similarities fall on both sides of a threshold."""
    rng = random.Random(seed)
    variants = [random_text(120, seed).split()]
    for _ in range(count):
        variant = list(rng.choice(variants[: len(variants) // 3 + 1]))
        for _ in range(rng.randint(0, 5)):
            variant[rng.randrange(len(variant))] = random_text(1, rng.random())
        variants.append(variant)
    return [" ".join(variant) for variant in variants]


@pytest.mark.parametrize(
    ("similarity", "block"),
    [
        (SimilarityConfig(3, 85), 250),
        (SimilarityConfig(3, 85), 8),
        (SimilarityConfig(), 20),
    ],
)
def test_groups_match_brute_force_across_block_sizes(spark, similarity, block):
    short_texts = ["a b", "A\tB", "a", "b a", "É a", "é a", "a b c", "", ""]
    texts = [*make_near_duplicates(200, 1), *make_near_duplicates(30, 2), *short_texts]
    random.Random(3).shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents(spark, enumerate(texts)), similarity, block
    )
    assert rows(groups_df) == brute_force(texts, similarity)


def test_groups_are_unchanged_after_worker_loss(spark, losing_workers):
    texts = make_near_duplicates(100, 4)
    assert rows(
        near_duplicate_groups(make_documents(spark, enumerate(texts)))
    ) == brute_force(texts, SimilarityConfig())


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for pair in range(150):
        tokens = [f"{pair}-{index}" for index in range(102)]
        texts += [" ".join(tokens), " ".join(tokens[: 87 - pair % 2])]
    groups_df = near_duplicate_groups(
        make_documents(spark, enumerate(texts)), SimilarityConfig(3, 85)
    )
    assert rows(groups_df.where("NOT kept"), "doc_id") == multiset(
        *((4 * pair + 1,) for pair in range(75))
    )


def test_large_group_of_exact_and_near_duplicates_forms_one_component(
    spark, as_if_large
):
    base_text = random_text(100, "hot")
    docs_df = make_documents(
        spark,
        [
            (n, [base_text, f"{base_text} {n}", random_text(30, n)][n % 3])
            for n in range(4500)
        ],
    )
    sizes_df = near_duplicate_groups(docs_df).groupBy("component_id").count()
    assert rows(sizes_df.where("count > 1")) == multiset((0, 3000))


def test_drops_only_duplicates_from_edge_case_rows(spark):
    null_id_duplicate = (None, random_text(60, "one").upper().replace("É", "é"))
    deduped_df = drop_near_duplicates(
        make_documents(spark, [*edge_case_rows(), null_id_duplicate])
    )
    assert rows(deduped_df, "doc_id", "text") == multiset(*set(edge_case_rows()))
    assert_extras_unchanged(deduped_df)


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_report_matches_duckdb(spark, medium_dir):
    assert_tables_equal(
        near_duplicates(spark, medium_dir).toArrow(),
        run_duckdb_on_documents(medium_dir, NEAR_DUPLICATES_SQL),
    )
