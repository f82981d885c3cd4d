"""Tests for the Jaccard join, checking connected components and link counts against a brute-force reference."""

import random
from collections import Counter

import pytest

from rosterdock.llm import token_groups
from rosterdock.llm.jaccard_join import drop_near_duplicates, jaccard_join
from rosterdock.llm.private_shingles import count_private_shingles
from tests.helpers import executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    long_text,
    generate_prose,
    word_shingles,
    table,
    with_duplicates_and_conflicting_columns,
)


def brute_force_jaccard_clusters(texts, min_percent, width):
    shingle_sets = [word_shingles(text, width) for text in texts]
    components, n_links = list(range(len(shingle_sets))), Counter()
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if (overlap := len(a & b)) and 100 * overlap >= min_percent * (
                len(a) + len(b) - overlap
            ):
                n_links.update((i, j))
                min_id, max_id = sorted((components[i], components[j]))
                components = [
                    min_id if component == max_id else component
                    for component in components
                ]
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], n_links[doc_id])
        for doc_id in range(len(shingle_sets))
    ]


def generate_near_duplicate_texts():
    """Generate borderline near-duplicates, chained sliding windows, texts dominated by one passage, and edge cases."""
    rng = random.Random(8)

    def replace_random_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return " ".join(
            f"x{rng.randrange(9)}" if i in positions else word
            for i, word in enumerate(words)
        )

    base_words = generate_prose(rng, 120).split()
    chain_words = generate_prose(rng, 400).split()
    shared_passage = generate_prose(rng, 60)
    texts = [replace_random_words(base_words, rng.randrange(5)) for _ in range(150)]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 300, 10)]
    texts += [
        f"{shared_passage} {generate_prose(rng, rng.randrange(20))}" for _ in range(80)
    ]
    texts += [
        replace_random_words(words, k)
        for words in [generate_prose(rng, 50).split() for _ in range(40)]
        for k in (0, 1, 2)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "TWO words", "äöü", "ÄÖÜ"]
    texts += [long_text(30_000), long_text(30_000)[9000:]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("min_percent", "width", "count_links", "group_load"),
    [
        (80, 5, True, 2**18),
        (80, 5, True, 2000),
        (50, 2, True, 600),
        (80, 5, False, 1100),
    ],
)
def test_join_matches_brute_force(spark, min_percent, width, count_links, group_load):
    texts = generate_near_duplicate_texts()
    result_df = jaccard_join(
        documents(spark, texts), min_percent, width, count_links, group_load
    )
    expected = [
        row[: 3 + count_links]
        for row in brute_force_jaccard_clusters(texts, min_percent, width)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_large_cluster_needs_linear_number_of_comparisons(spark, monkeypatch):
    input_counts = []
    original_open_groups = token_groups.open_groups

    def spy_open_groups(groups, pairs, min_percent):
        input_counts.append((groups.count(), pairs.count()))
        return original_open_groups(groups, pairs, min_percent)

    monkeypatch.setattr(token_groups, "open_groups", spy_open_groups)
    words = generate_prose(random.Random(14), 200).split()
    texts = [
        " ".join([*words[: n % 200], f"x{n}", *words[n % 200 + 1 :]])
        for n in range(3000)
    ]
    result_df = jaccard_join(
        documents(spark, texts), count_links=False, group_load=10_000
    )
    assert result_df.filter("component_id = 0").count() == 3000
    (n_groups, first_pass_pairs), (_, second_pass_pairs) = input_counts
    assert n_groups > 150 and first_pass_pairs < 2 * n_groups and second_pass_pairs == 0


def test_private_shingles_are_counted_across_batches(spark):
    texts = [text for text in generate_near_duplicate_texts() if text]
    doc_frequency = Counter(
        shingle for text in texts for shingle in word_shingles(text)
    )
    expected = [
        sum(doc_frequency[shingle] == 1 for shingle in word_shingles(text))
        for text in texts
    ]
    rows = count_private_shingles(documents(spark, texts), 5, 10**8).collect()
    assert sorted(row.n_private for row in rows) == sorted(expected)


def test_large_cluster_is_split_and_shared_passage_yields_no_candidates(spark):
    shared_tokens = list(range(0, 3000, 100))
    rows = [
        (n, 1, sorted([*shared_tokens, *range(n // 2 + 1, 20_000, 100)]))
        for n in range(80)
    ]
    rows += [(n, 1, [*range(10**6, 10**6 + 50), 10**7 + n]) for n in range(100, 400)]
    token_sets = table(
        spark, rows, "set_id bigint, copies bigint, tokens array<bigint>"
    )
    groups = token_groups.build_groups(
        token_sets.selectExpr("*", "bigint(NULL) AS label"), 51_200
    )
    members = {
        row.group_id: [member.set_id for member in row.members]
        for row in groups.collect()
    }
    pairs = token_groups.find_candidate_pairs(
        token_groups.build_probes(groups, 80), 80
    ).collect()
    assert max(map(len, members.values())) < 150
    assert len(pairs) == 3 and all(
        min(members[group_id]) >= 100 for pair in pairs for group_id in pair
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = "a b c d e f g h i"
    rows = [
        (5, text, "x"),
        (-3, text[:-2], None),
        (9, text[:-4], "x"),
        (None, text, "x"),
        (7, None, "x"),
        (8, "", "x"),
    ]
    docs = with_duplicates_and_conflicting_columns(
        table(spark, [*rows, (4, "p", "x"), (4, "q", "x")]),
        "component_id",
        "row",
        "rank",
        "variant",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert [
        (row["doc_id"], row["rank"]) for row in collect_sorted_by_id(deduplicated_df)
    ] == [(n, "mine") for n in (-3, 4, 7, 8, 9, None, None)]


def test_drops_duplicates_without_shuffling_text(spark, tmp_path):
    documents(spark, ["a b", "c", "A B", None]).write.parquet(f"{tmp_path}/docs")
    deduplicated_df = drop_near_duplicates(spark.read.parquet(f"{tmp_path}/docs"))
    plan = executed_plan(deduplicated_df)
    assert "hashpartitioning" not in plan and plan.count("text:string") == 1
    assert [row["doc_id"] for row in collect_sorted_by_id(deduplicated_df)] == [0, 1, 3]


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
