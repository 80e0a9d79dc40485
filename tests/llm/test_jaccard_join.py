"""Test the Jaccard similarity join and its supporting algorithms against brute-force reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from riskloom.llm import queries
from riskloom.llm.components import connected_components
from riskloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from riskloom.llm.lsh_forest import LSHForest
from tests.llm.support import generate_text, table, generate_words
from tests.support import collect_sorted_rows, session_setting


def find_connected_components(nodes, adjacency):
    component_ids = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack.extend(adjacency[node])
    return component_ids


def brute_force_jaccard_join(rows):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").split()
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        }
    adjacency = {
        a: [
            b
            for b, y in shingles.items()
            if a != b and 5 * len(x & y) >= 4 * len(x | y)
        ]
        for a, x in shingles.items()
    }
    component_ids = find_connected_components(shingles, adjacency)
    return [
        (
            a,
            component_ids[a],
            len(adjacency[a]),
            sum(shingles[a] == shingles[b] for b in adjacency[a]),
        )
        for a in sorted(shingles)
    ]


def generate_near_duplicate(seed, num_words, num_edits, rng):
    words = generate_words(seed, num_words)
    for index in rng.sample(range(num_words), num_edits):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


def test_join_handles_clusters_chains_and_boilerplate_across_blocks(spark):
    rng = random.Random(0)
    chain_words = generate_words("chain", 400)
    texts = [generate_near_duplicate("big", 120, n % 4, rng) for n in range(150)]
    texts += [generate_near_duplicate(n // 3, 80, n % 3, rng) for n in range(90)]
    texts += [" ".join(chain_words[n : n + 100]) for n in range(0, 300, 10)]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(1000 + n // 2, 25)} {n}"
        for n in range(120)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "20"):
        assert collect_sorted_rows(
            jaccard_join(table(spark, rows), texts_per_block=16).drop("text_hash")
        ) == brute_force_jaccard_join(rows)


def test_join_matches_pairs_at_threshold_but_not_below(spark):
    length_pairs = [(44, 54), (43, 54)] * 300
    texts = [
        " ".join(f"w{pair_id}-{n}" for n in range(length))
        for pair_id, length_pair in enumerate(length_pairs)
        for length in length_pair
    ]
    result_df = jaccard_join(table(spark, enumerate(texts))).orderBy("doc_id")
    assert [row.n_links for row in result_df.collect()] == [1, 1, 0, 0] * 300


def test_prefixes_shorten_until_theoretical_and_probe_recall_meet_target():
    loose_lengths = LSHForest(target_recall=0.9999).prefix_lengths({})
    strict_lengths = LSHForest().prefix_lengths({0: 10})
    assert 32 * 7 > loose_lengths.sum() > strict_lengths.sum()
    assert np.prod(1 - 0.8**strict_lengths) <= 1e-5
    assert LSHForest().prefix_lengths({0: 10, 100: 1}).sum() == 32 * 7 - 100
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(trees=2).prefix_lengths({})


def test_probe_collision_rate_matches_theoretical_probability():
    texts = pa.array(
        [" ".join(f"w{doc_id}-{n}" for n in range(54)) for doc_id in range(3000)]
    )
    probe_steps = LSHForest(trees=4).sketch(texts).field("probe_step").to_numpy()
    for step, depth in ((0, 7), (4, 6), (8, 5)):
        assert np.mean(probe_steps <= step) == pytest.approx(
            1 - (1 - 0.8**depth) ** 4, abs=0.03
        )


def test_connected_components_handles_star_chain_and_random_graphs_across_tasks(spark):
    rng = random.Random(1)
    edges = (
        [(-1, -n) for n in range(2, 200)]
        + [(n, n + 1) for n in range(200)]
        + [(5, 5), (1, 0)]
    )
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(200)]
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    edges_df = table(spark, edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))
    roots = dict(connected_components(edges_df, 60).collect())
    expected = find_connected_components(adjacency, adjacency)
    assert {node: expected[root] for node, root in roots.items()} == expected
    assert len(set(roots.values())) == len(set(expected.values()))


def test_join_and_deduplication_handle_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (5, "a  b\n"),
        (6, "a"),
        (7, long_text),
        (8, f"{long_text} more"),
    ]
    rows.append((9, "c"))
    docs_df = table(spark, [*rows, (9, "c"), (None, "a b"), (None, "a b")])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["class_id", "text_hash", "node"], lit("extra"))
    )
    assert collect_sorted_rows(
        jaccard_join(docs_df).drop("text_hash")
    ) == brute_force_jaccard_join(rows)
    deduplicated_df = drop_near_duplicates(
        docs_df.union(
            docs_df.where("doc_id = 6").withColumn("text", lit("another text"))
        )
    )
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text_hash")) == [
        (n, "extra") for n in (None, None, 1, 4, 6, 7, 9)
    ]
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_cluster_near_duplicates_matches_brute_force(spark, tiny_folder):
    docs = pq.read_table(f"{tiny_folder}/documents.parquet").to_pydict()
    assert collect_sorted_rows(
        queries.cluster_near_duplicates(spark, tiny_folder)
    ) == brute_force_jaccard_join(zip(docs["doc_id"], docs["text"]))
