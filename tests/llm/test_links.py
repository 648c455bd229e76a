import random
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rxcadence.llm.links import (
    STAR_SCHEMA,
    DuplicateGroups,
    connected_components,
    links_to_stars,
)
from rxcadence.sources.tables import create_small_df


def brute_force_connected_components(
    nodes: Iterable[int], links: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in links:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def test_graph_too_large_for_one_task_is_contracted_iteratively(spark):
    rng = random.Random(8)
    path_links = [(node, node + 1) for node in range(-40, 40)]
    hub_links = [(node, 999) for node in range(500, 530)]
    random_links = [tuple(rng.sample(range(100, 200), 2)) for _ in range(50)]
    links = path_links + hub_links + random_links
    stars = [(node, min(link)) for link in links for node in link]
    components_df = connected_components(
        create_small_df(spark, stars, "node long, root long"), 60
    )
    assert sorted(components_df.collect()) == sorted(
        brute_force_connected_components(dict(stars), links).items()
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_duplicate_rows_do_not_cause_partition_skew(spark, as_if_large):
    df = spark.range(1002).selectExpr(
        "id AS doc_id", "nullif(id DIV 1000 * id, 1001) AS digest"
    )
    duplicate_groups = DuplicateGroups(
        df, "doc_id", ["digest"], F.col("digest").isNotNull()
    )
    linked_df = duplicate_groups.with_links(
        create_small_df(spark, [(0, 0, 1), (1000, 0, 1000)], STAR_SCHEMA)
    )
    assert sorted(linked_df.select("doc_id", "n_links", "component_id").collect()) == [
        *((doc_id, 1000, 0) for doc_id in range(1001)),
        (1001, 0, 1001),
    ]
    assert largest_task_share(linked_df) < 0.25


def test_large_component_does_not_cause_partition_skew(spark, as_if_large):
    stars = [(0, 0), (1, 0), *((node, 1) for node in range(1, 1000))]
    components_df = connected_components(
        create_small_df(spark, stars, "node long, root long")
    )
    assert sorted(components_df.collect()) == [(node, 0) for node in range(1000)]
    assert largest_task_share(components_df) < 0.25


def test_dense_tile_yields_one_row_per_node_and_counts_duplicates():
    nodes = pa.table({"id": [7, 3, 5, 9], "copies": [1, 10, 100, 1]})
    adjacency = np.triu(np.outer([1, 1, 1, 0], [1, 1, 1, 0]), 1).astype(bool)
    assert links_to_stars(nodes, nodes, adjacency).to_pydict() == {
        "node": [3, 5, 7],
        "root": [3, 3, 3],
        "n_links": [101, 11, 110],
    }
