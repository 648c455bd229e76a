"""Compute link counts and connected components from the output of a tiled similarity join.

Instead of emitting matched pairs, each tile emits a link count per row and star graphs with the same
connectivity. This keeps its output linear in the number of rows, however dense the links are.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcadence.operators.skew import salted_join
from rxcadence.session import ship_package
from rxcadence.sources.workspace import materialize, materialize_with_total

STAR_SCHEMA = "node long, root long, n_links long"
LINKS_PER_TASK = 1_000_000

# Maximum number of tasks that the duplicates of one row are spread across.
_SALT_BUCKETS = 4096


def links_to_stars(left: pa.Table, right: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Reduce a tile's links to `STAR_SCHEMA` rows. Inputs need an `id` and a `copies` count."""
    ids = np.concatenate([left["id"].to_numpy(), right["id"].to_numpy()])
    copies = np.concatenate([left["copies"].to_numpy(), right["copies"].to_numpy()])
    nodes, node_indices = np.unique(ids, return_inverse=True)
    src, dst = np.nonzero(adjacency)
    dst = dst + left.num_rows
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, node_indices[src], copies[dst])
    np.add.at(n_links, node_indices[dst], copies[src])
    roots = nodes[_component_roots(node_indices[src], node_indices[dst], len(nodes))]
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": roots[has_links],
            "n_links": n_links[has_links],
        }
    )


class DuplicateGroups:
    """Deduplicates rows that satisfy `is_linkable` by `key_columns`, so each is compared once.

    `distinct` has one row for each of the `n_distinct` groups: the key columns, the minimum `id`,
    the number of `copies` and the `carried` columns. Materialize `rows` first, as it is read again
    later.
    """

    def __init__(
        self,
        rows: DataFrame,
        id_column: str,
        key_columns: Sequence[str],
        is_linkable: Column,
        carried: Sequence[str] = (),
    ):
        self._equal = list(key_columns)
        self._salted = rows.filter(is_linkable).withColumn(
            "salt", F.pmod(F.hash(id_column), F.lit(_SALT_BUCKETS))
        )
        self._alone = rows.filter(~is_linkable).withColumns(
            {"n_links": F.lit(0).cast("long"), "component_id": F.col(id_column)}
        )
        self._groups, self.n_distinct = materialize_with_total(
            self._salted.groupBy(*key_columns).agg(
                F.min(id_column).alias("id"),
                F.count("*").alias("copies"),
                *(F.first(name).alias(name) for name in carried),
                F.collect_set("salt").alias("salts"),
            )
        )
        self.distinct = self._groups.drop("salts")

    def with_links(self, stars: DataFrame) -> DataFrame:
        """Add `n_links` and `component_id` to every row, given the stars over the distinct rows.

        Duplicates count as linked to each other. A group's result is replicated only for the salts
        its rows use, so large groups are spread across tasks and the join never has more rows than
        the input.
        """
        stars = materialize(stars)
        degrees_df = stars.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        linked_df = degrees_df.join(
            connected_components(stars), "node"
        ).withColumnRenamed("node", "id")
        results_df = self._groups.join(
            linked_df.hint("merge"), "id", "left"
        ).selectExpr(
            *self._equal,
            "explode(salts) AS salt",
            "zeroifnull(n_links) + copies - 1 AS n_links",
            "coalesce(root, id) AS component_id",
        )
        joined_df = self._salted.join(results_df.hint("merge"), [*self._equal, "salt"])
        return joined_df.drop("salt").unionByName(self._alone)


def connected_components(
    stars: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each `node` with the minimum id in its connected component as `root`.

    The input has a row for each `node` of a star, center included, with the star's minimum id as
    `root`. A node in several stars creates bridge edges between their roots. These form a much
    smaller graph, which is contracted to stars again in tasks of about `links_per_task` edges.
    Joins are salted to handle skew from high-degree nodes and large components.
    """
    parents_df = stars.groupBy("node").agg(F.min("root").alias("parent"))
    bridges_df = salted_join(stars, parents_df, ["node"], salt_by="root").filter(
        "root != parent"
    )
    bridges_df, n_bridges = materialize_with_total(
        bridges_df.select("root", "parent").distinct()
    )
    if not n_bridges:
        return parents_df.withColumnRenamed("parent", "root")
    roots_df = _bridge_components(
        bridges_df, n_bridges, links_per_task
    ).withColumnRenamed("node", "parent")
    joined_df = salted_join(parents_df, roots_df, ["parent"], "left", salt_by="node")
    return joined_df.select("node", F.coalesce("root", "parent").alias("root"))


def _bridge_components(
    bridges: DataFrame, n_bridges: int, links_per_task: int
) -> DataFrame:
    ship_package(bridges.sparkSession)
    n_partitions = math.ceil(n_bridges / links_per_task)
    if n_partitions == 1:
        return bridges.coalesce(1).mapInArrow(
            _contract_partition, "node long, root long"
        )

    # An iteration is only guaranteed to remove nodes whose id exceeds all their neighbors': just one
    # on a path of increasing ids. XORing ids with a random mask makes it a fixed share of any path.
    xor_mask = random.Random(n_bridges).getrandbits(63)

    def xor_ids(edges: DataFrame) -> DataFrame:
        return edges.withColumns(
            {name: F.col(name).bitwiseXOR(xor_mask) for name in edges.columns}
        )

    partitioned_df = xor_ids(bridges).repartition(n_partitions, *bridges.columns)
    stars_df = materialize(
        partitioned_df.mapInArrow(_contract_partition, "node long, root long")
    )
    components_df = materialize(xor_ids(connected_components(stars_df, links_per_task)))
    min_ids_df = components_df.groupBy("root").agg(F.min("node").alias("least"))
    return salted_join(components_df, min_ids_df, ["root"], salt_by="node").selectExpr(
        "node", "least AS root"
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := [np.column_stack(batch.columns) for batch in batches]:
        nodes, endpoints = np.unique(np.concatenate(edge_batches), return_inverse=True)
        roots = nodes[_component_roots(endpoints[:, 0], endpoints[:, 1], len(nodes))]
        yield pa.record_batch({"node": nodes, "root": roots})


def _component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node in the connected component of each node in `range(n_nodes)`."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots
