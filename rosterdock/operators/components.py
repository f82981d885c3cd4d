"""Connected components of a graph of ids, by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node picks the lowest-ranked of itself and its neighbours as its leader, and edges are
contracted onto those leaders until none remain. Every other iteration ranks nodes by hash, which is expected to remove
a constant fraction of the nodes regardless of topology, so even a long chain converges in O(log n) iterations.
The remaining iterations rank by id, which resolves a component in one pass if all its nodes are adjacent to the
smallest. A node's neighbours are never collected in one place.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rosterdock.operators.joins import join_lookup
from rosterdock.sources.tables import Materializer, materialize, scratch_tables


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest id in its ``component`` and the component's ``size``.

    ``nodes`` must have one column of distinct ids, and ``edges`` two columns that reference those ids.
    """
    with scratch_tables(edges.sparkSession) as materialize_temp:
        roots = materialize(
            _find_roots(
                materialize_temp(edges.toDF("a", "b").filter("a != b")),
                materialize_temp,
            ),
            "roots",
        )
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return (
        nodes.toDF("node")
        .join(join_lookup(roots, components, ["root"], "inner"), "node", "left")
        .selectExpr(
            "node",
            "coalesce(component, node) AS component",
            "coalesce(size, 1) AS size",
        )
    )


def _find_roots(edges: DataFrame, materialize_temp: Materializer) -> DataFrame:
    """Map each ``node`` that has an edge to a ``root`` that uniquely identifies its component."""
    leader_history = []
    for iteration in count():
        leaders = materialize_temp(_choose_leaders(edges, iteration))
        leader_history.append(leaders)
        observation = Observation()
        edges = materialize_temp(
            _contract_edges(edges, leaders).observe(
                observation, F.count("*").alias("links")
            )
        )
        if not observation.get["links"]:
            break
    roots = leader_history.pop().toDF("node", "root")
    for leaders in reversed(leader_history):
        leaders_with_roots = join_lookup(
            leaders, roots.withColumnRenamed("node", "leader"), ["leader"]
        )
        roots = leaders_with_roots.selectExpr("node", "coalesce(root, leader) AS root")
    return roots


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(node_col: str) -> str:
        return f"xxhash64({node_col}, {iteration})" if iteration % 2 else node_col

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({rank('a')} < {rank('b')}, a, b) AS candidate",
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(candidate, {rank('candidate')})").alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges, leaders.toDF(endpoint, f"leader_{endpoint}"), [endpoint], "inner"
        )
    crossing_edges = edges.filter("leader_a != leader_b")
    return crossing_edges.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()
