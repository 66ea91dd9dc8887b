"""Graph traversal to arbitrary depth using iterative joins.

Each iteration roughly doubles the distance covered, and is checkpointed to keep query plans small
and limit recomputation after an executor failure to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, count, explode, least

from boardtrail.operators.relational import salted_join
from boardtrail.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node reachable over undirected ``node``-``neighbour`` edges.

    The minimum nodes themselves are omitted. Uses the alternating large-star and small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    oriented_edges = checkpoint(_orient_edges(edges))
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpoint(_small_star(_large_star(oriented_edges)))
    return oriented_edges.withColumnRenamed("neighbour", "component")


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each node's ``root`` and depth in ``steps``, given a forest of ``node`` and non-null ``parent`` pairs."""
    paths = checkpoint(
        parents.selectExpr("node", "parent AS root", "1L AS steps", "true AS moved")
    )
    while not paths.filter("moved").isEmpty():
        next_hops = paths.selectExpr(
            "node AS root", "root AS further", "steps AS further_steps"
        )
        extended_paths = salted_join(
            paths, next_hops, ["root"], spread_by="node"
        ).selectExpr(
            "node",
            "coalesce(further, root) AS root",
            "steps + coalesce(further_steps, 0) AS steps",
            "further IS NOT NULL AS moved",
        )
        paths = checkpoint(extended_paths)
    return paths.drop("moved")


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Pair each ``node`` with itself and every ``ancestor`` in the transitive closure of ``parent``. Handles cycles."""
    direct_pairs = parents.select(
        "node", explode(array_compact(array("node", "parent"))).alias("ancestor")
    )
    pairs = checkpoint(direct_pairs.distinct())
    previous_count = 0
    while (pair_count := pairs.count()) > previous_count:
        next_hops = pairs.selectExpr("node AS ancestor", "ancestor AS further")
        transitive_pairs = pairs.join(next_hops, "ancestor").select("node", "further")
        pairs = checkpoint(pairs.union(transitive_pairs).distinct())
        previous_count = pair_count
    return pairs


def _orient_edges(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.selectExpr(
        "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
    )
    return oriented_edges.filter("node != neighbour").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("smallest")
    )
    return salted_join(
        edges, min_neighbours, ["node"], spread_by="neighbour", how="inner"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = _with_min_neighbour(_symmetrize_edges(edges))
    return (
        with_min.filter("neighbour > node")
        .selectExpr("neighbour AS node", "smallest AS neighbour")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min = _with_min_neighbour(edges)
    return _orient_edges(
        with_min.selectExpr(
            "explode(array(node, neighbour)) AS node", "smallest AS neighbour"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("smallest"))
    )
    return degrees.filter("smallest < node AND degree > 1").isEmpty()
