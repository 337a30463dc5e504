"""Find the connected components of a graph, or of rows linked by matching key values.

Edges are rewired until each component is a star centered on its smallest node, following
Kiveris et al., "Connected components in MapReduce and beyond" (2014). Each iteration halves the length
of a chain and never adds edges. It uses only aggregations and lookup joins, so a high-degree node is
spread across many tasks like any other hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.partitioning import look_up
from rollbook.workspace import Store, materialize_as_table, scratch_tables


def find_connected_groups(
    df: DataFrame, member_id: Column, match_keys: Sequence[Column]
) -> DataFrame:
    """Return each `member` with the smallest member of its group, `first_member`, and the group's `size`.

    Two rows are linked if any of `match_keys` is non-null and equal in both. `member_id` must be unique.
    Row pairs are never enumerated: each key value is represented by its smallest member, and a row
    with several keys connects their representatives.
    """
    key_names = [f"tie_{i}" for i in range(len(match_keys))]
    keyed = df.select(
        member_id.alias("member"),
        *[key.alias(name) for key, name in zip(match_keys, key_names)],
    )
    with_representatives = keyed
    for name in key_names:
        min_members = (
            keyed.filter(F.isnotnull(name))
            .groupBy(name)
            .agg(F.min("member").alias(f"first_{name}"))
        )
        with_representatives = look_up(with_representatives, min_members, [name])
    representatives = F.array(*[f"first_{name}" for name in key_names])
    node = F.least("member", F.array_min(representatives))

    with scratch_tables(df.sparkSession) as store:
        member_nodes = store(
            with_representatives.select(
                "member", node.alias("node"), representatives.alias("firsts")
            )
        )
        labels = label_connected_components(
            member_nodes.select("node", F.explode("firsts")), store
        )
        labelled = look_up(member_nodes, labels, ["node"]).selectExpr(
            "member", "coalesce(label, node) AS first_member"
        )
        labelled = materialize_as_table(labelled)
    group_sizes = labelled.groupBy("first_member").agg(F.count("*").alias("size"))
    return look_up(labelled, group_sizes, ["first_member"])


def label_connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return `(node, label)`, where the label is the component's smallest node. That node itself is omitted.

    `edges` has two columns of the same type and should be cheap to scan twice. Self-loops and null endpoints are ignored.
    """
    edges = (
        edges.toDF("a", "b")
        .selectExpr("least(a, b) AS low", "greatest(a, b) AS high")
        .filter("low != high")
    )
    while True:
        edges = store(_link_to_grandparents(edges))
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS label")


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its grandparent. A node's parent is the smallest such neighbour."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    with_ancestors = look_up(edges.select("low", "high"), parents, ["high"])
    with_ancestors = look_up(
        with_ancestors, parents.toDF("parent", "grandparent"), ["parent"]
    )
    rewired = with_ancestors.selectExpr(
        "coalesce(grandparent, parent) AS low",
        "IF(low = parent, high, low) AS high",
        "low != parent OR grandparent IS NOT NULL AS moved",
    )
    return rewired.groupBy("low", "high").agg(F.bool_or("moved").alias("moved"))
