"""Connected components by iterative graph contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): every
node merges into its neighbour with the lowest hash, which shrinks any graph by a constant factor in
expectation. A chain of n nodes therefore takes about log n passes, and fully contracted components drop out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from wardline.operators.combine import join_lookup
from wardline.sources.scratch import materialize

# The first passes rank nodes by ID instead of by hash. This barely shortens a chain, but fully contracts
# the far more common stars and small clusters, which hashing would only halve.
PASSES_BY_ID = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for every node in the undirected edge list (`a`, `b`).

    Each component is labelled with one of its node IDs. Labels are deterministic for a given input.
    """
    edges = materialize(edges)
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_choose_neighbours(edges, len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    # Later passes have fewer nodes, so composing the mappings in reverse keeps the joins small.
    components = mappings.pop()
    while mappings:
        joined_df = join_lookup(
            mappings.pop(), components.toDF("component", "merged_into"), "component"
        )
        components = joined_df.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return materialize(components)


def _choose_neighbours(edges: DataFrame, pass_number: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return (
            col(node_col)
            if pass_number < PASSES_BY_ID
            else xxhash64(node_col, lit(pass_number))
        )

    preferred_endpoint = when(priority("a") <= priority("b"), col("a")).otherwise(
        col("b")
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), preferred_endpoint.alias("choice")
        )
        .groupBy("node")
        .agg(min_by("choice", priority("choice")).alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .where("new_a != new_b")
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
