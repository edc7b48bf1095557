"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2018)."""

import sys
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from oddsmill.operators.skew import salted_join
from oddsmill.session import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the undirected edges (`node`, `other`) with its `component`.

    All columns are strings. Each iteration merges every node into its lowest-ranked neighbour
    under a new random ordering, which shrinks any graph, even a long chain, by a constant
    fraction. Once the remaining edges fit in one task, that task labels them. Pass an isolated
    node as a self-loop.
    """
    contractions = []
    for seed in count():
        representatives = materialize(_choose_representatives(edges, seed), "leaders")
        contractions.append(representatives)
        edges = materialize(_contract_edges(edges, representatives), "links")
        if edges.count() <= edges_per_task:
            break
    labels = edges.repartition(1).mapInPandas(
        _label_remaining_components, "node string, component string"
    )
    for representatives in reversed(contractions):
        parent_labels = labels.toDF("leader", "component")
        labels = salted_join(
            representatives, parent_labels, ["leader"], salt="node", how="left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(xxhash64(name, lit(seed)).alias("rank"), col(name).alias("node"))
        for name in ("node", "other")
    ]
    endpoint = explode(array("node", "other"))
    return (
        edges.select(endpoint.alias("node"), least(*ranked_endpoints).alias("first"))
        .groupBy("node")
        .agg(F.min("first")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    endpoint_cols = ("leader", "other_leader")
    mapped_edges = salted_join(edges, representatives, ["node"], salt="other")
    return (
        salted_join(
            mapped_edges,
            representatives.toDF("other", endpoint_cols[1]),
            ["other"],
            salt="node",
            like=edges,
        )
        .where(col("leader") != col("other_leader"))
        .select(
            least(*endpoint_cols).alias("node"), greatest(*endpoint_cols).alias("other")
        )
        .distinct()
    )


def _label_remaining_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Label the components of the remaining edges using union-find."""
    parent = {}

    def find_root(node: str) -> str:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for node, other in zip(batch["node"], batch["other"]):
            low, high = sorted((find_root(node), find_root(other)))
            parent[high] = low
    yield pd.DataFrame(
        [(node, find_root(node)) for node in parent], columns=["node", "component"]
    )
