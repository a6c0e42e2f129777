"""Connected components for clustering linked records, such as near-duplicates or URL aliases."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedlens.llm.steps import Batches, Columns, map_batches
from feedlens.operators.components import connected_components


def find_components(edges: DataFrame, edges_per_task: int = 100_000) -> DataFrame:
    """Return one row per `node`, labelled with the smallest node in its connected `component`.

    `edges` is a materialised two-column table. Each task first contracts its partition into star
    graphs. This removes most paths, and so most iterations of the distributed connected components
    step that follows.
    """
    node_type = edges.dtypes[0][1]

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= edges_per_task:
                yield _contract_to_stars(pa.concat_batches(buffered))
                buffered = []
        if buffered:
            yield _contract_to_stars(pa.concat_batches(buffered))

    coalesced = edges.toDF("one", "other").coalesce(
        max(ceil(edges.count() / edges_per_task), 1)
    )
    star_edges = map_batches(
        coalesced, contract_partition, f"one {node_type}, other {node_type}"
    )
    return connected_components(star_edges, "one", "other")


def _contract_to_stars(edges: pa.RecordBatch) -> Columns:
    """Link each node directly to the smallest node reachable through `edges`."""
    endpoints = pa.concat_arrays([edges["one"], edges["other"]])
    nodes = pc.unique(endpoints).sort()
    src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        low = np.minimum(root[src], root[dst])
        high = np.maximum(root[src], root[dst])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return {"one": nodes, "other": nodes.take(root)}
