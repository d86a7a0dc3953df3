"""Connected components of graphs with integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattshed.operators.components import connected_components
from wattshed.operators.sizing import estimate_size_bytes

_STORED_BYTES_PER_TASK = 16 * 1024 * 1024
_EDGE_BATCH_SIZE = 1_000_000


def linked_groups(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum id in its connected component.

    ``edges`` must be a materialized two-column DataFrame. Root nodes are omitted from the result.
    Each task first contracts its edges into star graphs, like a partial aggregation, so that dense
    components enter the distributed steps with one edge per node.
    """
    num_partitions = estimate_size_bytes(edges) // _STORED_BYTES_PER_TASK + 1
    return connected_components(
        edges.coalesce(num_partitions).mapInArrow(
            _contract_to_stars, "node long, root long"
        )
    )


def union_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components joined by new edges. ``labels`` maps each index to its component's minimum."""
    while True:
        src, dst = labels[src], labels[dst]
        is_unmerged = src != dst
        if not is_unmerged.any():
            return labels
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_buffer = []
    for batch in batches:
        edge_buffer.append(
            np.column_stack([column.to_numpy() for column in batch.columns])
        )
        if sum(map(len, edge_buffer)) >= _EDGE_BATCH_SIZE:
            yield _build_star_batch(np.concatenate(edge_buffer))
            edge_buffer = []
    if edge_buffer:
        yield _build_star_batch(np.concatenate(edge_buffer))


def _build_star_batch(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges, return_inverse=True)
    labels = union_components(
        np.arange(len(nodes)), *node_indices.reshape(edges.shape).T
    )
    return pa.record_batch({"node": nodes, "root": nodes[labels]})
