"""Executor-side step of connected components. Pickled by value, so it must not import this package."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_EDGES = 1_000_000


def min_connected_nodes(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node index in each node's component. Nodes are indexed from 0."""
    roots = np.arange(node_count)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).combine_chunks()
    encoded = endpoints.dictionary_encode()
    codes = encoded.indices.to_numpy()
    priority = np.empty(len(encoded.dictionary), np.int64)
    priority[codes] = np.concatenate([edges["a_priority"], edges["b_priority"]])

    order = np.argsort(priority, kind="stable")
    left, right = np.split(np.argsort(order)[codes], 2)
    roots = order[min_connected_nodes(len(order), left, right)]
    nodes = encoded.dictionary
    return pa.RecordBatch.from_pydict(
        {
            "node": nodes.take(order),
            "root": nodes.take(roots),
            "priority": priority[roots],
        }
    )


def block_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer edges into blocks and map each node to the lowest-priority node reachable in its block."""
    block, edge_count = [], 0
    for batch in batches:
        block.append(batch)
        edge_count += batch.num_rows
        if edge_count >= BLOCK_EDGES:
            yield _find_roots(pa.Table.from_batches(block))
            block, edge_count = [], 0
    if edge_count:
        yield _find_roots(pa.Table.from_batches(block))
