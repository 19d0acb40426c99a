"""Build the trie for one shard of paths from a padded matrix of turn ids, inside a Python task.

The matrix has a row per level and a column per path. Once its columns are sorted, a node is a run
of columns that share a prefix down to its level. A run starts wherever that level or any above it
changes, and one `reduceat` over the flattened matrix aggregates all runs at all levels.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Node metrics that are additive across shards, apart from double counting at shard boundaries.
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
# Metrics that a path carries up from the tiers below its last level.
DESCENDANT_COUNTS = ["children_below", "leaves_below", "saved_below"]

_INT_COLUMNS = ["shard", "tier", "level", "conv_id", "parent_conv_id", "size", *COUNTS]
# `key` is set on nodes that may also occur in an adjacent shard. `ends` lists conversation ids.
PARTIAL_NODE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in _INT_COLUMNS]
    + [("childless", pa.bool_()), ("key", pa.binary()), ("ends", pa.list_(pa.int64()))]
)


def shard_nodes(
    levels: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield trie nodes for a task's paths. A path shorter than `levels` ends its conversation."""
    if non_empty_batches := [batch for batch in batches if len(batch)]:
        yield _build_node_batch(pa.concat_batches(non_empty_batches), levels)


def _build_node_batch(paths: pa.RecordBatch, levels: int) -> pa.RecordBatch:
    n_paths = len(paths)
    lengths = paths["ids"].value_lengths().to_numpy()
    ids = _to_padded_matrix(_rank_digests(paths["ids"].flatten()), lengths)
    order = np.lexsort([paths["conv_id"].to_numpy(), *ids[::-1]])
    paths, ids, lengths = paths.take(order), ids.take(order, axis=1), lengths[order]
    sizes = _to_padded_matrix(paths["sizes"].flatten().to_numpy(), lengths)
    conv_ids = np.tile(paths["conv_id"].to_numpy(), len(ids))
    children_below, leaves_below, saved_below = (
        paths[name].to_numpy() for name in DESCENDANT_COUNTS
    )

    is_run_start = np.logical_or.accumulate(np.diff(ids, prepend=-1) != 0)
    run_offsets = np.flatnonzero(is_run_start)
    is_node = ids.ravel()[run_offsets] > 0
    node_offsets = run_offsets[is_node]
    level, column = np.divmod(node_offsets, n_paths)

    def sum_per_node(cells: np.ndarray) -> np.ndarray:
        return np.add.reduceat(cells.ravel(), run_offsets, dtype=np.int64)[is_node]

    def cumsum_bottom_up(cells: np.ndarray) -> np.ndarray:
        return np.cumsum(cells[::-1], axis=0, dtype=np.int64)[::-1]

    child_starts, leaves = np.zeros((2, *ids.shape), bool)
    child_starts[:-1] = (is_run_start & (ids > 0))[1:]
    leaves.flat[node_offsets] = sum_per_node(child_starts) == 0
    is_last = np.arange(len(ids))[:, None] == lengths - 1
    is_end = is_last & (lengths < levels)
    n_convs = np.diff(run_offsets, append=ids.size)[is_node]
    min_conv_ids = np.minimum.reduceat(conv_ids, run_offsets)
    parent_ids = min_conv_ids[
        np.searchsorted(run_offsets, node_offsets - n_paths, "right") - 1
    ]

    keys = np.full(len(node_offsets), None)
    for node in np.flatnonzero((column == 0) | (column + n_convs == n_paths)):
        keys[node] = b"".join(paths["ids"][column[node]].as_py()[: level[node] + 1])
    end_offsets = np.append(0, np.cumsum(sum_per_node(is_end)))
    nodes = {
        "shard": paths["shard"].take(column),
        "tier": paths["tier"].take(column),
        "level": level,
        "conv_id": min_conv_ids[is_node],
        "parent_conv_id": pa.array(parent_ids, mask=level == 0),
        "size": sizes[level, column],
        "n_convs": n_convs,
        "n_children": sum_per_node(child_starts + is_last * children_below),
        "n_leaves": sum_per_node(cumsum_bottom_up(leaves) + leaves_below),
        "saved_tokens": sum_per_node(
            cumsum_bottom_up(sizes * ~is_run_start) + saved_below
        ),
        "childless": leaves[level, column],
        "key": keys,
        "ends": pa.ListArray.from_arrays(end_offsets, conv_ids[is_end.ravel()]),
    }
    return pa.record_batch(nodes, schema=PARTIAL_NODE_SCHEMA)


def _rank_digests(digests: pa.Array) -> np.ndarray:
    """Return the 1-based dense rank of each digest. All digests must have the same length."""
    width = len(digests[0].as_py())
    fixed = digests.cast(pa.binary(width))
    values = np.frombuffer(
        fixed.buffers()[1], f"S{width}", len(fixed), fixed.offset * width
    )
    return np.unique(values, return_inverse=True)[1].astype(np.int32) + 1


def _to_padded_matrix(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Convert flattened lists to a zero-padded matrix with one column per list."""
    matrix = np.zeros((lengths.max(), len(lengths)), values.dtype)
    matrix.T[np.arange(len(matrix)) < lengths[:, None]] = values
    return matrix
