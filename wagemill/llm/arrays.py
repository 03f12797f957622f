"""Vectorized NumPy helpers for processing batches of short, variable-length sequences."""

from collections.abc import Iterator

import numpy as np

# Odd multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_A = 0xBF58476D1CE4E5B9
MIX_B = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, in which every output bit depends on every input bit."""
    mixed = values.view(np.uint64) + np.uint64(GOLDEN_GAMMA)
    for shift, multiplier in ((30, MIX_A), (27, MIX_B)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all items into consecutive slices, each with a total size below `limit` excluding its last item."""
    bounds = run_bounds(offsets(sizes)[:-1] // limit).tolist()
    return map(slice, bounds, bounds[1:])


def find_sorted_indices(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_array`, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def rolling_hash(
    hashes: np.ndarray, window_size: int, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """Return the polynomial hash of the window starting at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(window_size, np.uint64)])
    result, current_size = padded, 1
    for bit in bin(window_size)[3:]:
        result = (
            result[:-current_size] * np.uint64(pow(base, current_size, 2**64))
            + result[current_size:]
        )
        current_size *= 2
        if bit == "1":
            result = result[:-1] * np.uint64(base) + padded[current_size:]
            current_size += 1
    return result[: len(hashes)]


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of the window starting at each position."""
    minima, current_size = values.copy(), 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return minima


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a spanning forest that links each node to the minimum node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = nodes[root] != nodes
    return nodes[is_child], nodes[root][is_child]
