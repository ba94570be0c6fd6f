"""MinHash for weighted sets, each given as sorted 64-bit `keys` and their positive `weights`.

`weights` may hold multiple weight vectors, one per row. A separate result is computed for each.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from logscope.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64

_MAX_DRAWS_PER_BATCH = 32_768

WeightedSet = tuple[np.ndarray, np.ndarray]


def weighted_jaccard(
    keys: np.ndarray,
    weights: np.ndarray,
    other_keys: np.ndarray,
    other_weights: np.ndarray,
) -> float | np.ndarray:
    """Return the sum of per-key minimum weights divided by the sum of per-key maximum weights."""
    indices = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
    intersection = np.minimum(weights, other_weights[..., indices])[
        ..., other_keys[indices] == keys
    ].sum(axis=-1)
    return intersection / (
        weights.sum(axis=-1) + other_weights.sum(axis=-1) - intersection
    )


def pairwise_weighted_jaccard(
    sets: Sequence[WeightedSet], other_sets: Sequence[WeightedSet]
) -> Iterator[np.ndarray]:
    """Yield each set's `weighted_jaccard` similarity to all `other_sets`, along the last axis."""
    other_keys, other_weights = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*other_sets)
    )
    offsets = sizes_to_offsets([len(keys) for keys, _ in other_sets])[:-1]
    other_totals = np.add.reduceat(other_weights, offsets, axis=-1)
    unique_keys, inverse = np.unique(other_keys, return_inverse=True)
    for keys, weights in sets:
        indices = np.minimum(np.searchsorted(unique_keys, keys), len(unique_keys) - 1)
        is_match = unique_keys[indices] == keys
        dense_weights = np.zeros((*weights.shape[:-1], len(unique_keys)))
        dense_weights[..., indices[is_match]] = weights[..., is_match]
        min_weights = dense_weights.take(inverse, axis=-1)
        intersection = np.add.reduceat(
            np.minimum(min_weights, other_weights, out=min_weights), offsets, axis=-1
        )
        yield intersection / (
            weights.sum(axis=-1, keepdims=True) + other_totals - intersection
        )


def weighted_minhash_signature(
    keys: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return `num_hashes` hashes whose collision probability is the weighted Jaccard similarity.

    Implements Ioffe's "Improved consistent sampling, weighted minhash and L1 sketching" (2010).
    Random variates are derived from the key and sample index, so they are identical across tasks.
    """
    sample_indices = np.arange(num_hashes)
    seeds = mix64((sample_indices + 1).astype(np.uint64) * GOLDEN_GAMMA)[:, None]
    min_log_a = np.full(num_hashes, np.inf, np.float32)
    samples = np.zeros(num_hashes, np.uint64)
    log_weights = np.log(weights).astype(np.float32)
    batch_size = max(1, _MAX_DRAWS_PER_BATCH // num_hashes)
    for start in range(0, len(keys), batch_size):
        batch = slice(start, start + batch_size)
        r, c, beta = _draw_random_variates(mix64(keys[batch] ^ seeds))
        t = np.floor(log_weights[..., None, batch] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_indices = log_a.argmin(axis=-1)
        t, log_a = (
            np.take_along_axis(values, min_indices[..., None], -1)[..., 0]
            for values in (t, log_a)
        )
        candidates = (
            keys[batch][min_indices] + t.astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
        )
        samples = np.where(log_a < min_log_a, candidates, samples)
        min_log_a = np.minimum(min_log_a, log_a)
    return mix64(samples ^ seeds[:, 0])


def band_hashes(
    keys: np.ndarray, weights: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Return one signed hash per LSH band of `rows` samples. Bands hash independently.

    The hashes of all weight vectors are combined and deduplicated.
    """
    signature = weighted_minhash_signature(keys, weights, bands * rows)
    return np.unique(signature.reshape(-1, rows).sum(axis=1).view(np.int64))


def _draw_random_variates(
    bits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive two Gamma(2, 1) variates and one uniform variate from each random 64-bit value."""

    def uniform(source: np.ndarray, word_index: int) -> np.ndarray:
        words = source.view(np.uint16)[:, word_index::4].astype(np.float32)
        return (words + np.float32(0.5)) * np.float32(2**-16)

    r = -np.log(uniform(bits, 0) * uniform(bits, 1))
    c = -np.log(uniform(bits, 2) * uniform(bits, 3))
    return r, c, uniform(bits * GOLDEN_GAMMA, 3)
