"""Weighted MinHash signatures and weighted Jaccard similarity for sparse vectors.

Sampling follows Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
Two vectors draw the same sample with a probability equal to their similarity.
"""

import numpy as np

from reelmart.llm.tokens import mix64

# Generate random numbers for this many features at a time, to bound memory on very long texts.
_FEATURE_BATCH_SIZE = 128


def consistent_samples(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw consistent weighted samples and return the feature index and hash of each.

    Features must be 64-bit hashes and weights must be positive.
    """
    seeds = mix64(mix64(~np.arange(3 * num_samples, dtype=np.uint64)))
    samples = np.arange(num_samples)
    min_log_key = np.full(num_samples, np.inf, np.float32)
    feature_indices = np.zeros(num_samples, np.int64)
    steps = np.zeros(num_samples, np.int64)
    log_weights = np.log(weights).astype(np.float32)[:, None]
    for offset in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(offset, offset + _FEATURE_BATCH_SIZE)
        uniform = _uniforms(features[batch], seeds)
        stride = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        step = np.floor(log_weights[batch] / stride + uniform[4])
        log_key = np.log(scale) - stride * (step - uniform[4] + 1)
        best = log_key.argmin(axis=0)
        is_new_min = log_key[best, samples] < min_log_key
        min_log_key[is_new_min] = log_key[best, samples][is_new_min]
        feature_indices[is_new_min] = offset + best[is_new_min]
        steps[is_new_min] = step[best, samples][is_new_min]
    return feature_indices, mix64(
        mix64(features[feature_indices] ^ seeds[:num_samples]) + steps.view(np.uint64)
    )


def common_weight(
    features: np.ndarray,
    weights: np.ndarray,
    other_features: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return the weighted intersection: the sum of the minimum weights of shared features."""
    _, indices, other_indices = np.intersect1d(features, other_features, True, True)
    return float(np.minimum(weights[indices], other_weights[other_indices]).sum())


def _uniforms(features: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return six deterministic uniform values in (0, 1) for each feature and sample."""
    bits = mix64(features[:, None] ^ seeds).view(np.uint32) >> np.uint32(9)
    values = (bits.astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-23)
    return values.reshape(len(features), 6, -1).swapaxes(0, 1)
