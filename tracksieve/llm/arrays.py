"""NumPy helpers for ragged and sorted arrays."""

import numpy as np


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of each consecutive run. Runs may be empty."""
    prefix_sums = np.append(0, np.cumsum(values, dtype=np.int64))
    return np.diff(prefix_sums[np.cumsum(lengths, dtype=np.int64)], prepend=0)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a well-distributed 64-bit hash for each ordered pair of unsigned integers."""
    hashes = left * np.uint64(0x9E3779B97F4A7C15) + right + np.uint64(1)
    # Apply the SplitMix64 finalizer.
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
