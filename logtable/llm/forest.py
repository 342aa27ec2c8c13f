"""Spanning forests of small graphs in numpy, so that a task reports trees and not all pairs."""

from __future__ import annotations

import numpy as np


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least index reachable from each of ``size`` nodes over the links (a, b)."""
    root = np.arange(size)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while True:
            onward = root[root]
            if np.array_equal(onward, root):
                break
            root = onward
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    return root
