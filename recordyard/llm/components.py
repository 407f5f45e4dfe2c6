"""Connected components among nodes that one task holds."""

from __future__ import annotations

import numpy as np


def local_roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``count`` - 1 with links between ``a[i]`` and ``b[i]``:
    the smallest node of each one's component."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all() and (root[a] == root[b]).all():
            return root
        root = new
