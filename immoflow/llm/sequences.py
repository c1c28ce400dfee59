"""Stepping through many sequences at once, for models with a state."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def side_by_side(lengths: np.ndarray) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Walk sequences that are stored one after another, all at the same pace.

    Returns the order of the sequences, longest first, and for each step the
    places of the current items of those that aren't over yet: the first ones
    in that order."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    # How many sequences are longer than t, for each t.
    longer = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    return order, (starts[:n] + t for t, n in enumerate(longer))
