"""Keeping idle Python workers small.

Spark keeps the Python workers of finished tasks for later ones. What their
allocators hold on to then counts against the executor.
"""

from __future__ import annotations

import pyarrow as pa


def give_back() -> None:
    """Return freed memory of this process to the system."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
