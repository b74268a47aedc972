"""Memory of Python workers, which outlive their tasks and count against their executor while idle."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_memory() -> None:
    """Give the system back what Arrow's pool and the C library hold free for later use."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def releasing(function: Callable) -> Callable:
    """``function``, a generator over a task's batches, releasing memory when the task is through."""

    @wraps(function)
    def through(batches: Iterator) -> Iterator:
        try:
            yield from function(batches)
        finally:
            release_memory()

    return through
