"""Give memory back when a task ends."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


#: Of the C library; systems without it return memory by themselves.
_return_memory = getattr(ctypes.CDLL(None), "malloc_trim", None)
_caches: list[dict] = []


def emptied_after_task(cache: dict) -> dict:
    """Mark a cache of this worker to be emptied at the end of each task."""
    _caches.append(cache)
    return cache


def releases_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Empty caches and return unused memory to the system after a task's last batch.

    Spark keeps Python workers for later tasks; what they still hold would add
    to the needs of everything that runs after them.
    """
    @wraps(task)
    def run(*args, **options):
        try:
            yield from task(*args, **options)
        finally:
            for cache in _caches:
                cache.clear()
            pa.default_memory_pool().release_unused()
            if _return_memory:
                _return_memory(0)
    return run
