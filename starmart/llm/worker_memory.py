"""Helpers that limit Python worker memory usage between tasks.

Spark reuses Python workers and keeps separate ones for different kinds of call. Any memory they retain after a task
therefore accumulates on the executor over the course of a job.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa

# Each cached function's `cache_info()` at the end of the worker's last task.
_worker_cache: dict[Callable, tuple] = {}


def cached_while_used(load: Callable) -> Callable:
    """Cache the latest result of `load` across tasks, evicting it when a task finishes without using it."""
    cached_fn = lru_cache(maxsize=1)(load)
    _worker_cache[cached_fn] = cached_fn.cache_info()
    return cached_fn


@contextmanager
def working_memory() -> Iterator[None]:
    """On exit, clear the caches the task did not use and release freed memory to the operating system."""
    try:
        yield
    finally:
        for cached_fn, previous_info in _worker_cache.items():
            if cached_fn.cache_info() == previous_info:
                cached_fn.cache_clear()
            _worker_cache[cached_fn] = cached_fn.cache_info()
        pa.default_memory_pool().release_unused()
        # The system pool uses the C allocator, which also backs NumPy arrays.
        pa.system_memory_pool().release_unused()
