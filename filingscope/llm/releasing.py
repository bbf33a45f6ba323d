"""Python workers that hold little memory between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow


def releasing(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task``, a function over an iterator of batches, that gives its memory back to the system when it ends.

    Spark keeps workers for later tasks, and an executor's memory holds all of
    them. What a task has freed stays with the allocators otherwise.
    """

    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        pyarrow.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)

    return run
