"""Measure the peak memory usage of a task function."""

import tracemalloc
from collections.abc import Iterator


def collect_with_peak_memory(items: Iterator) -> tuple[list, int]:
    """Consume the iterator and return its items and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return list(items), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
