"""Memoization for column expressions that are expensive to build."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Builder = TypeVar("Builder", bound=Callable)


def built_once(build: Builder) -> Builder:
    """Memoize a column builder per SparkContext. Its arguments must be hashable.

    Every expression node requires JVM calls, and parsing a line takes hundreds of nodes. Columns
    are immutable and hold no data, so micro-batches and reports can share them for the lifetime
    of the SparkContext.
    """
    cached_build = lru_cache(maxsize=256)(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext._active_spark_context, *args)

    return wrapper
