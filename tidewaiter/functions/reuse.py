"""Memoization for large column expressions, which take hundreds of JVM calls to build."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext


def built_once[T](build: Callable[..., T]) -> Callable[..., T]:
    """Memoize the column expressions that a function builds, per SparkContext."""

    @lru_cache
    def cached_build(context: SparkContext, *args: object) -> T:
        return build(*args)

    @wraps(build)
    def wrapper(*args: object) -> T:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
