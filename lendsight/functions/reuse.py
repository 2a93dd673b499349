"""Memoization of column expressions across query plans."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


def built_once(build: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Memoize ``build`` by its arguments for the lifetime of the Spark application.

    Each operator in an expression takes several JVM calls. For the shared rules this adds about
    a second per plan, an overhead that a streaming job would incur on every micro-batch.
    """

    @lru_cache(maxsize=64)
    def cached_build(_spark_context: SparkContext, *args, **kwargs) -> Result:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
