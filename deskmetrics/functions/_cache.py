"""Reuse of column expressions built from column names.

A column expression over names is not bound to any DataFrame, so the same
expression object can serve every query of a session.  Building large
expressions (date parsing has dozens of nodes) costs one JVM round trip per
node, so builders called with plain names are memoised per SparkContext.
"""

from __future__ import annotations

import dataclasses
import functools

from pyspark import SparkContext


def _plain(value) -> bool:
    """Names, numbers, tuples of them and frozen settings objects."""
    if isinstance(value, (str, int, float, bool)):
        return True
    if isinstance(value, tuple):
        return all(_plain(v) for v in value)
    return dataclasses.is_dataclass(value) and value.__dataclass_params__.frozen


def reusable(fn):
    """Memoise ``fn`` when every argument is a plain value (names, numbers,
    frozen settings)."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        if all(_plain(a) for a in args):
            key = (id(SparkContext._active_spark_context), args)
            found = cache.get(key)
            if found is None:
                found = cache[key] = fn(*args)
            return found
        return fn(*args)
    return wrapper
