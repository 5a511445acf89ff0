"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    from_json,
    get,
    lit,
    transform,
    when,
)


def bind(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return get(transform(array(value), lambda x: func(x)), 0)


def constant_map(entries: Mapping[str, object], value_type: str = "string") -> Column:
    """Build a map literal. Spark map lookups are linear, so put the most frequent keys first."""
    return from_json(
        lit(json.dumps(entries, separators=(",", ":"))), f"map<string,{value_type}>"
    )


def first_true(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, or `otherwise`. Evaluation short-circuits."""
    branches = (when(condition, name) for name, condition in conditions.items())
    return coalesce(*branches, lit(otherwise).cast("string"))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return get(array_remove(array(text), ""), 0)
