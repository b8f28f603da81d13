"""Helpers to avoid repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, struct, transform


def evaluate_once(value: Column) -> Column:
    """Evaluate `value` once per row, regardless of how it is used downstream.

    Spark inlines a projected expression into each filter or join condition it pushes down, which
    repeats the work. Predicates on a generator's output are not pushed below the generator.
    """
    return explode(array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even in a conditional branch or generator."""
    return transform(array(value), func)[0]


def prevent_column_pruning(*columns: str) -> Column:
    """Force all `columns` to be computed, even if only some are used downstream.

    Spark reuses a shuffle across plan branches only if they read the same columns from it.
    """
    return inline(array(struct(*columns)))
