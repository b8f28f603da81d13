"""The result type returned by models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ModelResult:
    """A model's output `rows` and a small `report` of evaluation metrics."""

    rows: DataFrame
    report: DataFrame
