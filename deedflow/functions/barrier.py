"""Keep an expensive computed column from being recomputed inside later filters.

Catalyst pushes a filter below the projection that defines the columns it tests and
substitutes their definitions into the condition. For a column such as the split and
stripped fields of a line, referenced many times by the test, that evaluates the same
regular expressions dozens of times per row. Passing the rows through a one-element
``inline`` makes the computed columns generator output, which filters cannot be
pushed beneath, so each is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize_columns(df: DataFrame) -> DataFrame:
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
