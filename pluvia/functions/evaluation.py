"""Control over where Catalyst evaluates an expensive projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once, before any filter placed on top.

    Catalyst pushes a filter below the projection that computes the columns
    it tests and substitutes their expressions, so a costly parse would run
    once in the filter and again in the projection.  Passing each row
    through a one-element ``inline`` generator keeps later filters above it.
    Filters placed before this call still reach the scan.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
