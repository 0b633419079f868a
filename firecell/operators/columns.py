"""Evaluate costly column expressions exactly once per row.

The optimizer moves filters below projections by substituting each column's
definition into the predicate.  For a parsed JSON member that is referenced
by many later expressions, that substitution would parse the text again for
every reference.  ``evaluate_once`` computes the expressions in an ordinary
(code-generated) projection and then passes the values through a one-element
``inline`` generator: later filters and projections refer to the generator's
output instead of re-inlining the expressions, while filters on the input
columns still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` to ``df``, each computed once per row."""
    staged = {name: f"__staged_{name}" for name in columns}
    computed = df.select("*", *[c.alias(staged[name]) for name, c in columns.items()])
    values = F.struct(*[F.col(staged[name]).alias(name) for name in columns])
    keep = [c for c in df.columns if c not in columns]
    return computed.select(*keep, F.inline(F.array(values)))
