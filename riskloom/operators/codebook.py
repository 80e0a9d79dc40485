"""Dictionary encoding of categorical columns to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.operators.columns import with_expressions
from riskloom.operators.encode import MISSING_LEVEL, Levels


class Codebook:
    """Dictionary encoder that round-trips null, each column's ``levels``, the missing level and the strings in ``also``.

    Any other string decodes to a placeholder distinct from all of these, so predicates on them give the same results.
    """

    def __init__(self, levels: Levels | None, also: Collection[str] = ()):
        self._texts = {
            column: [*column_levels, MISSING_LEVEL, *also]
            for column, column_levels in (levels or {}).items()
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each string with its 1-based dictionary index, or 0 if it is unknown."""
        encode_exprs = {
            column: f"CAST(array_position({sql.array(map(sql.text, levels))}, {sql.quoted(column)}) AS INT)"
            for column, levels in self._texts.items()
        }
        return with_expressions(df, encode_exprs)

    def decode(self, df: DataFrame) -> DataFrame:
        """Convert dictionary indices back to strings."""
        decode_exprs = {}
        for column, levels in self._texts.items():
            placeholder = max(levels, key=len) + "+"
            lookup_array = sql.array(map(sql.text, [placeholder, *levels]))
            # In ANSI mode, plain element_at returns an element of this literal array even when the index is null.
            decode_exprs[column] = (
                f"try_element_at({lookup_array}, {sql.quoted(column)} + 1)"
            )
        return with_expressions(df, decode_exprs)
