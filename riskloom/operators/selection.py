"""Exact order statistics (the k-th smallest value) for many groups at once, without sorting the data.

The first pass builds a histogram by order of magnitude. Each later pass subdivides only the bracket containing a
target rank, until it has one distinct value or few enough rows to group by value. Only counts are shuffled, so even a
heavily skewed value reduces to a single count. Small tables take two passes, tens of millions of rows take three and
a trillion take five.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from riskloom.sources.literal import create_local_dataframe

SUBDIVISIONS = 4096
MIN_SUBDIVISIONS = 32
COUNT_BY_VALUE_ROWS = 100_000

# Six buckets per power of e from about 1e-19 to 1e19, on both sides of zero: at most 1,061 brackets per slot.
_MAGNITUDE_BUCKET_EXPR = "if(value = 0, 0, CAST(sign(value) * least(greatest(6 * ln(abs(double(value))) + 265, 1), 530) AS INT))"


class Bracket(NamedTuple):
    """A histogram bucket of one slot: ``rows`` values in ``[low, high]``, preceded by ``below`` smaller values."""

    low: float
    high: float
    rows: int
    below: int


class OrderStatistics:
    """Finds values by rank within each slot of a DataFrame of ``slot`` (int) and finite ``value`` (double or bigint).

    The optional ``cells_of`` callback returns the rows of only the given slots, so later passes skip resolved slots.
    """

    def __init__(
        self, cells: DataFrame, cells_of: Callable[[list[int]], DataFrame] | None = None
    ):
        self._cells_of = cells_of or (lambda slots: cells)
        self._brackets: dict[int, list[Bracket]] = defaultdict(list)
        self.counts: dict[int, int] = {}
        histogram_df = cells.groupBy("slot", expr(_MAGNITUDE_BUCKET_EXPR)).agg(
            *_bounds_and_count_aggs()
        )
        for slot, low, high, num_rows in sorted(
            histogram_df.select("slot", "low", "high", "rows").collect()
        ):
            offset = self.counts.get(slot, 0)
            self._brackets[slot].append(Bracket(low, high, num_rows, offset))
            self.counts[slot] = offset + num_rows

    def minimum(self, slot: int) -> float:
        """Return the smallest value in a slot."""
        return self._brackets[slot][0].low

    def values_at(
        self, ranks: Iterable[tuple[int, int]]
    ) -> dict[tuple[int, int], float]:
        """Return the value for each ``(slot, rank)`` pair. Ranks are 0-based."""
        brackets = {
            (slot, rank): self._coarse_bracket(slot, rank) for slot, rank in ranks
        }
        coarse = _filter_unresolved_brackets(brackets)
        if sum(bracket.rows for bracket in coarse.values()) > COUNT_BY_VALUE_ROWS:
            # These brackets cover a large fraction of each task's values. Fine buckets would shuffle one count per
            # value, so split the subdivision budget across the brackets.
            brackets |= self._narrow(
                coarse,
                max(MIN_SUBDIVISIONS, SUBDIVISIONS // len(coarse)),
                by_value_rows=0,
            )
        while unresolved := _filter_unresolved_brackets(brackets):
            brackets |= self._narrow(unresolved, SUBDIVISIONS, COUNT_BY_VALUE_ROWS)
        return {target: bracket.low for target, bracket in brackets.items()}

    def _coarse_bracket(self, slot: int, rank: int) -> Bracket:
        if not 0 <= rank < self.counts.get(slot, 0):
            raise IndexError(f"Slot {slot} has no value of rank {rank}")
        bracket = next(
            bracket
            for bracket in self._brackets[slot]
            if rank < bracket.below + bracket.rows
        )
        endpoints = {
            bracket.below: bracket.low,
            bracket.below + bracket.rows - 1: bracket.high,
        }
        return (
            Bracket(endpoints[rank], endpoints[rank], 1, rank)
            if rank in endpoints
            else bracket
        )

    def _narrow(
        self,
        brackets: Mapping[tuple[int, int], Bracket],
        subdivisions: int,
        by_value_rows: int,
    ) -> dict[tuple[int, int], Bracket]:
        cells = self._cells_of(sorted({slot for slot, _ in brackets}))
        dtype = dict(cells.dtypes)["value"]
        # One row per target rank, regardless of the input size.
        targets_df = create_local_dataframe(
            cells.sparkSession,
            ((*target, *bracket) for target, bracket in brackets.items()),
            f"slot int, rank bigint, start {dtype}, stop {dtype}, size bigint, skipped bigint",
        )
        group_by_value = f"size <= {by_value_rows}"
        bucket_expr = (
            f"CAST(floor((value - start) / (stop - start) * {subdivisions}) AS {dtype})"
        )
        running_count = F.sum("rows").over(
            Window.partitionBy("slot", "rank").orderBy("low")
        )
        narrowed_df = (
            cells.join(broadcast(targets_df), "slot")
            .where("value >= start AND value <= stop")
            .groupBy(
                "slot",
                "rank",
                "skipped",
                expr(f"if({group_by_value}, value, {bucket_expr})"),
            )
            .agg(*_bounds_and_count_aggs())
            .select(
                "slot",
                "rank",
                "low",
                "high",
                "rows",
                (col("skipped") + running_count - col("rows")).alias("below"),
            )
            .where("below <= rank AND rank < below + rows")
        )
        narrowed = {
            (slot, rank): Bracket(*bracket)
            for slot, rank, *bracket in narrowed_df.collect()
        }
        if narrowed.keys() != brackets.keys():
            raise RuntimeError("The input changed between two passes")
        return narrowed


def _filter_unresolved_brackets(
    brackets: Mapping[tuple[int, int], Bracket],
) -> dict[tuple[int, int], Bracket]:
    return {
        target: bracket
        for target, bracket in brackets.items()
        if bracket.low != bracket.high
    }


def _bounds_and_count_aggs():
    return (
        expr("min(value) AS low"),
        expr("max(value) AS high"),
        expr("count(1) AS rows"),
    )
