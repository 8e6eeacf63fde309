"""Gapless numbers and running totals over a whole table, without a single-partition window.

The rows are range-sorted into *slices*, one per task, and written once, which fixes the sampled
slice boundaries against retries. One subtotal per slice is then enough to give every slice its
starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
)

from chargemart.operators.relational import sort_order, sort_rows
from chargemart.sources.scratch import materialize

# monotonically_increasing_id holds the partition above bit 33 and a row counter below it.
_COUNTER_BITS = 33
_POSITION = "sorted_position"


class NumberedRows(NamedTuple):
    rows: DataFrame
    last: int


def number_rows(
    rows: DataFrame, name: str, order: Sequence[str], after: int = 0
) -> NumberedRows:
    """Put first a column that counts on from ``after`` in the given order.

    ``order`` must tell all rows apart; then the numbers do not depend on the partitioning.
    """
    sliced = _materialize_positions(sort_rows(rows, *order))
    [(rows_before, count)] = _partition_offsets(sliced, lit(1))
    number = (rows_before + _row_number_in_partition() + after).alias(name)
    return NumberedRows(sliced.select(number, *rows.columns), after + count)


def fill_missing_numbers(
    rows: DataFrame, name: str, order: Sequence[str], after: int
) -> NumberedRows:
    """Count on from ``after`` in those rows in which a column is null; the others keep theirs.

    With an empty ``order`` the rows are numbered where they lie, without a shuffle.
    """
    is_open = col(name).isNull()
    placed = rows.repartitionByRange(*sort_order(*order)) if order else rows
    sliced = _materialize_positions(
        placed.sortWithinPartitions(is_open.desc(), *sort_order(*order))
    )
    [(open_before, count)] = _partition_offsets(sliced, is_open.cast("int"))
    filled = sliced.withColumn(
        name, coalesce(name, open_before + _row_number_in_partition() + after)
    )
    return NumberedRows(filled.drop(_POSITION), after + count)


def running_total(
    rows: DataFrame, amount: str, order: Sequence[str], name: str, rank: str = "rank"
) -> DataFrame:
    """Add each row's ``rank`` in the order, and the sum of ``amount`` up to and including it.

    The sum of all rows comes along as ``grand_total``. Null amounts count as 0.
    """
    sliced = _materialize_positions(sort_rows(rows, *order))
    value = coalesce(col(amount), lit(0))
    (rows_before, _), (amount_before, grand_total) = _partition_offsets(
        sliced, lit(1), value
    )
    so_far = (
        Window.partitionBy(_partition_id())
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sliced.select(
        *rows.columns,
        (rows_before + _row_number_in_partition()).alias(rank),
        (amount_before + F.sum(value).over(so_far)).alias(name),
        lit(grand_total).alias("grand_total"),
    )


def get_max_key(rows: DataFrame, key: str) -> int:
    """The highest value of a key, or 0 without rows."""
    return rows.agg(F.max(key)).first()[0] or 0


def _materialize_positions(rows: DataFrame) -> DataFrame:
    return materialize(rows.withColumn(_POSITION, monotonically_increasing_id()))


def _partition_id() -> Column:
    return shiftright(_POSITION, _COUNTER_BITS).cast("int")


def _row_number_in_partition() -> Column:
    return col(_POSITION).bitwiseAND((1 << _COUNTER_BITS) - 1) + 1


def _partition_offsets(
    sliced: DataFrame, *amounts: Column
) -> list[tuple[Column, int | Decimal]]:
    """For each amount, its sum over the slices before a row's own, and over all slices."""
    subtotals = sliced.groupBy(_partition_id()).agg(*map(F.sum, amounts))
    by_slice = {row[0]: row for row in subtotals.collect()}
    slices = range(max(by_slice, default=0) + 1)
    offsets = []
    for index, field in enumerate(subtotals.schema.fields[1:], start=1):
        per_slice = (
            by_slice[number][index] if number in by_slice else 0 for number in slices
        )
        sums = list(accumulate(per_slice, initial=0))
        # One text literal, folded into an array once, however many slices there are.
        table = split(lit(",".join(map(str, sums))), ",")
        table = table.cast(f"array<{field.dataType.simpleString()}>")
        offsets.append((get(table, _partition_id()), sums[-1]))
    return offsets
