"""Exact distinct counts for every grouping set of a cube, without replicating rows for each set."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql.functions import col, lag, lit, row_number


def first_occurrence_flags(
    entity_col: str, dimensions: Sequence[str]
) -> dict[int, Column]:
    """Return a flag for each grouping set that is 1 on exactly one row per entity and group.

    Summing the flag over a group counts its distinct entities. Flags are keyed by ``grouping_id``.
    The input must have one row per entity and combination of dimensions, which also limits each
    entity's window partition to the number of combinations.
    """
    if len(dimensions) > 3:
        raise ValueError(
            "The rotations of more than three dimensions do not reach every level"
        )
    bitmasks = {name: 1 << i for i, name in enumerate(reversed(dimensions))}
    flags: dict[int, Column] = {}
    for start in range(len(dimensions)):
        rotation = [*dimensions[start:], *dimensions[:start]]
        window = Window.partitionBy(entity_col).orderBy(*rotation)
        grouping_id, is_first = sum(bitmasks.values()), row_number().over(window) == 1
        flags.setdefault(grouping_id, is_first)
        for name in rotation[:-1]:
            grouping_id -= bitmasks[name]
            is_first = is_first | ~lag(name).over(window).eqNullSafe(col(name))
            flags[grouping_id] = is_first
    return {
        0: lit(1),
        **{
            grouping_id: flags[grouping_id].cast("int") for grouping_id in sorted(flags)
        },
    }
