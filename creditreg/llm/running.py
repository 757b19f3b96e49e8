"""Running totals over a whole table, without one task seeing all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from creditreg.llm.columns import unused_prefix
from creditreg.llm.components import stored


def running_totals(table: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Add to every row the sums over all rows that come before it in ``order`` (0 for the first).

    ``totals`` maps the new columns' names to what they sum; ``order`` must leave no ties that matter.
    Rows are sorted in ranges, and only one total per range is put in order by a single task.
    """
    part = unused_prefix(table.columns) + "part"
    ranged = stored(table.repartitionByRange(*order).withColumn(part, F.spark_partition_id()))
    sums = [F.sum(value).alias(name) for name, value in totals.items()]
    before = W.orderBy(part).rowsBetween(W.unboundedPreceding, -1)
    starts = ranged.groupBy(part).agg(*sums).select(
        part, *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{part}_{name}") for name in totals))
    within = W.partitionBy(part).orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    return (ranged.withColumns({name: F.coalesce(F.sum(value).over(within), F.lit(0)) for name, value in totals.items()})
            .join(starts, part)
            .withColumns({name: F.col(name) + F.col(f"{part}_{name}") for name in totals})
            .drop(part, *(f"{part}_{name}" for name in totals)))
