"""Number all rows of a table in a global order without bringing them to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.components import stored


def placed(df: DataFrame, order: list[Column], name: str = "place") -> DataFrame:
    """Add ``name``, the position of every row from 0 on in ``order``.

    Rows are dealt to tasks by ranges of the order and numbered there; the ranges'
    sizes, one number for each task, shift the numbers to their final places.  The
    order should tell rows apart: many equal ones cannot be split into ranges.
    Equal rows get places next to each other.
    """
    number = f"_{name}"
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the number of the task in its upper bits, that of the row below them.
    ranged = stored(ranged.withColumn(number, F.monotonically_increasing_id()), "ranges")
    part = F.shiftright(number, 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = F.col(number).bitwiseAND((1 << 33) - 1)
    numbered = ranged.withColumn("_part", part).join(F.broadcast(shifts), "_part")
    return numbered.withColumn(name, F.col("_before") + within).select(*df.columns, name)
