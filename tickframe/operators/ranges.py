"""Ranges of ids: what their union leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ids in a block. One task looks at the ranges that begin in one block of one key.
BLOCK_IDS = 1 << 22


def gaps(ranges: DataFrame, key: str, low: str, high: str, block_ids: int = BLOCK_IDS) -> DataFrame:
    """The maximal ranges of ids between the ranges of a key that none of them covers.

    ``low`` and ``high`` are a range's first and last id. Returns the key,
    from_id (a gap's first id) and before_id (the id after its last). A range
    leaves a gap in front of it if all that begin before it also end before it.
    The farthest end so far comes from the earlier blocks, of which only the
    maximum is kept, and from the range's own block.
    """
    r = ranges.select(key, F.col(low).alias("_lo"), F.col(high).alias("_hi")).filter(F.col("_lo") <= F.col("_hi"))
    r = r.withColumn("_blk", F.floor(F.col("_lo") / F.lit(block_ids)))
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    ends = r.groupBy(key, "_blk").agg(F.max("_hi").alias("_end"))
    ends = ends.select(key, "_blk", F.max("_end").over(earlier).alias("_before"))
    within = Window.partitionBy(key, "_blk").orderBy("_lo").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.greatest("_before", F.max("_hi").over(within))  # null in front of the first range
    return r.join(ends, on=[key, "_blk"]).withColumn("_reach", reach).filter(F.col("_reach") + 1 < F.col("_lo")).select(
        key, (F.col("_reach") + 1).alias("from_id"), F.col("_lo").alias("before_id"))
