"""Order-book snapshots: typed, sorted levels and the newest book per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions import round_long, to_satoshi, trunc_long


def sorted_levels(levels, descending: bool):
    """Book levels with integer prices and satoshi sizes, sorted by price (ties: larger size first)."""
    typed = F.transform(levels, lambda x: F.struct(round_long(x["price"]).alias("price"), to_satoshi(x["size"], clean_first=False).alias("size_sat")))
    if descending:
        return F.sort_array(typed, asc=False)
    flipped = F.transform(typed, lambda x: F.struct(x["price"].alias("price"), (-x["size_sat"]).alias("size_sat")))
    return F.transform(F.sort_array(flipped, asc=True), lambda x: F.struct(x["price"].alias("price"), (-x["size_sat"]).alias("size_sat")))


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """The snapshot with the greatest seq per symbol (hash aggregate of seq, then an equi-join)."""
    newest = snapshots.groupBy("symbol").agg(F.max("seq").alias("seq"))
    return snapshots.join(newest, on=["symbol", "seq"])


def book_levels(snapshots: DataFrame) -> DataFrame:
    """One row per price level of each snapshot: side, level number (0 = best), price, size, mid."""
    s = snapshots.select("symbol", "seq", trunc_long("mid_price").alias("mid"),
                         sorted_levels(F.col("bids"), True).alias("bids"), sorted_levels(F.col("asks"), False).alias("asks"))
    bids = s.select("symbol", "seq", "mid", F.lit("bid").alias("side"), F.posexplode("bids").alias("level_no", "lv"))
    asks = s.select("symbol", "seq", "mid", F.lit("ask").alias("side"), F.posexplode("asks").alias("level_no", "lv"))
    return bids.unionByName(asks).select(
        "symbol", "side", F.col("level_no").cast("int").alias("level_no"), F.col("lv.price").alias("price"),
        F.col("lv.size_sat").alias("size_sat"), "mid", "seq")
