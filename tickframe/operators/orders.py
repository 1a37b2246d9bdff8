"""Order lifecycle: own orders, own fills, parent links, progress and exposure.

Order events arrive as tagged unions (ORDER, ORDER_FAILED, EXECUTION,
CANCEL, EXPIRE for child orders; ORDER, TRIGGER, COMPLETE, CANCEL, EXPIRE
for parents), in arrival order ``seq``, with repeated rows. A strategy owns
the acceptance ids it submitted and the children its own parents trigger.
Every step is an equi-join or an aggregate keyed by an order id, so the
work spreads over orders however busy one symbol or strategy is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions import to_satoshi

TERMINAL_CHILD = ["CANCEL", "EXPIRE", "ORDER_FAILED"]
TERMINAL_PARENT = ["CANCEL", "EXPIRE"]
STATUS_OF = {"CANCEL": "cancelled", "EXPIRE": "expired", "ORDER_FAILED": "failed"}


def typed_child_events(events: DataFrame) -> DataFrame:
    """Child-order events with repeated ``seq`` counted once and sizes in satoshi."""
    return events.dropDuplicates(["seq"]).withColumn("size_sat", to_satoshi("size", clean_first=False))


def typed_parent_events(events: DataFrame) -> DataFrame:
    """Parent-order events with repeated ``seq`` counted once and sizes in satoshi."""
    return events.dropDuplicates(["seq"]).withColumn("size_sat", to_satoshi("size", clean_first=False))


def submitted_ids(submissions: DataFrame, kind: str) -> DataFrame:
    """Acceptance ids of one kind with the strategy of their earliest submission (ties: smallest name)."""
    first = F.min(F.struct(F.col("ts"), F.col("strategy"))).alias("_first")
    return (
        submissions.filter(F.col("kind") == kind)
        .groupBy("acceptance_id").agg(first)
        .select("acceptance_id", F.col("_first.strategy").alias("strategy"))
    )


def _first_after(events: DataFrame, key: str, opened: DataFrame, types: list[str], prefix: str) -> DataFrame:
    """Per key, the first event of ``types`` after the key's opening ``open_seq``."""
    later = events.filter(F.col("event_type").isin(types)).select(key, "seq", "event_type").join(
        opened.select(key, "open_seq"), on=key)
    return later.filter(F.col("seq") > F.col("open_seq")).groupBy(key).agg(
        F.min("seq").alias(f"{prefix}_seq"), F.min_by("event_type", F.col("seq")).alias(f"{prefix}_type"))


def parent_spans(parent_events: DataFrame, submissions: DataFrame) -> DataFrame:
    """Own parent orders with their ORDER event and the first later CANCEL or EXPIRE.

    One row per own parent acceptance id that has an ORDER: strategy,
    symbol, ``open_seq``, ``close_seq`` (null while open), type and expiry
    of the ORDER.
    """
    own = submitted_ids(submissions, "parent").withColumnRenamed("acceptance_id", "parent_order_acceptance_id")
    pe = parent_events.join(own, on="parent_order_acceptance_id")
    order_row = F.struct("seq", "symbol", "parent_order_type", "expire_date", "strategy")
    opened = (
        pe.filter(F.col("event_type") == "ORDER")
        .groupBy("parent_order_acceptance_id").agg(F.min_by(order_row, F.col("seq")).alias("_o"))
        .select("parent_order_acceptance_id", F.col("_o.seq").alias("open_seq"), F.col("_o.symbol").alias("symbol"),
                F.col("_o.parent_order_type").alias("parent_order_type"), F.col("_o.expire_date").alias("expire_date"),
                F.col("_o.strategy").alias("strategy"))
    )
    closed = _first_after(pe, "parent_order_acceptance_id", opened, TERMINAL_PARENT, "close")
    return opened.join(closed, on="parent_order_acceptance_id", how="left").drop("close_type")


def parent_child_links(parent_events: DataFrame, submissions: DataFrame) -> DataFrame:
    """TRIGGER events inside an own parent's open span: the children that become own ids."""
    spans = parent_spans(parent_events, submissions)
    trig = parent_events.filter(F.col("event_type") == "TRIGGER").select(
        "parent_order_acceptance_id", "symbol", "child_order_acceptance_id", "parameter_index", F.col("seq").alias("trigger_seq"))
    inside = (F.col("trigger_seq") > F.col("open_seq")) & (F.col("close_seq").isNull() | (F.col("trigger_seq") < F.col("close_seq")))
    return trig.join(spans.drop("symbol"), on="parent_order_acceptance_id").filter(inside).select(
        "strategy", "symbol", "parent_order_acceptance_id", "child_order_acceptance_id", "parameter_index", "trigger_seq")


def open_parent_orders(parent_events: DataFrame, submissions: DataFrame) -> DataFrame:
    """Own parents not cancelled or expired after their ORDER, with completed leg counts.

    A COMPLETE event does not close a parent; ``completed_legs`` counts the
    distinct COMPLETE events after the ORDER.
    """
    spans = parent_spans(parent_events, submissions).filter(F.col("close_seq").isNull())
    completes = parent_events.filter(F.col("event_type") == "COMPLETE").select("parent_order_acceptance_id", "seq")
    legs = completes.join(spans.select("parent_order_acceptance_id", "open_seq"), on="parent_order_acceptance_id") \
        .filter(F.col("seq") > F.col("open_seq")) \
        .groupBy("parent_order_acceptance_id").agg(F.countDistinct("seq").alias("_legs"))
    return spans.join(legs, on="parent_order_acceptance_id", how="left").select(
        "strategy", "symbol", "parent_order_acceptance_id", "parent_order_type", "expire_date",
        F.coalesce(F.col("_legs"), F.lit(0)).cast("int").alias("completed_legs"))


def own_child_ids(submissions: DataFrame, links: DataFrame) -> DataFrame:
    """Own child acceptance ids with their strategy: submitted ones first, then triggered ones."""
    sub = submitted_ids(submissions, "child").select(
        "acceptance_id", "strategy", F.lit(0).alias("_src"), F.lit(None).cast("long").alias("_tseq"))
    trig = links.select(F.col("child_order_acceptance_id").alias("acceptance_id"), "strategy",
                        F.lit(1).alias("_src"), F.col("trigger_seq").alias("_tseq"))
    both = sub.unionByName(trig)
    pick = F.min(F.struct("_src", "_tseq", "strategy")).alias("_p")
    return both.groupBy("acceptance_id").agg(pick).select(
        F.col("acceptance_id").alias("child_order_acceptance_id"), F.col("_p.strategy").alias("strategy"))


def own_child_orders(child_events: DataFrame, own_ids: DataFrame) -> DataFrame:
    """The first ORDER event of each own child acceptance id; later ORDERs for the id are ignored."""
    row = F.struct("seq", "symbol", "child_order_id", "event_date", "side", "price", "size_sat", "expire_date")
    firsts = (
        child_events.filter(F.col("event_type") == "ORDER")
        .join(own_ids, on="child_order_acceptance_id")
        .groupBy("child_order_acceptance_id", "strategy").agg(F.min_by(row, F.col("seq")).alias("_o"))
    )
    return firsts.select(
        "strategy", F.col("_o.symbol").alias("symbol"), "child_order_acceptance_id",
        F.col("_o.child_order_id").alias("child_order_id"), F.col("_o.seq").alias("order_seq"),
        F.col("_o.event_date").alias("event_date"), F.col("_o.side").alias("side"), F.col("_o.price").alias("price"),
        F.col("_o.size_sat").alias("size_sat"), F.col("_o.expire_date").alias("expire_date"))


def order_terminals(child_events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per own order, the first CANCEL, EXPIRE or ORDER_FAILED after its ORDER (seq and type)."""
    opened = orders.select("child_order_id", F.col("order_seq").alias("open_seq"))
    return _first_after(child_events, "child_order_id", opened, TERMINAL_CHILD, "term")


def own_fills(child_events: DataFrame, orders: DataFrame, terminals: DataFrame) -> DataFrame:
    """Executions of own orders while they are open.

    A fill counts when it follows the ORDER, precedes the order's first
    terminal event, and the order's earlier counted fills sum to less than
    its size (the fill that reaches or passes the size still counts). The
    running sum is per order, a small group.
    """
    o = orders.select("child_order_id", "strategy", "child_order_acceptance_id", "order_seq", F.col("size_sat").alias("_order_sat"))
    ex = child_events.filter(F.col("event_type") == "EXECUTION").select(
        "child_order_id", "seq", "symbol", "event_date", "side", "price", "size_sat", "exec_id")
    span = ex.join(o, on="child_order_id").join(terminals.select("child_order_id", "term_seq"), on="child_order_id", how="left")
    span = span.filter((F.col("seq") > F.col("order_seq")) & (F.col("term_seq").isNull() | (F.col("seq") < F.col("term_seq"))))
    w = Window.partitionBy("child_order_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size_sat").over(w), F.lit(0))
    return span.withColumn("_before", before).filter(F.col("_before") < F.col("_order_sat")).select(
        "strategy", "symbol", "seq", "event_date", "side", "price", "size_sat", "exec_id", "child_order_acceptance_id")


def fill_progress(orders: DataFrame, fills: DataFrame, terminals: DataFrame) -> DataFrame:
    """Executed and remaining satoshi and final status of every own order."""
    done = fills.groupBy("child_order_acceptance_id").agg(F.sum("size_sat").alias("_exec"))
    executed = F.coalesce(F.col("_exec"), F.lit(0)).cast("long")
    status = F.when(executed >= F.col("size_sat"), "filled")
    for t, s in STATUS_OF.items():
        status = status.when(F.col("term_type") == t, s)
    status = status.otherwise("open")
    return (
        orders.join(done, on="child_order_acceptance_id", how="left")
        .join(terminals.select("child_order_id", "term_type"), on="child_order_id", how="left")
        .select("strategy", "symbol", "child_order_acceptance_id", "side", "price", "size_sat",
                executed.alias("executed_sat"),
                F.greatest(F.col("size_sat") - executed, F.lit(0)).cast("long").alias("remaining_sat"),
                status.alias("status"), "expire_date")
    )


def signed_sat(side: Column, size: Column) -> Column:
    """Size with the sign of the side: BUY positive, SELL negative."""
    return F.when(side == "BUY", size).when(side == "SELL", -size).otherwise(F.lit(0)).cast("long")


def exposure(fills: DataFrame, open_orders: DataFrame) -> DataFrame:
    """Size in use per (strategy, symbol): |net position| plus unfilled size of open orders, no netting."""
    pos = fills.groupBy("strategy", "symbol").agg(F.abs(F.sum(signed_sat(F.col("side"), F.col("size_sat")))).alias("position_sat"))
    opn = open_orders.groupBy("strategy", "symbol").agg(F.sum("remaining_sat").alias("open_sat"))
    j = pos.join(opn, on=["strategy", "symbol"], how="full_outer")
    p = F.coalesce(F.col("position_sat"), F.lit(0)).cast("long")
    o = F.coalesce(F.col("open_sat"), F.lit(0)).cast("long")
    return j.select("strategy", "symbol", p.alias("position_sat"), o.alias("open_sat"), (p + o).alias("exposure_sat"))
