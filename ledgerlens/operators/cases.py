"""Investigation cases: flagged transactions linked through what they share.

Fraudsters reuse customers, cards and devices.  Two flagged transactions that
share one of these belong together, and so does everything that a chain of
such links reaches, so that one reviewer sees the whole ring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import written_date
from ledgerlens.schema import FLAG, KEY
from ledgerlens.session import written


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with ``least``, the smallest of each ``a`` and its neighbours.

    The minimum is combined before the shuffle and joined back, so the links of
    a widely shared node are never gathered in one task.
    """
    least = links.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("least"))
    return links.join(least, "a")


def connected(links: DataFrame) -> DataFrame:
    """Each node of ``links`` (a, b) with ``root``, the smallest node that links reach from it.

    Nodes hand their larger neighbours, then their smaller ones, to the
    smallest node around them until nothing moves; the number of turns grows
    with the logarithm of the longest chain.  Each turn is checkpointed.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = ordered.where("a > b").distinct().checkpoint()
    before = None
    while True:
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _with_least(larger)
        moved = smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current = moved.unionAll(smaller.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def fraud_cases(store: DataFrame) -> DataFrame:
    """Every flagged transaction with its case, and the case's transactions and customers.

    Transactions are linked by an equal customer, card or device, or by an
    equal IP address on the same written date, since addresses are reassigned.
    NULLs and empty texts link nothing.  A case is named after its smallest
    transaction id.

    All transactions that share a value are linked to the smallest one of them,
    which connects the same ones as all pairs would.
    """
    rows = store.where(F.col(FLAG)).select(
        KEY, "customer_id", "card_number", "device_fingerprint", "ip_address", written_date(F.col("timestamp")).alias("date")
    )
    flagged = written(rows, "flagged")
    always = ["customer_id", "card_number", "device_fingerprint"]
    shared = [F.struct(F.lit(c).alias("kind"), F.col(c).alias("value"), F.lit(None).cast("date").alias("day")) for c in always]
    address = F.when(F.col("date").isNotNull(), F.col("ip_address"))
    shared.append(F.struct(F.lit("ip_address").alias("kind"), address.alias("value"), F.col("date").alias("day")))
    marks = flagged.select(KEY, F.inline(F.array(*shared))).where("value <> ''")
    # Equal marks have equal days, or none at all.
    marks = marks.select(F.col(KEY).alias("a"), "kind", "value", F.coalesce("day", F.lit("1970-01-01").cast("date")).alias("day"))
    mark = ["kind", "value", "day"]
    first = marks.groupBy(*mark).agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    roots = connected(marks.join(first, mark).select("a", "b"))
    cased = flagged.join(roots, F.col(KEY) == F.col("node"), "left").select(
        KEY, F.coalesce("root", KEY).alias("case_id"), F.when(F.col("customer_id") != "", F.col("customer_id")).alias("customer_id")
    )
    per_customer = cased.groupBy("case_id", "customer_id").agg(F.count("*").alias("n"))
    sizes = per_customer.groupBy("case_id").agg(F.sum("n").alias("case_transactions"), F.count("customer_id").alias("case_customers"))
    return cased.join(sizes, "case_id").select(KEY, "case_id", "case_transactions", "case_customers")
