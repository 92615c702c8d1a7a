"""Per-delivery audit of the update log, maintained as the log streams in.

Deliveries arrive in order, so a delivery is complete once a record of a later
one has come.  Each micro-batch lands a slim projection of its records (one flag
per check, the key and the arrival time) and then publishes the rows of the
deliveries that it completed, counted over all their landed records.  A published
row never changes.  Both steps write to a folder named after the batch, so a
replayed micro-batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions import iso_datetime_text
from bourse.operators.updates import has_key


def audit_flags(records: DataFrame) -> DataFrame:
    """One slim row per update record: delivery, key, checks and arrival time."""
    close = F.col("Close_Price")
    return records.select(
        "delivery_id",
        F.when(has_key(), F.struct("Stock_Index", "Date")).alias("key"),
        iso_datetime_text("Date").isNull().alias("bad_date"),
        (close.isNull() | F.isnan(close)).alias("missing_close"),
        "delivered_at",
    )


def audit_rows(flags: DataFrame) -> DataFrame:
    """Counts per delivery from landed flag rows."""
    return flags.groupBy("delivery_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.count_distinct("key").cast("bigint").alias("n_keys"),
        F.count_if("bad_date").cast("bigint").alias("n_bad_date"),
        F.count_if("missing_close").cast("bigint").alias("n_missing_close"),
        F.min("delivered_at").alias("first_at"),
        F.max("delivered_at").alias("last_at"),
    )


def delivery_audit(records: DataFrame) -> DataFrame:
    """The audit of a whole update log at once (the batch form of the stream)."""
    return audit_rows(audit_flags(records))


class DeliveryAudit:
    """The audit table and its landed records under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landed_path = f"{self.root}/landed"
        self.audit_path = f"{self.root}/audit"

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        audit_flags(batch).write.mode("overwrite").parquet(f"{self.landed_path}/batch={batch_id}")
        landed = self.spark.read.parquet(self.landed_path).where(F.col("batch") <= batch_id)
        delivery = F.col("delivery_id")
        before, last = landed.agg(F.max(F.when(F.col("batch") < batch_id, delivery)), F.max(delivery)).first()
        # Of the deliveries before the last, those up to ``before`` were published, except ``before`` itself.
        complete = landed.where(delivery < F.lit(last)).where(F.lit(before is None) | (delivery >= F.lit(before)))
        audit_rows(complete).write.mode("overwrite").parquet(f"{self.audit_path}/batch={batch_id}")

    def table(self) -> DataFrame:
        """The audit, one row per complete delivery."""
        return self.spark.read.parquet(self.audit_path).drop("batch")

    def last(self) -> DataFrame:
        """The audit row of the last delivery, which is complete if nothing more arrives."""
        landed = self.spark.read.parquet(self.landed_path)
        return audit_rows(landed.join(landed.agg(F.max("delivery_id").alias("delivery_id")), "delivery_id"))
