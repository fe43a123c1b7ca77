"""The customer tables: last snapshot, change log, history and dimension, with erasure.

Requests to erase a customer are kept for good. They are applied to everything stored and to
every snapshot that arrives later, so an old snapshot that is delivered again brings nothing
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.schemas import CUSTOMER_PERSONAL
from martflow.operators.cleanse import latest_snapshot
from martflow.operators.history import current_versions
from martflow.plans.layers import CUSTOMER_KEY, CUSTOMER_SEQUENCE, CUSTOMER_TRACKED
from martflow.sinks.audit import RunAudit
from martflow.sinks.tables import PART, overwrite, parts_of, read_if_exists, replace_partitions, with_part
from martflow.streaming.incremental import HistoryJob


def without_personal_data(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """``customers`` with NULL for the personal data of those whose id is in ``requests``."""
    erased = requests.select("customer_id").distinct().withColumn("_erased", F.lit(True))
    joined = customers.join(erased, "customer_id", "left")
    return joined.select(*[F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in CUSTOMER_PERSONAL else c
                           for c in customers.columns])


class CustomerTables:
    """The tables under ``root``: ``snapshot``, ``changes``, ``history`` and ``dimension``."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 16):
        self.spark, self.root = spark, root.rstrip("/")
        self.versions = HistoryJob(spark, self.root, CUSTOMER_KEY, CUSTOMER_SEQUENCE, CUSTOMER_TRACKED,
                                   "_id", parts)

    def requests(self) -> DataFrame:
        """Ids of all customers to erase, as requested so far."""
        found = read_if_exists(self.spark, f"{self.root}/erasure_requests")
        return self.spark.createDataFrame([], "customer_id bigint") if found is None else found

    def load(self, snapshot: DataFrame) -> None:
        """Add one or more snapshots; one that was loaded before replaces itself."""
        self.versions.apply(without_personal_data(snapshot, self.requests()))
        self._publish()

    def erase(self, customers: DataFrame, audit: RunAudit | None = None) -> int:
        """Remove the personal data of the customers whose ``customer_id`` is given.

        The request is stored first, so it stands even if ``customers`` is derived from tables
        that change here, and a run that failed can be repeated. Returns the number of stored
        snapshot rows of these customers, which is also all that ``audit`` records.
        """
        def work() -> int:
            new = customers.select(F.col("customer_id").cast("bigint").alias("customer_id")).dropna().distinct()
            new.write.mode("append").parquet(f"{self.root}/erasure_requests")
            requests = self.requests()
            parts = parts_of(with_part(requests, CUSTOMER_KEY, self.versions.parts))
            if not parts:
                return 0
            changes = self.versions.changes().filter(F.col(PART).isin(parts))
            rows = changes.join(requests.distinct(), "customer_id", "left_semi").count()
            replace_partitions(without_personal_data(changes, requests), self.versions.log, [PART, "_load"])
            self.versions.rebuild(parts)
            self._publish()
            return rows

        if audit is None:
            return work()
        with audit.run() as result:
            result["rows"] = work()
            return result["rows"]

    def _publish(self) -> None:
        """Overwrite the last snapshot and the dimension from change log and history."""
        overwrite(latest_snapshot(self.versions.changes().drop(PART, "_load"), CUSTOMER_SEQUENCE),
                  f"{self.root}/snapshot")
        overwrite(current_versions(self.versions.read()), f"{self.root}/dimension")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}").drop(PART, "_load")
