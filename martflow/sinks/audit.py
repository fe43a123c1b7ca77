"""Append-only audit of ingest runs: STARTED, then SUCCESS with rows written, or FAILED."""

from __future__ import annotations

import datetime
import traceback
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

AUDIT_DDL = ("run_id string, pipeline_name string, timestamp timestamp, status string, "
             "records_processed bigint, error_message string")


class RunAudit:
    """Audit rows for one run of one job, appended to the table at ``path``.

    ``records_processed`` is 0 for STARTED and FAILED, and the rows written by
    this run for SUCCESS. A failure is logged with its traceback and re-raised.
    """

    def __init__(self, spark: SparkSession, pipeline_name: str, path: str):
        self.spark = spark
        self.pipeline_name = pipeline_name
        self.path = path
        self.run_id = uuid.uuid4().hex

    def _write(self, status: str, records: int = 0, error: str | None = None) -> None:
        now = datetime.datetime.now(datetime.timezone.utc)
        row = [(self.run_id, self.pipeline_name, now, status, int(records), error)]
        self.spark.createDataFrame(row, AUDIT_DDL).write.mode("append").parquet(self.path)

    def started(self) -> None:
        self._write("STARTED")

    def succeeded(self, records: int) -> None:
        self._write("SUCCESS", records)

    def failed(self, error: BaseException) -> None:
        text = "".join(traceback.format_exception(type(error), error, error.__traceback__))
        self._write("FAILED", 0, text or repr(error))

    @contextmanager
    def run(self):
        """``with audit.run() as result: ...; result["rows"] = n`` logs the outcome."""
        self.started()
        result = {"rows": 0}
        try:
            yield result
        except BaseException as err:
            self.failed(err)
            raise
        self.succeeded(result["rows"])
