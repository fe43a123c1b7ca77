"""Landing jobs: files, topic records and collection snapshots into bronze tables.

Every landing is incremental and restart-safe: a checkpoint per target table
remembers consumed input, writes are exactly-once, and a rerun with nothing new
adds nothing. Each job can record STARTED and SUCCESS/FAILED audit rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.functions.schemas import PRODUCT_SCHEMA
from martflow.operators.lineage import stamp_source_lineage
from martflow.operators.messages import decode_json, distinct_records, raw_envelope, unseen_records
from martflow.sinks.audit import RunAudit
from martflow.sinks.tables import await_all, drain, drain_batches, overwrite, read_if_exists
from martflow.sources.streams import csv_stream, remembered_schema, topic_stream


def _audited(audit: RunAudit | None, work):
    if audit is None:
        return work()
    with audit.run() as result:
        result["rows"] = work()
        return result["rows"]


def land_csv_folder(spark: SparkSession, folder: str, target: str, checkpoint: str,
                    declared: StructType | None = None, root: str | None = None,
                    audit: RunAudit | None = None, max_files_per_trigger: int | None = None,
                    multiline: bool = True) -> int:
    """Land unseen CSV files of ``folder`` into ``target``; returns rows written by this run.

    The folder's schema is remembered beside the checkpoint; files are read
    with header validation and stamped with ``_source_file`` and ``_ingested_at``.
    Quoted values may hold line breaks, so a file is read by one task; where none do,
    ``multiline=False`` lets large files be split.
    """
    def work() -> int:
        schema = remembered_schema(spark, f"{checkpoint}/_schema", folder, declared)
        stream = csv_stream(spark, folder, schema, root=root,
                            max_files_per_trigger=max_files_per_trigger, multiline=multiline)
        before = read_if_exists(spark, target)
        earlier = before.count() if before is not None else 0
        drain(stream, target, checkpoint).awaitTermination()
        after = read_if_exists(spark, target)
        return (after.count() if after is not None else 0) - earlier
    return _audited(audit, work)


@dataclass
class TopicLanding:
    """How one topic lands: its decode schema, target table and checkpoint."""
    topic: str
    schema: StructType | None
    target: str
    checkpoint: str


def _append_counted(out: DataFrame, target: str, written: dict, batch_id: int) -> None:
    """Append ``out`` and remember how many rows this batch wrote (counted in
    the same pass as the write; a retried batch replaces its own count)."""
    seen = Observation()
    out.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(target)
    written[batch_id] = int(seen.get.get("rows", 0))


def _record_handler(spark: SparkSession, landing: TopicLanding, written: dict):
    """Per micro-batch: keep records not landed yet (each (partition, offset) once),
    decode them and append. Re-running a batch finds its records already there."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_records(distinct_records(batch), read_if_exists(spark, landing.target))
        if landing.schema is None:
            out = raw_envelope(fresh)
        else:
            out = stamp_source_lineage(
                decode_json(fresh, landing.schema, keep=["msg_partition", "msg_offset"]),
                f"kafka_{landing.topic}")
        _append_counted(out, landing.target, written, batch_id)
    return handle


def start_topic_landing(spark: SparkSession, landing: TopicLanding, source_path: str | None,
                        fmt: str = "parquet", options: dict[str, str] | None = None,
                        written: dict | None = None):
    """Start draining one topic (from its earliest record) into its bronze table.

    ``written`` collects rows appended per micro-batch.
    """
    stream = topic_stream(spark, landing.topic, source_path, fmt, options)
    handler = _record_handler(spark, landing, {} if written is None else written)
    return drain_batches(stream, handler, landing.checkpoint)


def land_topics(spark: SparkSession, landings: list[TopicLanding], source_path: str | None,
                fmt: str = "parquet", options: dict[str, str] | None = None,
                audit: RunAudit | None = None, wait_seconds: float | None = None) -> dict[str, int]:
    """Land several topics concurrently; wait for all and surface the first failure.

    Returns rows written per topic by this run.
    """
    def work() -> dict[str, int]:
        written = {l.topic: {} for l in landings}
        queries = [start_topic_landing(spark, l, source_path, fmt, options, written[l.topic])
                   for l in landings]
        await_all(queries, timeout_seconds=wait_seconds)
        return {topic: sum(per_batch.values()) for topic, per_batch in written.items()}
    if audit is None:
        return work()
    with audit.run() as result:
        counts = work()
        result["rows"] = sum(counts.values())
        return counts


def land_raw_records(spark: SparkSession, topics: list[str], target: str, checkpoint: str,
                     source_path: str | None, fmt: str = "parquet",
                     options: dict[str, str] | None = None, wait_seconds: float | None = None) -> int:
    """Keep records of ``topics`` unparsed in their own raw table (key, payload,
    topic, partition, offset, source label), each record once.

    The query drains the backlog and stops. If ``wait_seconds`` end before that, it is
    stopped too and a ``TimeoutError`` is raised.
    """
    streams = [topic_stream(spark, t, source_path, fmt, options) for t in topics]
    stream = streams[0]
    for other in streams[1:]:
        stream = stream.unionByName(other)
    written: dict = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_records(distinct_records(batch), read_if_exists(spark, target))
        _append_counted(raw_envelope(fresh), target, written, batch_id)

    query = drain_batches(stream, handle, checkpoint)
    await_all([query], timeout_seconds=wait_seconds)
    return sum(written.values())


def read_collection(spark: SparkSession, path: str | None = None, schema: StructType | None = None,
                    fmt: str = "parquet", options: dict[str, str] | None = None,
                    sample_size: int = 10_000) -> DataFrame:
    """Read a whole document collection with a declared schema, or infer one.

    Without a schema the fields are inferred from about ``sample_size`` documents of a
    MongoDB collection or of a folder with one JSON document per line.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt == "mongodb":
        reader = reader.option("sampleSize", str(sample_size))
    elif fmt == "json" and path:
        documents = spark.read.text(path).count()
        if documents > sample_size:
            reader = reader.option("samplingRatio", str(sample_size / documents))
    return reader.load(path) if path else reader.load()


def snapshot_overwrite(spark: SparkSession, documents: DataFrame, collection: str, target: str,
                       audit: RunAudit | None = None) -> int:
    """Replace the bronze table of a collection (rows and schema) with a fresh load,
    stamped with ``_ingested_at`` and the label ``mongodb_<collection>``."""
    def work() -> int:
        stamped = stamp_source_lineage(documents, f"mongodb_{collection}")
        overwrite(stamped, target)
        return spark.read.parquet(target).count()
    return _audited(audit, work)


def snapshot_products(spark: SparkSession, source: str, target: str,
                      audit: RunAudit | None = None) -> int:
    """Load the product collection with its declared schema into ``target``."""
    docs = read_collection(spark, source, PRODUCT_SCHEMA)
    return snapshot_overwrite(spark, docs, "products", target, audit)


def load_snapshot_with_log(spark: SparkSession, snapshot: DataFrame, target: str, change_log: str,
                           sequence: str = "_ingested_at", audit: RunAudit | None = None) -> int:
    """Overwrite the bronze snapshot table with ``snapshot`` and append it to the change log.

    The change log is partitioned by the load's sequence value and written
    with dynamic partition overwrite, so loading the same snapshot again
    replaces its own partition instead of appending it twice.
    """
    def work() -> int:
        overwrite(snapshot, target)
        logged = snapshot.withColumn("_load", F.unix_micros(F.col(sequence)))
        overwrite(logged, change_log, partition_by=["_load"], dynamic=True)
        return spark.read.parquet(target).count()
    return _audited(audit, work)
