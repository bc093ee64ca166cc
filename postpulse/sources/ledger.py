"""Append-only tables whose writes are keyed by writer and batch id.

Streaming sinks (``foreachBatch``) may run a batch twice after a failure, and
a Parquet write that dies half way leaves files behind.  A ledger makes both
harmless without ever deleting a file:

* every write lands in its own ``batch_id=<n>/attempt=<id>`` partition;
* a one-row commit record is appended only after the write has finished;
* readers keep, per write, the rows of one committed attempt, so a
  half-written attempt is never visible and a retried batch counts once;
* a batch that is already committed is skipped when its writer writes it again.

Several writers (a stream and a batch job, say) can share a ledger: each names
itself, its batch ids are its own, and the ledger numbers the batches in the
order they arrive.  A write without a batch id is always new.

A write can also *replace* every earlier row of one value of a column (one
team's part of an archive): readers then drop that value's rows from older
batches, while rows of other values stay in their files untouched.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


COMMIT = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("attempt", T.StringType(), False),
        T.StructField("replaced_column", T.StringType()),
        T.StructField("replaced_value", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("write_key", T.StringType()),
    ]
)


def write_key(writer: str | None, batch_id: int) -> str:
    """What identifies a write, so that a retry is known."""
    return f"{writer or ''}/{batch_id}"


class BatchLedger:
    """An append-only Parquet table with a commit log keyed by batch id.

    ``schema`` is the row schema (without the bookkeeping columns);
    ``partition_by`` lists row columns used as directory partitions, ahead of
    the batch id, so scans can prune on them; ``replaceable`` lists the
    columns whose values a batch may replace.  Rows of a file are in order of
    the ``sorted_by`` columns, so that a range of their values lies in few row
    groups, of about ``row_group_bytes`` each.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        partition_by: Sequence[str] = (),
        replaceable: Sequence[str] = (),
        sorted_by: Sequence[str] = (),
        row_group_bytes: int = 16 << 20,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.replaceable = tuple(replaceable)
        self.sorted_by = tuple(sorted_by)
        self.row_group_bytes = row_group_bytes

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        return self._table(self.commits_path, COMMIT)

    def _table(self, path: str, schema: T.StructType) -> DataFrame:
        """The table at ``path``, empty until its first write."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def is_committed(self, batch_id: int, writer: str | None = None) -> bool:
        return not self.commits().where(F.col("write_key") == write_key(writer, batch_id)).isEmpty()

    def next_batch_id(self) -> int:
        """One above the highest committed batch id (0 for an empty ledger)."""
        top = self.commits().agg(F.max("batch_id").alias("m")).first()
        return 0 if top is None or top["m"] is None else int(top["m"]) + 1

    def write(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        replace: tuple[str, str | Sequence[str]] | None = None,
        writer: str | None = None,
    ) -> bool:
        """Append ``rows``; False if ``writer`` has written its ``batch_id`` before.

        Without a ``batch_id`` the rows are a new batch.  The only writer of a
        ledger needs no name, and its batch ids number the batches.
        ``replace=(column, value)`` makes this batch supersede every earlier
        row whose ``column`` equals ``value``, or one of several values.
        """
        if replace and replace[0] not in self.replaceable:
            raise ValueError(f"column {replace[0]!r} is not replaceable in this ledger")
        attempt = uuid.uuid4().hex
        key = attempt if batch_id is None else write_key(writer, batch_id)
        if batch_id is not None and self.is_committed(batch_id, writer):
            return False
        if batch_id is None or writer is not None:
            batch_id = self.next_batch_id()
        tagged = rows.select(*[F.col(f.name) for f in self.schema.fields]).withColumns(
            {"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)}
        )
        if self.partition_by:
            # Each partition's rows meet in few tasks, large partitions in several, so
            # the number of files follows the data and not the number of tasks.
            tagged = tagged.hint("rebalance", *self.partition_by)
        folders = [*self.partition_by, "batch_id", "attempt"]
        files = tagged.write.mode("append").partitionBy(*folders)
        if self.sorted_by:
            # The folders come first, as the writer would else sort by them anew.
            files = (
                tagged.sortWithinPartitions(*folders, *self.sorted_by)
                .write.mode("append")
                .partitionBy(*folders)
                .option("parquet.block.size", str(self.row_group_bytes))
            )
        files.parquet(self.data_path)
        column, values = replace if replace else (None, None)
        values = [values] if values is None or isinstance(values, str) else values
        record = self.spark.createDataFrame(
            [(batch_id, attempt, column, value, key) for value in values],
            "batch_id long, attempt string, replaced_column string, replaced_value string, write_key string",
        ).withColumn("committed_at", F.current_timestamp())
        # In one file, so that the commit is seen as a whole or not at all.
        record.coalesce(1).write.mode("append").parquet(self.commits_path)
        return True

    def _stored(self) -> DataFrame:
        full = T.StructType(
            list(self.schema.fields)
            + [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
        )
        return self._table(self.data_path, full)

    def _winning_attempts(self) -> DataFrame:
        # One committed attempt per write: a retry that raced an earlier
        # successful attempt is ignored.  The log has few rows per batch.
        first = F.min_by(F.struct("batch_id", "attempt"), "committed_at")
        return self.commits().groupBy("write_key").agg(first.alias("first")).select("first.*")

    def read(self, with_batch_id: bool = False) -> DataFrame:
        """All committed rows, honouring replacements."""
        stored = self._stored()
        rows = stored.join(self._winning_attempts(), ["batch_id", "attempt"], "left_semi")
        if not self.replaceable:
            keep = [f.name for f in self.schema.fields] + (["batch_id"] if with_batch_id else [])
            return rows.select(*keep)
        replaced = (
            self.commits()
            .where(F.col("replaced_column").isNotNull())
            .groupBy("replaced_column", "replaced_value")
            .agg(F.max("batch_id").alias("floor_batch"))
        )
        for column in self.replaceable:
            floors = replaced.where(F.col("replaced_column") == column).select(
                F.col("replaced_value").alias("__value"), "floor_batch"
            )
            rows = (
                rows.join(floors, rows[column] == floors["__value"], "left")
                .where(F.col("floor_batch").isNull() | (F.col("batch_id") >= F.col("floor_batch")))
                .drop("__value", "floor_batch")
            )
        keep = [f.name for f in self.schema.fields] + (["batch_id"] if with_batch_id else [])
        return rows.select(*keep)

    def finished_writes(self, at_once: int) -> DataFrame:
        """The commit log as a stream, of ``at_once`` writes per micro-batch at most.

        A write appears in the log only once its files are whole, so a reader that
        follows the log and asks :meth:`rows_of` never sees a half-written one.
        """
        log = self.spark.readStream.schema(COMMIT).option("maxFilesPerTrigger", str(at_once))
        return log.parquet(self.commits_path)

    def rows_of(self, commits: DataFrame) -> DataFrame:
        """Rows of the writes in a few rows of the commit log, from their folders only.

        A write that was committed by two attempts counts with the first.
        """
        writes = commits.join(self._winning_attempts(), ["batch_id", "attempt"], "left_semi")
        found = writes.select("batch_id", "attempt").distinct().collect()
        inside = F.col("batch_id").isin([r.batch_id for r in found]) & F.col("attempt").isin([r.attempt for r in found])
        return self._stored().where(inside).select(*[f.name for f in self.schema.fields])

    def read_batch(self, batch_id: int) -> DataFrame:
        """The committed rows of one batch."""
        # The log filtered to one batch id holds one row per committed
        # attempt of that batch, a handful at most, so it is broadcast as is.
        attempt = F.broadcast(
            self.commits()
            .where(F.col("batch_id") == F.lit(batch_id))
            .groupBy("write_key")
            .agg(F.min_by(F.struct("batch_id", "attempt"), "committed_at").alias("first"))
            .select("first.*")
        )
        return (
            self._stored()
            .where(F.col("batch_id") == F.lit(batch_id))
            .join(attempt, ["batch_id", "attempt"], "left_semi")
            .select(*[f.name for f in self.schema.fields])
        )

    def latest_batch_id(self) -> int | None:
        top = self.commits().agg(F.max("batch_id").alias("m")).first()
        return None if top is None or top["m"] is None else int(top["m"])

    def read_latest(self) -> DataFrame:
        """The rows of the newest committed batch (a full snapshot sink)."""
        latest = self.latest_batch_id()
        if latest is None:
            return self.spark.createDataFrame([], self.schema)
        return self.read_batch(latest)
