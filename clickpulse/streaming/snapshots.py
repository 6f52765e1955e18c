"""A folder of per-batch tables with a commit log, for idempotent streaming outputs.

``foreachBatch`` may run a batch more than once. Every output of batch N is
written to ``<table>/batch_id=N``; batch N is visible only after its id is
appended to the commit log, and a committed batch is never written again. Readers
take the newest committed batch, never a partial one.

A table that grows with the history is kept as changes: each batch writes its own
rows only, and every ``FOLD_EVERY`` batches a base table gathers all rows up to there.
The table as of a batch is the newest base plus the changes since. The commit log is
folded in the same way.

With ``keep``, only the snapshots of so many last batches stay readable, and whatever only older
ones need is removed, so that the number of files stays bounded. A store removes
nothing but what it has written itself since it was opened; what a stopped run left behind may be left
to a storage lifecycle rule.

One process writes to a store at a time. It reads the commit log once, when it starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.loglines import utc_time

COMMITS = "_commits"
_COMMIT_SCHEMA = "batch_id BIGINT, committed_at TIMESTAMP"
#: Batches between two base tables: 25 minutes of 30-second batches.
FOLD_EVERY = 50


class BatchStore:
    """Per-batch tables under one folder (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, path: str, fold_every: int = FOLD_EVERY, keep: int | None = None):
        if keep is not None and keep < fold_every:
            raise ValueError("readers need the snapshots of as many batches as are folded at once")
        self.keep = keep
        #: folders written since the store was opened, with the last snapshot that needs each
        self._needed: dict[str, int] = {}
        self.spark = spark
        self.path = path.rstrip("/")
        self.fold_every = fold_every
        self._newest: int | None = None

    def table_path(self, table: str, batch_id: int) -> str:
        return f"{self.path}/{table}/batch_id={int(batch_id)}"

    def write(self, table: str, df: DataFrame, batch_id: int, until: int | None = None) -> None:
        """Write one batch's rows; no snapshot after ``until`` needs them (None: they last)."""
        self._write(df, self.table_path(table, batch_id), until)

    def _write(self, df: DataFrame, path: str, until: int | None) -> None:
        df.write.mode("overwrite").parquet(path)
        if until is not None:
            self._needed[path] = until

    def _next_fold(self, batch_id: int) -> int:
        """The first batch from ``batch_id`` on that writes base tables."""
        return batch_id + self.fold_every - 1 - batch_id % self.fold_every

    def _remove_unneeded(self, batch_id: int) -> None:
        """Remove what no snapshot of the last ``keep`` batches needs."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in [p for p, until in self._needed.items() if until < batch_id - self.keep]:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
            del self._needed[path]

    # -- commits
    def commit(self, batch_id: int) -> None:
        row = self.spark.range(1).select(F.lit(int(batch_id)).cast("bigint").alias("batch_id"),
                                         F.current_timestamp().alias("committed_at"))
        folds = batch_id == self._next_fold(batch_id)
        earlier = self.committed() if folds else None
        self._write(row if earlier is None else row.unionByName(earlier).coalesce(1), f"{self.path}/{COMMITS}/upto={int(batch_id)}",
                    self._next_fold(batch_id + 1))
        self._newest = max(self.newest(), int(batch_id))
        if folds and self.keep is not None:
            self._remove_unneeded(batch_id)

    def committed(self) -> DataFrame | None:
        """Each committed batch with its time; None before the first."""
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).parquet(f"{self.path}/{COMMITS}")
        except AnalysisException:  # no batch committed yet: the folder does not exist
            return None
        return commits.groupBy("batch_id").agg(F.min("committed_at").alias("committed_at"))

    def newest(self) -> int:
        """The newest batch that the writing process knows to be committed; -1 before the first."""
        if self._newest is None:
            last = self.last_committed()
            self._newest = -1 if last is None else last
        return self._newest

    def is_committed(self, batch_id: int) -> bool:
        """Whether the writer may skip a batch; batches are committed in ascending order."""
        return batch_id <= self.newest()

    def check_checkpoint(self, checkpoint: str) -> None:
        """Refuse a new checkpoint on a folder that already holds batches.

        Its batch ids would start again at 0, and new data would pass for replays.
        """
        if self.last_committed() is None:
            return
        try:
            self.spark.read.text(f"{checkpoint}/metadata").first()
        except AnalysisException:
            raise ValueError(f"{self.path} holds batches of another checkpoint than {checkpoint}") from None

    def last_committed(self, before: int | None = None) -> int | None:
        """The newest committed batch id (below ``before`` when given)."""
        commits = self.committed()
        if commits is None:
            return None
        if before is not None:
            commits = commits.filter(F.col("batch_id") < before)
        return commits.agg(F.max("batch_id")).first()[0]

    def committed_before(self, when: str) -> int | None:
        """The newest batch committed before ``when`` (UTC 'yyyy-MM-dd HH:mm:ss'), if any.

        A dashboard reader at that time sees exactly this batch's snapshot.
        """
        commits = self.committed()
        if commits is None:
            return None
        done = commits.filter(F.col("committed_at") < utc_time(F.lit(when)))
        return done.agg(F.max("batch_id")).first()[0]

    # -- tables kept whole in every batch
    def read(self, table: str, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.table_path(table, batch_id))

    def latest(self, table: str, schema: str | None = None) -> DataFrame:
        """The table of the newest committed batch (empty with ``schema`` when none)."""
        batch = self.last_committed()
        if batch is None:
            if schema is None:
                raise LookupError(f"no committed batch in {self.path}")
            return self.spark.createDataFrame([], schema)
        return self.read(table, batch)

    def all_batches(self, table: str) -> DataFrame:
        """Every committed batch's rows of ``table``, with its batch_id."""
        last = self.last_committed()
        rows = self.spark.read.parquet(f"{self.path}/{table}")
        return rows.filter(F.col("batch_id") <= F.lit(last if last is not None else -1))

    # -- tables kept as changes
    def write_changes(self, table: str, changes: DataFrame, batch_id: int,
                      fold: Callable[[DataFrame], DataFrame]) -> None:
        """Write one batch's rows of ``table``; ``fold`` adds up rows of the same key."""
        self.write(table, changes, batch_id, self._next_fold(batch_id) - 1)
        if batch_id == self._next_fold(batch_id):
            rows = self._rows(table, batch_id - self.fold_every, batch_id)
            self.write(f"{table}_base", fold(rows), batch_id, batch_id + self.fold_every - 1)

    def rows_until(self, table: str, batch_id: int) -> DataFrame:
        """The rows that add up to ``table`` as of a batch: the newest base and the changes since."""
        return self._rows(table, batch_id - (batch_id + 1) % self.fold_every, batch_id)

    def _rows(self, table: str, base: int, batch_id: int) -> DataFrame:
        paths = [self.table_path(table, b) for b in range(max(base, -1) + 1, batch_id + 1)]
        if base >= 0:
            paths.append(self.table_path(f"{table}_base", base))
        return self.spark.read.parquet(*paths)
