"""An incrementally maintained patient table, batch or streaming.

The cleaned patient table keeps, per case, the newest version's id and
period and, per field, the newest non-null value.  Both are maxima over an
order key (``primaryid``, quarter, line), so the table is a commutative,
idempotent merge of its input: keep, per case and field, the largest
``(order, value)`` pair seen.  The store keeps exactly that *state*: the
winning order key of each field next to its value.  Merging a new quarter,
a late quarter or a replayed micro-batch therefore gives the table a full
rebuild would, in any arrival order, and applying the same rows twice
changes nothing.

Layout below the store root (a shared folder)::

    state/<version>/   Parquet state, one row per case, never overwritten
    commits/           one Parquet row per committed version: version,
                       quarters loaded, stream batch id

A version is visible only once its commit row is written, so a job stopped
half-way leaves an ignored folder and a restart simply writes a new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cases import DEMO_VALUE_COLUMNS, parse_demo, with_units

COMMIT_SCHEMA = "version string, seq long, quarters array<string>, batch_id long"


def _order():
    return F.struct("primaryid", "quarter", "line_no")


def to_state(parsed: DataFrame) -> DataFrame:
    """Per case: the winning version and, per field, its newest non-null (order, value)."""
    win = F.max(F.struct(_order().alias("o"), F.col("primaryid"), F.col("quarter"), F.col("year")))
    fields = [F.max(F.when(F.col(c).isNotNull(), F.struct(_order().alias("o"), F.col(c).alias("v"))))
              .alias(c) for c in DEMO_VALUE_COLUMNS]
    return parsed.groupBy("caseid").agg(win.alias("_win"), *fields)


def merge_states(*states: DataFrame) -> DataFrame:
    """Merge states: per case and field the larger (order, value) wins."""
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    return union.groupBy("caseid").agg(F.max("_win").alias("_win"),
                                       *[F.max(c).alias(c) for c in DEMO_VALUE_COLUMNS])


def state_to_table(state: DataFrame) -> DataFrame:
    """The patient table (same columns as a full rebuild) from a state."""
    flat = state.select(F.col("_win.primaryid").alias("primaryid"), "caseid",
                        *[F.col(f"{c}.v").alias(c) for c in DEMO_VALUE_COLUMNS],
                        F.col("_win.quarter").alias("quarter"), F.col("_win.year").alias("year"))
    return with_units(flat)


class PatientStore:
    """Versioned state of the patient table below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def commits(self) -> DataFrame | None:
        from ..session import path_exists
        if not path_exists(self.spark, self.commits_path):
            return None
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commits_path)

    def latest(self):
        """The newest commit row, or None for an empty store."""
        c = self.commits()
        if c is None:
            return None
        return c.orderBy(F.desc("seq")).first()

    def state(self) -> DataFrame | None:
        last = self.latest()
        if last is None:
            return None
        return self.spark.read.parquet(f"{self.root}/state/{last['version']}")

    def table(self) -> DataFrame:
        s = self.state()
        if s is None:
            raise ValueError(f"no committed patient table below {self.root}")
        return state_to_table(s)

    def loaded_quarters(self) -> list[str]:
        last = self.latest()
        return sorted(last["quarters"]) if last is not None else []

    def commit(self, new_state: DataFrame, quarters: list[str], batch_id: int | None = None) -> str:
        """Write ``new_state`` as a new version, then make it visible with a commit row."""
        last = self.latest()
        seq = 0 if last is None else int(last["seq"]) + 1
        version = f"v{seq:08d}-{uuid.uuid4().hex[:8]}"
        new_state.write.parquet(f"{self.root}/state/{version}")
        merged = sorted(set(quarters) | set(self.loaded_quarters()))
        row = self.spark.createDataFrame([(version, seq, merged, batch_id)], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.commits_path)
        return version

    def merge_rows(self, raw_demo: DataFrame, batch_id: int | None = None) -> str:
        """Merge raw patient rows (any quarters, any order) into the store."""
        parsed = parse_demo(raw_demo)
        incoming = to_state(parsed)
        current = self.state()
        new_state = incoming if current is None else merge_states(current, incoming)
        quarters = [r[0] for r in parsed.select("quarter").distinct().collect()]
        return self.commit(new_state, quarters, batch_id)


def ingest_new_quarter(spark: SparkSession, raw_demo: DataFrame, root: str,
                       quarter: str | None = None) -> DataFrame:
    """Fill a store with every quarter but ``quarter``, then merge ``quarter`` into it.

    ``quarter`` defaults to the latest landed quarter.  Returns the merged
    table, which equals a full rebuild over all quarters.
    """
    from ..sources.archives import archive_quarter, current_era
    rows = current_era(raw_demo).withColumn("_q", archive_quarter(F.col("archive")))
    if quarter is None:
        quarter = rows.agg(F.max("_q")).first()[0]
    store = PatientStore(spark, root)
    if store.latest() is None:
        store.merge_rows(rows.where(F.col("_q") != quarter).drop("_q"))
    store.merge_rows(rows.where(F.col("_q") == quarter).drop("_q"))
    return store.table()


def stream_ingest(spark: SparkSession, landing: str, root: str, schema, checkpoint: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest landed patient files as a stream into a store; returns the table.

    Each micro-batch is merged with ``foreachBatch``.  A batch that comes
    again after a restart, or with a new checkpoint over an old store, changes
    nothing, as the merge is idempotent.  Progress is checkpointed so that a
    restart resumes where it stopped.  ``landing`` is a table: a Parquet file,
    or a folder that is watched for new ones.
    """
    store = PatientStore(spark, root)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.merge_rows(batch, batch_id)

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(landing).writeStream
             .foreachBatch(merge_batch)
             .option("checkpointLocation", checkpoint or f"{root}/_stream_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store.table()
