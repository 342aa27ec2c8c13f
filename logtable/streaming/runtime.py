"""Running streaming jobs: sources, run folders, idempotent sinks.

Every run gets its own folder below a work directory (by default below the
cluster's ``spark.checkpoint.dir``): ``checkpoint/`` holds offsets, commits and
state; outputs sit beside it. Restarting with the same folder resumes from
the checkpoint.

Sinks that publish a changing table write one folder per micro-batch,
``batch_id=N``, in overwrite mode. A batch that fails and runs again after a
restart has the same id and the same rows, so it replaces its own output and
never doubles it; a reader takes, per key, the row of the highest batch id.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from logtable.session import checkpoint_root
from logtable.sources.logs import TABLE_SCHEMAS, table_path


# Tables kept by micro-batches are written in full every so many batches, so that
# a batch reads at most this many folders to know the table before it.
FULL_TABLE_EVERY = 20


def new_run_dir(spark: SparkSession, job: str, work_dir: str | None = None) -> str:
    """A fresh folder for one run of ``job`` (below ``work_dir`` or the checkpoint root)."""
    root = work_dir or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def stream_table(spark: SparkSession, base_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``table`` under ``base_dir`` as a stream from its earliest file.

    A table stored as a folder is watched as that folder; a table stored as a
    single file is watched through its parent folder with a file-name filter,
    since the file source needs a folder. In deployment the same jobs read
    ``format("kafka")`` with ``startingOffsets=earliest``.
    """
    path = table_path(base_dir, table)
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path.removeprefix("file:")):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(base_dir)
    return reader.parquet(path)


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None
                 ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``.

    Overwrite mode makes a replayed batch replace its earlier attempt.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch folders written by ``batch_writer``, with a ``batch_id``
    column (empty when the stream has not written a batch yet)."""
    try:
        return spark.read.option("basePath", path).schema(schema).parquet(f"{path}/batch_id=*")
    except AnalysisException:
        # The limit shows Spark that there are no rows, so it plans no joins or shuffles for them.
        return spark.createDataFrame([], schema).limit(0)


def is_full_batch(batch_id: int) -> bool:
    """Whether a micro-batch writes the whole of its table, not only the rows it changed."""
    return batch_id % FULL_TABLE_EVERY == 0


def table_before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The rows that make up a table before ``batch_id``: its last full batch and those after it."""
    full = (batch_id - 1) // FULL_TABLE_EVERY * FULL_TABLE_EVERY
    return read_batches(spark, path, f"{schema}, batch_id long") \
        .where(F.col("batch_id").between(full, batch_id - 1)).drop("batch_id")


def latest_by_batch(changelog: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The table a per-batch changelog converges to: per key, its last batch's row."""
    picked = F.max_by(F.struct(*columns), F.col("batch_id")).alias("_row")
    return changelog.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c)
                                                                for c in columns])


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
