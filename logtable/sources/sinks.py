"""Writing job outputs: tables, logs, and versioned state with positions.

A *versioned state* folder holds one sub-folder per committed version,
``version=N``, each with the state table and, when the state follows a log,
the log positions it covers (``state/`` and ``positions/``), and where retries
matter the producer sequences seen so far (``seen/``). The positions are
written first and the state last, so a version whose state folder exists is
complete; readers take the highest such version. Older versions stay, so a
failed run never damages the last good state.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

POSITIONS_SCHEMA = "topic string, topic_partition int, next_offset long"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a Parquet table at ``path``, replacing what is there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_log(df: DataFrame, path: str) -> str:
    """Append ``df`` to a Parquet log at ``path``."""
    df.write.mode("append").parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version under ``root``, or None when there is none."""
    try:
        versions = spark.read.option("basePath", root).parquet(f"{root}/version=*/state") \
            .select("version").distinct()
    except AnalysisException:
        return None
    top = versions.agg(F.max("version")).first()[0]
    return None if top is None else int(top)


def read_state(spark: SparkSession, root: str, schema: str) -> tuple[DataFrame | None, int | None]:
    """(state table, version) of the latest committed version, or (None, None)."""
    version = latest_version(spark, root)
    if version is None:
        return None, None
    return spark.read.schema(schema).parquet(f"{root}/version={version}/state"), version


def read_positions(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Log positions committed with ``version``: topic, topic_partition, next_offset."""
    return spark.read.schema(POSITIONS_SCHEMA).parquet(f"{root}/version={version}/positions")


def commit_version(root: str, version: int | None, state: DataFrame,
                   positions: DataFrame | None = None, seen: DataFrame | None = None) -> str:
    """Write ``state`` (with the log ``positions`` it covers and the producer
    sequences ``seen`` in them) as ``version``, by default the next one.

    The state is written last and makes the version count as committed; what a
    stopped run left before that is replaced. A committed version is never
    overwritten.
    """
    last = latest_version(state.sparkSession, root) or 0
    if version is None:
        version = last + 1
    if last >= version:
        raise ValueError(f"version {version} is not newer than the last one committed in {root}")
    folder = f"{root}/version={version}"
    if positions is not None:
        positions.select("topic", "topic_partition", "next_offset") \
            .write.mode("overwrite").parquet(f"{folder}/positions")
    if seen is not None:
        seen.write.mode("overwrite").parquet(f"{folder}/seen")
    state.write.mode("overwrite").parquet(f"{folder}/state")
    return folder


# A keyed table may be saved in parts by key, of which a new version rewrites only
# those it changes: its state then lists, for every part, the version that wrote it.
PARTS_SCHEMA = "part int, written int"


def key_part(key: str, parts: int) -> Column:
    """The part of a saved table that a key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def read_parts(spark: SparkSession, root: str, schema: str, among: Collection[int] | None = None) -> DataFrame:
    """The latest version of a table saved in parts, or only the parts named in ``among``."""
    listed, _ = read_state(spark, root, PARTS_SCHEMA)
    held = {} if listed is None else {row.part: row.written for row in listed.collect()}
    paths = [f"{root}/parts/version={written}/part={part}" for part, written in held.items() if among is None or part in among]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def commit_parts(root: str, version: int | None, table: DataFrame, key: str, parts: int, changed: Collection[int],
                 positions: DataFrame | None = None) -> str:
    """Commit a version in which the ``changed`` parts hold the rows of ``table`` and all others stay as they are."""
    spark = table.sparkSession
    listed, last = read_state(spark, root, PARTS_SCHEMA)
    held = {} if listed is None else {row.part: row.written for row in listed.collect()}
    number = version or (last or 0) + 1
    if number <= (last or 0):
        raise ValueError(f"version {number} is not newer than the last one committed in {root}")
    path = f"{root}/parts/version={number}"
    table.withColumn("part", key_part(key, parts)).repartition("part").write.mode("overwrite").partitionBy("part").parquet(path)
    # A part whose rows were all deleted has no files.
    filled = spark.read.schema("part int").parquet(path).distinct().collect()
    now = {part: written for part, written in held.items() if part not in changed} | {row.part: number for row in filled}
    return commit_version(root, number, spark.createDataFrame(sorted(now.items()), PARTS_SCHEMA), positions)
