"""Target tables in Spark's catalog, replaced atomically.

A target is a view, and what it shows is a *version*: a table of the same
database that one load wrote. A load writes its version beside the one in use and then
points the view at it, in one change of the catalog. A load that fails
midway leaves the view as it was, and nothing is renamed, which matters on
object stores where a rename is a full copy. Superseded versions stay for time
travel and for whatever retention policy the deployment applies.

The catalog also keeps a version's partitions, format and properties (offsets,
watermarks). A refresh of some partitions overwrites them in the version itself and
drops those left without rows.

Layout: at most one date partition column, plus clustering columns. Rows are
range-partitioned by (partition key, clustering columns, row hash) and each
task's rows sorted by (partition key, clustering columns). The row hash lets the
range partitioner split a hot value over several tasks, so one dominant key
cannot make one huge task, while files stay sorted by the clustering columns.
The number of tasks is the session's ``spark.sql.shuffle.partitions``.
"""

from __future__ import annotations

import json
import re
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablehaul.functions.kinds import holds_map
from tablehaul.operators.schema_diff import check_evolution
from tablehaul.sinks import storage

VERSION = "tablehaul.version"
LAYOUT = "tablehaul.layout"
PROPERTY = "tablehaul.property."


@dataclass(frozen=True)
class LoadResult:
    target: str
    version: str
    n_rows: int


def ensure_database(spark: SparkSession, name: str, folder: str) -> str:
    """The database ``name``, made in ``folder`` unless the catalog has it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION '{folder}'")
    return name


def table_in(database: str, name: str) -> str:
    """The target for a source table; characters that the catalog does not take become underscores."""
    return f"{database}.{re.sub(r'[^0-9A-Za-z_]', '_', name)}"


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _column(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quoted(name)}").collect()}


def current_version(spark: SparkSession, target: str) -> str | None:
    """The table that the target shows, or None."""
    return _properties(spark, target)[VERSION] if spark.catalog.tableExists(target) else None


def superseded_versions(spark: SparkSession, target: str) -> list[str]:
    """Tables of earlier loads that the target no longer shows, for a retention job to drop."""
    database, name = target.rsplit(".", 1)
    listed = [f"{database}.{t.name}" for t in spark.catalog.listTables(database) if t.name.startswith(f"{name.lower()}__")]
    return sorted(set(listed) - {current_version(spark, target)})


def stored_layout(spark: SparkSession, version: str) -> dict:
    return json.loads(_properties(spark, version)[LAYOUT])


def target_properties(spark: SparkSession, target: str) -> dict[str, str]:
    """Properties recorded with the current version (offsets, watermarks), or {}."""
    version = current_version(spark, target)
    kept = _properties(spark, version) if version else {}
    return {k.removeprefix(PROPERTY): v for k, v in kept.items() if k.startswith(PROPERTY)}


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The rows of a target; a version replaced later does not change a frame that was read before."""
    storage.list_in_few_tasks(spark)
    return spark.table(quoted(target))


def target_schema(spark: SparkSession, target: str) -> StructType | None:
    """The schema of the last load, with the columns it required, which a Parquet reader takes for nullable."""
    version = current_version(spark, target)
    if version is None:
        return None
    required = set(stored_layout(spark, version)["required"])
    return StructType([StructField(f.name, f.dataType, f.name not in required) for f in read_target(spark, target).schema])


def cluster_rows(df: DataFrame, partition_by: str | None, cluster_by: tuple[str, ...] | list[str]) -> DataFrame:
    """Range-partition and sort rows by (partition key, clustering columns).

    A deterministic hash of the whole row is the last range key, so a single
    dominant key value is spread over several tasks; retried tasks see the
    same hash, so no row is lost or repeated. Partitions give many files
    anyway, so their number of tasks is kept; without them Spark joins small tasks.
    """
    keys = [F.col(_column(k)).asc_nulls_first() for k in [*([partition_by] if partition_by else []), *cluster_by]]
    if not keys:
        return df
    tiebreak = F.xxhash64(*[F.col(_column(f.name)) for f in df.schema.fields if not holds_map(f.dataType)], F.lit(0))
    tasks = [int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))] if partition_by else []
    return df.repartitionByRange(*tasks, *keys, tiebreak).sortWithinPartitions(*keys)


def write_version(
    df: DataFrame,
    target: str,
    *,
    partition_by: str | None = None,
    cluster_by: tuple[str, ...] | list[str] = (),
    replace_schema: bool = False,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    properties: dict[str, str] | None = None,
) -> LoadResult:
    """Write ``df`` as a new version of ``target`` (``database.table``) and return it with its row count.

    The schema check runs before any data is written: added and relaxed
    columns are accepted; dropped, retyped or tightened ones are rejected
    (unless ``replace_schema``) and the target stays as it was. ``fmt`` and
    ``options`` go to Spark's writer as they are, for any connector it has.
    """
    spark = df.sparkSession
    storage.list_in_few_tasks(spark)
    previous = None if replace_schema else target_schema(spark, target)
    if previous is not None:
        check_evolution(previous, df.schema)
    if partition_by is not None and len(df.columns) == 1:
        partition_by = None
    version = f"{target.lower()}__{re.sub(r'[^0-9a-z]', '_', storage.new_run_id().lower())}"
    required = [f.name for f in df.schema.fields if not f.nullable]
    layout = {"format": fmt, "options": options or {}, "partition_by": partition_by, "cluster_by": list(cluster_by), "required": required}
    obs = Observation("load")
    shaped = cluster_rows(df, partition_by, cluster_by).observe(obs, F.count(F.lit(1)).alias("n_rows"))
    writer = shaped.writeTo(quoted(version)).using(fmt).options(**(options or {})).tableProperty(LAYOUT, json.dumps(layout))
    for name, value in (properties or {}).items():
        writer = writer.tableProperty(PROPERTY + name, value)
    if partition_by:
        writer = writer.partitionedBy(F.col(_column(partition_by)))
    try:
        writer.create()
        columns = ", ".join(map(_column, df.columns))
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(target)} TBLPROPERTIES ('{VERSION}' = '{version}') AS SELECT {columns} FROM {quoted(version)}")
    except BaseException:
        spark.sql(f"DROP TABLE IF EXISTS {quoted(version)}")
        database, name = version.rsplit(".", 1)
        storage.remove_own(spark, f"{spark.catalog.getDatabase(database).locationUri}/{name}")
        raise
    return LoadResult(target, version, int(obs.get["n_rows"]))


def in_partitions(df: DataFrame, key: str, values: list) -> DataFrame:
    """Rows of the named partitions (None for NULL), as constants, so that Spark opens no other folder."""
    named = F.col(key).isin([v for v in values if v is not None])
    return df.where(named | F.col(key).isNull() if None in values else named)


@contextmanager
def _overwriting_partitions(spark: SparkSession):
    """While it lasts, overwriting a table replaces only the partitions that the new rows have."""
    name = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(name)
    spark.conf.set(name, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def refresh_partitions(
    spark: SparkSession,
    target: str,
    rows: DataFrame,
    partition_by: str,
    values: list,
    *,
    properties: dict[str, str] | None = None,
) -> int:
    """Rewrite only the named partitions of the current version with ``rows``; None names the NULL partition.

    The other partitions are not touched, file for file. Spark writes the new
    files aside and moves them in when all are done; named partitions without new rows are
    dropped from the catalog. ``properties``, recorded last, are added to the
    target's own. Returns the number of rows written.
    """
    version = current_version(spark, target)
    if version is None:
        raise LookupError(f"target {target} has not been loaded")
    if rows.columns != read_target(spark, target).columns:
        raise ValueError("refresh rows must have the target's columns in order")
    picked, layout = in_partitions(rows, partition_by, values), stored_layout(spark, version)
    filled = {r[0] for r in picked.select(partition_by).distinct().collect()}
    n_rows = 0
    if filled:
        obs = Observation("refresh")
        shaped = cluster_rows(picked, partition_by, layout["cluster_by"]).observe(obs, F.count(F.lit(1)).alias("n_rows"))
        with _overwriting_partitions(spark):
            shaped.select(*map(_column, spark.table(quoted(version)).columns)).write.mode("overwrite").insertInto(quoted(version))
        n_rows = int(obs.get["n_rows"])
    emptied = [v for v in values if v not in filled]
    if emptied:
        parts = ", ".join(f"PARTITION ({_column(partition_by)} = {'null' if v is None else repr(str(v))})" for v in emptied)
        spark.sql(f"ALTER TABLE {quoted(version)} DROP IF EXISTS {parts}")
    if properties:
        pairs = ", ".join(f"'{PROPERTY}{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {quoted(version)} SET TBLPROPERTIES ({pairs})")
    return n_rows


def _layout_of(spark: SparkSession, target: str) -> dict:
    """The current version's layout as arguments for the next ``write_version``."""
    layout = stored_layout(spark, current_version(spark, target))
    return {"fmt": layout["format"], **{k: layout[k] for k in ("options", "partition_by", "cluster_by")}}


def upsert(
    spark: SparkSession,
    target: str,
    changes: DataFrame,
    key: str,
    deleted_keys: DataFrame | None = None,
    *,
    properties: dict[str, str] | None = None,
) -> LoadResult:
    """New version = present rows without changed or deleted keys, plus the changed rows.

    One shuffle by ``key`` for the anti-join (NULL keys match each other);
    ``changes`` holds every row of the keys it names. The target keeps its layout.
    """
    live = read_target(spark, target)
    drop = changes.select(key)
    if deleted_keys is not None:
        drop = drop.unionByName(deleted_keys.select(key))
    kept = live.join(drop, live[key].eqNullSafe(drop[key]), "left_anti")
    merged = kept.unionByName(changes.select(*live.columns))
    return write_version(merged, target, properties=properties, **_layout_of(spark, target))


@contextmanager
def staging_copy(df: DataFrame, folder: str):
    """Materialise ``df`` as a flat Parquet copy under a name unique to this run.

    Yields the copy read back with ``df``'s schema; the copy is removed when
    the block exits, whether it succeeded or failed.
    """
    spark = df.sparkSession
    path = f"{folder.rstrip('/')}/staging-{storage.new_run_id()}"
    try:
        df.write.mode("errorifexists").parquet(path)
        yield spark.read.schema(df.schema).parquet(path), path
    finally:
        storage.remove_own(spark, path)
