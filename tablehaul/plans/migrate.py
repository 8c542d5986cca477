"""Table and schema migrations.

Flows:

* transactional catalog table: snapshot the row events, stage a flat copy,
  decide the key grain from every key, apply the control-table cutoff,
  convert the key to a date, and load partitioned and clustered;
* plain catalog table: read, decide the grain, convert, load with the
  catalog's layout (no staging, no cutoff);
* relational (JDBC) table: read in parallel ranges and load unchanged;
* schema runs: the matching single-table flow for every listed table, a few
  tables at a time so that small ones do not leave the cluster idle, recording
  failures and carrying on, then raising at the end unless the caller opts out.

``TableSettings`` holds what a caller may decide for each table: its audit column, grain and
time key, and the format and writer options of its target. Targets are tables
of a database in the session's catalog.

Only catalog metadata, one offset row and the key-shape counts reach the
driver; every row of data stays in Spark jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablehaul.operators.control import offset_for_table
from tablehaul.operators.cutoff import filter_cutoff
from tablehaul.operators.partition_keys import convert_partition_key, decide_grain, detect_key_grain
from tablehaul.operators.snapshot import snapshot
from tablehaul.sinks.target import LoadResult, ensure_database, read_target, staging_copy, stored_layout, table_in, write_version
from tablehaul.sources.catalog import TEMPORARY_VIEW, Layout, layout_from_row, layout_from_spark_catalog, qualified
from tablehaul.sources.jdbc import JdbcDatabase

REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), False),
        StructField("status", StringType(), False),
        StructField("n_rows", LongType(), True),
        StructField("grain", StringType(), True),
        StructField("cutoff", StringType(), True),
        StructField("error", StringType(), True),
    ]
)
OK = "ok"
FAILED = "failed"
AUDIT_COLUMN = "ctl_last_source_update"
HIVE = "HIVE"
SQL = "SQL"
TABLES_AT_ONCE = 4


@dataclass(frozen=True)
class TableSettings:
    """What a caller decides for one table; ``options`` go to Spark's writer for ``fmt`` as they are."""

    audit_column: str = AUDIT_COLUMN
    grain: str | None = None
    time_key: str | None = None
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


DEFAULTS = TableSettings()
Settings = Mapping[str, TableSettings]


@dataclass
class Outcome:
    table_name: str
    status: str
    n_rows: int | None = None
    grain: str | None = None
    cutoff: str | None = None
    error: str | None = None
    load: LoadResult | None = field(default=None, repr=False)
    started_at: datetime | None = field(default=None, repr=False)
    ended_at: datetime | None = field(default=None, repr=False)

    def row(self) -> tuple:
        return (self.table_name, self.status, self.n_rows, self.grain, self.cutoff, self.error)


class MigrationFailed(RuntimeError):
    def __init__(self, outcomes: list[Outcome]):
        failed = [o.table_name for o in outcomes if o.status != OK]
        super().__init__(f"{len(failed)} table(s) failed: {failed}")
        self.outcomes = outcomes


def report(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    return spark.createDataFrame([o.row() for o in outcomes], REPORT_SCHEMA)


class TableSources:
    """Where a flow finds a table's rows; a deployment supplies its own.

    ``plain(db, table)`` returns the rows of a plain table, ``row_events(db,
    table)`` the (events, transaction states) pair of a transactional one.
    ``ready_snapshot(db, table)`` returns a transactional table's committed rows
    where the source serves them itself, so that no events need replaying, and
    None elsewhere. The others raise ``LookupError`` for a table they cannot serve.
    """

    def ready_snapshot(self, db: str, table: str) -> DataFrame | None:
        return None

    def plain(self, db: str, table: str) -> DataFrame:
        raise LookupError(f"no rows available for {db}.{table}")

    def row_events(self, db: str, table: str) -> tuple[DataFrame, DataFrame]:
        raise LookupError(f"no row events available for {db}.{table}")


class SparkCatalogSources(TableSources):
    """Tables read through the Spark catalog, which serves committed rows."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def plain(self, db: str, table: str) -> DataFrame:
        return self.spark.table(qualified(db, table))

    def ready_snapshot(self, db: str, table: str) -> DataFrame:
        return self.plain(db, table)


def load_rows(
    rows: DataFrame,
    layout: Layout,
    target: str,
    *,
    table_name: str,
    settings: TableSettings = DEFAULTS,
    offset: str | None = None,
) -> Outcome:
    """Load a table with its layout: grain decided from every key, then cut off, key converted, partitioned, clustered."""
    key, grain = layout.resolve_partition_key(settings.time_key), None
    if key:
        grain = (decide_grain({}, settings.grain) if settings.grain else detect_key_grain(rows, key)).grain
    rows = filter_cutoff(rows, settings.audit_column, offset)
    if key:
        rows = convert_partition_key(rows, key, grain)
    load = write_version(
        rows, target, partition_by=key, cluster_by=layout.clustering, fmt=settings.fmt, options=dict(settings.options)
    )
    return Outcome(table_name, OK, load.n_rows, grain, offset, load=load)


def migrate_transactional_table(
    events: DataFrame,
    txn_states: DataFrame,
    layout: Layout,
    target: str,
    work_folder: str,
    *,
    settings: TableSettings = DEFAULTS,
    **named,
) -> Outcome:
    """Snapshot a transactional table's row events, then migrate the snapshot."""
    rows = snapshot(events, txn_states, partition_key=layout.resolve_partition_key(settings.time_key))
    return migrate_snapshot(rows, layout, target, work_folder, settings=settings, **named)


def migrate_snapshot(
    committed: DataFrame,
    layout: Layout,
    target: str,
    work_folder: str,
    *,
    table_name: str,
    control: DataFrame | None = None,
    job_type: str = "daily",
    settings: TableSettings = DEFAULTS,
) -> Outcome:
    """Stage, cut off, convert and load a transactional table's committed rows."""
    offset = None if control is None else offset_for_table(control, table_name, job_type)[0]
    with staging_copy(committed, work_folder) as (staged, _):
        return load_rows(staged, layout, target, table_name=table_name, settings=settings, offset=offset)


def migrate_catalog_table(
    source: DataFrame, layout: Layout, target: str, *, table_name: str, settings: TableSettings = DEFAULTS
) -> Outcome:
    """Copy a plain table with its layout: key converted at its grain, partitioned and clustered, no cutoff."""
    return load_rows(source, layout, target, table_name=table_name, settings=settings)


def migrate_jdbc_table(source: DataFrame, target: str, *, table_name: str, settings: TableSettings = DEFAULTS) -> Outcome:
    """Copy a relational table unchanged: no partitioning, clustering or cutoff."""
    return load_rows(source, Layout(None), target, table_name=table_name, settings=settings)


def _error_text(err: BaseException) -> str:
    return f"{type(err).__name__}: {err}"


def run_each(
    tables: list[str], migrate_one: Callable[[str], Outcome], *, raise_on_failure: bool = True, at_once: int = TABLES_AT_ONCE
) -> list[Outcome]:
    """Migrate all tables, ``at_once`` at a time; a failure is recorded and the rest continue.

    With ``spark.scheduler.mode`` set to FAIR, a large table does not hold up the small ones beside it.
    """

    def one(name: str) -> Outcome:
        started = datetime.now(timezone.utc).replace(tzinfo=None)
        try:
            outcome = migrate_one(name)
        except Exception as err:
            outcome = Outcome(name, FAILED, error=_error_text(err))
        outcome.started_at, outcome.ended_at = started, datetime.now(timezone.utc).replace(tzinfo=None)
        return outcome

    in_session = inheritable_thread_target(SparkSession.getActiveSession())
    with ThreadPoolExecutor(at_once) as pool:
        outcomes = [f.result() for f in [pool.submit(in_session(one), name) for name in tables]]
    if raise_on_failure and any(o.status != OK for o in outcomes):
        raise MigrationFailed(outcomes)
    return outcomes


def catalog_tables(catalog: DataFrame, db_name: str) -> list:
    """Catalog rows of one database, temporary views excluded (metadata, collected)."""
    return (
        catalog.where((F.col("db_name") == db_name) & (F.upper("table_type") != TEMPORARY_VIEW))
        .orderBy("table_name")
        .collect()
    )


def jdbc_base_tables(catalog: DataFrame, db_name: str) -> list[str]:
    """Base tables of one relational schema, names as stored (metadata, collected)."""
    rows = (
        catalog.where(
            (F.col("source_system") == "sqlserver")
            & (F.col("table_type") == "BASE TABLE")
            & (F.col("db_name") == db_name)
        )
        .select("table_name")
        .orderBy("table_name")
        .collect()
    )
    return [r["table_name"] for r in rows]


def migrate_catalog_entry(
    entry,
    sources: TableSources,
    database: str,
    work_folder: str,
    *,
    control: DataFrame | None = None,
    job_type: str = "daily",
    settings: TableSettings = DEFAULTS,
) -> Outcome:
    """Migrate one catalog entry: transactional or plain flow by its metadata."""
    db_name, name = entry["db_name"], entry["table_name"]
    target, layout = table_in(database, name), layout_from_row(entry)
    if not entry["is_transactional"]:
        return migrate_catalog_table(sources.plain(db_name, name), layout, target, table_name=name, settings=settings)
    cut = dict(table_name=name, control=control, job_type=job_type, settings=settings)
    ready = sources.ready_snapshot(db_name, name)
    if ready is not None:
        return migrate_snapshot(ready, layout, target, work_folder, **cut)
    events, txns = sources.row_events(db_name, name)
    return migrate_transactional_table(events, txns, layout, target, work_folder, **cut)


def migrate_catalog_schema(
    spark: SparkSession,
    catalog: DataFrame,
    db_name: str,
    sources: TableSources,
    database: str,
    work_folder: str,
    *,
    control: DataFrame | None = None,
    job_type: str = "daily",
    raise_on_failure: bool = True,
    only: set[str] | None = None,
    settings: Settings | None = None,
) -> list[Outcome]:
    """Migrate every listed table of a catalog database (or those in ``only``) into ``database``.

    ``settings`` by table name; the defaults hold for the others.
    """
    entries = {r["table_name"]: r for r in catalog_tables(catalog, db_name)}
    names = [n for n in entries if only is None or n in only]

    def one(name: str) -> Outcome:
        return migrate_catalog_entry(
            entries[name], sources, database, work_folder,
            control=control, job_type=job_type, settings=(settings or {}).get(name, DEFAULTS),
        )

    return run_each(names, one, raise_on_failure=raise_on_failure)


def migrate_registered_database(
    spark: SparkSession,
    db_name: str,
    database: str,
    *,
    control: DataFrame | None = None,
    job_type: str = "daily",
    only: set[str] | None = None,
    settings: Settings | None = None,
    raise_on_failure: bool = True,
) -> list[Outcome]:
    """Migrate every table of a database as the session's own catalog lists and describes it.

    Transactional tables are served as their committed rows, so they load like
    plain ones. Temporary views are left out. With ``control``, each table is
    cut off at its own offset.
    """
    listed = [t.name for t in spark.catalog.listTables(f"`{db_name}`") if not t.isTemporary and (only is None or t.name in only)]

    def one(name: str) -> Outcome:
        return load_rows(
            spark.table(qualified(db_name, name)), layout_from_spark_catalog(spark, qualified(db_name, name)),
            table_in(database, name), table_name=name, settings=(settings or {}).get(name, DEFAULTS),
            offset=None if control is None else offset_for_table(control, name, job_type)[0],
        )

    return run_each(sorted(listed), one, raise_on_failure=raise_on_failure)


def migrate_jdbc_database(
    spark: SparkSession,
    source: JdbcDatabase,
    schema: str,
    database: str,
    *,
    settings: Settings | None = None,
    raise_on_failure: bool = True,
) -> list[Outcome]:
    """Copy every base table that a relational database lists in ``schema`` into ``database``."""
    return migrate_jdbc_schema(
        spark, source.base_tables(schema), schema, source.read_table, database, settings=settings, raise_on_failure=raise_on_failure
    )


def layout_report(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    """One row per table: its outcome and, where it loaded, the target's layout and number of partitions."""
    rows = []
    for o in outcomes:
        if o.status != OK:
            rows.append((o.table_name, o.status, None, None, None, None, None, o.error))
            continue
        layout = stored_layout(spark, o.load.version)
        key = layout["partition_by"]
        parts = read_target(spark, o.load.version).select(key).distinct().count() if key else None
        rows.append((o.table_name, o.status, o.n_rows, key, o.grain, layout["cluster_by"], parts, None))
    return spark.createDataFrame(
        rows,
        "table_name string, status string, n_rows long, partition_key string, grain string, "
        "clustering array<string>, n_partitions long, error string",
    )


def settings_report(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    """One row per table: its outcome and, where it loaded, the time key, grain and cutoff used."""
    keys = {o.table_name: stored_layout(spark, o.load.version)["partition_by"] for o in outcomes if o.load}
    return spark.createDataFrame(
        [(o.table_name, o.status, o.n_rows, keys.get(o.table_name), o.grain, o.cutoff, o.error) for o in outcomes],
        "table_name string, status string, n_rows long, partition_key string, grain string, cutoff string, error string",
    )


def migrate_jdbc_schema(
    spark: SparkSession,
    tables: list[str],
    db_name: str,
    read_table: Callable[[str, str], DataFrame],
    database: str,
    *,
    settings: Settings | None = None,
    raise_on_failure: bool = True,
) -> list[Outcome]:
    """Copy each listed relational table unchanged into ``database``."""

    def one(name: str) -> Outcome:
        chosen = (settings or {}).get(name, DEFAULTS)
        return migrate_jdbc_table(read_table(db_name, name), table_in(database, name), table_name=name, settings=chosen)

    return run_each(tables, one, raise_on_failure=raise_on_failure)


def migrate_entry(
    spark: SparkSession,
    job_type: str,
    source_type: str,
    source_schema: str,
    target_dataset: str,
    table_name: str,
    *,
    catalog: DataFrame,
    sources: TableSources,
    read_jdbc: Callable[[str, str], DataFrame],
    warehouse: str,
    work_folder: str,
    control: DataFrame | None = None,
    control_job_type: str = "daily",
    settings: Settings | None = None,
    raise_on_failure: bool = True,
) -> list[Outcome]:
    """Run the single-table or schema flow named by the five job arguments.

    ``source_type`` HIVE or SQL (any case) picks the flow; ``job_type``
    ``schema`` (any case) migrates the whole schema, anything else one table.
    Targets are tables of the database ``target_dataset``, which is made in the
    folder ``warehouse`` if the catalog lacks it. ``settings`` hold by table
    name. A single-table failure raises directly.
    """
    args = dict(job_type=job_type, source_type=source_type, source_schema=source_schema,
                target_dataset=target_dataset, table_name=table_name)
    missing = [k for k, v in args.items() if v is None or not str(v).strip()]
    if missing:
        raise ValueError(f"missing arguments: {missing}")
    kind = source_type.strip().upper()
    if kind not in (HIVE, SQL):
        raise ValueError(f"unknown source type {source_type!r}; expected HIVE or SQL")
    whole_schema = job_type.strip().lower() == "schema"
    chosen = (settings or {}).get(table_name, DEFAULTS)

    def dataset() -> str:
        return ensure_database(spark, target_dataset, f"{warehouse.rstrip('/')}/{target_dataset}")

    if kind == HIVE:
        cut = dict(control=control, job_type=control_job_type)
        if whole_schema:
            return migrate_catalog_schema(
                spark, catalog, source_schema, sources, dataset(), work_folder,
                settings=settings, raise_on_failure=raise_on_failure, **cut,
            )
        entries = {r["table_name"]: r for r in catalog_tables(catalog, source_schema)}
        if table_name not in entries:
            raise LookupError(f"{source_schema}.{table_name} is not in the catalog")
        return [migrate_catalog_entry(entries[table_name], sources, dataset(), work_folder, settings=chosen, **cut)]
    if not whole_schema:
        source = read_jdbc(source_schema, table_name)
        return [migrate_jdbc_table(source, table_in(dataset(), table_name), table_name=table_name, settings=chosen)]
    return migrate_jdbc_schema(spark, jdbc_base_tables(catalog, source_schema), source_schema, read_jdbc,
                               dataset(), settings=settings, raise_on_failure=raise_on_failure)
