"""Migration of views: each is computed from the source tables and loaded as a table of its own.

The source tables and the views are defined in the session's catalog under
their own database, so that Spark resolves the views' SQL as it stands: names in
any letter case, views over views, in any order. What a run defines there, it
drops again at its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tablehaul.plans.migrate import Outcome, migrate_catalog_table, run_each
from tablehaul.sinks.target import table_in
from tablehaul.sources.catalog import Layout, qualified


@contextmanager
def defined_views(
    spark: SparkSession, db_name: str, tables: dict[str, str], views: dict[str, str | None]
) -> Iterator[dict[str, Exception]]:
    """Define tables (name to SELECT) and views in a database; yields why some views could not be defined.

    A view can be defined once all it reads is there, so those that fail are
    tried again as long as others succeed.
    """
    new_database = not spark.catalog.databaseExists(db_name)
    made: list[str] = []
    errors: dict[str, Exception] = {n: ValueError("the view has no SQL text") for n, q in views.items() if q is None}

    def define(name: str, query: str) -> None:
        spark.sql(f"CREATE VIEW {qualified(db_name, name)} AS {query}")
        made.append(name)

    try:
        if new_database:
            spark.sql(f"CREATE DATABASE `{db_name}`")
        for name, query in tables.items():
            define(name, query)
        waiting, progress = {n: q for n, q in views.items() if q is not None}, True
        while waiting and progress:
            progress = False
            for name, query in list(waiting.items()):
                try:
                    define(name, query)
                except PySparkException as err:
                    errors[name] = err
                else:
                    progress = True
                    errors.pop(name, None)
                    del waiting[name]
        yield errors
    finally:
        for name in reversed(made):
            spark.sql(f"DROP VIEW {qualified(db_name, name)}")
        if new_database:
            spark.sql(f"DROP DATABASE IF EXISTS `{db_name}`")


def migrate_views(
    spark: SparkSession, db_name: str, tables: dict[str, str], views: dict[str, str | None], database: str,
    *, raise_on_failure: bool = True,
) -> list[Outcome]:
    """Load every view's rows, unpartitioned, into a target of its own; a failed view does not stop the rest."""
    with defined_views(spark, db_name, tables, views) as errors:

        def one(name: str) -> Outcome:
            if name in errors:
                raise errors[name]
            rows = spark.table(qualified(db_name, name))
            return migrate_catalog_table(rows, Layout(None), table_in(database, name), table_name=name)

        return run_each(sorted(views), one, raise_on_failure=raise_on_failure)
