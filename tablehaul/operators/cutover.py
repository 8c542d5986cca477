"""Groups of tables and views that can be cut over to the target on their own.

A view and everything it reads must move together, so the groups are the
connected components of the graph of views and what they read. A name that
several catalog rows share stands for all of them. Such rows are linked to one
of their own instead of to each view, so the number of links stays that of the
views' entries plus that of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablehaul.operators.components import component_roots
from tablehaul.operators.view_order import NOT_MIGRATED, VIEW


def cutover_groups(catalog: DataFrame) -> DataFrame:
    """Per migrated table or view: (table_id, group_id, n_members, group_rows).

    ``group_id`` is the group's smallest ``table_id``; ``group_rows`` sums the
    estimated rows and is NULL when none is known. Entries that name nothing
    the catalog lists connect nothing.
    """
    covered = catalog.where(~F.coalesce(F.col("table_type").isin(*NOT_MIGRATED), F.lit(False)))
    names = covered.select(F.concat("db_name", F.lit("."), "table_name").alias("entry"), "table_id")
    reads = covered.where(F.col("table_type") == VIEW).select(F.col("table_id").alias("a"), F.explode("depends_on").alias("entry"))
    first = names.join(reads, "entry", "left_semi").groupBy("entry").agg(F.min("table_id").alias("b"))
    same_name = names.withColumnRenamed("table_id", "a")
    links = reads.unionByName(same_name).join(first, "entry").select("a", "b")
    roots = component_roots(links).withColumnRenamed("node", "table_id")
    members = covered.select("table_id", "est_rows").join(roots, "table_id", "left").withColumn("group_id", F.coalesce("root", "table_id"))
    totals = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_members"), F.sum("est_rows").alias("group_rows"))
    return members.join(totals, "group_id").select("table_id", "group_id", "n_members", "group_rows")
