"""Matching catalog tables to control rows and resolving their offsets.

A control row names ``<prefix>_<job type>_<table name>``. It matches table T
for job type J when its lower-cased ``mapping_name`` ends with ``'_' + T`` and
contains ``'_' + J + '_'`` (literal underscores, case ignored). A table gets
an offset only when exactly one row matches (exact copies count as separate
rows); the offset is ``ctl_ref_offset_date`` when the type is ``date`` in any
letter case, else ``ctl_ref_offset_id``.

"Ends with" is a non-equi predicate; evaluated literally it needs a nested
loop over every (table, control row) pair. Instead every mapping name is
exploded into the suffixes that follow one of its underscores, and tables are
equi-joined to those suffixes. A mapping has only a handful of underscores,
so this costs a few rows per control row, and the join is a hash join that
adaptive execution can broadcast or shuffle by measured size.

``match="like"`` keeps the original SQL ``LIKE`` predicate, where ``_`` is a
one-character wildcard and only the mapping name is lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablehaul.sources.control import CONTROL_COLUMNS

LITERAL = "literal"
LIKE = "like"


def _control_for_job(control: DataFrame, job_type: str, match: str) -> DataFrame:
    name = F.lower(F.col("mapping_name"))
    if match == LITERAL:
        return control.where(name.contains(f"_{job_type.lower()}_"))
    return control.where(name.like(f"%_{job_type}_%"))


def _literal_candidates(control: DataFrame) -> DataFrame:
    """Each control row once per suffix that follows an underscore in its lower-cased name."""
    parts = F.split(F.lower(F.col("mapping_name")), "_", -1)
    suffixes = F.transform(
        F.sequence(F.lit(2), F.greatest(F.size(parts), F.lit(2))),
        lambda i: F.array_join(F.slice(parts, i, F.size(parts) - i + 1), "_"),
    )
    return control.select(*CONTROL_COLUMNS, F.explode(F.when(F.size(parts) >= 2, suffixes)).alias("match_key"))


def _like_candidates(control: DataFrame) -> DataFrame:
    """Each control row once per suffix length (names are short), keyed by that suffix."""
    name = F.lower(F.col("mapping_name"))
    n = F.length(name)
    tails = F.transform(F.sequence(F.lit(0), n), lambda k: name.substr(n - k + 1, k))
    return control.select(*CONTROL_COLUMNS, F.explode(tails).alias("match_key"))


def _like_key(table_name: F.Column) -> F.Column:
    """The part of a table name after its last underscore: it contains no wildcard."""
    return F.element_at(F.split(table_name, "_", -1), -1)


def match_pairs(
    tables: DataFrame, control: DataFrame, job_type: str, match: str = LITERAL
) -> DataFrame:
    """Every (table, matching control row) pair; tables without a match get one row of NULLs.

    ``tables`` needs ``table_id`` and ``table_name``; other columns pass through.
    """
    if match not in (LITERAL, LIKE):
        raise ValueError(f"match must be {LITERAL!r} or {LIKE!r}")
    ctl = _control_for_job(control, job_type, match)
    if match == LITERAL:
        cand = _literal_candidates(ctl)
        joined = tables.join(
            cand, F.lower(tables["table_name"]) == cand["match_key"], "left"
        )
    else:
        cand = _like_candidates(ctl)
        pattern = F.concat(F.lit("%_"), tables["table_name"])
        joined = tables.join(
            cand,
            (_like_key(tables["table_name"]) == cand["match_key"])
            & F.like(F.lower(cand["mapping_name"]), pattern),
            "left",
        )
    return joined.drop("match_key")


def match_control_rows(
    tables: DataFrame, control: DataFrame, job_type: str, match: str = LITERAL
) -> DataFrame:
    """Pairs of catalog table and matching control row, with the table's match count."""
    pairs = match_pairs(tables.select("table_id", "table_name"), control, job_type, match)
    per_table = Window.partitionBy("table_id")
    return pairs.select(
        "table_id",
        "table_name",
        *CONTROL_COLUMNS,
        F.count("mapping_name").over(per_table).cast("bigint").alias("n_matches"),
    )


def choose_offset(offset_type: F.Column, offset_id: F.Column, offset_date: F.Column) -> tuple[F.Column, F.Column]:
    """(offset, kind) of one matching row: date when the type is 'date' in any case, else id."""
    is_date = F.lower(offset_type) == "date"
    offset = F.when(offset_type.isNull(), F.lit(None).cast("string")).when(is_date, offset_date).otherwise(offset_id)
    kind = F.when(offset.isNull(), F.lit(None).cast("string")).when(is_date, F.lit("date")).otherwise(F.lit("id"))
    return offset, kind


def resolve_offsets(
    tables: DataFrame, control: DataFrame, job_type: str, match: str = LITERAL
) -> DataFrame:
    """One row per table: number of matches, and the offset when exactly one row matches.

    Output columns: the input table columns, ``n_matches``, ``offset``,
    ``offset_kind`` and ``ambiguous`` (two or more matches).
    """
    key_cols = tables.columns
    pairs = match_pairs(tables, control, job_type, match)
    agg = pairs.groupBy(*key_cols).agg(
        F.count("mapping_name").cast("bigint").alias("n_matches"),
        F.max("ctl_ref_offset_type").alias("_type"),
        F.max("ctl_ref_offset_id").alias("_id"),
        F.max("ctl_ref_offset_date").alias("_date"),
    )
    offset, kind = choose_offset(F.col("_type"), F.col("_id"), F.col("_date"))
    single = F.col("n_matches") == 1
    return agg.select(
        *key_cols,
        "n_matches",
        F.when(single, offset).alias("offset"),
        F.when(single, kind).alias("offset_kind"),
        (F.col("n_matches") >= 2).alias("ambiguous"),
    )


def offset_for_table(control: DataFrame, table_name: str, job_type: str, match: str = LITERAL):
    """(offset, kind, n_matches) for one table name; metadata only, one row reaches the driver."""
    spark = control.sparkSession
    one = spark.createDataFrame([(0, table_name)], "table_id long, table_name string")
    row = resolve_offsets(one, control, job_type, match).first()
    return row["offset"], row["offset_kind"], row["n_matches"]
