"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space; ``bytes.split()`` finds the same runs.
WORD = r"[^\x20\x09-\x0D]+"


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def row_key(doc_id: str | Column, text: str | Column) -> Column:
    """A 64-bit key of a document row; exact repeats of a row share it, and a null part is allowed."""
    return F.xxhash64(doc_id, text)


def remainder(doc_id: str, modulus: int) -> Column:
    """crc32 of the id's decimal text, modulo ``modulus``; -1 for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % modulus, F.lit(-1))


def bounded_sample(rows: DataFrame, key: str | list[str], at_most: int) -> DataFrame:
    """All rows, or a repeatable share of about ``at_most`` of them chosen by a hash of the columns ``key``."""
    n = rows.count()
    if n <= at_most:
        return rows
    return rows.where(F.pmod(F.xxhash64(*([key] if isinstance(key, str) else key), F.lit("sample")), F.lit(1 << 30)) < int(at_most / n * (1 << 30)))


def small_batches(batches: Iterator[pa.RecordBatch], text: int, at_most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``at_most`` bytes of text, or of lists of longs, in column number ``text``, and at least one row each."""
    for batch in batches:
        column = batch.column(text)
        lengths = pc.multiply(pc.list_value_length(column), 8) if pa.types.is_list(column.type) else pc.binary_length(column)
        sizes = pc.fill_null(pc.cast(lengths, pa.int64()), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // at_most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)
