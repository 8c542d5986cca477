"""Questions about column types."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def holds_map(kind: DataType) -> bool:
    """Whether a type is or contains a map, which Spark can neither hash nor compare."""
    if isinstance(kind, StructType):
        return any(holds_map(f.dataType) for f in kind.fields)
    return isinstance(kind, MapType) or isinstance(kind, ArrayType) and holds_map(kind.elementType)
