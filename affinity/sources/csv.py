"""CSV viewing logs, read the way the original export was read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_interactions(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
                      infer: bool = True, time_zone: str = "UTC",
                      required: tuple[str, ...] = ("hash_watcher_id", "category_name")) -> DataFrame:
    """Read CSV files with a header line.

    One record per line, comma separated, ``"`` quotes with ``""`` as an escaped quote.
    Empty and quoted-empty fields read as NULL, spaces are kept, empty lines are
    skipped, short records are padded with NULL and extra fields dropped. Types are
    inferred over all files unless a ``schema`` is given or ``infer`` is false (then
    every column is a string); timestamps are read in ``time_zone``. Inference reads
    the data once more; a declared schema avoids that pass on large inputs. The header
    is checked for the ``required`` columns before any data is read.
    """
    names = header_columns(spark, path)
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"the CSV header {names} lacks required column(s) {missing}")
    reader = (spark.read.option("header", True).option("multiLine", False)
              .option("escape", '"').option("quote", '"').option("mode", "PERMISSIVE")
              .option("timeZone", time_zone))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", bool(infer))
    return reader.csv(path)


def header_columns(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Column names from the header line, without reading any data line."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path).columns


def string_schema(columns: list[str]) -> str:
    """A DDL schema declaring every column as string."""
    return ", ".join(f"`{c}` string" for c in columns)


def load_csv_table(spark: SparkSession, path: str | list[str], store, stage: str = "csv_rows",
                   schema: StructType | str | None = None, infer: bool = True) -> DataFrame:
    """Read CSV files as ``read_interactions`` does and write the typed rows as a stored
    table (a ``StageStore`` stage), returning the stored table."""
    return store.table(stage, lambda: read_interactions(spark, path, schema=schema, infer=infer))
