"""Publishing reports: JSON lines, spreadsheet CSV and date-partitioned snapshot tables.

Every writer is a distributed Spark write; no rows are gathered in one process.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"  # UTF-8 byte-order mark, put before the first header


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """JSON lines, one object per row, keeping NULL fields as ``null``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_csv(df: DataFrame, path: str, headers: Sequence[str] | None = None,
              single_file: bool = False) -> None:
    """Spreadsheet CSV: UTF-8 with a byte-order mark, a header line and ``;`` separators.

    NULL is written as an empty field; fields holding ``;``, quotes or line breaks are quoted
    with doubled quotes. Each part file starts with the mark and the header, so every part opens
    on its own; ``single_file`` streams the sorted rows through one writer task (ordered, but a
    single task at any scale).
    """
    names = list(headers) if headers else df.columns
    names[0] = BOM + names[0]
    out = df.select(*[F.col(c).cast("string").alias(n) for c, n in zip(df.columns, names)])
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite")
     .option("header", "true").option("sep", ";").option("quote", '"').option("escape", '"')
     .option("lineSep", "\r\n").option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("encoding", "UTF-8")
     .csv(path))


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      whole_table: bool = False) -> None:
    """Parquet table partitioned by ``partition_by``; only the partitions present in ``df`` are
    replaced (dynamic partition overwrite), other partitions stay untouched unless the
    ``whole_table`` is to be replaced."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if whole_table else "dynamic")
     .partitionBy(*partition_by).parquet(path))
