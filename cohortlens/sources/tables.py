"""Reading the seven operational tables with their declared schemas.

Files (parquet by default) are read with the declared schema, so a file whose column cannot be
read as the declared type fails the scan instead of being silently re-typed. Reading straight
from the operational database goes through JDBC, renaming the source columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.model import DETAIL_SCHEMAS, SCHEMAS, SOURCE_COLUMNS, SOURCE_TABLES, TABLE_NAMES, Tables


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table read with its declared schema."""
    schema = (SCHEMAS | DETAIL_SCHEMAS)[name]
    return spark.read.schema(schema).format(fmt).load(table_path(source_dir, name, fmt))


def read_tables(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Tables:
    """The seven tables from ``<source_dir>/<name>.<fmt>``."""
    return Tables(**{n: read_table(spark, source_dir, n, fmt) for n in TABLE_NAMES})


def check_columns(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> None:
    """Raise ``ValueError`` if a table's own files lack a declared column, which a read with the
    declared schema would fill with NULLs."""
    for name in TABLE_NAMES:
        own = spark.read.format(fmt).load(table_path(source_dir, name, fmt)).columns
        missing = [f.name for f in SCHEMAS[name].fields if f.name not in own]
        if missing:
            raise ValueError(f"{name} has no column {', '.join(missing)}")


def conform(df: DataFrame, name: str, columns: Mapping[str, str] | None = None) -> DataFrame:
    """Project, rename and type a source frame to the declared schema of table ``name``.

    ``columns`` maps our column names to the source's; by default the source system's names.
    Values that cannot be cast fail the job (ANSI casts) rather than turning into NULL.
    """
    mapping = SOURCE_COLUMNS[name] if columns is None else columns
    return df.select(*[
        F.col(mapping.get(f.name, f.name)).cast(f.dataType).alias(f.name)
        for f in SCHEMAS[name].fields
    ])


# Key columns used to split a JDBC scan into parallel range reads.
_PARTITION_KEYS = {
    "customers": "id", "contracts": "id", "tickets": "id", "work_orders": "id",
}


def id_range_query(table: str, key: str) -> str:
    """Subquery for the lowest and highest id of a database table."""
    return f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}) id_range"


def read_jdbc_tables(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    bounds: Mapping[str, tuple[int, int]] | None = None,
    num_partitions: int = 64,
    table_names: Mapping[str, str] | None = None,
) -> Tables:
    """The seven tables read from the operational database over JDBC.

    Large tables are read in ``num_partitions`` parallel id ranges between their lowest and highest
    id, which the database is asked for unless ``bounds`` gives them; the lookups are read in one go.
    Rows outside given bounds are read too, by the first and last range. Filters applied later are pushed to
    the database by Spark. Parallel range reads do not share one database snapshot.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    names = {**SOURCE_TABLES, **(table_names or {})}
    frames = {}
    for name in TABLE_NAMES:
        source = {"url": url, **props}
        key = _PARTITION_KEYS.get(name)
        if key:
            low, high = (bounds or {}).get(name) or (
                spark.read.format("jdbc").options(**source, dbtable=id_range_query(names[name], key)).load().first())
            if low is not None:  # an empty table has no range
                source |= {"partitionColumn": key, "lowerBound": str(low), "upperBound": str(high),
                           "numPartitions": str(num_partitions)}
        frames[name] = conform(spark.read.format("jdbc").options(**source, dbtable=names[name]).load(), name)
    return Tables(**frames)
