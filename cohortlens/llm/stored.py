"""Intermediate results written to the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cohortlens.sources.lake import checkpoint_dir


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column (in any case of letters)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage and fixes the rows and their partitions, so later jobs agree on them even
    when executors are lost. The folder stays until the cluster's own clean-up of that place.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/corpus-{uuid.uuid4().hex}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
