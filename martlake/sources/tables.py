"""Source tables: one Parquet file or folder per raw input, addressed by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def source_path(source_dir: str, name: str) -> str:
    """Path of the raw table ``name`` inside ``source_dir``."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir``.

    Projections and filters applied later are pushed into the Parquet scan by
    Catalyst, so callers select only the columns they need.
    """
    return spark.read.parquet(source_path(source_dir, name))
