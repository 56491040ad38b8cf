"""Reading the input tables of a data directory.

A data directory holds one Parquet dataset per input, named after it
(``billing_export.parquet``, ``scoped_instances.parquet`` and so on); a
dataset may be a single file or a directory of part files.  Readers always
apply the declared schema of ``costscope.schemas``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from costscope.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of the dataset ``name`` inside ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input dataset with its declared schema."""
    return spark.read.schema(TABLES[name]).format(fmt).load(table_path(base_dir, name))
