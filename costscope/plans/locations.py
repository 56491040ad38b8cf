"""Where jobs write their tables and checkpoints.

Tables go under an output root taken from the session: the setting
``spark.costscope.output.dir`` when present, otherwise ``costscope`` inside
``spark.sql.warehouse.dir``.  On a cluster both name shared storage, so any
executor or a restarted driver sees the same files.  A stream keeps its
checkpoint in ``_checkpoint`` beside the table it writes, so its state and
its output are always found, kept or removed together.  Nothing here ever
points at machine-local temporary space.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.costscope.output.dir"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "costscope")


def source_tag(source_dir: str) -> str:
    """A short stable name for an input directory.

    Jobs that keep state (incremental loads, merged alerts, streams) write
    under a folder named after their input, so two inputs never share state.
    """
    norm = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    return hashlib.sha1(norm.rstrip("/").encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, job: str, source_dir: str) -> str:
    """Output folder of ``job`` for the input ``source_dir``."""
    return _join(output_root(spark), job, source_tag(source_dir))
