"""Where jobs keep their tables and checkpoints.

Locations come from the session: tables live under ``spark.sql.warehouse.dir``
and checkpoints under the cluster's ``spark.checkpoint.dir``. Both are shared
storage on a cluster; nothing is placed in a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession


def join_path(base: str, *parts: str) -> str:
    """Join path segments with ``/`` (works for local paths and URIs alike)."""
    out = base.rstrip("/")
    for p in parts:
        out = f"{out}/{p.strip('/')}"
    return out


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def lasting_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder that every application over this warehouse finds again.

    It is the cluster's ``spark.checkpoint.dir``, or a folder of the warehouse
    when the cluster names none. The context's own checkpoint folder changes
    with every application, so nothing that outlives one is kept there.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or join_path(warehouse_dir(spark), "_checkpoints")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` write to the lasting folder when the context has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(lasting_checkpoint_dir(spark))


def input_tag(source_dir: str) -> str:
    """A stable, readable name for an input folder: its base name and a short hash of its path."""
    full = os.path.abspath(source_dir) if "://" not in source_dir else source_dir
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(full.rstrip("/"))) or "input"
    return f"{base}-{hashlib.sha1(full.encode()).hexdigest()[:10]}"


def study_database(source_dir: str) -> str:
    """Catalog database of the study's tables for the input folder ``source_dir``."""
    return "trip_study_" + re.sub(r"[^A-Za-z0-9]", "_", input_tag(source_dir)).lower()


def study_root(spark: SparkSession, source_dir: str) -> str:
    """Folder holding the study's tables for the input folder ``source_dir``."""
    return join_path(warehouse_dir(spark), "farebox_study", input_tag(source_dir))


def stream_checkpoint(spark: SparkSession, source_dir: str, job: str, output: str) -> str:
    """Checkpoint folder of streaming job ``job`` over ``source_dir`` writing to ``output``.

    The folder is keyed by the output location too, so a checkpoint is only
    ever resumed against the sink it was made for: a new output location starts
    from the beginning instead of skipping input already counted elsewhere.
    """
    sink = hashlib.sha1(output.encode()).hexdigest()[:10]
    return join_path(lasting_checkpoint_dir(spark), "farebox_streams", input_tag(source_dir), f"{job}-{sink}")
