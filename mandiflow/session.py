"""Session settings and the folders jobs write to.

Result tables and intermediate stages go under one shared root:

- ``mandiflow.output.dir`` when the session sets it, else
- ``<spark.checkpoint.dir>/mandiflow``, the shared folder the cluster names
  for checkpoints.

Nothing is written to a machine-local folder unless the session itself
points there, as tests do.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "mandiflow.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder named by the session, if any."""
    conf_value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_CONF, None)
    if conf_value:
        return conf_value
    try:
        return spark.conf.get(CHECKPOINT_DIR_CONF)
    except Exception:
        return None


def output_root(spark: SparkSession) -> str:
    """Root folder for result tables and stages of this library."""
    try:
        explicit = spark.conf.get(OUTPUT_DIR_CONF)
    except Exception:
        explicit = None
    if explicit:
        return explicit.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        raise RuntimeError(
            f"Set {OUTPUT_DIR_CONF} or {CHECKPOINT_DIR_CONF} to a shared folder "
            "before running jobs that write tables.")
    return ckpt.rstrip("/") + "/mandiflow"


def dataset_tag(data_dir: str) -> str:
    """Stable folder name for results derived from one input folder."""
    norm = os.path.normpath(data_dir)
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(norm)) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the result table ``name`` derived from ``data_dir`` lives."""
    return f"{output_root(spark)}/tables/{dataset_tag(data_dir)}/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one intermediate stage of one job run."""
    app = spark.sparkContext.applicationId
    return f"{output_root(spark)}/scratch/{app}/{uuid.uuid4().hex}-{name}"


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a stage to Parquet in the shared root and read it back.

    Used where one stage feeds several later steps (fitting and applying
    fences, fitting encoders and models): the stage is computed once, the
    lineage is cut, and later reads still get column pruning and filter
    pushdown, which an RDD checkpoint would not give.
    """
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
