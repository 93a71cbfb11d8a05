"""Shared defaults and the scratch-folder policy."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Local time of the edge fleet: reports bucket requests by UTC+8 minutes.
LOCAL_TZ = "+08:00"

# Day folder used for records that cannot be archived under a real day.
UNDATED_DAY = "19700101"

# Location and carrier given to clients that no IP range covers.
UNLOCATED_LOCATION = "未知国家"
UNLOCATED_CARRIER = "未知地区"

# Label given when no vocabulary entry matches a location or carrier text.
UNKNOWN_LABEL_NAME = "未知"
UNKNOWN_LABEL_CODE = "UNKNOW"

# Carrier text the IP vendor writes when it has no data for a range.
DEFAULT_CARRIER_PLACEHOLDER = " CZ88.NET"

# A lookup table is sent to every task only if its rows take at most this much memory.
BROADCAST_BYTES = 256 << 20

# Copies of a larger range index among which the requests of a busy address
# prefix are spread.
JOIN_SALT_BUCKETS = 32

# Validation levels: which reject reasons still count as a usable request.
LEVELS = {
    "count": ("bytes", "mime"),
    "bytes": ("mime",),
    "full": (),
}


# Readers decode all rows of a Parquet row group up to some thousands at once.  Rows
# that pack thousands of documents are written in groups of about this much, so that
# memory holds one or a few of them, however long the file is.
PACKED_ROWS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "compression": "zstd",
}


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without one (a test or a laptop run) gets a folder under ``/tmp``; on a
    cluster a machine-local folder would not survive a lost executor, so the
    setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) for this cluster")
        root = "/tmp/edgelens-checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the scratch root for one run of a job."""
    return f"{scratch_root(spark)}/edgelens/{purpose}/{uuid.uuid4().hex}"


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver found it.

    On a cluster whose machines don't have that folder the package comes with
    ``--py-files``; the extra entry then does nothing.
    """
    settings = spark.sparkContext.environment
    known = settings.get("PYTHONPATH", "").split(os.pathsep)
    own = str(Path(__file__).resolve().parents[1])
    settings["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(p for p in [*known, own] if p))


def materialize(df: DataFrame, purpose: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the scratch root and read it back.

    Cuts the lineage of a small, reused intermediate table in one job (an
    RDD checkpoint computes its input twice), and the read-back carries
    real file sizes for the optimizer's join choices.  The folder lives in
    the cluster's shared checkpoint location, so a lost executor never
    loses it.  ``options`` are those of the Parquet writer.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
