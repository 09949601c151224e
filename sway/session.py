"""Where jobs keep the tables they write.

Every job writes its outputs below the session's shared checkpoint folder
(``spark.checkpoint.dir``).  On a cluster that folder lives on shared storage,
so a written table survives the loss of any executor and also cuts the
lineage of the plans that read it back.  When the session names no folder (a
local session, as in tests) a private temporary folder is used instead.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder of this session, choosing one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="sway-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    base = shared_dir(spark)
    path = os.path.join(base, "sway", job, uuid.uuid4().hex[:12])
    return path
