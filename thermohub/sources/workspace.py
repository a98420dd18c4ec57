"""Where jobs keep checkpoints, sinks and staged tables.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor or a restarted driver finds the
same state. A local session without that setting (development, tests) gets a
fresh folder of its own, set once on the session; a cluster session without it
is an error rather than a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting a local one only when unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a remote client session: only the configured folder can be used
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        if context is None or not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder: jobs keep checkpoints and tables there"
            )
        root = tempfile.mkdtemp(prefix="thermohub-")
    if context is not None and context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
