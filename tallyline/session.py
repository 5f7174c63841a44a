"""Where jobs keep their working tables.

Jobs that write intermediate tables (CSV extracts, topic folders, keyed stores,
streaming checkpoints) put them under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a private folder, which is then also registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir() or None
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """Return the shared working folder of the session.

    It is the folder named by ``spark.checkpoint.dir``; when the context has no
    checkpoint directory registered yet, that folder is registered, so
    ``DataFrame.checkpoint()`` writes there too.  On a cluster the setting is
    required; a local session without it gets a fresh private folder.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    current = _context_checkpoint_dir(spark)
    if named:
        if not current:
            spark.sparkContext.setCheckpointDir(named)
        return named.rstrip("/")
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs keep working tables and "
            "streaming checkpoints in that shared folder"
        )
    root = tempfile.mkdtemp(prefix="tallyline-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root for one job run."""
    return f"{shared_root(spark)}/tallyline/{label}-{uuid.uuid4().hex[:12]}"
