"""Session settings every job relies on, and the shared scratch folder.

Calendar days, hours and months are taken in UTC, so the session time zone
is pinned to UTC before any plan is built. ANSI mode makes casts strict and
decimal overflow an error instead of a silent NULL. Rows go to Python workers in
batches of bounded size, however long their texts and lists are.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the models depend on to an existing session."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Another value of one session setting, for the jobs that run inside the ``with`` block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting is read from
    the session and used as it is. Only a session without one (a local test
    run) gets a fresh private folder, which is then recorded on the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="farebox-ckpt-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Some deployments refuse runtime changes of core settings; the
            # context's checkpoint folder set below is what later calls read.
            pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def materialize(df):
    """Store ``df`` as Parquet in the shared checkpoint folder and return a
    frame that reads the stored copy.

    The rows are computed once; every later read scans the columnar copy
    (with column pruning) instead of recomputing the plan, and the lineage
    is cut, so a lost executor re-reads files. The folder is new for each
    call and belongs to this run.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stored")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of the session.

    Jobs with pandas functions (stateful streaming, grouped maps) run this
    package's code in Python workers. Deployments normally install the
    package on every node or pass it with ``--py-files``; for sessions that
    did neither, a zip of the package is added to the session once.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="farebox-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "farebox"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="farebox"
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
