"""Session helpers: a local session for tests and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and small runs (UI off, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


_LOCAL_BASES: dict[str, str] = {}


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions that have none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, as named by ``spark.checkpoint.dir``.

    When the session names none (local tests) one temporary folder per
    application is created and registered as the checkpoint folder, so that
    ``DataFrame.checkpoint()`` works as well.
    """
    sc = _context(spark)
    app = sc.applicationId if sc is not None else spark.conf.get("spark.app.id", "session")
    if app in _LOCAL_BASES:
        return _LOCAL_BASES[app]
    configured = spark.conf.get(CHECKPOINT_CONF, None) or (sc.getCheckpointDir() if sc else None)
    if configured:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc is not None and not sc.master.startswith("local"):
        raise ValueError(f"a cluster needs a folder that all executors share: set {CHECKPOINT_CONF}")
    base = _LOCAL_BASES[app] = tempfile.mkdtemp(prefix="mercato-")
    if sc is not None:
        sc.setCheckpointDir(base + "/rdd")
    else:
        spark.conf.set(CHECKPOINT_CONF, base + "/rdd")
    return base


def data_tag(data_dir: str) -> str:
    """A short stable tag for an input folder, so that outputs of different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def default_store_root(spark: SparkSession, data_dir: str) -> str:
    """Where jobs keep their tables when no store is given: below the shared folder."""
    return f"{shared_dir(spark)}/mercato/{data_tag(data_dir)}"
