"""Session settings and the shared work folder.

Jobs that materialise intermediate results (dense numbering, incremental loads,
stream progress) write them below the cluster's shared checkpoint folder, read
from the session as ``spark.checkpoint.dir``. A machine-local folder would not
survive the loss of an executor, so the library never invents one.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Where jobs that must materialise tables write them; defaults to the checkpoint folder.
OUTPUT_CONF = "spark.starmart.output.dir"

# Settings every job relies on: UTC so time-of-day text never shifts with a
# local zone, and adaptive execution so joins and shuffles re-plan on real sizes.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "starmart",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; other settings are left to the caller."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    The SparkContext's checkpoint folder wins; otherwise the session setting.
    Raises when neither is set, since a local default would not be shared.
    """
    sc_dir = spark.sparkContext.getCheckpointDir()
    if sc_dir:
        return sc_dir.rstrip("/")
    conf_dir = spark.conf.get(CHECKPOINT_CONF, None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared checkpoint folder: set spark.checkpoint.dir on the session")


def output_root(spark: SparkSession) -> str:
    """Shared folder for materialised tables: ``spark.starmart.output.dir`` or the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    return configured.rstrip("/") if configured else f"{checkpoint_root(spark)}/starmart"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared output folder for one job run."""
    return f"{output_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def state_folder(spark: SparkSession, purpose: str, root: str) -> str:
    """Where a job keeps what it must find again: the same folder in each run over the tables below ``root``.

    The session setting is used as it stands, since the SparkContext adds a folder of
    its own to it, which the next session would not find.
    """
    shared = spark.conf.get(OUTPUT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_root(spark)
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared.rstrip('/')}/state/{purpose}/{source}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Later stages read the written rows instead of recomputing the plan, so a
    lost executor never replays a long lineage, and a non-deterministic step
    (a sort order, a partition index) is fixed once.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
