"""Session helpers: a configured SparkSession and storage roots on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "starling",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession with adaptive execution on and the web UI off.

    On a cluster leave ``master`` unset and let spark-submit decide; the shuffle
    partition count then stays whatever the cluster configuration says.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    ``DataFrame.checkpoint()`` writes there; it must be storage every executor
    can reach.  Fails when the session names none.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints"
        )
    spark.sparkContext.setCheckpointDir(value)
    return value


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    base = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
