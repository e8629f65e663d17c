"""Session-level settings and shared storage locations.

Jobs never pick a machine-local folder: durable state (stream checkpoints, stream logs) lives under the
session's ``spark.checkpoint.dir`` and tables live under ``spark.sql.warehouse.dir``, both of which a
cluster points at shared storage.
"""

from __future__ import annotations

import hashlib
import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

UTC = "UTC"


# Largest generated method Spark keeps as one piece. HotSpot does not JIT-compile methods above 8000 bytes
# of bytecode, so the wide cast projections of the feed would otherwise run interpreted.
JIT_METHOD_LIMIT = "8000"
SPARK_DEFAULT_METHOD_LIMIT = "65535"


def prepare_session(spark: SparkSession) -> None:
    """Session settings every job relies on.

    The time zone is pinned to UTC so audit instants and month buckets do not depend on the host. The
    generated-method limit is lowered to what the JIT compiles, unless it was set to something else already.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", SPARK_DEFAULT_METHOD_LIMIT) == SPARK_DEFAULT_METHOD_LIMIT:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", JIT_METHOD_LIMIT)


def _strip_trailing_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") and not path.endswith("://") else path


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Spark itself appends a random sub-folder to ``SparkContext.getCheckpointDir()``; we want the configured
    root so that a restarted application finds its stream checkpoints again. A session without the setting
    keeps its stream state in the warehouse, which is shared storage too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        fallback = f"{warehouse_root(spark)}/_stream_checkpoints"
        log.warning("spark.checkpoint.dir is not set; keeping stream state under %s", fallback)
        return fallback
    return _strip_trailing_slash(configured)


def warehouse_root(spark: SparkSession) -> str:
    return _strip_trailing_slash(spark.conf.get("spark.sql.warehouse.dir"))


def stable_tag(*parts: str) -> str:
    """A short deterministic tag for a set of inputs, used to keep state of different sources apart."""
    digest = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()
    return digest[:16]


def run_tag() -> str:
    """A unique tag for one run; new table versions are written under it."""
    return uuid.uuid4().hex[:16]
