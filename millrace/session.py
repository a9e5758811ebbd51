"""Spark session helpers and the job clock."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

UTC = dt.timezone.utc

# The clock every job uses unless told otherwise: the end of the data span.
DEFAULT_AS_OF = dt.datetime(2024, 11, 1, 0, 0, tzinfo=UTC)


def to_utc(value) -> dt.datetime:
    """Return ``value`` (datetime, date or ISO text) as an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=UTC)
        return value.astimezone(UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    raise TypeError(f"not a time: {value!r}")


def to_date(value) -> dt.date:
    """Return ``value`` (date, datetime or ISO text) as a date."""
    if isinstance(value, dt.datetime):
        return to_utc(value).date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    raise TypeError(f"not a date: {value!r}")


def build_session(master: str | None = None, app: str = "millrace", **conf) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    The jobs assume the session time zone is UTC, adaptive execution is on
    (coalescing, skew-join splitting, runtime broadcast decisions) and the
    Spark UI is off.  Without ``master``, the one that the environment names is
    used, or all cores of this machine.  Extra ``conf`` entries are applied as given.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage and is used as is.
    Only a local session without the setting gets a fresh temporary folder,
    which is then registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="millrace-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: dates and hours are UTC in every job."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
