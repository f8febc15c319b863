"""Context managers that temporarily override the test session's Spark configuration."""

from contextlib import contextmanager

from filmloom.scaling.joins import BROADCAST_SETTING


@contextmanager
def session_setting(spark, key, value):
    """Override one Spark SQL setting for actions run inside the block."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def broadcast_bytes(spark, limit):
    """Restrict broadcasts to tables whose measured size is at most `limit` bytes."""
    spark.conf.set(BROADCAST_SETTING, str(limit))
    try:
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", 0):
            yield
    finally:
        spark.conf.unset(BROADCAST_SETTING)
