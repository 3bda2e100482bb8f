"""Session settings that a stateful streaming query fixes at its first start."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None, idle_batches: bool = True):
    """Start new streaming queries with ``partitions`` state partitions, in RocksDB.

    A stateful query fixes its shuffle partitions and state store in its
    checkpoint when it first starts (it copies the session settings at
    ``start()``). Without ``partitions`` the session's own number of shuffle
    partitions holds. The state is kept in RocksDB (off the JVM heap) unless the
    session names another store. Restarts keep what their checkpoint says. Unless the session asks for it,
    RocksDB doesn't count its rows, which would cost a lookup for each change. Without ``idle_batches`` a query does not
    run once more after its last input to close windows. The session settings are restored afterwards.
    """
    saved = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", STATE_PROVIDER, IDLE_BATCHES)}
    saved[COUNT_STATE_ROWS] = spark.conf.get(COUNT_STATE_ROWS, None)
    if partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    if "HDFSBackedStateStoreProvider" in (saved[STATE_PROVIDER] or ""):
        spark.conf.set(STATE_PROVIDER, ROCKSDB_STATE)
    if saved[COUNT_STATE_ROWS] is None:
        spark.conf.set(COUNT_STATE_ROWS, "false")
    if not idle_batches:
        spark.conf.set(IDLE_BATCHES, "false")
    try:
        yield
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
