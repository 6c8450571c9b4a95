"""Many-to-one joins from a fact table to a lookup table, where the join key may be heavily skewed."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from hitloom.functions.aggregates import total
from hitloom.skew.heavy import apply_by_key_skew

BROADCAST_SETTING = "spark.hitloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
NUM_SALT_BUCKETS = 2048
_ROW_OVERHEAD_BYTES = 32


def salt(spread: Column | str) -> Column:
    """Hash ``spread`` into one of ``NUM_SALT_BUCKETS`` buckets. Deterministic, so task retries get the same salt."""
    return pmod(xxhash64(spread), lit(NUM_SALT_BUCKETS))


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory size of one broadcast row, erring on the high side."""
    return octet_length(to_json(struct(*table.columns))) + _ROW_OVERHEAD_BYTES


def estimate_table_bytes(table: DataFrame) -> int:
    """Sum :func:`estimate_row_bytes` over a table. This scans the table, so it should be materialized."""
    return table.agg(total(estimate_row_bytes(table))).first()[0]


def can_broadcast(spark: SparkSession, table_bytes: int) -> bool:
    """Return whether ``table_bytes`` is within the session's broadcast threshold."""
    return table_bytes <= int(
        spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def salted_join(
    facts: DataFrame, table: DataFrame, key: str, how: str, spread: Column | str
) -> DataFrame:
    """Perform a shuffle join, salting the join key with a hash of ``spread``.

    Each lookup row is replicated only for the salts that occur with its key, which limits replication of
    non-skewed keys. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    salted_df = facts.withColumn("_salt", salt(spread))
    replicated_df = salted_df.select(key, "_salt").distinct().join(table, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    spread: Column | str,
    table_bytes: int | None = None,
) -> DataFrame:
    """Broadcast the lookup table if it is small enough; otherwise use a shuffle join and salt the skewed keys.

    Pass a precomputed :func:`estimate_table_bytes` result as ``table_bytes`` to avoid an extra scan.
    """
    if table_bytes is None:
        table_bytes = estimate_table_bytes(table)
    if can_broadcast(facts.sparkSession, table_bytes):
        return facts.join(broadcast(table), key, how)
    join_skewed = partial(salted_join, table=table, key=key, how=how, spread=spread)
    return apply_by_key_skew(
        facts, [key], lambda df: df.join(table, key, how), join_skewed
    )
