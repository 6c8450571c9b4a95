"""Sharding by consistent hashing with a permutation-based lookup table (Eisenbud et al., "Maglev", NSDI 2016)."""

import hashlib
import math
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, lit, pmod, posexplode, xxhash64

DEFAULT_SLOTS = 65_537
# Caps the size of the broadcast lookup table (two integers per slot) regardless of corpus size.
MAX_SLOTS = 1 << 21


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _get_offset_and_skip(shard: int, slots: int) -> tuple[int, int]:
    """Return the offset and skip of a shard's probe sequence, which visits every slot if ``slots`` is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    return (
        int.from_bytes(digest[:16]) % slots,
        int.from_bytes(digest[16:]) % (slots - 1) + 1,
    )


def assign_slots(shards: int | Sequence[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard of each slot, assigning shards round-robin to the next free slot in their probe sequence.

    ``shards`` is a shard count or the active shard ids. Slot counts per shard differ by at most one, and few slots
    are reassigned when a shard is added or removed, provided that ``slots`` stays the same.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 0 < len(shard_ids) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(
            f"Need at least one shard and a prime number of slots from their count up to {MAX_SLOTS}"
        )
    probe_state = {shard: _get_offset_and_skip(shard, slots) for shard in shard_ids}
    slot_to_shard = [None] * slots
    for shard in islice(cycle(shard_ids), slots):
        slot, skip = probe_state[shard]
        while slot_to_shard[slot] is not None:
            slot = (slot + skip) % slots
        slot_to_shard[slot], probe_state[shard] = shard, (slot, skip)
    return slot_to_shard


def build_lookup_table(
    spark: SparkSession, shards: int | Sequence[int], slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Return the result of :func:`assign_slots` as a DataFrame with ``slot`` and ``shard`` columns."""
    slot_to_shard = from_json(lit(str(assign_slots(shards, slots))), "array<int>")
    return spark.range(0, 1, 1, 1).select(
        posexplode(slot_to_shard).alias("slot", "shard")
    )


def assign_shards(
    docs: DataFrame,
    shards: int | Sequence[int],
    keys: Sequence[str] = ("doc_id",),
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    The assignment depends only on ``keys``, so duplicate rows share a shard, null is a valid key, and text length
    has no effect. Empty input produces empty output. Only built-in Spark functions are used.
    """
    slot = pmod(xxhash64(*keys), lit(slots)).cast("int")
    lookup = build_lookup_table(docs.sparkSession, shards, slots)
    with_slot = docs.withColumn("slot", slot).drop("shard")
    return with_slot.join(
        broadcast(lookup), with_slot["slot"] == lookup["slot"], "left"
    ).drop(lookup["slot"])


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet table partitioned by shard.

    The rebalance hint lets multiple tasks write a shard that is skewed by a hot key.
    """
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
