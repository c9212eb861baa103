"""Place rows on shards through a lookup table that the shards fill in turn.

Every shard has its own preference order over the slots of a prime-sized table: a permutation
given by an offset and a step. The shards take turns claiming the next free slot they prefer, so
each ends with the same number of slots, give or take one. A row's key hashes to a slot and the
slot names the shard. When a shard is added or leaves, nearly all other slots keep their shard,
so few rows move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def lookup_table(shards: Sequence[str], slots: int) -> list[int]:
    """The shard index of every slot. Its size is ``slots``, whatever the data."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be named, and each once")
    if not _is_prime(slots) or slots < len(shards):
        raise ValueError("slots must be a prime number, at least the number of shards")
    wanted = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        wanted.append([int.from_bytes(digest[:8], "big") % slots,
                       int.from_bytes(digest[8:16], "big") % (slots - 1) + 1 if slots > 2 else 1])
    table = [-1] * slots
    free = slots
    while free:
        for shard, preference in enumerate(wanted[:free] if free < len(shards) else wanted):
            slot, step = preference
            while table[slot] >= 0:
                slot = (slot + step) % slots
            table[slot] = shard
            preference[0] = (slot + step) % slots
            free -= 1
    return table


def assign_shards(rows: DataFrame, key: str, shards: Sequence[str],
                  slots: int = 65537) -> DataFrame:
    """``key`` of every row with its slot and shard.

    Equal keys share a shard; a null key is a key like any other. Repeated rows stay repeated and
    an empty table gives an empty result; other columns are not read. The table of ``slots``
    short numbers is the only thing sent to all executors; take at least 100 slots a shard for
    an even spread.
    """
    spark = rows.sparkSession
    names = ",".join(str(i) for i in lookup_table(shards, slots))
    table = (spark.range(1).select(F.posexplode(F.split(F.lit(names), ",")).alias("slot", "n"))
             .select("slot", F.element_at(F.lit(list(shards)), F.col("n").cast("int") + 1)
                     .alias("shard")))
    placed = rows.select(F.col(key), F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
                         .alias("_slot"))
    return (placed.join(F.broadcast(table), placed["_slot"] == table["slot"])
            .select(placed[key], "slot", "shard"))
