"""Placing documents on storage shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size (a start and a step, both hashed from its name). The shards take turns,
each claiming its best free slot, until the table is full: all shards own
almost the same number of slots, and adding or removing one shard moves little
besides its own share. A document's key is hashed to a slot, and the slot names
the shard. The table's size is fixed by its prime, whatever the data size, so it
is broadcast and a placement costs one lookup: documents are never shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
MOST_SHARDS = 4_096
SEED = 42


def _preference(shard: str, size: int) -> tuple[int, int]:
    """A shard's first slot and its step, which visits every slot of a prime-sized table."""
    digest = hashlib.sha256(shard.encode()).digest()
    return int.from_bytes(digest[:8], "big") % size, int.from_bytes(digest[8:16], "big") % (size - 1) + 1


def claim_slots(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the owning shard for every slot; ``size`` must be prime."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > min(size, MOST_SHARDS):
        raise ValueError(f"between 1 and {min(size, MOST_SHARDS)} different shard names are needed")
    if size < 2 or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be prime")
    order = sorted(range(len(shards)), key=shards.__getitem__)
    wanted, step = map(list, zip(*(_preference(s, size) for s in shards)))
    owner, free = [-1] * size, size
    while True:
        for i in order:
            while owner[wanted[i]] >= 0:
                wanted[i] = (wanted[i] + step[i]) % size
            owner[wanted[i]] = i
            free -= 1
            if not free:
                return owner


def slot_table(spark: SparkSession, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``(slot, shard)`` for every slot of the table."""
    owners = b"".join(i.to_bytes(2, "big") for i in claim_slots(shards, size))
    names = F.array(*map(F.lit, shards))
    octets = F.substring(F.lit(owners), F.col("id").cast("int") * 2 + 1, F.lit(2))
    owner = F.conv(F.hex(octets), 16, 10).cast("int")
    return spark.range(size).select(F.col("id").cast("int").alias("slot"), F.get(names, owner).alias("shard"))


def place_documents(docs: DataFrame, shards: list[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` to ``(doc_id, slot, shard)``, one row per document.

    Equal keys always meet on one shard. Rows without a key have nothing to keep
    together, so they are spread by the hash of their text (rows with neither
    share a slot). Other columns are ignored; an empty table gives no rows.
    """
    hashed = F.when(F.col(key).isNull(), F.xxhash64(F.lit(SEED), F.col("text"))).otherwise(F.xxhash64(F.col(key)))
    slots = docs.select("doc_id", F.pmod(hashed, F.lit(size)).cast("int").alias("slot"))
    return slots.join(F.broadcast(slot_table(docs.sparkSession, shards, size)), "slot").select("doc_id", "slot", "shard")
