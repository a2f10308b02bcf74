"""Shards of near equal size by best-fit-decreasing bin packing of groups that stay whole."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstats.llm.numbering import with_running_total

#: Groups smaller than this part of a shard are first packed into crates of that size.
CRATES_PER_SHARD = 256


class CapacityTree:
    """Open bins by remaining capacity, in a balanced tree with 64 children to a node.

    A node is a 64-bit map of its children that hold a bin; only nodes in use are stored. Adding a
    bin, and taking the one with the least capacity that still fits, each visit one node per level.
    """

    def __init__(self, largest: int):
        self.levels: list[dict[int, int]] = [{} for _ in range(max(1, -(-largest.bit_length() // 6)) + 1)]
        self.bins: dict[int, list[int]] = {}

    def add(self, capacity: int, number: int) -> None:
        self.bins.setdefault(capacity, []).append(number)
        for level in self.levels:
            level[capacity >> 6] = level.get(capacity >> 6, 0) | 1 << (capacity & 63)
            capacity >>= 6

    def _remove(self, capacity: int) -> None:
        for level in self.levels:
            level[capacity >> 6] &= ~(1 << (capacity & 63))
            if level[capacity >> 6]:
                return
            del level[capacity >> 6]
            capacity >>= 6

    def take(self, size: int) -> tuple[int, int] | None:
        """Take out the bin with the tightest capacity of at least ``size``: capacity and number."""
        at = size
        for depth, level in enumerate(self.levels):
            ahead = level.get(at >> 6, 0) >> (at & 63)
            if ahead:
                at += (ahead & -ahead).bit_length() - 1
                for below in reversed(self.levels[:depth]):
                    at = at << 6 | (below[at] & -below[at]).bit_length() - 1
                number = self.bins[at].pop()
                if not self.bins[at]:
                    del self.bins[at]
                    self._remove(at)
                return at, number
            at = (at >> 6) + 1
        return None


class Crates:
    """Bins of one capacity, filled by best fit; sizes should come in descending order."""

    def __init__(self, capacity: int):
        self.capacity, self.tree, self.opened = capacity, CapacityTree(capacity), 0

    def put(self, size: int) -> int:
        """The number of the bin that ``size`` goes to; one beyond the capacity has its own bin."""
        found = self.tree.take(size) if size <= self.capacity else None
        left, number = found or (self.capacity, self.opened)
        self.opened += found is None
        if left >= size:
            self.tree.add(left - size, number)
        return number


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each of the descending ``sizes``, in as few bins as best fit needs."""
    bins = Crates(capacity)
    return [bins.put(size) for size in sizes]


def _own_shards(sizes: list[int], total: int, shards: int) -> int:
    """How many of the descending ``sizes`` are larger than an even part of what is left for the other shards."""
    own = 0
    while own < min(shards - 1, len(sizes)) and sizes[own] * (shards - own) > total:
        total -= sizes[own]
        own += 1
    return own


def _fewest_even(sizes: list[int], shards: int) -> list[int]:
    """Bins of descending ``sizes``: one for each that no even shard could hold, and for the others the
    least capacity at which they need no more than the shards left."""
    own = _own_shards(sizes, sum(sizes), shards)
    sizes, shards = sizes[own:], shards - own
    low = max(1, -(-sum(sizes) // shards), *sizes[:1])
    high = 2 * low  # at twice the mean, best fit never needs more bins
    best = best_fit(sizes, high)
    while low < high:
        middle = (low + high) // 2
        bins = best_fit(sizes, middle)
        if max(bins, default=0) < shards:
            best, high = bins, middle
        else:
            low = middle + 1
    return [*range(own), *(own + k for k in best)]


def shard(docs: DataFrame, shards: int) -> DataFrame:
    """Deal documents into ``shards`` shards of near equal size, equal texts together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and one more), ``text_crc32``, ``shard`` and
    ``slot`` (from 0 in each shard, without gaps). Groups of equal texts are packed by size, largest
    first, into the shard with the tightest room. Small ones are first packed into crates in parallel
    by the same rule; only the sizes of crates and large groups reach the driver, a few hundred for
    each shard and one more crate for each task. A group too large for one shard is spread by a hash
    of doc_id, as no shards of near equal size could hold it whole. A single text as large has a shard of
    its own, and the others are even among themselves. A null text counts as an empty
    one. Repeated rows get slots of their own. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.md5(text).alias("grp")).checkpoint()
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    # Texts too large for an even shard, one shard less than there are at most.
    largest = [r.size for r in rows.select("size").orderBy(F.desc("size")).limit(shards).collect()]
    own = _own_shards(largest, total, shards)
    room = max(1, -(-(total - sum(largest[:own])) // (shards - own)))
    crate = max(1, room // CRATES_PER_SHARD)
    # No more groups than shards can be this large.
    split = (rows.groupBy("grp").agg(F.sum("size").alias("size")).where(F.col("size") > room)
             .select("grp", F.ceil(F.col("size") / crate).cast("bigint").alias("parts")))
    rows = (rows.join(F.broadcast(split), "grp", "left")
            .withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0))).drop("parts"))
    groups = rows.groupBy("grp", "part").agg(F.sum("size").alias("bytes"))

    def pack(batches):
        from pyspark import TaskContext

        crates, own = Crates(crate), TaskContext.get().partitionId() << 40
        for batch in batches:
            numbers = pa.array([own + crates.put(size) for size in batch["bytes"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, numbers], ["grp", "part", "bytes", "crate"])

    crated = (groups.repartition("grp", "part").sortWithinPartitions(F.desc("bytes"), "grp", "part")
              .mapInArrow(pack, "grp string, part bigint, bytes bigint, crate bigint").checkpoint())
    crates = crated.groupBy("crate").agg(F.sum("bytes").alias("bytes")).orderBy(F.desc("bytes"), "crate").collect()
    numbers = _fewest_even([c["bytes"] for c in crates], shards)
    placed = docs.sparkSession.createDataFrame([(c["crate"], k) for c, k in zip(crates, numbers)], "crate bigint, shard int")
    placed = crated.join(F.broadcast(placed), "crate").select("grp", "part", "shard")
    rows = rows.join(placed, ["grp", "part"]).select("doc_id", "size", "text_crc32", "shard").checkpoint()
    return with_running_total(rows, "shard", "doc_id", F.lit(1).cast("bigint"), "slot", n)
