"""Groups of similar items: MinHash table keys find candidates, full sets confirm them.

Items are distinct sets with a bigint ``id``. The steps keep the work near the number of items even
where thousands of near copies meet in one table cell, and still lose no link that a cell holds:

1. Items that share a table cell are brought together once per group of cells that have a part of
   their key in common, and groups with the same members are looked at once.
2. Within a group, items whose signatures agree in half their values are joined to rough clusters.
3. Within a rough cluster, full sets decide which items are linked.

Steps 2 and 3 compare members in blocks of bounded size and return a spanning forest of the links
of a block, never all its pairs. A larger group or cluster is dealt into parts, so no task holds it
whole. Its parts are compared each on its own at first, with a few members that are in all of them.
That connects most near copies; only members that are still apart then meet across parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalstats.llm.components import connected_components
from vitalstats.llm.text import distinct, slices

#: Rows and set values of a part, about; a block is one part or two.
BLOCK_ROWS = 600
BLOCK_VALUES = 1_000_000
#: Members of a large group that are in each of its parts are one in so many of a part's rows.
SPREAD = 10
#: Pairs, and bytes of their payloads, that are compared at a time.
PAIRS, PAIR_BYTES = 1024, 1_000_000
CACHED_VALUES = 1 << 17


def multipliers(n: int) -> np.ndarray:
    """Odd factors, one per hash function of a signature."""
    return np.random.default_rng(11).integers(0, 2**31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def minhashes(values: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Signatures of ``n`` minima for the runs of ``values`` that begin at ``starts`` (none empty).

    Runs are taken ``CACHED_VALUES`` at a time, so that all hash functions find them in the processor's cache.
    """
    short = (values >> np.uint64(32)).astype(np.uint32)
    ends = np.append(starts[1:], len(short))
    out = np.empty((n, len(starts)), np.uint32)
    factors, a = multipliers(n), 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + CACHED_VALUES, side="right")))
        part, at = short[starts[a]:ends[b - 1]], starts[a:b] - starts[a]
        hashed = np.empty_like(part)
        for k, factor in enumerate(factors):
            np.minimum.reduceat(np.multiply(part, factor, out=hashed), at, out=out[k, a:b])
        a = b
    return np.ascontiguousarray(out.T)


def _signature_pairs(payloads: list[bytes], kind: type) -> np.ndarray:
    """Whether the first and second payload are linked, the third and fourth, and so on."""
    both = np.frombuffer(b"".join(payloads), kind).reshape(len(payloads) // 2, 2, -1)
    return 2 * np.count_nonzero(both[:, 0] == both[:, 1], axis=1) >= both.shape[2]


def _signature_links(payloads: list[bytes], kind: type) -> np.ndarray:
    all_ = np.frombuffer(b"".join(payloads), kind).reshape(len(payloads), -1)
    same = np.zeros((len(payloads),) * 2, np.uint8)
    for column in all_.T:
        same += column[:, None] == column[None, :]
    return same >= all_.shape[1] / 2


def _linked(shared, sizes, percent: int):
    """Whether 100 * intersection >= percent * union; ``sizes`` is the sum of both set sizes."""
    return (100 + percent) * shared >= percent * sizes


def set_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets (distinct 64-bit values each) are linked, by exact intersections.

    Values that the same sets hold count as one column with a weight, which makes blocks of near
    copies small; the intersections are then one matrix product per 4,096 columns.
    """
    sizes = np.array([len(x) for x in sets], np.float64)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], column[shared]
    marks = np.random.default_rng(5).random(len(sets))
    pattern = np.bincount(column, marks[owner], len(count))
    _, first, alike, weight = np.unique(pattern, return_index=True, return_inverse=True, return_counts=True)
    keep = first[alike[column]] == column
    owner, column = owner[keep], alike[column[keep]]
    total = np.zeros((len(sets),) * 2)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, len(weight), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        if a < b:
            held = np.zeros((len(sets), min(4096, len(weight) - low)), np.float32)
            held[owner[a:b], column[a:b] - low] = 1
            total += (held * weight[low:low + 4096].astype(np.float32)) @ held.T
    return _linked(total, sizes[:, None] + sizes[None, :], percent)


def set_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether the first and second set are linked, the third and fourth, and so on, for ``PAIRS`` pairs at most.

    One sort brings equal values of a pair together: its number stands in the first 10 bits, then 53 bits
    of the value, then which of the two has it. Values may repeat within a set.
    """
    owner = np.repeat(np.arange(len(sets), dtype=np.uint64), [len(x) for x in sets])
    one = np.uint64(1)
    found = distinct(owner >> one << np.uint64(54) | np.concatenate(sets) >> np.uint64(11) << one | owner & one)
    pair = (found >> np.uint64(54)).astype(np.int64)
    shared = pair[1:][found[1:] >> one == found[:-1] >> one]
    return _linked(np.bincount(shared, minlength=len(sets) // 2), np.bincount(pair, minlength=len(sets) // 2), percent)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it reaches."""
    np.fill_diagonal(linked, True)
    root = np.arange(len(linked))
    while True:
        new = np.where(linked, root[None, :], len(linked)).min(axis=1)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and payloads of each block; the rows of a block follow each other."""
    block, ids, payloads = None, [], []
    for batch in slices(batches, "payload"):
        blocks = batch["grp"].to_numpy()
        own_ids, own = batch["id"].to_numpy(), batch["payload"].to_pylist()
        cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1), len(blocks)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            if blocks[a] != block:
                if len(payloads) > 1:
                    yield np.concatenate(ids), payloads
                block, ids, payloads = blocks[a], [], []
            ids.append(own_ids[a:b])
            payloads += own[a:b]
    if len(payloads) > 1:
        yield np.concatenate(ids), payloads


def _order(column: str) -> Column:
    """A number below 2^32 by which the members of each block are ordered."""
    return F.shiftrightunsigned(F.xxhash64(column), 32)


def _links(blocks: DataFrame, pairs: Callable, links: Callable) -> DataFrame:
    """Links ``a``, ``b`` that connect the members of each block (``grp``, ``id``, ``payload``) as all links within it would.

    ``b`` is the first member by ``_order`` that ``a`` reaches in the block.
    """

    def compare(batches):
        two, payloads, held = [], [], 0

        def linked_pairs():
            ids = np.stack(two)
            ids = ids[pairs(payloads)]
            return pa.RecordBatch.from_arrays([pa.array(ids[:, 0]), pa.array(ids[:, 1])], ["a", "b"])

        for ids, own in _runs(batches):
            if len(ids) > 2:
                root = _roots(links(own))
                other = root != np.arange(len(root))
                yield pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[root[other]])], ["a", "b"])
            elif ids[0] != ids[1]:
                two.append(ids)
                payloads += own
                held += len(own[0]) + len(own[1])
                if len(two) == PAIRS or held >= PAIR_BYTES:
                    yield linked_pairs()
                    two, payloads, held = [], [], 0
        if two:
            yield linked_pairs()

    return blocks.repartition("grp").sortWithinPartitions("grp", _order("id")).mapInArrow(compare, "a bigint, b bigint")


def _parts(members: DataFrame) -> DataFrame:
    """Blocks of one part each; the first few members of a group by ``_order`` are in all its parts."""
    own = F.array(F.pmod(F.xxhash64("id", "grp"), "parts"))
    spread = _order("id") * SPREAD * F.col("parts") < 2**32
    parts = F.when(spread, F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).otherwise(own)
    return members.select("grp", "id", F.explode(parts).alias("_p")).select(F.xxhash64("grp", "_p").alias("grp"), "id")


def _apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """Blocks in which the members of a group meet that ``links`` leaves apart.

    Members with a link to the same one are connected. The most of them in a group needn't meet each
    other, only the rest of the group.
    """
    first = links.groupBy(F.col("a").alias("id")).agg(F.min(F.struct(_order("b"), "b"))["b"].alias("_b"))
    members = members.join(first, "id", "left").select("grp", "id", "parts", F.coalesce("_b", "id").alias("_c"))
    sizes = members.groupBy("grp", "parts", "_c").agg(F.count("*").alias("n"))
    share = lambda n: F.ceil(F.col("parts") * n / F.col("n")).cast("bigint")
    largest = (sizes.groupBy("grp", "parts").agg(F.sum("n").alias("n"), F.max(F.struct("n", "_c")).alias("_most")).where("_most.n < n")
               .select("grp", F.col("_most._c").alias("_main"), share(F.col("_most.n")).alias("_mains"),
                       share(F.col("n") - F.col("_most.n")).alias("_rests")))
    upto = lambda n: F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)
    hashed = F.xxhash64("id", "grp")
    main, rest = F.pmod(hashed, "_mains"), F.pmod(hashed, "_rests")
    of_main = F.transform(upto("_rests"), lambda r: F.xxhash64("grp", main, r))
    of_rest = F.concat(F.transform(upto("_mains"), lambda m: F.xxhash64("grp", m, rest)),
                       F.transform(F.filter(upto("_rests"), lambda r: r != rest),
                                   lambda r: F.xxhash64("grp", -1 - F.least(r, rest), F.greatest(r, rest))))
    return (members.join(largest, "grp")
            .select(F.explode(F.when(F.col("_c") == F.col("_main"), of_main).otherwise(of_rest)).alias("grp"), "id"))


def _connected(members: DataFrame, groups: DataFrame, payloads: Callable[[DataFrame], DataFrame], pairs: Callable,
               links: Callable) -> DataFrame:
    """``id`` and ``component`` of the members, as all links within each group connect them.

    ``members``: ``grp`` and ``id``. ``groups``: ``grp`` and the ``parts`` that it is dealt into, a written table.
    ``payloads`` adds the ``payload`` (binary) to a table of ``grp`` and ``id``. ``pairs`` and ``links`` compare a list of payloads,
    the one by twos, the other each with each.
    """
    found = _links(payloads(_parts(members.join(groups, "grp"))), pairs, links)
    large = groups.where("parts > 1")
    if not large.isEmpty():
        found = found.checkpoint()
        apart = _apart(members.join(large, "grp"), found).checkpoint()
        if not apart.isEmpty():
            found = found.union(_links(payloads(apart), pairs, links))
    return connected_components(found)


def _values(payloads: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in payloads]


def similar_components(items: DataFrame, keys_of: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
                       sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``id`` and ``component`` of every item linked to another.

    ``items``: distinct ``id``, ``size`` (of its set) and ``signature`` (32-bit minima); read several times, so it
    should be a written table. ``keys_of`` turns a matrix of signatures into a matrix of table keys and
    one of the groups that the keys' cells belong to. ``sets_of`` is that of ``components_in_groups``.
    """

    def keyed(batches):
        for batch in batches:
            if batch.num_rows:
                signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32)
                keys, groups = keys_of(signatures.reshape(batch.num_rows, -1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), pa.array(groups.ravel().view(np.int64)),
                     pa.array(np.repeat(batch["id"].to_numpy(), keys.shape[1]))], ["key", "grp", "id"])

    cells = items.select("id", "signature").mapInArrow(keyed, "key bigint, grp bigint, id bigint")
    shared = cells.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return components_in_groups(cells.join(shared, "key").select("grp", "id").distinct().checkpoint(), items, sets_of, percent)


def components_in_groups(members: DataFrame, items: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int,
                         values_of: Callable[[list[bytes]], list[np.ndarray]] = _values, kind: type = np.uint32) -> DataFrame:
    """``id`` and ``component`` of every item linked to another that it shares a group with.

    ``members``: distinct pairs of ``grp`` and ``id``, a written table as ``items`` is, whose signatures are
    numbers of type ``kind``. ``sets_of`` takes a table of ``id`` and ``grp`` and returns ``grp``, ``id`` and
    ``payload``. ``values_of`` makes the 64-bit values of the sets from a list of payloads (by default
    a payload is those values). Two items are linked if 100 * intersection >= ``percent`` * union.
    """
    groups = (members.groupBy("grp")
              .agg(F.count("*").alias("n"), F.sum(F.shiftright(F.xxhash64("id"), 20)).alias("_who"), F.min("id").alias("_least"))
              .groupBy("n", "_who", "_least").agg(F.min("grp").alias("grp"))
              .select("grp", F.ceil(F.col("n") / BLOCK_ROWS).cast("bigint").alias("parts")).checkpoint())
    signatures = items.select("id", F.col("signature").alias("payload"))
    rough = _connected(members, groups, lambda ids: ids.join(signatures, "id").select("grp", "id", "payload"),
                       lambda payloads: _signature_pairs(payloads, kind), lambda payloads: _signature_links(payloads, kind)).checkpoint()
    weight = (rough.join(items.select("id", "size"), "id").groupBy(F.col("component").alias("grp"))
              .agg(F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_VALUES)).cast("bigint").alias("parts")).checkpoint())
    return _connected(rough.select(F.col("component").alias("grp"), "id"), weight, sets_of, lambda payloads: set_pairs(values_of(payloads), percent),
                      lambda payloads: set_links([distinct(x) for x in values_of(payloads)], percent))
