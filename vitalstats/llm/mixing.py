"""Mix sources to target weights in fixed-length blocks of words, with DataFrame functions only.

The words of a source, document after document, are cut into blocks of one length. A mix has a slot
for each block to take. Each source has as many slots as its target needs; a pseudorandom permutation
of all slots deals them to the output shards, so a shard's counts by source are a multinomial draw
under the condition that every source meets its target over all shards. Another permutation for each
source, and each pass over it, says which block a slot takes. Both are computed from the slot's number
alone, so slots need no sort and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstats.llm.numbering import with_running_total

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
SLOTS_PER_SHARD = 4096
REPEATS = 3
_ROUNDS, _CHUNK, _MOST_TASKS = 16, 10_000, 10_000


def permuted(index: Column, n: Column, seed: Column) -> Column:
    """Where ``index`` goes in a pseudorandom permutation of 0 to ``n`` - 1.

    The swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs every number with
    another and swaps a pair or not by a hash of the larger, so it is a permutation for any ``n``.
    """

    def step(x: Column, k: Column) -> Column:
        # Named once each, as an expression used twice is computed twice.
        pair = F.struct(x.alias("x"), F.pmod(F.pmod(F.xxhash64(seed, k), n) - x, n).alias("y"))
        return F.transform(F.array(pair), lambda p: F.when(F.pmod(F.xxhash64(F.greatest(p.x, p.y), seed, k), F.lit(2)) == 0, p.x).otherwise(p.y))[0]

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("bigint"), step)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], repeats: int = REPEATS) -> DataFrame:
    """Target words of each source: ``source``, ``rank``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size`` of each document. ``weights`` go to the sources by code point
    of their names, null last, and repeat. All targets add up to all words. A target stops at
    ``repeats`` times its source's size; the excess is shared by weight among the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()  # a row per source, not per document
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.array(*map(F.lit, map(float, weights)))[F.pmod("rank", F.lit(len(weights)))]
    ranked = (sources.withColumn("rank", F.row_number().over(by_name) - 1).withColumn("weight", weight)
              .withColumn("most", F.col("source_size") * repeats))
    # In order of most / weight, sources stop at their most until the level of the rest lies below.
    fill = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0)))
             / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    levels = ranked.withColumn("_level", F.when(F.col("most") / F.col("weight") > level, level))
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.coalesce(F.max("_level").over(everything), F.lit(float("inf"))))
    return levels.select("source", "rank", "source_size", target.alias("target"))


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))


def _slots(sources: DataFrame, block: int, seed: int) -> DataFrame:
    """A row per block taken: ``rank`` (source), ``block``, ``words`` taken of it, ``place`` in the mix.

    It grows with the mix, but Spark estimates its size from the few sources it is made of and would
    broadcast it; the hint makes joins with it shuffle.
    """
    take = F.round("target").cast("bigint")
    full = F.floor(F.col("source_size") / block)
    plan = (sources.where("source_size > 0").withColumn("take", take)
            .withColumn("full", full).withColumn("blocks", F.ceil(F.col("source_size") / block))
            .withColumn("passes", F.floor(F.col("take") / F.col("source_size")))
            .withColumn("rest", F.col("take") - F.col("passes") * F.col("source_size"))
            .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block)))
    before = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    plan = (plan.withColumn("start", F.coalesce(F.sum("slots").over(before), F.lit(0)))
            .withColumn("all", F.sum("slots").over(Window.partitionBy())).where("slots > 0"))
    # A source's slots come in chunks first, in a number of partitions that follows the slots, so that
    # many tasks make them: without it, adaptive execution would merge the few rows of chunks into one.
    words = sources.agg(F.sum("target")).first()[0] or 0.0
    tasks = min(_MOST_TASKS, 1 + int(words / block / _CHUNK))
    chunks = plan.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1, F.lit(_CHUNK).cast("bigint"))))
    slots = (chunks.repartition(tasks, "rank", "_from")
             .withColumn("k", F.explode(F.sequence("_from", F.least(F.col("_from") + _CHUNK, F.col("slots")) - 1))))
    turn, i = F.floor(F.col("k") / F.col("blocks")), F.pmod(F.col("k"), F.col("blocks"))
    # The short block at a source's end comes last in each pass, so the rest is met to the word.
    number = F.when(i < F.col("full"), permuted(i, F.greatest("full", F.lit(1)), F.xxhash64(F.lit(seed), "rank", turn))).otherwise(F.col("full"))
    words = F.when(turn < F.col("passes"), F.lit(block)).otherwise(F.least(F.lit(block), F.col("rest") - i * block))
    return slots.select("rank", number.alias("block"), words.cast("bigint").alias("words"),
                        permuted(F.col("start") + F.col("k"), F.col("all"), F.lit(seed).cast("bigint")).alias("place")).hint("merge")


def _pieces(block: int) -> Column:
    """The part of a document in each block that it reaches into: where it starts in the block and
    in the text, and its length. Reads the document's ``start`` and ``size``."""

    def piece(number: Column) -> Column:
        low, high = F.greatest("start", number * block), F.least(F.col("start") + F.col("size"), (number + 1) * block)
        return F.struct(number.alias("block"), (low - number * block).alias("in_block"), (low - F.col("start")).alias("in_text"), (high - low).alias("length"))

    return F.transform(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)), piece)


def _prepared(docs: DataFrame, weights: tuple[float, ...]) -> tuple[DataFrame, DataFrame]:
    sizes = _sized(docs).checkpoint()
    sources = source_targets(sizes, weights).checkpoint()
    ranked = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).drop("source")
    return sources, with_running_total(ranked, "rank", "doc_id", F.col("size"), "start", sizes.count()).checkpoint()


def words_taken(docs: DataFrame, weights: tuple[float, ...], *, block: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of its source), ``taken`` and
    ``first_shard`` (the first output shard with some of it, or null). A null or blank text has no
    words. Null is a source of its own. Repeated rows are documents of their own. Other columns are
    not read.
    """
    sources, placed = _prepared(docs, weights)
    parts = placed.where("size > 0").select("rank", "start", F.inline(_pieces(block)))
    own = F.greatest(F.lit(0), F.least(F.col("length"), F.col("words") - F.col("in_block")))
    taken = (parts.join(_slots(sources, block, seed), ["rank", "block"]).withColumn("own", own).where("own > 0")
             .groupBy("rank", "start").agg(F.sum("own").alias("taken"), F.min(F.floor(F.col("place") / SLOTS_PER_SHARD)).alias("first_shard")))
    some = F.col("size") > 0  # a document without words starts where the next one does
    return (placed.join(taken, ["rank", "start"], "left")
            .select("doc_id", "size", "source_size", "target", F.when(some, F.coalesce("taken", F.lit(0))).otherwise(0).alias("taken"),
                    F.when(some, F.col("first_shard")).alias("first_shard")))


def mixed_blocks(docs: DataFrame, weights: tuple[float, ...], *, block: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """The mix itself, a row per block taken, with the columns ``doc_id``, ``text``, ``lang``, ``source``
    and ``n_chars`` of a table of documents.

    ``doc_id`` is the block's place in the mix, so its order is the order of the output shards, of
    ``SLOTS_PER_SHARD`` blocks each. The text keeps the white space between its words; ``lang`` is that of
    the first document in the block. Rows without a doc_id are left out, and of rows that share one all
    but one; null and blank texts have no words.
    """
    docs = docs.select("doc_id", "text", "lang", "source").where("doc_id is not null").dropDuplicates(["doc_id"])
    sources, placed = _prepared(docs, weights)

    def own(words: Column) -> Column:
        text = lambda p: F.array_join(F.slice(words, (p.in_text + 1).cast("int"), p.length.cast("int")), "")
        return F.transform(_pieces(block), lambda p: F.struct(p.block.alias("block"), p.in_block.alias("in_block"), text(p).alias("text")))

    # The array of words is named once, so a text is cut once and not for each of its pieces.
    cut = F.transform(F.array(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))), own)[0]
    parts = placed.where("size > 0").join(docs.select("doc_id", "text", "lang"), "doc_id").select("rank", "lang", F.inline(cut))
    whole = (parts.groupBy("rank", "block").agg(F.array_sort(F.collect_list(F.struct("in_block", "text", "lang"))).alias("parts"))
             .select("rank", "block", F.array_join(F.col("parts.text"), "\n").alias("text"), F.col("parts")[0]["lang"].alias("lang")))
    first = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), F.lit(1), F.col("words").cast("int")), "")
    return (_slots(sources, block, seed).join(whole, ["rank", "block"])
            .join(sources.select("rank", "source"), "rank")
            .select(F.col("place").alias("doc_id"), F.when(F.col("words") < block, first).otherwise(F.col("text")).alias("text"), "lang", "source")
            .withColumn("n_chars", F.length("text").cast("bigint")))
