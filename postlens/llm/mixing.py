"""Mixing sources to target weights.

The words of the mix are dealt out in equal blocks. Sainte-Lague apportionment gives
each source a whole number of blocks: seat after seat goes to the source with the
highest quotient of its target and 1, 3, 5, ... A source's blocks are apportioned to
its shards in the same way, by their sizes. In each shard the documents stand in a
seeded order and the blocks are taken from the front, going round again if there are
more blocks than words. So a shard has at most one document that is taken in part.

All of it is DataFrame operations. Only the word counts of documents are shuffled, and
a large source is spread over many shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.scratch import written

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: How often a mix repeats a document at most.
REPEATS = 3
BLOCK_WORDS = 32
SHARD_DOCS = 4096


def count_words(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0, repeats: int = REPEATS) -> DataFrame:
    """The target of each row of ``sizes`` (source, source_size, ...), which has one row a source.

    The sources share ``share`` of all sizes by weight. No target is above ``repeats``
    times the source's size; what that leaves over goes to the others by weight. So all
    others have the same target for a unit of weight, the highest level that filling the
    sources in order of their limit for a unit of weight comes to.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    at_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy(F.lit(0))
    return (
        sizes.withColumn("place", F.row_number().over(named))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * repeats)
        .withColumn("left", F.sum("source_size").over(everywhere) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(at_limit), F.lit(0)))
        .withColumn("open_weight", F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(at_limit), F.lit(0)))
        .withColumn("level", F.max(F.col("left") / F.col("open_weight")).over(everywhere))
        .withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")))
        .drop("weight", "limit", "left", "open_weight", "level")
    )


def apportion(members: DataFrame, group: list[str], member: str, claim: str, seats: str) -> DataFrame:
    """Sainte-Lague: ``members`` with ``won``, their part of the ``seats`` of their group by ``claim``.

    All members of a group hold the same number in ``seats``. Rounding each claim at a
    divisor a little too large and at one a little too small brackets the result; only
    the quotients in between, a few for each member, are ranked. Equal quotients go by
    ``member``.
    """
    own = Window.partitionBy(*(group or [F.lit(0)]))
    total, half = F.sum(claim).over(own), F.count("*").over(own) / 2
    rounded = lambda seats_: F.floor(F.col(claim) * seats_ / F.col("_total") + 0.5)
    bracketed = (
        members.withColumn("_total", total.cast("double"))
        .withColumn("_half", half)
        .withColumn("_least", F.when(F.col("_total") > 0, F.greatest(F.lit(0), rounded(F.greatest(F.lit(0), F.col(seats) - F.col("_half"))) - 1)).otherwise(0))
        .withColumn("_most", F.when(F.col("_total") > 0, rounded(F.col(seats) + F.col("_half")) + 1).otherwise(0))
        .withColumn("_open", F.col(seats) - F.sum("_least").over(own))
    )
    seat = F.explode(F.sequence(F.col("_least") + 1, F.greatest(F.col("_most"), F.col("_least") + 1)))
    best = Window.partitionBy(*(group or [F.lit(0)])).orderBy(F.desc("_quotient"), F.col(member).asc_nulls_last())
    quotients = bracketed.select("*", seat.alias("_seat")).withColumn("_quotient", F.col(claim) / (2 * F.col("_seat") - 1))
    won = (F.row_number().over(best) <= F.col("_open")) & (F.col("_total") > 0)
    return (
        quotients.withColumn("_won", won.cast("long"))
        .groupBy(*members.columns)
        .agg((F.max("_least") + F.sum("_won")).alias("won"))
    )


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.0,
    repeats: int = REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_docs: int = SHARD_DOCS,
    seed: int = 0,
) -> DataFrame:
    """How many words the mix takes of each document: doc_id, size, source_size, target, taken.

    ``size`` counts a text's words; a null or empty text has none and nothing is taken of
    it. A null source is a source of its own, the last by name. ``taken`` is at most
    ``repeats`` times the size. The same rows and seed give the same mix in whatever
    order they come; other columns are not read.
    """
    sized = written(docs.select("doc_id", "source", count_words("text").alias("size")), "mixing")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / shard_docs).alias("shards"))
    targets = source_targets(sizes, weights, share, repeats).withColumn(
        "blocks", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    )
    sources = written(apportion(targets, [], "place", "target", "blocks"), "mixing")

    order = F.xxhash64(F.lit(seed), "doc_id")
    known = sources.select(F.col("source").alias("_source"), "place", "source_size", "target", "shards", F.col("won").alias("quota"))
    placed = sized.join(known, sized["source"].eqNullSafe(known["_source"])).withColumn("shard", F.pmod(F.xxhash64(order), "shards"))
    shards = placed.groupBy("place", "shard").agg(F.sum("size").alias("shard_size"), F.max("quota").alias("quota"))
    quotas = apportion(shards, ["place"], "shard", "shard_size", "quota").select(
        "place", "shard", "shard_size", F.least(F.col("won") * block_words, F.col("shard_size") * repeats).alias("words")
    )
    in_front = Window.partitionBy("place", "shard").orderBy(order, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(in_front), F.lit(0))
    whole, part = F.expr("words div greatest(shard_size, 1)"), F.expr("words % greatest(shard_size, 1)")
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), part - before))
    return placed.join(quotas, ["place", "shard"]).select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: whole texts once for each time, then the front of one cut text.

    A document of which nothing is taken goes. Rows that share a doc_id are all taken as
    the one of which most is taken.
    """
    times = mixed.groupBy("doc_id").agg(F.max(F.struct("taken", "size")).alias("mix")).where("mix.taken > 0")
    size, taken = F.greatest(F.col("mix.size"), F.lit(1)), F.col("mix.taken")
    # The given columns stay in one, so that none can clash with those added here.
    rows = docs.select(F.struct("*").alias("row")).join(times, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(taken / size)))
    rows = rows.withColumn("copy", copy).withColumn("words", (taken - (F.col("copy") - 1) * size).cast("int"))
    # Cut behind the last word taken, so that the white space between words stays as it is.
    front = F.expr(r"array_join(slice(split(row.text, '(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])', words + 1), 1, words), '')")
    text = F.when(F.col("words") >= size, F.col("row.text")).otherwise(front)
    return rows.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
