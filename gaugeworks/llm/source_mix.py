"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is counted in equal blocks of words. Blocks go to sources one by one, always to the
one with the highest quotient of target / (2 * blocks so far + 1), which keeps every prefix of
the mix, and so every shard, close to the targets. Each source then deals its documents in
a seeded order until its blocks are filled, starting over when all have been dealt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.llm.corpus import SMALL_TABLE, WORD, corpus_table, running_total

WEIGHTS = (5, 2, 1)
#: Largest number of times that a document may be repeated.
MOST_REPEATS = 3
BLOCK_WORDS = 64
SHARDS = 8


def targets(sizes: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to rows of (``source``, ``source_size``, ``weight``): its share of all words.

    Shares follow the weights, but no target exceeds ``most_repeats`` times its source's size;
    the excess is shared by weight among the others until none is above.
    """
    limit = F.col("source_size") * most_repeats
    # In order of limit per weight, the sources below some point get their limit and the rest one common level.
    line = Window.orderBy(limit / F.col("weight"), "source")
    earlier = line.rowsBetween(Window.unboundedPreceding, -1)
    later = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    level = rest / F.sum("weight").over(later)
    levels = sizes.withColumn("_level", F.when(level <= limit / F.col("weight"), level))
    common = F.coalesce(F.max("_level").over(everything), F.lit(0.0))
    return levels.withColumn("target", F.least(limit.cast("double"), common * F.col("weight"))).drop("_level")


def apportion(wanted: DataFrame, blocks: int, shards: int = SHARDS) -> DataFrame:
    """Add ``ends`` to rows with a ``source`` and ``target``: its blocks in the first 1, 2, ... ``shards`` shards.

    The award of ``blocks`` blocks by highest quotients is exact. Quotients above a bound are
    certain to win, those below another cannot, so per shard only about one quotient a source
    is ranked.
    """
    each = Window.partitionBy("_shard")
    open_to = F.count(F.when(F.col("target") > 0, 1)).over(each)
    rows = wanted.select("source", "target", F.explode(F.sequence(F.lit(1), F.lit(shards))).alias("_shard"))
    rows = rows.withColumns({"_seats": F.expr(f"{blocks}L * _shard div {shards}"), "_all": F.sum("target").over(each)})
    rows = rows.withColumn("_open", open_to).where("target > 0")
    # The lowest winning quotient lies between all / (2 seats + sources) and all / (2 seats - sources).
    share = F.col("target") / F.col("_all")
    certain = F.floor((share * (2 * F.col("_seats") - F.col("_open")) + 1) / 2) - 1
    possible = F.floor((share * (2 * F.col("_seats") + F.col("_open")) + 1) / 2) + 1
    rows = rows.withColumns({"_certain": F.greatest(certain, F.lit(0)), "_possible": possible})
    left = F.col("_seats") - F.sum("_certain").over(each)
    tried = rows.withColumn("_left", left).withColumn("_seat", F.explode(F.expr("sequence(_certain + 1, _possible)")))
    by_quotient = each.orderBy((F.col("target") / (2 * F.col("_seat") - 1)).desc(), "source")
    won = tried.withColumn("_won", F.row_number().over(by_quotient) <= F.col("_left"))
    counts = won.groupBy("source", "_shard").agg((F.first("_certain") + F.count_if("_won")).alias("_blocks"))
    ordered = F.array_sort(F.collect_list(F.struct("_shard", "_blocks")))  # one entry a shard
    ends = counts.groupBy("source").agg(F.transform(ordered, lambda x: x["_blocks"]).alias("ends"))
    none = F.array_repeat(F.lit(0).cast("long"), shards)
    return wanted.join(ends, "source", "left").withColumn("ends", F.coalesce("ends", none))


def mix(
    df: DataFrame, weight: Column, order: list[str], block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 7
) -> DataFrame:
    """Decide how many words of each document a mix takes.

    ``df`` has ``source`` and ``size`` (words, not null); other columns stay. ``weight`` is
    computed over one row per source with its ``nth`` place by code point (from 0, null last).
    Adds ``source_size``, ``target``, ``taken`` (repeats counted; 0 leaves the document out) and
    ``shards``, the shard in which each copy begins. A source's words are taken whole rounds
    first, then in seeded order; at most one document a source is cut short. The mix has as many
    words as the input, in blocks of ``block_words``. ``order`` breaks ties of the seeded order.
    ``df`` is read several times: pass a checkpointed one.
    """
    df = df.drop("source_size", "target", "taken", "shards")
    nulls_last = [F.col("source").isNull(), F.col("source")]
    sizes = df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.withColumn("nth", F.row_number().over(Window.orderBy(*nulls_last)) - 1).withColumn("weight", weight)
    named = F.concat(F.when(F.col("source").isNull(), "-").otherwise("+"), F.coalesce("source", F.lit("")))
    wanted = targets(sizes.withColumn("source", named)).checkpoint()
    total = wanted.agg(F.sum("source_size")).first()[0] or 0
    quotas = apportion(wanted, round(total / block_words), shards)
    quotas = quotas.select(F.col("source").alias("_source"), "source_size", "target", "ends").checkpoint()
    if quotas.count() <= SMALL_TABLE:
        quotas = F.broadcast(quotas)

    seeded = F.xxhash64(F.lit(seed), *order)
    dealt = df.withColumns({"_source": named, "_deal": seeded, "_part": F.shiftright(seeded, 52)})
    dealt = running_total(dealt, ["_source"], ["_part"], ["_deal", *order], "size", "_before").join(quotas, "_source")
    words = F.least(F.element_at("ends", -1) * block_words, F.col("source_size") * MOST_REPEATS)
    rounds = F.expr("if(source_size > 0, _words div source_size, 0)")
    rest = F.col("_words") - F.col("_rounds") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    begins = F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("_rounds")), lambda n: (n < F.col("_rounds")) | (part > 0)),
        lambda n: F.size(F.filter("ends", lambda end: end * block_words <= n * F.col("source_size") + F.col("_before"))),
    )
    taken = dealt.withColumn("_words", words).withColumn("_rounds", rounds)
    taken = taken.withColumns({"taken": F.col("_rounds") * F.col("size") + part, "shards": begins})
    return taken.drop("_source", "_deal", "_part", "_before", "_words", "_rounds", "ends")


def standard_weight() -> Column:
    """Weights 5, 2, 1, repeating over the sources in order."""
    return F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("nth") % len(WEIGHTS) + 1).cast("int"))


def word_count(text: Column) -> Column:
    """Number of words, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents: the sources' targets and how many words of each document are taken."""
    documents = corpus_table(spark, folder, "documents")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    return mix(sized, standard_weight(), ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them, with their columns: left out, once, or up to three times.

    Repeats are further rows with the same doc_id. Documents stay whole: the one that a source's share
    would cut short is taken if that ends nearer to the share, else left out. A document without a
    word adds nothing to a mix and is left out.
    """
    row = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_document"),
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
    )
    copies = F.expr("(2 * taken + size) div (2 * size)").cast("int")
    taken = mix(row, standard_weight(), ["doc_id"]).where("taken > 0")
    repeated = taken.select("_document", F.explode(F.array_repeat(F.lit(0), copies)))
    return repeated.select("_document.*")
