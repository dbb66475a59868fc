"""Mixing sources to target weights with whole numbers of equal-token blocks.

Blocks are dealt by the Sainte-Laguë rule: the next block always goes to the
party with the highest quotient votes / (2 * blocks + 1). It is applied twice:
to share all blocks among the sources, then each source's blocks among its
shards. Each shard then takes its blocks from its documents in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Documents of a shard when whole documents are mixed.
SHARD_DOCUMENTS = 1000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def apportion(parties: DataFrame, group: list[str], party: str, votes: str, seats: str) -> DataFrame:
    """Add the column ``blocks``: the Sainte-Laguë share of each party of a
    group in the group's ``seats``.

    The rule's divisor lies within half a block per party of the plain
    proportion, so all but a few blocks of a party are certain; only quotients
    near the limit, about three for a party, are compared.
    """
    everyone = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    share = F.col("_seats") * F.col("_votes") / F.col("_all")
    slack = F.col("_parties") / (2 * F.col("_seats"))
    open_ = (F.col("_seats") > 0) & (F.col("_votes") > 0)
    bounds = (
        parties.withColumns({"_votes": F.col(votes).cast("double"), "_seats": F.col(seats).cast("long")})
        .withColumns({"_all": F.sum("_votes").over(everyone), "_parties": F.count(F.lit(1)).over(everyone)})
        .withColumn("_low", F.when(open_, F.greatest(F.lit(0), F.ceil(share * (1 - slack) - 0.5) - 1)).otherwise(0))
        .withColumn("_high", F.when(open_, F.floor(share * (1 + slack) + 0.5) + 1).otherwise(0))
        .withColumn("_left", F.col("_seats") - F.sum("_low").over(everyone))
    )
    ranked = Window.partitionBy(*(group or [F.lit(0)])).orderBy(F.col("_quotient").desc(), party)
    won = (
        bounds.where("_high > _low")
        .select(*group, party, "_votes", "_left", F.explode(F.sequence("_low", F.col("_high") - 1)).alias("_seat"))
        .withColumn("_quotient", F.col("_votes") / (2 * F.col("_seat") + 1))
        .withColumn("_rank", F.row_number().over(ranked))
        .where("_rank <= _left")
        .groupBy(*group, party)
        .agg(F.count(F.lit(1)).alias("_won"))
    )
    return (
        bounds.join(won, [*group, party], "left")
        .withColumn("blocks", F.col("_low") + F.coalesce("_won", F.lit(0)))
        .drop("_votes", "_seats", "_all", "_parties", "_low", "_high", "_left", "_won")
    )


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, max_repeat: float) -> DataFrame:
    """Per source (NULL too) its size and target.

    Sources in code point order, NULL last, get the weights in turn and share
    ``total_share`` of all sizes by weight. No target exceeds ``max_repeat``
    times its source's size; the excess is shared again by weight. Sources
    reach their limit in the order of limit / weight, so the share of the
    others follows from running sums, without repetition.
    """
    everyone = Window.partitionBy(F.lit(0))
    order = everyone.orderBy(F.col("source").asc_nulls_last())
    filling = everyone.orderBy("_level", "source_number")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_number", F.row_number().over(order))
        .withColumn("weight", F.get(cycle, (F.col("source_number") - 1) % len(weights)))
        .withColumn("_limit", F.col("source_size") * max_repeat)
        .withColumn("_level", F.col("_limit") / F.col("weight"))
        .withColumn("_full", F.sum("_limit").over(filling) - F.col("_limit"))
        .withColumn("_open", F.sum("weight").over(everyone) - F.sum("weight").over(filling) + F.col("weight"))
        .withColumn("_share", (F.sum("source_size").over(everyone) * total_share - F.col("_full")) / F.col("_open"))
        # The first source below its limit fixes the share for all after it;
        # later sources would compute a smaller one.
        .withColumn("_rate", F.max(F.when(F.col("_share") < F.col("_level"), F.col("_share"))).over(everyone))
        .withColumn(
            "target", F.least(F.col("_limit"), F.coalesce(F.col("_rate") * F.col("weight"), F.col("_limit")))
        )
        .select("source", "source_number", "source_size", "target")
    )


def shard_quotas(cells: DataFrame, targets: DataFrame, block_words: int, max_repeat: int) -> DataFrame:
    """The words that each shard of a source gives, its ``quota``: blocks are
    apportioned among the sources by target, then among a source's shards by size.

    ``cells`` has ``source``, ``shard`` and ``cell_size``; ``targets`` comes from
    :func:`source_targets`."""
    quotas = apportion(
        targets.withColumn("_blocks", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words)),
        [], "source_number", "target", "_blocks",
    ).withColumnRenamed("blocks", "source_blocks").drop("_blocks")
    quotas = quotas.withColumnRenamed("source", "quota_source")
    return apportion(
        cells.join(quotas, F.col("source").eqNullSafe(F.col("quota_source"))).drop("quota_source"),
        ["source_number"], "shard", "cell_size", "source_blocks",
    ).select(
        F.col("source").alias("cell_source"), F.col("shard").alias("cell_shard"), "cell_size", "source_size", "target",
        F.least(F.col("blocks") * block_words, F.col("cell_size") * max_repeat).alias("quota"),
    )


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    total_share: float = 1.5,
    max_repeat: int = 2,
    block_words: int = 8,
    shards: int = 1024,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (words the
    source should give) and ``taken`` (words the mix takes of the document,
    repeats counted, never over ``max_repeat`` times its size). The result is
    the same on every run.

    A NULL text has no words; a NULL source is a source of its own. Rows that
    repeat an id count as documents of their own. A source without words has
    target 0. An empty table gives an empty result.
    """
    sized = documents.select(
        F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"),
        word_count(F.col(text_column)).alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(shards)).alias("shard"),
    ).checkpoint()
    targets = source_targets(sized, list(weights), total_share, max_repeat)
    cells = sized.groupBy("source", "shard").agg(F.sum("size").alias("cell_size"))
    cells = shard_quotas(cells, targets, block_words, max_repeat)
    # Within a source's shard, documents stand in seeded order. Whole passes
    # over the shard take every document; the rest of the quota takes the
    # first blocks of the order.
    order = (
        Window.partitionBy("source", "shard")
        .orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = sized.withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0)))
    joined = placed.join(
        cells, F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("shard") == F.col("cell_shard"))
    )
    passes = F.when(F.col("cell_size") > 0, F.floor(F.col("quota") / F.col("cell_size"))).otherwise(0)
    rest = F.col("quota") - passes * F.col("cell_size")
    return joined.select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        (passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before"))))
        .cast("long")
        .alias("taken"),
    )


def mix_whole_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    total_share: float = 1.5,
    max_repeat: int = 2,
    block_words: int = 8,
    shards: int = 1024,
    seed: int = 17,
) -> DataFrame:
    """The rows of ``documents`` as often as a mix of all sources takes them.

    Targets and blocks are those of :func:`mix_sources`: blocks are apportioned
    among the sources, then among a source's shards. Every shard gives whole
    passes over its documents and then the first documents of a seeded order, so
    its words differ from its blocks by half a document at most. For that to be
    little, a source has a shard for each SHARD_DOCUMENTS documents, ``shards`` at
    most. The result is the same on every run.

    Texts without words, NULL included, are left out. A NULL source is a source
    of its own. Rows without an id, or that repeat one, count on their own.
    """
    source = F.col(source_column).cast("string")
    rows = documents.withColumns(
        {
            "_size": word_count(F.col(text_column)),
            "_order": F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)),
            "_source": _never_null(source),
        }
    ).withColumn("_part", F.pmod("_order", F.lit(shards)))
    in_source = Window.partitionBy("source")
    used = F.least(F.lit(shards), F.ceil(F.sum("documents").over(in_source) / SHARD_DOCUMENTS))
    parts = (
        rows.where("_size > 0")
        .groupBy(source.alias("source"), "_part")
        .agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("documents"))
        .withColumn("shard", F.floor(F.col("_part") * used / shards))
        .checkpoint()
    )
    cells = parts.groupBy("source", "shard").agg(F.sum("size").alias("cell_size"))
    targets = source_targets(parts, list(weights), total_share, max_repeat)
    quotas = shard_quotas(cells, targets, block_words, max_repeat).select(
        F.col("cell_source").alias("source"),
        F.col("cell_shard").alias("shard"),
        F.floor(F.col("quota") / F.col("cell_size")).cast("int").alias("_passes"),
        (F.col("quota") % F.col("cell_size")).alias("_rest"),
    )
    places = (
        parts.select(_never_null(F.col("source")).alias("_source"), "_part", F.col("shard").alias("_shard"))
        .join(quotas.select(_never_null(F.col("source")).alias("_source"), F.col("shard").alias("_shard"), "_passes", "_rest"), ["_source", "_shard"])
    )
    before = (
        Window.partitionBy("_source", "_shard")
        .orderBy("_order", id_column, text_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    middle = F.coalesce(F.sum("_size").over(before), F.lit(0)) + F.col("_size") / 2
    return (
        rows.where("_size > 0")
        .join(places, ["_source", "_part"])
        .withColumn("_copies", F.col("_passes") + (middle <= F.col("_rest")).cast("int"))
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies"))))
        .select(*[F.col(f"`{c}`") for c in documents.columns])
    )


def _never_null(source: Column) -> Column:
    """A source as a key to join by; NULL differs from every text."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))
