"""Mixing the sources of a corpus to target weights, with built-in functions only."""

import functools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.splitting_tree import assign_slots_to_shards
from tastemap.llm.tables import (
    WORD_PATTERN,
    broadcast_if_small,
    deduplicate_by_key,
    uniform,
    with_cumulative_offset,
)
from tastemap.sources.workspace import materialize

# A prime above every quota, so that multiplying by it permutes a source's blocks.
STRIDE = 2**61 - 1

# The weight of a source, from its name and its number in code point order, null last, from 0.
WeightFunction = Callable[[Column, Column], Column]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    def weight(source: Column, _: Column) -> Column:
        listed = (
            F.when(source.eqNullSafe(name), value) for name, value in weights.items()
        )
        return F.coalesce(*listed, F.lit(default))

    return weight


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    return lambda _, source_no: F.get(F.lit(list(cycle)), source_no % len(cycle))


class Mixture:
    """A repeatable mix of ``docs`` (``doc_id, text, source``), measured in words.

    The sources share ``total_epochs`` times the size of the corpus by weight. None gives more than
    ``max_epochs`` times its own size; the excess goes to the others, again by weight. A source is
    read in a seeded random order, epoch after epoch, up to the document boundary nearest to its
    target. That stream is cut into blocks of ``block_words``, a splitting tree settles how many
    blocks of each source every shard gets, the shard draws them from a permutation of the source's
    blocks, and shuffles its documents.

    A null source is a source. A text without words, null included, has size 0 and is taken when
    the stream passes it. A source without words or without positive weight gives nothing. Rows
    without an id are ignored, and of rows that share one, the greatest text stands for it. Long
    texts are taken whole or not at all. No rows give empty tables.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: WeightFunction,
        total_epochs: float = 1.0,
        max_epochs: float = 4.0,
        block_words: int = 4096,
        blocks_per_shard: int = 64,
        seed: int = 0,
    ):
        self._docs = deduplicate_by_key(docs, "doc_id", "text", "source")
        self._block_words = block_words
        self._blocks_per_shard = blocks_per_shard
        self._seed = seed
        size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "long"
        )
        self._sizes = materialize(
            self._docs.select("doc_id", "source", size.alias("size"))
        )
        self.sources = materialize(
            _compute_source_targets(self._sizes, weights, total_epochs, max_epochs)
        )

    @functools.cached_property
    def _streams(self) -> DataFrame:
        """Each document with the words ``before`` it in its source's order, and ``n_copies``."""
        sources = broadcast_if_small(self.sources).withColumnRenamed("source", "name")
        drawn = self._sizes.join(
            sources, F.col("source").eqNullSafe(F.col("name"))
        ).drop("name")
        drawn = drawn.withColumn("draw", uniform(F.lit(self._seed), "doc_id"))
        ordered = with_cumulative_offset(drawn, "source_no", F.col("size"), "doc_id")
        middle = F.least(
            F.col("before") + F.col("size") / 2, F.col("source_size") - 0.5
        )
        epochs = F.ceil(F.try_divide(F.col("target") - middle, F.col("source_size")))
        return materialize(ordered.withColumn("n_copies", F.greatest(epochs, F.lit(0))))

    @functools.cached_property
    def placements(self) -> DataFrame:
        """``doc_id, copy, shard, position``: where each copy of a document stands in the mix."""
        quota = F.ceil(F.col("target") / self._block_words)
        quotas = self.sources.select("source_no", quota.alias("quota"))
        n_blocks = quotas.agg(F.sum("quota")).first()[0] or 1
        slots = assign_slots_to_shards(
            quotas, -(-n_blocks // self._blocks_per_shard), self._seed
        )

        taken = self._streams.filter(F.col("n_copies") > 0)
        copies = taken.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1))
        )
        start = F.col("copy") * F.col("source_size") + F.col("before")
        block = F.least(F.floor(start / self._block_words), quota - 1)
        shift = F.xxhash64(F.lit(self._seed), "source_no")
        slot = F.pmod(block.cast("decimal(18)") * STRIDE + shift, quota).cast("long")
        dealt = copies.withColumn("slot", slot).join(slots, ["source_no", "slot"])

        shuffled = F.xxhash64(F.lit(self._seed), "copy", "doc_id")
        order = Window.partitionBy("shard").orderBy(shuffled, "doc_id", "copy")
        position = F.row_number().over(order).cast("long") - 1
        return materialize(
            dealt.select("doc_id", "copy", "shard", position.alias("position"))
        )

    def report(self) -> DataFrame:
        """Per document: its size, its source's size and target, the words taken, and where."""
        places = F.array_sort(F.collect_list(F.struct("shard", "position")))
        placed = self.placements.groupBy("doc_id").agg(places.alias("places"))
        places = F.coalesce("places", F.array())
        return self._streams.join(placed, "doc_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(places)).alias("taken"),
            "source",
            places.alias("places"),
        )

    def documents(self) -> DataFrame:
        """The mix itself: the input rows with all their columns, repeated and in shard order."""
        rows = self._docs.select("doc_id", F.struct("*").alias("row"))
        mixed = rows.join(broadcast_if_small(self.placements), "doc_id").repartition(
            "shard"
        )
        return mixed.sortWithinPartitions("shard", "position").select("row.*")


def _compute_source_targets(
    sizes: DataFrame, weights: WeightFunction, total_epochs: float, max_epochs: float
) -> DataFrame:
    """``source, source_no, source_size, target``. The windows see one row per source.

    Sources reach their limit in the order of limit per weight. Supposing that the first n of them
    do gives a share per weight for the rest, and the true share is the greatest of these.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.greatest(
        weights(F.col("source"), F.col("source_no")).cast("double"), F.lit(0.0)
    )
    limit = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)

    order = Window.orderBy(F.try_divide(limit, weight), "source_no")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * float(total_epochs)
    words_left = budget - F.sum(limit).over(so_far) + limit
    weight_left = F.sum(weight).over(everything) - F.sum(weight).over(so_far) + weight
    shares = sources.withColumn("share", F.try_divide(words_left, weight_left))
    target = F.least(limit, weight * F.max("share").over(everything))
    return shares.select("source", "source_no", "source_size", target.alias("target"))
