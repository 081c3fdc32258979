"""Assign exact quotas of blocks to shards uniformly at random, without shuffling the blocks.

Each tree node holds a range of shards and one range of slots per source. A multivariate
hypergeometric sample determines how many slots go to its left child, as in Sanders et al.,
"Efficient Parallel Random Sampling" (2018). All sampling uses column expressions and is
deterministic for a given seed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.tables import let, uniform

# Outcomes this many standard deviations from the mean are too rare for 52-bit random values.
MAX_STD_DEVIATIONS = 10
LEVELS_PER_SHUFFLE = 5


def sample_hypergeometric(
    good: Column, bad: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` without replacement, by the Gumbel-max trick."""
    mean = draws * (good / (good + bad))
    max_deviation = MAX_STD_DEVIATIONS * (F.sqrt(mean * (bad / (good + bad))) + 2)
    lower = F.greatest(F.lit(0), draws - bad, F.floor(mean - max_deviation))
    upper = F.least(good, draws, F.ceil(mean + max_deviation))

    def make_state(log_odds: Column, best: Column, outcome: Column) -> Column:
        return F.struct(
            log_odds.alias("log_odds"), best.alias("best"), outcome.alias("outcome")
        )

    def update_argmax(acc: Column, x: Column) -> Column:
        score = acc["log_odds"] - F.log(-F.log(uniform(seed, x)))
        next_ratio = (good - x) / (x + 1) * ((draws - x) / (bad - draws + x + 1))
        return make_state(
            acc["log_odds"] + F.log(next_ratio),
            F.greatest(score, acc["best"]),
            F.when(score > acc["best"], x).otherwise(acc["outcome"]),
        )

    initial = make_state(F.lit(0.0), F.lit(float("-inf")), lower)
    return F.aggregate(
        F.sequence(lower, upper), initial, update_argmax, lambda acc: acc["outcome"]
    )


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sequentially sample the number of ``draws`` per category. ``counts`` must be positive."""

    def make_state(population: Column, to_draw: Column, sampled: Column) -> Column:
        return F.struct(
            population.alias("urn"), to_draw.alias("to_draw"), sampled.alias("taken")
        )

    def sample_category(acc: Column, count: Column) -> Column:
        remaining = acc["urn"] - count
        return let(
            sample_hypergeometric(
                count, remaining, acc["to_draw"], F.xxhash64(seed, remaining)
            ),
            lambda n: make_state(
                remaining, acc["to_draw"] - n, F.concat(acc["taken"], F.array(n))
            ),
        )

    initial = make_state(_array_sum(counts), draws, F.array().cast("array<long>"))
    return F.aggregate(counts, initial, sample_category, lambda acc: acc["taken"])


def assign_slots_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to every ``slot`` in ``[0, quota)`` for each ``source_no``.

    Shard sizes differ by at most one slot. The root node is a single row with one entry per source.
    """
    source_range = _slot_range(
        F.col("source_no"), F.lit(0).cast("long"), F.col("quota")
    )
    nodes = quotas.filter(F.col("quota") > 0).agg(
        F.lit(0).cast("long").alias("shard"),
        F.lit(n_shards).cast("long").alias("n_shards"),
        F.array_sort(F.collect_list(source_range)).alias("slots"),
    )
    children = _split_node(seed)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(children))
        if level % LEVELS_PER_SHUFFLE == 0:
            parallelism = nodes.sparkSession.sparkContext.defaultParallelism
            nodes = nodes.repartition(min(2**level, parallelism), "shard")
    slot = F.explode(F.sequence("first", F.col("first") + F.col("n") - 1))
    return nodes.select("shard", F.inline("slots")).select(
        "source_no", slot.alias("slot"), "shard"
    )


def _split_node(seed: int) -> Column:
    """Return a node's non-empty children. A single-shard node has only a right child."""
    shard = F.col("shard")
    n_shards = F.col("n_shards")
    slots = F.col("slots")
    half = F.shiftright(n_shards, 1)
    draws = F.call_function("div", _array_sum(slots["n"]) * half, n_shards)

    def make_node(first_shard: Column, n: Column, ranges: Column) -> Column:
        ranges = F.filter(ranges, lambda entry: entry["n"] > 0)
        return F.struct(
            first_shard.alias("shard"), n.alias("n_shards"), ranges.alias("slots")
        )

    def make_children(sampled: Column) -> Column:
        left = F.zip_with(
            slots, sampled, lambda s, n: _slot_range(s["source_no"], s["first"], n)
        )
        right = F.zip_with(
            slots,
            sampled,
            lambda s, n: _slot_range(s["source_no"], s["first"] + n, s["n"] - n),
        )
        children = F.array(
            make_node(shard, half, left),
            make_node(shard + half, n_shards - half, right),
        )
        return F.filter(children, lambda child: F.size(child["slots"]) > 0)

    node_seed = F.xxhash64(F.lit(seed), shard, n_shards)
    return let(
        sample_multivariate_hypergeometric(slots["n"], draws, node_seed), make_children
    )


def _slot_range(source_no: Column, first_slot: Column, n: Column) -> Column:
    return F.struct(
        source_no.alias("source_no"), first_slot.alias("first"), n.alias("n")
    )


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )
