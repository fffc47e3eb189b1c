"""Mixing sources to target weights by Poisson replication.

Each document is repeated as often as a Poisson number says whose mean is the
repetition rate of its source. The number follows from a hash of the document,
so a rerun or a retried task gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.columns import quoted, text_or_empty
from txnrisk.llm.stored import stored

#: Up to so many sources the table of rates is sent to every task; beyond that it is joined by a shuffle.
BROADCAST_SOURCES = 10_000
#: Larger means are drawn as a sum of several numbers with at most this mean.
MOST_MEAN = 16
#: P(X > 80) is below the resolution of the hashed numbers for a mean of 16.
LARGEST_DRAW = 80


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5) -> DataFrame:
    """Mean repetitions for the documents of each source: (source, rate).

    Rates keep the total number of characters and give each source its target
    share of them. ``weights`` names the shares; sources that it leaves out
    get none. Without weights a source's share is its size to ``power``, which
    lifts small sources. Documents without a source are a source of their own,
    and a source without any text keeps each document once on average.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(text_or_empty("text"))).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(power))
    else:
        weight = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col("source")]
    sizes = stored(sizes.withColumn("weight", F.when(F.col("size") > 0, F.coalesce(weight, F.lit(0.0)))), "source-sizes")
    totals = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(float(totals["weight"] or 1))
    return sizes.select("source", F.coalesce(share * F.lit(float(totals["size"] or 0)) / F.col("size"), F.lit(1.0))
                        .alias("rate"))


def _poisson(key: str, seed: int):
    """Poisson number with mean ``parts * mean``, by inverting ``cdf`` at hashed numbers in [0, 1)."""
    return F.expr(f"""aggregate(sequence(1, parts), 0, (n, part) -> n + size(filter(cdf, p -> p <=
        shiftrightunsigned(xxhash64({key}, part, {seed}), 11) / pow(2, 53))))""")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5, seed: int = 1) -> DataFrame:
    """Repeat documents so that each source reaches its target weight, in random order.

    Keeps all columns and adds ``copy``, which counts a document's repetitions
    from 0. Columns ``source``, ``doc_id`` and ``text`` are used; equal rows
    are repeated equally often. Row order within and across the result's
    partitions is random.
    """
    rates = source_rates(docs, weights, power).withColumn(
        "parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / MOST_MEAN)).cast("int")).withColumn(
        "cdf", F.expr(f"""aggregate(sequence(1, {LARGEST_DRAW}),
            struct(exp(-rate / parts) as p, array(exp(-rate / parts)) as cdf),
            (s, k) -> struct(s.p * rate / parts / k as p, concat(s.cdf, array(element_at(s.cdf, -1) + s.p * rate / parts / k)) as cdf)
            ).cdf"""))
    rates = stored(rates.select(F.struct("source").alias("_of"), F.struct("parts", "cdf").alias("_draw")), "source-rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    key = F.xxhash64("doc_id", "text")
    drawn = docs.select(F.struct("source").alias("_of"), key.alias("_key"), F.struct(*quoted(*docs.columns)).alias("_row")) \
        .join(rates, "_of").select("_row", "_key", "_draw.*").withColumn("_n", _poisson("_key", seed)).where("_n > 0")
    copies = drawn.select("_row", "_key", F.explode(F.expr("sequence(0, _n - 1)")).alias("_copy"))
    order = F.xxhash64("_key", "_copy", F.lit(seed))
    shuffled = copies.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order")
    return shuffled.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c != "copy"], F.col("_copy").alias("copy"))
