"""Mixing sources to weights between their natural shares and equal ones.

A source with a share p of all tokens gets a weight in proportion to p**a. The
exponent a is searched between 0 (equal weights) and 1 (natural shares) so that
the mix meets a target entropy, or so that no source is repeated more often than
a limit. The weights are then realised exactly but for half a block: each source
is dealt into blocks of documents, which every pass over the source puts in
another order; the last, partial pass takes blocks in order up to its budget.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petstar.llm.stored import stored

#: Blocks of one source; a source's tokens are met within half of one of these.
BLOCKS = 256
#: Bits of a turn that tell the rows of a block apart.
ROW_BITS = 32
#: Exponents tried at once, and how often the range between two is tried again.
TRIES, ROUNDS = 16, 6
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def source_weights(
    tokens: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None, budget: int | None = None
) -> DataFrame:
    """Rows (source, tokens, weight, repeats) from rows (source, tokens) with one
    row for each source; repeats is how often the mix holds the source's tokens.

    Takes the largest exponent up to 1 that reaches ``min_entropy`` (in nats) or,
    without it, the smallest from 0 that keeps all repeats within ``max_repeats``.
    The mix has ``budget`` tokens or, without it, as many as it takes for every
    source to be there in full. Sources without tokens get weight 0, repeats 1.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")

    tokens = stored(tokens.select("source", "tokens"), "source-tokens")
    everything = tokens.agg(F.sum("tokens")).first()[0]
    shares = tokens.withColumn("share", F.col("tokens") / F.lit(everything))
    full = shares.where("tokens > 0")

    def measured(exponents: list[float]) -> dict[float, tuple]:
        """For each exponent: the factor from p**a/p to repeats, the sum of all
        p**a, the weights' entropy and the most repeats."""
        power = F.pow("share", F.col("a"))
        sums = (
            full.withColumn("a", F.explode(F.array(*map(F.lit, exponents))))
            .groupBy("a")
            .agg(
                F.sum(power).alias("z"),
                F.sum(power * F.log(power)).alias("plogp"),
                F.max(power / F.col("share")).alias("most"),
                F.min(power / F.col("share")).alias("least"),
            )
            .collect()
        )
        scale = {r.a: (budget / (r.z * everything) if budget else 1 / r.least) for r in sums}
        return {r.a: (scale[r.a], r.z, log(r.z) - r.plogp / r.z, scale[r.a] * r.most) for r in sums}

    low, high = 0.0, 1.0
    scale, z = 1.0, 1.0
    for _ in range(ROUNDS if everything else 0):
        tried = [low + (high - low) * i / TRIES for i in range(TRIES + 1)]
        found = measured(tried)
        if max_repeats is not None:
            best = next((a for a in tried if found[a][3] <= max_repeats * (1 + 1e-9)), tried[-1])
            low, high = max([a for a in tried if a < best], default=best), best
        else:
            best = next((a for a in reversed(tried) if found[a][2] >= min_entropy - 1e-9), tried[0])
            low, high = best, min([a for a in tried if a > best], default=best)
        scale, z = found[best][0], found[best][1]
        if low == high:
            break
    exponent = high if max_repeats is not None else low
    power = F.pow("share", F.lit(exponent))
    some = F.col("tokens") > 0
    return shares.select(
        "source",
        "tokens",
        F.when(some, power / z).otherwise(0.0).alias("weight"),
        F.when(some, scale * power / F.col("share")).otherwise(1.0).alias("repeats"),
    )


def mix_sources(
    docs: DataFrame,
    max_repeats: float | None = None,
    min_entropy: float | None = None,
    budget: int | None = None,
    seed: int = 0,
    names: tuple[str, str] = ("mix_pass", "mix_turn"),
) -> DataFrame:
    """``docs`` (doc_id, text, source and others) as often as the mix holds each
    row, with two columns more, called ``names``, in place of any so called: the pass
    over the source (from 0), and the row's turn, a number by which to sort the rows of
    a pass. Its upper bits are those of the block, its lower ones the row's own, so that
    a block can be spread over many tasks. Tokens are words.

    See ``source_weights`` for the limits. A null source is a source; repeated
    rows fall into the same block; empty and null texts go with their block.
    """
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.substring("text", 1, 64)), F.lit(BLOCKS)).cast("int")
    blocks = stored(
        docs.select("source", block.alias("block"), word_count(F.col("text")).alias("words"))
        .groupBy("source", "block")
        .agg(F.sum("words").alias("tokens")),
        "source-blocks",
    )
    weights = source_weights(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), max_repeats, min_entropy, budget)
    each = weights.select(F.col("source").alias("of"), F.col("tokens").alias("of_tokens"), "repeats")
    turn = lambda at: F.xxhash64(F.lit(seed), "source", "block", at)
    # The last pass takes blocks in its own order while over half of one fits.
    whole = F.floor(F.col("repeats") + 1e-6).cast("int")
    order = Window.partitionBy("source").orderBy(turn(F.col("passes")), "block")
    dealt = (
        blocks.join(each, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("passes", whole)
        .withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
        .withColumn("rest", (F.col("repeats") - F.col("passes")) * F.col("of_tokens"))
        .select(
            F.col("source").alias("__source"),
            F.col("block").alias("__block"),
            (F.col("passes") + (F.col("before") + F.col("tokens") / 2 < F.col("rest")).cast("int")).alias("__passes"),
        )
    )
    # A sequence from 1 to 0 would count down and deal the block once.
    plan = stored(dealt.where("__passes > 0"), "mix-plan")
    kept = [c for c in docs.columns if c not in names]
    here = docs.join(plan, F.col("source").eqNullSafe(F.col("__source")) & (block == F.col("__block")))
    of_block = F.xxhash64(F.lit(seed), "source", "__block", F.col("__pass") - 1)
    of_row = F.xxhash64(F.lit(seed), "doc_id", F.substring("text", 1, 64), F.col("__pass"))
    own_bits = (1 << ROW_BITS) - 1
    return here.select(*kept, F.explode(F.sequence(F.lit(1), F.col("__passes"))).alias("__pass"), "__block").select(
        *kept,
        (F.col("__pass") - 1).alias(names[0]),
        of_block.bitwiseAND(F.lit(~own_bits)).bitwiseOR(of_row.bitwiseAND(F.lit(own_bits))).alias(names[1]),
    )


def mixed_documents(spark, folder: str) -> DataFrame:
    """The documents mixed so that small sources weigh more, none being repeated
    over two times and every document being there."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs, max_repeats=2).select("doc_id", "source", "mix_pass", "mix_turn", word_count(F.col("text")).alias("tokens"))
