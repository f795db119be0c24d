"""Mix the sources of a corpus by temperature.

The weight of each source is its share of all tokens to the power of an
exponent, normalised.  At exponent 1 the mix is the corpus itself; towards 0
all sources weigh the same, and small sources repeat ever more often.  The
budget of the mix is chosen so that the source that is repeated least appears
exactly once: no document is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from segmentum.sources.storage import materialise, scratch_path

#: No source appears more than so many times.
MAX_REPETITION = 1.5
#: Steps of the bisection; the exponent is then exact to 0.000001.
BISECTIONS = 20
#: Documents of a source whose order is settled together, on average.
SLICE_DOCUMENTS = 5_000
#: Tokens in a block of the mix.
BLOCK_TOKENS = 4_000_000


def _bisect_exponent(sources: DataFrame, max_repetition: float, min_entropy: float | None) -> float:
    """The smallest exponent that keeps the repetition limit or, with an
    entropy (in nats) to reach, the largest that reaches it within that limit."""
    total, largest = sources.agg(F.sum("tokens"), F.max("tokens")).first()
    share = F.col("tokens") / F.lit(float(total or 1))
    low, high = 0.0, 1.0
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        power = F.pow(share, F.lit(middle))
        repetition, entropy = sources.agg(
            F.max(F.pow(F.lit(float(largest or 1)) / F.col("tokens"), F.lit(1 - middle))),
            F.log(F.sum(power)) - F.sum(power * F.log(power)) / F.sum(power)).first()
        if (repetition or 1) > max_repetition or min_entropy is not None and entropy >= min_entropy:
            low = middle
        else:
            high = middle
    return high


def _unit(*columns) -> F.Column:
    """Evenly spread number from 0 to 1 that depends on the columns alone."""
    return F.xxhash64(*columns) / F.lit(2.0 ** 64) + 0.5


def mix_sources(documents: DataFrame, max_repetition: float = MAX_REPETITION,
                min_entropy: float | None = None) -> DataFrame:
    """Repeat documents so that their sources get the weights of the mix.

    Takes `doc_id`, `text` and `source`.  Returns all columns for every copy of
    a document, and `mix_copy` (0 for the first), `mix_block` and `mix_order`
    (place in the mix), `mix_tokens` (parts of the text between spaces, which
    stand for its tokens) and `mix_weight` (weight of its source).  Columns
    that already have these names are replaced.

    Every document appears at least once.  If a source has to appear 1.3 times,
    all its documents come once, then those that stand first in a random order
    until 0.3 of its tokens are spent, to within one document.  Each block of
    the mix holds all sources in their proportions, in random order.

    A null source is a source of its own; null texts count as one token.  Rows
    that are equal in id and text get the same number of copies.
    """
    spark = documents.sparkSession
    tokens = F.size(F.split(F.coalesce("text", F.lit("")), " ")).cast("long")
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col("source").alias("source"),
                            tokens.alias("tokens"), _unit("doc_id", "text").alias("place"))
    light = materialise(rows.drop("row"), scratch_path(spark, "mix"))
    sources = materialise(
        light.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("documents")),
        scratch_path(spark, "sources"))
    exponent = _bisect_exponent(sources, max_repetition, min_entropy)
    total, largest = (float(x or 1) for x in sources.agg(F.sum("tokens"), F.max("tokens")).first())
    power = F.pow(F.col("tokens") / total, F.lit(exponent))
    norm, budget = sources.agg(
        F.sum(power), F.sum(F.col("tokens") * F.pow(largest / F.col("tokens"), F.lit(1 - exponent)))).first()
    repetition = F.pow(largest / F.col("tokens"), F.lit(1 - exponent))
    weights = sources.select(
        F.col("source").alias("of"), (power / F.lit(norm or 1.0)).alias("weight"),
        repetition.alias("repetition"), (F.col("tokens") * (repetition % 1)).alias("rest"),
        F.ceil(F.col("documents") / SLICE_DOCUMENTS).alias("slices"))

    # Find how far into its random order each source's last, partial repetition
    # goes: first the slice of the order by sums alone, then the row within it.
    sliced = (light.join(weights, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("slice", F.floor(F.col("place") * F.col("slices"))))
    earlier = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = (sliced.groupBy("of", "slice", "rest").agg(F.sum("tokens").alias("held"))
            .withColumn("start", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
            .where("start < rest and rest <= start + held")
            .select(F.col("of").alias("last_of"), F.col("slice").alias("last_slice"), "start"))
    upto = Window.partitionBy("of").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    ends = (sliced.join(last, F.col("of").eqNullSafe(F.col("last_of")) & (F.col("slice") == F.col("last_slice")))
            .withColumn("spent", F.col("start") + F.sum("tokens").over(upto) - F.col("tokens"))
            .where("spent < rest").groupBy(F.col("of").alias("end_of")).agg(F.max("place").alias("end")))
    weights = materialise(
        weights.join(ends, F.col("of").eqNullSafe(F.col("end_of")), "left")
        .select("of", "weight", "repetition", F.coalesce("end", F.lit(-1.0)).alias("end")),
        scratch_path(spark, "weights"))

    whole = F.floor("repetition").cast("int")
    copies = F.sequence(F.lit(0), whole - 1 + (F.col("place") <= F.col("end")).cast("int"))
    again = F.when(F.col("copy") < whole, _unit("place", "copy")).otherwise(F.col("place"))
    blocks = F.lit(max(1, round((budget or 1) / BLOCK_TOKENS)))
    added = {"mix_copy": F.col("copy"),
             "mix_block": F.least(F.floor((F.col("copy") + again) / F.col("repetition") * blocks), blocks - 1),
             "mix_order": F.xxhash64("place", "copy"),
             "mix_tokens": F.col("tokens"), "mix_weight": F.col("weight")}
    return (rows.join(weights, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copy", F.explode(copies))
            .select(*(F.col("row")[c].alias(c) for c in documents.columns if c not in added),
                    *(value.alias(name) for name, value in added.items())))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of the corpus: which document comes where, how often."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).drop("text", "lang", "n_chars")
