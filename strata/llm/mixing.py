"""Mix document sources to target weights by Efraimidis-Spirakis sampling.

Every document draws an exponential key, divided by its quality weight, so better documents tend to
come first when a source is put in key order. A source whose target exceeds its size is first taken
whole, once per complete epoch; the rest of the target is filled from the front of the key order,
up to the document that brings the running total of words nearest to the target.

The running totals are taken over bins of the key range, which Spark sums before it shuffles. The bin in
which a source's target ends is divided into bins again, and only the keys of the last such bin are put
in order, so no task sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import WORD, stored
from strata.sources.tables import read_table

WEIGHTS = (3.0, 1.0, 2.0)  # by source in code-point order, repeating
TOTAL_SHARE = 1.5  # words to take, as a share of all words
MAX_EPOCHS = 2.0  # most times that a source may be repeated
BINS = 4096
DIVISIONS = 2  # times that the range of keys is divided into bins
PUNCTUATION_AND_DIGITS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789"


def word_count(text: Column) -> Column:
    """Words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plain_share(text: Column) -> Column:
    """A quality weight between 0.05 and 1: the share of characters that aren't punctuation or digits."""
    share = F.try_divide(F.length(F.translate(text, PUNCTUATION_AND_DIGITS, "")), F.length(text))
    return F.greatest(F.lit(0.05), F.coalesce(share, F.lit(0.05)))


def sampling_key(identity: Sequence[str], quality: Column) -> Column:
    """The document's place in its source: an exponential draw divided by the ``quality`` weight.

    The draw comes from a hash of the ``identity`` columns, so reruns agree.
    """
    draw = (F.shiftrightunsigned(F.xxhash64(*identity), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(draw) / quality


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Share out the words to take among sources, given one row (source, source_size) for each.

    Shares follow the weights. A source stops at ``max_epochs`` times its size, and what it can't
    take goes to the others by weight. Sources are filled in the order in which they reach that stop.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))  # windows over one row per source
    by_stop = Window.orderBy("_stop", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(F.lit(1))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = (totals.withColumn("_weight", weight)
            .withColumn("_most", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("_stop", F.col("_most") / F.col("_weight"))
            .withColumn("_wanted", F.sum("source_size").over(everything) * F.lit(float(total_share)))
            .withColumn("_later", F.sum("_weight").over(everything) - F.sum("_weight").over(by_stop))
            .withColumn("_full", F.sum("_most").over(by_stop) + F.col("_stop") * F.col("_later") <= F.col("_wanted")))
    left = F.first("_wanted").over(everything) - F.sum(F.when(F.col("_full"), F.col("_most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everything)
    target = F.when(F.col("_full"), F.col("_most")).otherwise(F.least("_most", left * F.col("_weight") / open_weight))
    return rows.withColumn("target", target).select("source", "source_size", "target")


def _cuts(keyed: DataFrame, **shares) -> DataFrame:
    """Per source: its size, target, complete epochs, and the last key taken in the partial epoch."""
    sizes = keyed.groupBy("source").agg(F.sum("_size").alias("source_size"), F.min("_key").alias("_low"), F.max("_key").alias("_high"))
    sizes = stored(sizes, "mix_sizes")
    targets = (source_targets(sizes.select("source", "source_size"), **shares)
               .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
               .withColumn("_rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    targets = stored(targets, "mix_targets")

    def of_source(df: DataFrame, facts: DataFrame) -> DataFrame:
        facts = facts.withColumnRenamed("source", "_s")
        return df.join(facts, df["source"].eqNullSafe(facts["_s"])).drop("_s")

    # the range of keys in which a source's target ends, the words before it, and the last key before it
    ends = of_source(sizes.select("source", "_low", "_high"), targets.select("source", "_rest")).withColumns({"_before": F.lit(0).cast("long"), "_last": F.lit(-1.0)})
    in_order = Window.partitionBy("source").orderBy("_bin")  # at most BINS rows a source
    for _ in range(DIVISIONS):
        place = F.floor(F.coalesce(F.try_divide(F.col("_key") - F.col("_low"), F.col("_high") - F.col("_low")), F.lit(0.0)) * BINS)
        bins = (of_source(keyed, ends).filter("_key between _low and _high")
                .groupBy("source", "_rest", "_before", "_last", place.alias("_bin")).agg(F.sum("_size").alias("_words"), F.min("_key").alias("_low"), F.max("_key").alias("_high"))
                .withColumn("_last", F.coalesce(F.lag("_high").over(in_order), "_last"))
                .withColumn("_before", F.col("_before") + F.sum("_words").over(in_order) - F.col("_words")))
        ends = stored(bins.filter((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("_words"))).drop("_bin", "_words"), "mix_ends")
    near = of_source(keyed, ends).filter("_key between _low and _high").groupBy("source", "_rest", "_before", "_last", "_key").agg(F.sum("_size").alias("_words"))
    upto = F.col("_before") + F.sum("_words").over(Window.partitionBy("source").orderBy("_key"))
    cut = (near.withColumn("_taken", upto - F.col("_words") / 2 <= F.col("_rest"))
           .groupBy("source", "_last").agg(F.max(F.when(F.col("_taken"), F.col("_key"))).alias("_key"))
           .select(F.col("source").alias("_s"), F.coalesce("_key", "_last").alias("cut")))
    # no range ends the target only where nothing is left to take
    return targets.join(cut, targets["source"].eqNullSafe(cut["_s"]), "left").drop("_s", "_rest").fillna(-1.0, ["cut"])


def mix_sources(docs: DataFrame, identity: Sequence[str] = ("doc_id", "text"), quality: Column | None = None,
                **shares) -> DataFrame:
    """Add to every document how often the mix takes it.

    ``docs`` needs ``text`` and ``source``; the result has only the columns of ``docs`` and ``size``
    (words), ``source_size``, ``target`` (of its source, in words) and ``copies``, which replace
    columns of those names; ``quality`` is a positive weight; ``_size``, ``_key`` and ``_source`` are reserved. Null sources form a
    source of their own, a null or empty text has no words, rows equal in ``identity`` are taken or
    left together, and an empty table gives an empty one. ``shares`` are the parameters of
    :func:`source_targets`.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    text = F.col("text")
    keyed = docs.withColumns({"_size": word_count(text), "_key": sampling_key(identity, plain_share(text) if quality is None else quality)})
    cuts = stored(_cuts(stored(keyed.select("source", "_size", "_key"), "mix_keys"), **shares)
                  .withColumnRenamed("source", "_source"), "mix_cuts")
    return (keyed.join(cuts, keyed["source"].eqNullSafe(cuts["_source"]))
            .withColumn("copies", (cuts["epochs"] + (F.col("_key") <= cuts["cut"]).cast("long")).cast("int"))
            .select(*[docs[c] for c in docs.columns], F.col("_size").alias("size"), "source_size", "target", "copies"))


def take_copies(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mix itself: each document as many times as it is taken."""
    return mixed.select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy")).drop("_copy")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the words that the mix takes of it."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text", "source"])
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
