"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every source gets a budget of words. Whole epochs of the source come first;
what is left of the budget is filled with documents drawn without replacement.
A document's key is an exponential variable divided by its quality weight. The
documents with the smallest keys are taken, as many as the budget holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import saved, word_count
from tessera.sources.tables import read_table

#: Key bins of a source. One bin of it is sorted, whatever the size of the source.
_BINS = 65536


def cyclic_weights(sources: list[str | None], cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> dict[str | None, float]:
    """Weights that repeat over the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def target_words(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, most: float = 3.0) -> dict[str | None, float]:
    """Share ``total`` by weight; no source gets more than ``most`` times its size.

    What a source can't take is shared by weight among the others, again and
    again until no target is too high. A source without weight gets nothing.
    """
    targets: dict[str | None, float] = {s: 0.0 for s in sizes}
    open_ = {s for s in sizes if weights.get(s, 0) > 0}
    left = float(total)
    while open_:
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / weight > most * sizes[s]}
        for s in full or open_:
            targets[s] = most * sizes[s] if full else left * weights[s] / weight
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def letter_share(text: Column) -> Column:
    """Quality weight of a text: the share of its characters that are letters, a tenth at least."""
    letters = F.length(text) - F.length(F.regexp_replace(text, r"\p{L}+", ""))
    return F.greatest(F.lit(0.1), F.coalesce(letters / F.greatest(F.length(text), F.lit(1)), F.lit(0.1)))


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    quality: Column | None = None,
    most: float = 3.0,
    seed: int = 11,
) -> DataFrame:
    """How many words of each document the mixture takes.

    Returns ``id_col``, ``source_col``, ``size``, ``source_size``, ``target``,
    ``epochs`` (times the whole document is taken) and ``taken`` (words, repeats
    counted). ``weights`` names every source; left out, sources weigh 5, 2, 1 in
    turn. Null is a source of its own. Null and empty texts have size zero and
    are taken once for each full epoch. Keys depend on the id, the size and the
    seed alone, so reruns agree.

    The sources and their sizes, one row each, are read on the driver, as are
    the weights that a user states for them.
    """
    size = word_count(F.col(text_col))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), size), F.lit(2**52)) + 0.5) / 2.0**52
    weight = letter_share(F.col(text_col)) if quality is None else quality
    rows = saved(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), (-F.log(uniform) / weight).alias("key")),
        "mixture",
    )
    spark = docs.sparkSession
    totals = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sizes = {r["source"]: r["size"] for r in totals}
    targets = target_words(sizes, cyclic_weights(list(sizes)) if weights is None else weights, sum(sizes.values()), most)
    plan = F.broadcast(spark.createDataFrame(
        [(s, n, targets[s], int(targets[s] // n) if n else 0, targets[s] % n if n else 0.0) for s, n in sizes.items()],
        "source string, source_size long, target double, full int, budget double",
    ))

    # Find the bin in which a source's budget runs out, then sort that bin alone.
    binned = rows.join(plan, rows["source"].eqNullSafe(plan["source"])).drop(plan["source"]).withColumn(
        "bin", F.floor(F.lit(_BINS) * F.col("key") / (1 + F.col("key"))).cast("int")
    )
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        binned.groupBy("source", "bin", "budget").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .where("before <= budget and before + words > budget")
        .select(F.col("source").alias("end_source"), F.col("bin").alias("end_bin"), "before")
    )
    placed = binned.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("end_source")), "left")
    running = Window.partitionBy("source").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    last = placed.where("bin = end_bin").withColumn("through", F.col("before") + F.sum("size").over(running))
    last = last.withColumn("drawn", F.col("through") <= F.col("budget")).drop("through")
    rest = placed.where("end_bin is null or bin != end_bin").withColumn("drawn", F.coalesce(F.col("bin") < F.col("end_bin"), F.lit(False)))
    drawn = rest.unionByName(last)

    # One more document closes the gap that is left, if one comes nearer to the budget than none.
    gaps = last.groupBy("source").agg((F.max("budget") - F.max("before") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("gap"))
    closing = F.broadcast(
        drawn.where("not drawn").join(F.broadcast(gaps.withColumnRenamed("source", "gap_source")), F.col("source").eqNullSafe(F.col("gap_source")))
        .where("abs(size - gap) < gap").groupBy("source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "key", "id")).alias("closing"))
        .select(F.col("source").alias("closing_source"), "closing.key", "closing.id").toDF("closing_source", "closing_key", "closing_id")
    )
    drawn = drawn.join(
        closing, F.col("source").eqNullSafe(F.col("closing_source")) & (F.col("key") == F.col("closing_key")) & F.col("id").eqNullSafe(F.col("closing_id")), "left"
    ).withColumn("drawn", F.col("drawn") | F.col("closing_key").isNotNull())
    epochs = F.col("full") + F.col("drawn").cast("int")
    return drawn.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        epochs.alias("epochs"), (epochs * F.col("size")).alias("taken"),
    )


def document_mixture(spark: SparkSession, base: str) -> DataFrame:
    """Mix all documents to weights of 5, 2 and 1 in turn, as many words as there are."""
    return mix_sources(read_table(spark, base, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")


def repeat_by_epochs(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``docs`` as the mixture takes them: a row for each epoch of a document, none for those left out."""
    mixed = mix_sources(docs)
    # Rows that repeat an id have to share its epochs, so each gets their mean, rounded.
    # An epoch count of zero has to go here: a sequence from 1 to 0 counts down and has two elements.
    epochs = mixed.groupBy("doc_id").agg(F.round(F.avg("epochs")).cast("int").alias("epochs")).where("epochs > 0")
    return (
        docs.join(epochs.withColumnRenamed("doc_id", "mixed_id"), F.col("doc_id").eqNullSafe(F.col("mixed_id")))
        .select(*docs.columns, F.explode(F.expr("sequence(1, epochs)")).alias("mixed_epoch"))
        .drop("mixed_epoch")
    )
