"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key scaled by its quality weight
(Efraimidis and Spirakis), so that sorting a source by key puts better
documents first more often. A source first repeats in full as many times as its
target allows; the rest of the target is filled in key order up to the word,
so the last document taken may be cut.

No source is sorted as a whole. Keys fall into a fixed number of bands, word
counts per band are summed, and only the band in which the target is reached is
looked at document by document. What comes out per source is one cut point,
which every document is compared with. Equal rows at the cut share what is left.

A NULL text has size 0 and is never taken. Sources that are NULL form one source.
The draw depends on the document's id and text alone, so reruns agree.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.quality_rules import rate
from cellar.llm.spans import SPACE, WORD
from cellar.session import materialize

BANDS = 1 << 16
STRETCH = 1 << 8


def word_count(text: Column) -> Column:
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACE), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], total_share: float,
                   most_repeats: float) -> DataFrame:
    """Target words per source, from (source, source_size) rows: one row per source.

    Sources take ``weights`` in turn, ordered by name with NULL last, and share
    ``total_share`` times all words by weight. None exceeds ``most_repeats``
    times its size; what it leaves is shared out again among the others.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    cap = F.col("cap")
    weighed = sizes.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))).withColumn(
        "cap", most_repeats * F.col("source_size"))
    # Sources fill up in the order of cap per weight. ``level`` is what one unit of
    # weight gets if all sources before this one are full and no other is.
    order = Window.orderBy(cap / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = total_share * F.sum("source_size").over(everything)
    levels = weighed.withColumn("level", (total - filled) / open_weight)
    # It rises while full sources leave something over and falls afterwards.
    return levels.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", F.least(cap, F.col("level") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: list[float], total_share: float = 1.5, most_repeats: float = 2.0,
        quality: Column | None = None, n_words: Column | None = None, seed: int = 7, text: str = "text", into: str = "mix") -> DataFrame:
    """``docs`` with a struct of its size in words, its source's size and target, and the words taken from it.

    ``quality`` is a positive weight per document; better documents are more
    likely to be in the part of a source that is taken once more than the rest.
    ``n_words`` is each text's number of words if it is known already.
    An existing column named ``into`` is replaced; all others stay as they are.
    """
    number = F.xxhash64("doc_id", text, F.lit(seed))
    uniform = (F.pmod(number, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    weight = F.greatest(F.coalesce(quality if quality is not None else F.lit(1.0), F.lit(1.0)), F.lit(1e-3))
    # 1 - exp(-key) keeps the order of the exponential keys and lies between 0 and 1.
    keyed = docs.withColumns({
        "__size": word_count(F.col(text)) if n_words is None else n_words, "__key": 1 - F.pow(uniform, 1 / weight), "__number": number})
    slim = materialize(keyed.select("source", F.col("__size").alias("size"), "__key", "__number"))
    band = F.floor(F.col("__key") * BANDS).cast("int")
    by_band = slim.groupBy("source", band.alias("band")).agg(F.sum("size").alias("n"))
    sizes = by_band.groupBy("source").agg(F.sum("n").alias("source_size"))
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = materialize(source_targets(sizes, weights, total_share, most_repeats).withColumn(
        "repeats", repeats.cast("long")).withColumn(
        "rest", F.round(F.col("target") - F.col("repeats") * F.col("source_size")).cast("long")))

    def reached(sums: DataFrame, order: list[str], before: Column) -> DataFrame:
        """The row of each source in which the running sum passes ``rest``."""
        run = F.sum("n").over(Window.partitionBy("source").orderBy(*order)) + before
        return sums.withColumn("upto", run).where(
            (F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("n") <= F.col("rest")))

    same_source = F.col("a.source").eqNullSafe(F.col("b.source"))
    # Stretches of bands are summed up first, then the bands of the one stretch that counts.
    stretch = F.floor(F.col("band") / STRETCH)
    stretches = by_band.groupBy("source", stretch.alias("stretch")).agg(F.sum("n").alias("n"))
    cut_stretch = reached(
        stretches.alias("a").join(plan.alias("b"), same_source).select("a.*", "b.rest"),
        ["stretch"], F.lit(0)).select("source", "stretch", "rest", (F.col("upto") - F.col("n")).alias("before"))
    cut_band = reached(
        by_band.withColumn("stretch", stretch).alias("a").join(
            cut_stretch.alias("b"), same_source & (F.col("a.stretch") == F.col("b.stretch")))
        .select("a.source", "a.band", "a.n", "b.rest", "b.before"),
        ["band"], F.col("before")).select("source", "band", "rest", (F.col("upto") - F.col("n")).alias("before"))
    inside = (slim.withColumn("band", band).alias("a")
              .join(cut_band.alias("b"), same_source & (F.col("a.band") == F.col("b.band")))
              .groupBy("a.source", "b.rest", "b.before", "a.__key", "a.__number")
              .agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("rows")))
    cuts = reached(inside, ["__key", "__number"], F.col("before")).select(
        "source", F.col("__key").alias("cut_key"), F.col("__number").alias("cut_number"),
        F.floor((F.col("rest") - (F.col("upto") - F.col("n"))) / F.col("rows")).alias("cut_words"))
    plan = materialize(plan.alias("a").join(cuts.alias("b"), same_source, "left").select(
        "a.*", "cut_key", "cut_number", "cut_words"))

    size, place = F.col("a.__size"), F.struct("a.__key", "a.__number")
    cut = F.struct("b.cut_key", "b.cut_number")
    once_more = (F.when(F.col("b.cut_key").isNull(), F.when(F.col("b.rest") > 0, size).otherwise(0))
                 .when(place < cut, size).when(place == cut, F.col("b.cut_words")).otherwise(0))
    return keyed.alias("a").join(plan.alias("b"), same_source, "left").select(
        *[F.col(f"a.`{c}`") for c in docs.columns if c != into],
        F.struct(size.alias("size"), "b.source_size", "b.target",
                 (F.col("b.repeats") * size + once_more).cast("long").alias("taken")).alias(into))


def copies(mixed: DataFrame, text: str = "text", mix: str = "mix") -> DataFrame:
    """One row per copy that the mix takes: whole texts, and the start of a text that was cut."""
    size, taken = F.col(mix)["size"], F.col(mix)["taken"]
    whole = F.when(size > 0, F.floor(taken / size)).otherwise(0).cast("int")
    left = F.when(size > 0, taken % size).otherwise(0).cast("int")
    # Each word keeps the space before it, so a cut text keeps its lines.
    words = F.regexp_extract_all(text, F.lit(f"(?:{SPACE})?{WORD}"), F.lit(0))
    texts = F.concat(F.array_repeat(F.col(text), whole), F.when(
        left > 0, F.array(F.array_join(F.slice(words, 1, left), ""))).otherwise(F.array().cast("array<string>")))
    return mixed.withColumn(text, F.explode(texts))


def mix_report(spark, source_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "source", "text")
    mixed = mix(rate(docs), [5, 2, 1], quality=F.col("rating.quality"), n_words=F.col("rating.n_words"))
    return mixed.select("doc_id", "mix.*", "source", "rating.quality")
