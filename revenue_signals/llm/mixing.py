"""Mixing sources to target weights by systematic sampling.

Each source gets a target size from its weight. A document's expected number
of copies is its source's target over its source's size. Within a source the
expected copies are summed in a fixed order and one random offset is added;
a document is taken once for every integer that its stretch of the sum
crosses. So each source takes its expected number of documents to within
one, and because the order goes by size, also nearly its target in words. Where
few documents make that uneven, the offset decides: of a fixed number of offsets,
spread evenly from a random one, each source keeps that whose words come nearest.

Built-in functions only. No source is ranked as a whole: documents are
counted by source, size class and hash slot, and ranked within those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
_SLOT_ROWS = 1_000_000
_OFFSETS = 64


def word_count(text: Column) -> Column:
    """The number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in order of their names (by code point, null last) weigh as
    ``weights``, repeating, and share the sum of all sizes. No target exceeds
    ``most`` times its source's size; what lies above is shared out again by
    weight among the others until none is above.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # Sources reach their limit in order of limit over weight. The level at which the others share the rest is the first that the next source stays under.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    stays = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    shared = weighed.withColumn("level", level).withColumn("level", F.first(stays, ignorenulls=True).over(filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return shared.withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))).select("source", "source_size", "target")


def with_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", *, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """One row per document: key, size (words), source_size, target (both its source's), copies.

    ``copies`` is how often the mix takes the document, at most ``most``
    times. The same rows, parameters and seed give the same copies. Rows that
    agree in key, source and size may swap their copies between runs.
    """
    sized = stored(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")))
    slots = 1 + sized.count() // _SLOT_ROWS
    group = ["source", "class", "slot"]
    # One half of a source goes by rising size, the other by falling size: the offset's effect on the words taken cancels out.
    turn = F.when(F.pmod(F.xxhash64("id", F.lit(seed + 1)), F.lit(2)) == 0, 1).otherwise(-1)
    rows = sized.withColumn("turn", turn).withColumns({"class": (F.col("turn") * (F.floor(F.log1p("size") * 20) - 2000)).cast("int"), "slot": F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(slots))})
    counted = rows.groupBy(*group).agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    goals = targets(counted.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most).withColumnRenamed("source", "named")
    earlier = Window.partitionBy("source").orderBy("class", "slot").rowsBetween(Window.unboundedPreceding, -1)
    plan = counted.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(goals, F.col("source").eqNullSafe(F.col("named")))
    plan = plan.select(F.col("source").alias("named"), F.col("class").alias("c"), F.col("slot").alias("s"), "before", "source_size", "target")
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.col("turn") * F.col("size"), F.xxhash64("id", F.lit(seed)), "id")))
    last = F.col("before") + F.col("rank")
    placed = ranked.join(plan, F.col("source").eqNullSafe(F.col("named")) & (F.col("class") == F.col("c")) & (F.col("slot") == F.col("s")))
    placed = stored(placed.select("id", "source", "size", "source_size", "target", last.alias("last")))
    rate = F.col("target") / F.nullif("source_size", F.lit(0))

    def copies(offset: Column) -> Column:
        return F.coalesce(F.floor(F.col("last") * rate + offset) - F.floor((F.col("last") - 1) * rate + offset), F.lit(0))

    # Offsets are whole numbers of 65,536ths, so that sums with the rate 3 stay exact.
    offsets = [F.pmod(F.xxhash64("source", F.lit(seed)) + i * (65_536 // _OFFSETS), F.lit(65_536)) / 65_536 for i in range(_OFFSETS)]
    taken = placed.groupBy("source", "target").agg(*[F.sum(F.col("size") * copies(o)).alias(f"t{i}") for i, o in enumerate(offsets)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"t{i}") - F.col("target")).alias("miss"), F.lit(i).alias("i"), o.alias("offset")) for i, o in enumerate(offsets)]))
    chosen = taken.select(F.col("source").alias("named"), nearest["offset"].alias("offset"))
    return placed.join(chosen, F.col("source").eqNullSafe(F.col("named"))).select(
        F.col("id").alias(key), "size", "source_size", "target", copies(F.col("offset")).alias("copies"))


def mixed(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken, with their own columns only.

    Options are those of ``with_copies``. Documents are matched by key: rows
    with a null key are never taken, and rows that share a key share the
    copies of one of them.
    """
    copies = with_copies(docs, key, **options).where("copies > 0").groupBy(F.col(key).alias("_taken")).agg(F.max("copies").cast("int").alias("_copies"))
    names = docs.columns
    taken = docs.join(copies, F.col(key) == F.col("_taken")).withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies")))
    return taken.select(*names)
