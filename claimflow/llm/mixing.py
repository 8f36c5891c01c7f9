"""Mixing the documents of several sources to target weights, without a sort.

Every document has a place on a line of 2**24 slots by a hash. The words of each
source are summed over 4,096 stretches of that line, and again over the slots of
the one stretch in which its budget ends. Documents before that place are taken
once more than the others. A larger budget always takes all that a smaller one does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import on_columns, settled

STRETCHES = 4096
#: More sources than this are joined by a shuffle instead of being sent to every executor.
BROADCAST_SOURCES = 50_000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _targets(words: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Per source its words and target: as much as its weight asks for, up to ``most`` times its words.

    What sources at their limit leave over is shared by the others. Taken in the
    order in which sources reach their limit, the common level per unit of weight
    is the highest that any of them sees. One row per source.
    """
    in_turn = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("turn") % len(weights) + 1).cast("int"))
    by_name = Window.partitionBy(F.lit(1)).orderBy(F.asc_nulls_last("source"))
    filling = Window.partitionBy(F.lit(1)).orderBy("full_at", F.asc_nulls_last("source"))
    all_rows = Window.partitionBy(F.lit(1))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    return (words.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("turn", F.row_number().over(by_name) - 1).withColumn("weight", in_turn)
            .withColumn("limit", (most * F.col("source_size")).cast("double"))
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("sharing", F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("level", F.max(F.col("left") / F.col("sharing")).over(all_rows))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _budget_end(words: DataFrame, budgets: DataFrame, slot: Column) -> DataFrame:
    """Per source the ``slot`` in which its ``budget`` of words ends, and the budget left there."""
    line = Window.partitionBy("source").orderBy("slot")
    return (words.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("n"))
            .withColumn("upto", F.sum("n").over(line)).join(budgets, F.expr("source <=> of"))
            .where("upto - n <= budget AND budget < upto")
            .select("of", "slot", (F.col("budget") - F.col("upto") + F.col("n")).alias("budget"), "n"))


def mix_to_weights(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """``docs`` with size, source_size, target and taken, all counted in words.

    Sources in the order of their names, a null one last, have the ``weights`` in
    turn and share as many words as there are. ``taken`` is the document's size
    times the number of times that the mix takes it, from 0 to ``most``. A null
    text has size 0. Rows that agree in doc_id and text are taken alike. Existing
    columns of these names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "taken", "place")
    place = F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(STRETCHES**2))
    words = settled(docs.select("source", word_count().alias("size"), place.alias("place")).where("size > 0"))
    targets = _targets(docs.select("source", F.lit(0).cast("long").alias("size")).distinct().union(words.select("source", "size")), weights, most)
    rounds = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(most))).otherwise(0)
    targets = settled(targets.withColumn("rounds", rounds).withColumn("budget", F.col("target") - F.col("rounds") * F.col("source_size")))

    budgets = targets.select(F.col("source").alias("of"), "budget")
    stretch = _budget_end(words, budgets, F.floor(F.col("place") / STRETCHES)).withColumnRenamed("slot", "stretch").drop("n")
    inside = (words.join(_hinted(stretch.select("of", "stretch")), F.expr("source <=> of AND floor(place / 4096) = stretch"))
              .select("source", "place", "size"))
    end = _budget_end(inside, stretch.select("of", "budget"), F.col("place"))
    ends = end.select("of", (F.col("slot") + (F.col("budget") * 2 >= F.col("n")).cast("int")).alias("end"))
    plan = settled(targets.join(ends, F.expr("source <=> of"), "left")
                   .select(F.col("source").alias("of"), "source_size", "target", "rounds", F.coalesce("end", F.lit(0)).alias("end")))
    times = F.least(F.col("rounds") + (place < F.col("end")).cast("int"), F.lit(most))
    return (docs.withColumn("size", word_count()).join(_hinted(plan), F.expr("source <=> of"))
            .withColumn("taken", F.col("size") * times).select(*docs.columns, "size", "source_size", "target", "taken"))


def _hinted(sources: DataFrame) -> DataFrame:
    """One row per source, broadcast where there are few enough."""
    return F.broadcast(sources) if sources.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES else sources


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``."""

    def taken(seen: DataFrame) -> DataFrame:
        times = (F.col("taken") / F.col("size")).cast("int")
        return mix_to_weights(seen, weights, most).where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), times)))

    return on_columns(docs, ("doc_id", "source", "text"), taken)
