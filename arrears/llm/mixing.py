"""Mixing sources to target word counts by entropy balancing.

Every document gets a rate, the expected number of times the mix takes it. Of all rates that give each
source its target, the solver takes those nearest to 1 in relative entropy, each document weighed by the
root of its length. The convex dual has one variable a source; its solution tilts the rates exponentially:
``rate = min(most, exp(tilt * sqrt(size / mean size)))``. Newton steps find the tilts, each one pass over
the histogram of document sizes per source. The rates are then rounded into whole copies by systematic
rounding along descending size, so that the rounding errors of neighbours cancel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.llm.tables import SPACED_WORD, documents
from arrears.session import stored

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No document, and so no source, is taken more often than this.
MOST_COPIES = 3
#: Rates are kept in whole millionths, so that later sums are exact and reruns agree.
UNIT = 1_000_000
#: Starting points tried for the systematic rounding of each source.
OFFSETS = 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_no, source_size, target`` from rows of ``source, size``.

    Targets share the total size by weight, sources in code-point order with null last. A target stops at
    ``most`` times its source's size, and the excess is shared again by weight. Sorted by capacity per unit
    of weight, the sources that stop are a prefix, so one pass over the source table finds the final share.
    """
    n = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("source_no"), F.lit(len(weights))).cast("int") + 1)
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("source_no", n).withColumn("weight", weight)
    table = table.withColumn("most", (F.col("source_size") * most).cast("double"))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fullest = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(fullest), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fullest), F.lit(0.0))
    table = table.withColumn("share", left / weight_left)
    # The share per weight grows while sources that stop are set aside, and falls from then on.
    target = F.least(F.col("most"), F.max("share").over(everything) * F.col("weight"))
    return table.select("source", "source_no", "source_size", target.alias("target"))


def _rate(most: int) -> Column:
    return F.least(F.lit(float(most)), F.exp(F.least(F.col("tilt") * F.col("length"), F.lit(50.0))))


def balanced_tilts(histogram: DataFrame, most: int = MOST_COPIES, tolerance: float = 1e-6, max_steps: int = 40) -> DataFrame:
    """``source_no, tilt`` that meet the targets, from rows of ``source_no, size, n, length, target, source_size``.

    Newton's method on the dual, all sources at once; a step that leaves the known bracket of a source is
    replaced by its middle. One number a step reaches the driver: the largest relative gap.
    """
    start = F.log(F.greatest(F.col("target"), F.lit(1e-9)) / F.col("source_size"))
    state = histogram.groupBy("source_no").agg(F.first(start).alias("tilt")).withColumns({"low": F.lit(-1e6), "high": F.lit(1e6)})
    state = stored(state)
    words = F.col("n") * F.col("size") * _rate(most)
    slope = F.when(_rate(most) < most, words * F.col("length")).otherwise(0.0)
    for _ in range(max_steps):
        passed = histogram.join(state, "source_no").groupBy("source_no", "tilt", "low", "high", "target").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        gap = F.col("target") - F.col("words")
        passed = passed.withColumns({"low": F.when(gap > 0, F.col("tilt")).otherwise(F.col("low")), "high": F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))})
        newton = F.col("tilt") + F.try_divide(gap, F.col("slope"))
        near = (F.abs(gap) <= tolerance * F.col("target")) | (F.col("high") - F.col("low") < 1e-12)
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        middle = F.when(F.col("high") > 1e5, 2 * F.abs(F.col("tilt")) + 1).when(F.col("low") < -1e5, -2 * F.abs(F.col("tilt")) - 1).otherwise((F.col("low") + F.col("high")) / 2)
        state = stored(passed.select("source_no", F.when(near, F.col("tilt")).when(inside, newton).otherwise(middle).alias("tilt"), "low", "high", near.alias("near")))
        if not state.filter("not near").head(1):
            break
        state = state.drop("near")
    return state.select("source_no", "tilt")


def mix_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: ``id, source, size`` with ``rows, source_size, target, copies``.

    ``docs`` has the columns ``id, source, size``. Rows equal in all three are decided together, as one
    document of their joint size; ``rows`` counts them. Documents of size 0 cannot help a target and are
    taken once. Null ids and sources are values like any other; an empty table gives an empty result.
    """
    rows = docs.groupBy("id", "source", "size").agg(F.count("*").alias("rows"))
    rows = stored(rows.withColumns({"joint": F.col("size") * F.col("rows"), "salt": F.pmod(F.xxhash64("id"), F.lit(64))}))
    sources = stored(source_targets(rows.select("source", F.col("joint").alias("size")), weights, most))
    rows = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).drop(sources["source"])

    cells = stored(rows.filter("joint > 0").groupBy("source_no", "joint", "salt", "source_size", "target").agg(F.count("*").alias("n")))
    classes = cells.groupBy("source_no", F.col("joint").alias("size"), "source_size", "target").agg(F.sum("n").alias("n"))
    documents_of_source = classes.groupBy("source_no").agg(F.sum("n").alias("source_n"))
    classes = stored(classes.join(documents_of_source, "source_no").withColumn("length", F.sqrt(F.col("size") * F.col("source_n") / F.col("source_size"))))

    # Rates in millionths, and the sum of the rates of all larger documents of the source.
    full = F.col("target") >= F.col("source_size") * most * (1 - 1e-9)
    tilts = balanced_tilts(classes.filter(~full), most)
    larger = Window.partitionBy("source_no").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    rated = (
        classes.join(tilts, "source_no", "left")
        .withColumn("rate", F.when(F.col("tilt").isNull(), F.lit(most * UNIT)).otherwise(F.round(_rate(most) * UNIT)).cast("long"))
        .select("source_no", F.col("size").alias("joint"), "rate", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(larger), F.lit(0)).alias("before"))
    )
    # A class of equal sizes is numbered through salted cells, so that a frequent size is no single task.
    earlier = Window.partitionBy("source_no", "joint").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    numbered = cells.select("source_no", "joint", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("cell_first")).join(rated, ["source_no", "joint"])
    in_cell = Window.partitionBy("source_no", "joint", "salt").orderBy("id", "size")
    start = F.col("before") + F.col("rate") * (F.col("cell_first") + F.row_number().over(in_cell) - 1)
    placed = stored(rows.join(numbered, ["source_no", "joint", "salt"], "left").withColumn("start", start).drop("before", "cell_first", "salt"))

    def copies(offset) -> Column:
        return F.floor((F.col("start") + F.col("rate") + offset) / UNIT) - F.floor((F.col("start") + offset) / UNIT)

    offsets = [k * UNIT // OFFSETS for k in range(OFFSETS)]
    taken = placed.filter("joint > 0").groupBy("source_no", "target").agg(*[F.sum(copies(F.lit(o)) * F.col("joint")).alias(f"words_{o}") for o in offsets])
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"words_{o}") - F.col("target")).alias("gap"), F.lit(o).alias("offset")) for o in offsets]))
    chosen = taken.select("source_no", best["offset"].alias("offset"))
    decided = placed.join(chosen, "source_no", "left").withColumn("copies", F.when(F.col("joint") > 0, copies(F.col("offset"))).otherwise(1).cast("int"))
    return decided.select("id", "source", "size", "rows", "source_size", "target", "copies")


def word_count(text: str = "text") -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def mix_documents(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it (see ``mix_copies``)."""
    keyed = docs.select(F.struct("*").alias("doc"), F.col(id_column).alias("id"), F.col(source_column).alias("source"), F.col(text_column).alias("text"))
    keyed = keyed.withColumn("size", word_count()).drop("text")
    decided = mix_copies(keyed.select("id", "source", "size")).filter("copies > 0")
    decided = decided.select(F.col("id").alias("its_id"), F.col("source").alias("its_source"), F.col("size").alias("its_size"), "copies")
    mixed = keyed.join(decided, F.expr("id <=> its_id and source <=> its_source and size = its_size"))
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: its words, its source's words and target, and the words the mix takes of it."""
    sizes = documents(spark, folder).select(F.col("doc_id").alias("id"), "source", word_count().alias("size"))
    mixed = mix_copies(sizes)
    one_each = F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))
    return mixed.withColumn("row", one_each).select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
