"""Mixing sources to target weights by entropy balancing.

Each source gets a token target. Among all ways to repeat or leave out its documents that
meet the target, the one closest in relative entropy to "every document once" tilts the
rates exponentially: rate = min(cap, exp(dual * tokens)), with one dual value per source.
The duals maximise a concave function; Newton iterations find them, each one aggregate
over the table of (source, document length) counts. The rates are then rounded to whole
copies along a running total, so that a source's error stays below one long document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.positions import with_position
from ordermill.llm.texts import word_count

UNIT = 1_000_000  # rates are rounded to millionths, so running totals are exact integers
PHASES = 32       # starting points tried for the running total of a source


def water_level_targets(sources: DataFrame, cap: float) -> DataFrame:
    """Add `target`: all tokens shared out by `weight`, at most `cap` times a source's own
    `tokens`; what exceeds that is shared among the others by weight, until none exceeds."""
    limit = F.col("tokens") * F.lit(float(cap))
    total, weights = sources.agg(F.sum("tokens"), F.sum("weight")).first()
    level, last = (total or 0) / (weights or 1), -1.0
    while level > last:
        full = limit <= F.col("weight") * F.lit(level)
        capped, free = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        level, last = ((total - (capped or 0.0)) / free if free else level), level
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def balance(cells: DataFrame, sources: DataFrame, cap: float, tolerance: float, max_iterations: int) -> DataFrame:
    """The dual value of each source, by Newton steps on the logarithm of the mixed tokens.

    A step that leaves the interval known to hold the solution is replaced by its middle.
    Sums are decimal, so that the result does not depend on the order of rows.
    """
    top = math.log(cap)
    ratio = F.coalesce(F.try_divide("target", "tokens"), F.lit(1.0))  # 1: a source without words
    squares = cells.groupBy("source_no").agg(F.sum((F.col("size") * F.col("size") * F.col("n")).cast("decimal(38,0)")).alias("squares"))
    state = (
        sources.join(squares, "source_no")
        .withColumn("low", F.least(F.lit(0.0), F.ln(ratio)))
        .withColumn("high", F.when(ratio > 1, top).otherwise(0.0))
        .withColumn("first_step", F.ln(ratio) * F.try_divide(F.col("tokens"), F.col("squares").cast("double")))
        .withColumn("dual", F.when(ratio >= cap, top).otherwise(F.coalesce("first_step", F.lit(0.0))))
        .select("source_no", "target", "low", "high", "dual")
        .checkpoint()
    )
    for _ in range(max_iterations):
        tilt = F.col("dual") * F.col("size")
        mixed = F.col("n") * F.col("size") * F.when(tilt >= top, float(cap)).otherwise(F.exp(tilt))
        got = (
            cells.join(state.select("source_no", "dual"), "source_no").groupBy("source_no").agg(
                F.sum(mixed.cast("decimal(38,9)")).cast("double").alias("got"),
                F.sum(F.when(tilt < top, mixed * F.col("size")).cast("decimal(38,9)")).cast("double").alias("slope"),
            )
        )
        off = F.abs(F.col("got") - F.col("target")) > tolerance * F.col("target")
        step = F.col("dual") - F.ln(F.try_divide("got", "target")) * F.try_divide("got", "slope")
        low = F.when(F.col("got") < F.col("target"), F.col("dual")).otherwise(F.col("low"))
        high = F.when(F.col("got") < F.col("target"), F.col("high")).otherwise(F.col("dual"))
        inside = (F.col("got") > 0) & (F.col("slope") > 0) & (step > low) & (step < high)
        state = (
            state.join(got, "source_no")
            .select(
                "source_no", "target", low.alias("low"), high.alias("high"),
                F.when(~off, F.col("dual")).when(inside, step).otherwise((low + high) / 2).alias("dual"),
                off.alias("off"),
            )
            .checkpoint()
        )
        if not state.where("off").head(1):
            break
    return state.select("source_no", "dual")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = (1, 2, 3),
    cap: int = 3,
    tolerance: float = 1e-6,
    max_iterations: int = 60,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How many copies of each document the mix takes.

    Sources in code-point order, a missing source last, weigh `weights` in turn and share
    as many words as the corpus holds; no source gets more than `cap` times its own. A
    null text has no words and an empty document is taken once, adding nothing. Repeated
    rows are mixed as separate documents, and reruns give the same copies. Of the other
    input columns only those in `keep` are read, and handed through. An empty table gives
    an empty result.

    Columns: doc_id, size, source_size, target, taken, source, copies, then `keep`.
    """
    sized = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), *keep
    ).checkpoint()
    by_source = F.col("source").asc_nulls_last()
    placed = with_position(sized, [by_source, F.col("size"), F.xxhash64("doc_id"), F.col("doc_id")], "position")
    counts = placed.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("first"))
    counts = counts.checkpoint()

    turn = ((F.col("source_no") - 1) % len(weights) + 1).cast("int")
    sources = with_position(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("tokens")), [by_source], "source_no")
    sources = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).checkpoint()
    sources = water_level_targets(sources, cap).checkpoint()

    names = sources.select(F.col("source").alias("name"), "source_no")
    cells = counts.join(names, F.col("source").eqNullSafe(F.col("name"))).drop("name").checkpoint()
    duals = balance(cells, sources, cap, tolerance, max_iterations)

    tilt = F.col("dual") * F.col("size")
    rate = F.when(tilt >= math.log(cap), float(cap)).otherwise(F.exp(tilt))
    # A source has one row per distinct document length here, however many documents it has.
    shorter = Window.partitionBy("source_no").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rated = (
        cells.join(duals, "source_no")
        .withColumn("rate", F.round(rate * UNIT).cast("long"))
        .withColumn("before", F.coalesce(F.sum(F.col("rate") * F.col("n")).over(shorter), F.lit(0)))
        .checkpoint()
    )

    def whole(units, phase):
        return F.call_function("div", units + phase, F.lit(UNIT))

    def copies(start, length, phase):
        return whole(start + length, phase) - whole(start, phase)

    phases = [F.lit(UNIT * i // PHASES) for i in range(PHASES)]
    tries = rated.groupBy("source_no").agg(
        *[F.sum(F.col("size") * copies(F.col("before"), F.col("n") * F.col("rate"), p)).alias(f"p{i}") for i, p in enumerate(phases)]
    )
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"p{i}") - F.col("target")), p.alias("phase")) for i, p in enumerate(phases)]))
    chosen = sources.join(tries, "source_no").select(
        "source_no", F.col("tokens").alias("source_size"), "target", nearest["phase"].alias("phase")
    )
    plan = rated.join(chosen, "source_no").select(
        F.col("source").alias("name"), F.col("size").alias("length"), "first", "rate", "before", "phase", "source_size", "target"
    )
    start = F.col("before") + (F.col("position") - F.col("first")) * F.col("rate")
    return (
        placed.join(plan, F.col("source").eqNullSafe(F.col("name")) & (F.col("size") == F.col("length")))
        .withColumn("copies", copies(start, F.col("rate"), F.col("phase")))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies", *keep)
    )
