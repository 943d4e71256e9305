"""Mix data sources according to target weights that change during training.

A source's schedule linearly interpolates its weights at evenly spaced points in training. The
schedule's integral determines how many words the source contributes, and its cumulative integral
determines how many are consumed by each point. Each source's documents are shuffled into a stream
that repeats as needed. Inverting the cumulative integral places each document in training, and a
range sort on that value interleaves the sources.

No step collects a source into a single task, and there is no limit on the number of sources.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    element_at,
    exists,
    explode,
    get,
    greatest,
    isnan,
    least,
    lit,
    raise_error,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from siteops.functions.columns import quoted
from siteops.llm.frames import (
    salted_left_join,
    materialize_and_cleanup,
    row_as_struct,
    text_or_empty,
    with_offsets,
)


def measure(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``source`` and word count (``size``) as input for ``Curriculum``."""
    word_count = regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return materialize_and_cleanup(
        docs.select(_fingerprint(docs), "source", word_count.alias("size"))
    )


def _fingerprint(docs: DataFrame) -> Column:
    metadata_json = to_json(
        struct(*(quoted(name) for name in docs.columns if name != "text"))
    )
    return struct("doc_id", xxhash64("text", metadata_json).alias("hash")).alias(
        "fingerprint"
    )


def assign_cyclic_schedules(sizes: DataFrame, cycle: list[list[float]]) -> DataFrame:
    """Assign schedules from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = materialize_and_cleanup(sizes.select("source").distinct())
    ranked = with_offsets(sources, [asc_nulls_last("source")], rank=lit(1))
    schedules = lit(cycle).cast("array<array<double>>")
    return ranked.select("source", schedules[col("rank") % len(cycle)].alias("weights"))


@dataclass(frozen=True)
class Curriculum:
    """A plan for ordering and repeating documents during training.

    ``rows`` has one row per document: its ``doc_id``, ``size``, ``source_size``, the source's
    ``target`` and the words ``taken``, including repeats. ``placements`` has one row per document
    occurrence: its training ``progress`` (0 to 1) and its word offset (``position``). The join key
    is ``row``.
    """

    rows: DataFrame
    placements: DataFrame

    @classmethod
    def plan(
        cls,
        sizes: DataFrame,
        schedules: DataFrame,
        share: float = 1.0,
        max_epochs: int = 3,
    ) -> "Curriculum":
        """Allocate ``share`` of all words across sources by their ``weights`` in ``schedules``.

        Each target is capped at ``max_epochs`` times the source's size, and the excess is
        redistributed by weight. Documents are never split, so a source misses its target by at most
        half a document. A null source is treated like any other, and sources without a schedule
        contribute nothing. Documents with no words are never selected, and duplicate rows count as
        separate documents.
        """
        sizes = sizes.withColumn("source", struct("source"))
        shuffle_order = ["source", xxhash64("fingerprint"), "fingerprint"]
        rows = with_offsets(sizes, shuffle_order, offset=col("size"), row=lit(1))
        sources = rows.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.min("offset").alias("source_offset")
        )
        integrals = schedules.select(
            struct("source").alias("source"), "weights", _cumulative_areas()
        )
        sources = materialize_and_cleanup(sources.join(integrals, "source", "left"))
        rows = salted_left_join(
            rows, _with_targets(sources, share, max_epochs), "source", spread_by="row"
        )

        # Include an occurrence only if the document's midpoint falls within the source's target.
        midpoint = col("offset") - col("source_offset") + col("size") / 2
        n_occurrences = ceil((col("target") - midpoint) / col("source_size"))
        rows = rows.withColumn(
            "uses", when(col("size") > 0, n_occurrences).otherwise(0)
        )
        occurrences = rows.filter(col("uses") > 0).withColumn(
            "epoch", explode(sequence(lit(0), col("uses") - 1))
        )
        target_fraction = (midpoint + col("epoch") * col("source_size")) / col("target")
        scheduled = _with_progress(occurrences, target_fraction).select(
            "row", "fingerprint", "size", "epoch", "progress"
        )
        placements = with_offsets(
            materialize_and_cleanup(scheduled),
            ["progress", "row", "epoch"],
            position=col("size"),
        )
        sampled_words = (col("uses") * col("size")).alias("taken")
        rows = rows.select(
            "row", "fingerprint.doc_id", "size", "source_size", "target", sampled_words
        )
        return cls(rows, placements)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the documents passed to ``measure`` in training order, one row per occurrence."""
        unique_docs = docs.select(
            _fingerprint(docs), row_as_struct(docs)
        ).dropDuplicates(["fingerprint"])
        scheduled = unique_docs.join(
            self.placements.select("fingerprint", "position"), "fingerprint"
        )
        return scheduled.orderBy("position").select("row.*")


def _cumulative_areas() -> Column:
    """Integrate the schedule up to each point. A single point is treated as a constant weight."""
    n_steps = greatest(size("weights") - 1, lit(1))
    is_invalid = (size("weights") == 0) | exists(
        "weights", lambda weight: weight.isNull() | isnan(weight) | (weight < 0)
    )

    def add_trapezoid(areas: Column, step: Column) -> Column:
        area = (_weight_at(step) + _weight_at(step + 1)) / (2 * n_steps)
        return array_append(areas, element_at(areas, -1) + area)

    areas = aggregate(sequence(lit(0), n_steps - 1), array(lit(0.0)), add_trapezoid)
    error = raise_error("a schedule needs at least one weight, and none may be below 0")
    return when(is_invalid, error).otherwise(areas).alias("areas")


def _weight_at(index: Column) -> Column:
    return get("weights", least(index, size("weights") - 1))


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add word targets by water-filling until uncapped sources absorb the remaining budget."""
    weight = coalesce(try_element_at("areas", lit(-1)), lit(0.0))
    max_words = col("source_size") * max_epochs
    scale, previous_n_capped = 0.0, None
    while True:
        is_capped = weight * scale > max_words
        remaining_budget, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size") * share
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if n_capped == previous_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * scale, max_words.cast("double"))
            )
        scale = max(scale, remaining_budget / uncapped_weight)
        previous_n_capped = n_capped


def _with_progress(occurrences: DataFrame, target_fraction: Column) -> DataFrame:
    """Add the training ``progress`` at which a source reaches ``target_fraction`` of its target."""
    n_steps = size("areas") - 1
    area = col("area")
    step = col("step")
    with_step = occurrences.withColumn(
        "area", target_fraction * element_at("areas", -1)
    ).withColumn(
        "step",
        size(F.filter("areas", lambda cumulative_area: cumulative_area < area)) - 1,
    )
    # The integral over a step is quadratic. This form of the root also handles a zero slope.
    remaining_area = (area - get("areas", step)) * n_steps
    start = _weight_at(step)
    slope = _weight_at(step + 1) - _weight_at(step)
    step_fraction = (
        2
        * remaining_area
        / (start + sqrt(greatest(start * start + 2 * slope * remaining_area, lit(0.0))))
    )
    return with_step.withColumn("progress", (step + step_fraction) / n_steps)
