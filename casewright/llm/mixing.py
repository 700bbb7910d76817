"""Mix sources to target weights with pivotal sampling (dependent rounding), using only DataFrame functions.

All documents in a source have the same sampling rate: the source's target divided by its size. The integer part of
the rate gives the guaranteed copies. For the fractional part, documents are paired and probability mass, measured in
words, is randomly transferred between them until one is rounded down or up (Deville and Tillé, 1998). This preserves
each document's expectation and the pair's total. The undecided document is paired with the next, and the last in each
group moves up a reduction tree. A source of any size therefore ends with one undecided document and misses its target
by at most half of that document's words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from casewright.llm.documents import null_safe_key
from casewright.llm.salting import salted_join
from casewright.operators.frames import union_by_name
from casewright.operators.keyed import broadcast_if_small
from casewright.operators.numbering import with_row_number
from casewright.plans.lineage import checkpoint_frame, checkpoint_with_metric

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Source mixing parameters.

    The mix targets ``share`` times the corpus word count, with at most ``max_copies`` copies of any document.
    ``fan_in`` is the average number of documents per node of the reduction tree.
    """

    share: float = 1.0
    max_copies: int = 3
    fan_in: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "A mix needs a share of 0 or more, at least one copy and a fan-in of at least 2."
            )


def _source_key() -> Column:
    return null_safe_key("source").alias("key")


def _document_key() -> Column:
    return struct("doc_id", "source", xxhash64("text").alias("text_hash"))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    sources = with_row_number(docs.select(_source_key()).distinct(), [], ["key"])
    weight = get(
        lit([float(value) for value in weights]),
        ((col("position") - 1) % len(weights)).cast("int"),
    )
    return sources.select("key.source", weight.alias("weight"))


def _with_word_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its cap."""
    cap = col("source_size") * config.max_copies
    weight = col("weight")
    is_capped, prev_num_capped = lit(False), None
    while True:
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return sources.withColumn(
                "target", when(is_capped, cap).otherwise(0).cast("double")
            )
        allocation = (
            lit(float(config.share * total_words - (capped_words or 0)))
            * weight
            / uncapped_weight
        )
        if prev_num_capped is not None and num_capped <= prev_num_capped:
            return sources.withColumn("target", least(allocation, cap.cast("double")))
        is_capped = allocation > cap
        prev_num_capped = num_capped


def _pivotal_step(state: Column, rival: Column) -> Column:
    """Run one pivotal sampling step between the undecided ``state.pivot`` and the next document, ``rival``."""
    pivot = state.pivot
    total_mass = pivot.mass + rival.mass
    max_mass = least(total_mass, pivot.words)
    min_mass = greatest(total_mass - rival.words, lit(0.0))
    # Move the pivot's mass to its upper or lower bound, with probabilities that preserve its expectation.
    pivot_gains = rival.draw * (max_mass - min_mass) < pivot.mass - min_mass

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        recipient_rounded_up = struct(
            donor.withField("mass", total_mass - recipient.words).alias("pivot"),
            concat(state.filled, array(recipient.seat)).alias("filled"),
        )
        donor_rounded_down = struct(
            recipient.withField("mass", total_mass).alias("pivot"),
            state.filled.alias("filled"),
        )
        return when(total_mass >= recipient.words, recipient_rounded_up).otherwise(
            donor_rounded_down
        )

    return when(pivot_gains, transfer_mass(pivot, rival)).otherwise(
        transfer_mass(rival, pivot)
    )


def _sample_tree_level(
    undecided: DataFrame, level: int, config: MixConfig
) -> DataFrame:
    """Round all but one document in each node at this level of the reduction tree.

    ``filled`` is true if a document is rounded up, false if rounded down, and null if it moves to the next level.
    """
    num_nodes = ceil(col("entry.documents") / float(config.fan_in**level))
    doc_hash = xxhash64(lit(config.seed), lit(level), "entry.document")
    member = struct(xxhash64(doc_hash).alias("order"), "entry", "mass")
    sorted_members = sort_array(collect_list(member))
    groups = undecided.groupBy("entry.key", pmod(doc_hash, num_nodes)).agg(
        sorted_members.alias("members")
    )

    def to_sampling_unit(member: Column, index: Column) -> Column:
        words = (member.entry.size * member.entry.repeats).cast("double")
        draw = shiftrightunsigned(xxhash64(member.order), 11) / float(2**53)
        return struct(
            index.alias("seat"),
            words.alias("words"),
            member.mass.alias("mass"),
            draw.alias("draw"),
        )

    groups = groups.select(
        "members", transform("members", to_sampling_unit).alias("seats")
    )
    initial_state = struct(
        get("seats", 0).alias("pivot"), array().cast("array<int>").alias("filled")
    )
    state_type = "struct<pivot: struct<seat: int, words: double, mass: double, draw: double>, filled: array<int>>"
    final_state = aggregate(
        F.slice("seats", 2, size("seats")),
        initial_state.cast(state_type),
        _pivotal_step,
    )
    members = groups.select("members", final_state.alias("end")).select(
        "end", posexplode("members").alias("seat", "member")
    )
    is_rounded_up = when(
        col("seat") != col("end.pivot.seat"), array_contains("end.filled", col("seat"))
    )
    return members.select(
        "member.entry", "end.pivot.mass", is_rounded_up.alias("filled")
    )


def _compute_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per distinct ``document`` with its input row count (``repeats``) and the ``copies`` of each row."""
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("bigint")
    doc_sizes = docs.select(
        _source_key(), _document_key().alias("document"), word_count.alias("size")
    )
    doc_sizes = checkpoint_frame(
        doc_sizes.groupBy("key", "document", "size").agg(count("*").alias("repeats"))
    )

    valid_weight = when(
        (col("weight") > 0) & (col("weight") < float("inf")),
        col("weight").cast("double"),
    )
    weights = weights.groupBy(_source_key()).agg(F.max(valid_weight).alias("weight"))
    sources = doc_sizes.groupBy("key").agg(
        expr("sum(size * repeats) as source_size"), count("*").alias("documents")
    )
    sources = sources.join(weights, "key", "left").fillna({"weight": 0})
    sources, max_source_docs = checkpoint_with_metric(sources, F.max("documents"))
    entries = salted_join(
        doc_sizes, _with_word_targets(sources, config), "key", "document"
    )
    entries = entries.withColumn(
        "rate", when(col("size") > 0, expr("target / source_size")).otherwise(0.0)
    )

    undecided = entries.select(
        struct("*").alias("entry"), expr("rate % 1 * size * repeats").alias("mass")
    )
    decided_by_level = []
    while config.fan_in ** len(decided_by_level) < (max_source_docs or 0):
        level_result = checkpoint_frame(
            _sample_tree_level(undecided, len(decided_by_level) + 1, config)
        )
        decided_by_level.append(level_result.filter("filled is not null"))
        undecided = level_result.filter("filled is null")
    roots = undecided.withColumn(
        "filled", expr("2 * mass > entry.size * entry.repeats")
    )
    copies = when(col("filled"), ceil("entry.rate")).otherwise(floor("entry.rate"))
    return union_by_name([*decided_by_level, roots]).select(
        "entry.*", copies.cast("int").alias("copies")
    )


def build_mix_plan(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute each row's copy count so that per-source word counts follow ``weights`` (``source``, ``weight``).

    Returns one row per input row: ``doc_id``, ``size`` (word count), ``source_size``, ``target`` (the source's word
    target), ``taken`` (words across all copies), ``copies`` and ``source``. The result is deterministic for a given
    input and seed, regardless of partitioning.

    Null is treated as a separate source. A source without a positive, finite weight is not sampled, and one with
    several uses the largest. Null and blank texts have size 0 and are not sampled. Rows with the same id, source and
    text are rounded together and get the same copy count. Empty input returns an empty DataFrame.
    """
    copy_counts = _compute_copy_counts(docs, weights, config)
    return copy_counts.withColumn(
        "repeat", explode(sequence(lit(1), "repeats"))
    ).selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "copies",
        "document.source",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Resample rows according to ``build_mix_plan``, numbering each row's copies from 1 in the ``copy`` column."""
    copy_counts = (
        _compute_copy_counts(docs, weights, config)
        .filter("copies > 0")
        .select("document", "copies")
    )
    df = docs.select(struct("*").alias("row"), _document_key().alias("document"))
    df = df.join(broadcast_if_small(copy_counts), "document").selectExpr(
        "row", "explode(sequence(1, copies)) as copy"
    )
    return df.select(col("row").withField("copy", col("copy")).alias("row")).select(
        "row.*"
    )
