"""Score document toxicity with a weighted lexicon.

Texts and lexicon entries are normalised the same way, so homoglyphs and leetspeak still match. One Aho-Corasick
automaton finds all terms and exception phrases in a single pass. The weights of matches outside exception phrases
are summed and divided by the text length, and a logistic function maps that density to a score.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import accumulate, chain
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    col,
    desc,
    exp,
    explode,
    expr,
    get,
    inline,
    length,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from casewright.llm.folding import fold_text
from casewright.llm.labelled import sample_labelled_docs
from casewright.llm.tasks import Batches, split_batches, share, slice_texts_by_bytes
from casewright.operators.frames import union_by_name
from casewright.plans.lineage import checkpoint_with_metric

# Common English insults. Ambiguous terms also have a harmless meaning, so they get half the weight.
_EXPLICIT_TERMS = "asshole bastard bitch cretin dumbass fuck fucking idiot idiots imbecile moron morons scumbag".split()
_EXPLICIT_PHRASES = ["go to hell", "kill yourself", "piece of shit"]
_AMBIGUOUS_TERMS = "clown disgusting dumb jerk loser losers pathetic scum stupid trash worthless".split()
TOXIC_TERM_WEIGHTS = dict.fromkeys(
    _EXPLICIT_TERMS + _EXPLICIT_PHRASES, 1.0
) | dict.fromkeys(_AMBIGUOUS_TERMS, 0.5)
# Allowlist of common phrases in which these terms are not insults.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "knee jerk",
    "soap scum",
    "trash bag",
    "trash can",
)

# Limits on the number of training examples and on the number and length of learned terms.
MAX_EXAMPLES = 40_000
MAX_LEARNED_TERMS = 100_000
MAX_TERM_CHARS = 100
# Prefix lengths used as stems to aggregate counts across the inflected forms of a word.
STEM_LENGTHS = range(4, 8)
# Added to every word count so that a single match cannot dominate the score of a very short text.
SMOOTHING_WORDS = 150
# Offset for comparing densities on a log scale. Densities far below it are effectively zero.
_LOW_DENSITY = 0.002
# Prior probability that a word is a toxicity marker.
_MARKER_PRIOR = 0.0002
# Odds ratio of occurring in a toxic text, for a marker relative to any other word.
_MARKER_ODDS = 300
_MIN_WEIGHT = 0.1


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems. A stem ends in "*" and matches any word with that prefix.

    A density of ``midpoint`` scores 0.5, and the odds grow with the density raised to the power ``slope``.
    """

    weights: Mapping[str, float] = field(default_factory=TOXIC_TERM_WEIGHTS.copy)
    exceptions: Sequence[str] = HARMLESS_PHRASES
    midpoint: float = 0.005
    slope: float = 3.0

    def matcher(self) -> Callable[[str], float]:
        """Return a function that computes a text's density from the highest-weight match starting at each word."""
        automaton = ahocorasick.Automaton()
        entries_by_weight = sorted(self.weights.items(), key=itemgetter(1))
        for entry, weight in [
            *entries_by_weight,
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if normalised := fold_text(entry).strip():
                pattern = f" {normalised}" if entry.endswith("*") else f" {normalised} "
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()

        def compute_density(text: str) -> float:
            normalised = fold_text(text)
            raw_matches = automaton.iter(normalised) if len(automaton) else []
            matches = [(end - size, end, weight) for end, (size, weight) in raw_matches]
            exception_spans = sorted(
                (start, end) for start, end, weight in matches if weight is None
            )
            max_exception_ends = [
                -1,
                *accumulate((end for _, end in exception_spans), max),
            ]
            max_weights = {}
            for start, end, weight in matches:
                if max_exception_ends[bisect(exception_spans, (start, math.inf))] < end:
                    max_weights[start] = max(weight, max_weights.get(start, 0))
            return math.fsum(max_weights.values()) / (
                normalised.count(" ") - 1 + SMOOTHING_WORDS
            )

        return compute_density


def _lexicon_density(spark: SparkSession, lexicon: Lexicon) -> Column:
    get_lexicon = share(spark, lexicon)

    @arrow_udf("double")
    def toxic_density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_density = get_lexicon().matcher()
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch):
                yield pa.array(
                    [
                        compute_density(text or "")
                        for text in batch[row_slice].to_pylist()
                    ],
                    pa.float64(),
                )

    return toxic_density("text")


def toxicity(spark: SparkSession, lexicon: Lexicon) -> Column:
    """Score the full ``text`` of each row from 0 to 1. Null and blank texts score the same as texts with no match."""
    inverse_density_ratio = (lexicon.midpoint + _LOW_DENSITY) / (
        _lexicon_density(spark, lexicon) + _LOW_DENSITY
    )
    return 1 / (1 + F.pow(inverse_density_ratio, lexicon.slope))


def _count_term_occurrences(examples: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``clean`` occurrences of each word and stem found in at least two toxic examples.

    Occurrences with the same previous and next word count once per text. Toxic texts are identified by a MinHash, so
    near-duplicates add little to the counts.
    """

    def iter_normalised_words(batches: Batches) -> Iterator[list[list[str]]]:
        return (
            [fold_text(text).split() for text in batch["text"].to_pylist()]
            for batch in split_batches(batches)
        )

    def tokenise(batches: Batches) -> Batches:
        for texts in iter_normalised_words(batches):
            yield pa.record_batch({"words": pa.array(texts, pa.list_(pa.string()))})

    def count_clean_terms(batches: Batches) -> Batches:
        for texts in iter_normalised_words(batches):
            trigrams = (
                set(zip(["", *words], words, [*words[1:], ""])) for words in texts
            )
            counts = Counter(map(itemgetter(1), chain.from_iterable(trigrams)))
            terms = pa.array(list(counts), pa.string())
            yield pa.record_batch(
                {"term": terms, "clean": np.fromiter(counts.values(), np.int64)}
            )

    def with_context_hash(word: Column, index: Column) -> Column:
        return struct(
            word.alias("term"),
            F.hash(get("words", index - 1), get("words", index + 1)).alias("context"),
        )

    toxic_docs = examples.filter("label = 1").mapInArrow(
        tokenise, "words array<string>"
    )
    toxic_docs = toxic_docs.withColumn(
        "example", array_min(transform("words", lambda word: F.hash(word)))
    )
    contexts = toxic_docs.select(
        "example", inline(transform("words", with_context_hash))
    ).distinct()
    clean_counts = examples.filter("label = 0").mapInArrow(
        count_clean_terms, "term string, clean bigint"
    )
    aggregates = [zeroifnull(F.sum(name)).alias(name) for name in ("toxic", "clean")]
    aggregates += [F.min("first").alias("first"), F.max("last").alias("last")]
    occurrences = [
        contexts.selectExpr(
            "term", "1 as toxic", "example as first", "example as last"
        ),
        clean_counts,
    ]
    word_counts = union_by_name(occurrences).groupBy("term").agg(*aggregates)
    stems = (
        expr(f"if(length(term) >= {size}, left(term, {size}) || '*', null)")
        for size in STEM_LENGTHS
    )
    term_counts = word_counts.withColumn("term", explode(array("term", *stems))).dropna(
        subset="term"
    )
    return term_counts.groupBy("term").agg(*aggregates).filter("first < last")


def _learn_weights(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> dict[str, float]:
    """Weight each term by its probability of being a marker times the fraction of its occurrences that are toxic."""
    marker_toxic_rate = (
        _MARKER_ODDS * toxic_rate / (_MARKER_ODDS * toxic_rate + 1 - toxic_rate)
    )
    log_odds = (
        math.log(_MARKER_PRIOR)
        + col("toxic") * math.log(marker_toxic_rate / toxic_rate)
        + col("clean") * math.log((1 - marker_toxic_rate) / (1 - toxic_rate))
    )
    weight = expr("toxic / (toxic + clean)") / (1 + exp(-log_odds))
    terms = _count_term_occurrences(examples).select("term", weight.alias("weight"))
    terms = terms.filter(
        (col("weight") >= _MIN_WEIGHT) & (length("term") <= MAX_TERM_CHARS)
    )
    return dict(terms.orderBy(desc("weight"), "term").limit(max_terms).collect())


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Calibrate scores with Platt scaling, fitting the logistic curve to smoothed targets by damped Newton steps."""
    rows = examples.select(
        _lexicon_density(examples.sparkSession, lexicon), "label"
    ).collect()
    densities, labels = np.array(sorted(rows)).T
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.column_stack(
        [np.ones(len(labels)), np.log1p(densities / _LOW_DENSITY)]
    )
    coefficients = np.zeros(2)
    for _ in range(60):
        scores = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = (features.T * scores * (1 - scores)) @ features + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - scores))
        coefficients += step / max(np.abs(step).max(), 1)
    intercept, slope = coefficients.tolist()
    # Discard the fit as uninformative if the curve does not cross 0.5 over the observed densities.
    if not intercept < 0 < intercept + slope * features[:, 1].max():
        return lexicon
    return replace(
        lexicon, midpoint=_LOW_DENSITY * math.expm1(-intercept / slope), slope=slope
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_LEARNED_TERMS,
) -> Lexicon:
    """Extend a lexicon with words and stems that indicate toxic documents, and calibrate its scores.

    Trains on at most ``max_examples`` documents with ``labels`` (``doc_id``, ``label``); see ``sample_labelled_docs``.
    Returns ``base_lexicon`` unchanged if either class has no text to learn from.
    """
    text_length = length("text")
    toxic_rate_expr = try_divide(F.sum(text_length * col("label")), F.sum(text_length))
    examples, toxic_rate = checkpoint_with_metric(
        sample_labelled_docs(docs, labels, max_examples), toxic_rate_expr
    )
    if toxic_rate in (None, 0, 1):
        return base_lexicon
    weights = dict(base_lexicon.weights)
    for term, weight in _learn_weights(examples, toxic_rate, max_terms).items():
        weights[term] = max(weight, weights.get(term, 0))
    return _calibrate_lexicon(replace(base_lexicon, weights=weights), examples)
