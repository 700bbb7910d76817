"""Supervised baselines that train on labelled cases instead of using the manuals.

Both use a fixed ID-based train/test split, fit on training labels only, and use integer counts, so predictions are
deterministic for a given input.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_or,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
)

from casewright.clinical.cohort import first_notes
from casewright.evaluation.coding import expected_codes, mean, with_code_scores
from casewright.functions.arrays import collect_ordered, let
from casewright.functions.text import has_text, terms
from casewright.operators.frames import union_by_name
from casewright.operators.keyed import broadcast_if_small, lookup_join, top_n_per_key
from casewright.plans.lineage import checkpoint_frame
from casewright.review.release import is_usable, get_latest_per_docket

MAX_PREDICTED_CODES = 40
# Minimum fraction of a phrase's cases that have the rule's code, smoothed by a pseudocount in the denominator.
MIN_CONFIDENCE = 0.6
SMOOTHING_PSEUDOCOUNT = 1.5
# Minimum fraction of a code's cases that the rule must cover.
MIN_COVERAGE = 0.25
PAIRS_PER_PARTITION = 50_000

LOWEST_LEVEL, HIGHEST_LEVEL = 1, 43
LEVEL_HASH_BUCKETS = 2**16
LEVEL_ITERATIONS = 30
LEVEL_REG_PARAM = 0.05


def _hashed_bigrams(text_col: str) -> Column:
    """Return the distinct hashed word bigrams of a text column."""

    def hash_bigrams(tokens: Column) -> Column:
        return transform(
            tokens, lambda token, index: xxhash64(token, get(tokens, index + 1))
        )

    return array_distinct(let(terms(text_col), hash_bigrams))


def build_note_cases(notes: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Build and checkpoint ``split``, ``phrases`` and ``expected_codes`` for each admission with a note and codes."""
    admissions_df = first_notes(notes.filter(has_text("text"))).join(
        expected_codes(diagnoses), "hadm_id"
    )
    split = expr("if(hadm_id % 5 = 0, 'test', 'train') as split")
    return checkpoint_frame(
        admissions_df.select(
            "hadm_id", split, _hashed_bigrams("text").alias("phrases"), "expected_codes"
        )
    )


def get_most_frequent_codes(cases: DataFrame, count: int) -> list[str]:
    """Return the ``count`` most frequent codes in the training split."""
    codes_df = cases.filter("split = 'train'").select(
        explode("expected_codes").alias("code")
    )
    return [
        row.code
        for row in codes_df.groupBy("code")
        .count()
        .orderBy(desc("count"), "code")
        .take(count)
    ]


def _with_case_counts(train_df: DataFrame, array_col: str, item_col: str) -> DataFrame:
    """Explode ``array_col`` into ``item_col``, add ``<item_col>_cases`` counts and drop items too rare for any rule."""
    items_df = train_df.select("hadm_id", "shares", explode(array_col).alias(item_col))
    count = col(f"{item_col}_cases")
    counts_df = items_df.groupBy(item_col).agg(F.count("*").alias(f"{item_col}_cases"))
    return lookup_join(
        items_df,
        counts_df.filter(count / (count + SMOOTHING_PSEUDOCOUNT) >= MIN_CONFIDENCE),
        [item_col],
        "inner",
    )


def learn_code_rules(cases: DataFrame) -> DataFrame:
    """Mine association rules from ``phrase`` to ``code``, with their ``confidence``.

    A rule can meet both ``MIN_CONFIDENCE`` and ``MIN_COVERAGE`` only if its phrase and code have similar frequencies,
    so other pairs are pruned without losing any rule. This is the size filter of Bayardo, Ma and Srikant (2007).
    The join is salted to limit skew: an admission with many pairs has its phrases split across salt buckets
    (``share``) and its codes replicated to each bucket.
    """
    pair_count = size("phrases").cast("bigint") * size("expected_codes")
    train_df = cases.filter("split = 'train'").withColumn(
        "shares", floor(pair_count / PAIRS_PER_PARTITION) + 1
    )
    phrases_df = _with_case_counts(train_df, "phrases", "phrase").withColumn(
        "share", pmod("phrase", "shares")
    )
    codes_df = _with_case_counts(train_df, "expected_codes", "code").selectExpr(
        "*", "explode(sequence(0, shares - 1)) share"
    )
    phrase_cases = col("phrase_cases")
    code_cases = col("code_cases")
    cooccurrences = col("together")
    return (
        phrases_df.join(codes_df, ["hadm_id", "share"])
        .filter(
            (code_cases >= MIN_CONFIDENCE * phrase_cases)
            & (phrase_cases >= MIN_COVERAGE * code_cases)
        )
        .groupBy("phrase", "code", phrase_cases, code_cases)
        .agg(F.count("*").alias("together"))
        .filter(cooccurrences >= MIN_COVERAGE * code_cases)
        .select(
            "phrase",
            "code",
            (cooccurrences / (phrase_cases + SMOOTHING_PSEUDOCOUNT)).alias(
                "confidence"
            ),
        )
        .filter(col("confidence") >= MIN_CONFIDENCE)
    )


def predict_codes(cases: DataFrame) -> DataFrame:
    """Add ``predicted_codes`` to ``build_note_cases`` output, ordered by descending rule confidence.

    Cases that match no rule fall back to the most frequent training code.
    """
    rules_df = broadcast_if_small(learn_code_rules(cases))
    matches_df = lookup_join(
        cases.select("hadm_id", explode("phrases").alias("phrase")),
        rules_df,
        ["phrase"],
        "inner",
    )
    scores_df = matches_df.groupBy("hadm_id", "code").agg(
        F.max("confidence").alias("confidence")
    )
    top_codes_df = top_n_per_key(
        scores_df, ["hadm_id"], [desc("confidence"), "code"], MAX_PREDICTED_CODES
    )
    predictions_df = top_codes_df.groupBy("hadm_id").agg(
        collect_ordered("code", "rank").alias("predicted_codes")
    )
    fallback = lit(get_most_frequent_codes(cases, 1)).cast("array<string>")
    joined_df = cases.drop("phrases").join(predictions_df, "hadm_id", "left")
    return joined_df.withColumn(
        "predicted_codes", coalesce("predicted_codes", fallback)
    )


def evaluate_code_model(predictions_df: DataFrame) -> DataFrame:
    """Compute mean test precision, recall and F1 for the ``model`` and a baseline of the two most frequent codes."""
    test_df = predictions_df.filter("split = 'test'")
    baseline_df = test_df.withColumn(
        "predicted_codes",
        lit(get_most_frequent_codes(predictions_df, 2)).cast("array<string>"),
    )
    combined_df = union_by_name(
        df.withColumn("predictor", lit(name))
        for name, df in {"model": test_df, "constant": baseline_df}.items()
    )
    mean_exprs = (
        mean(metric).alias(metric) for metric in ("precision", "recall", "f1")
    )
    return (
        with_code_scores(combined_df)
        .groupBy("predictor")
        .agg(F.count("*").alias("test_cases"), *mean_exprs)
    )


def build_level_cases(dataset: DataFrame) -> DataFrame:
    """Build and checkpoint ``split``, fact ``words`` and ``expected_level`` from each docket's preferred usable row."""
    cases = get_latest_per_docket(
        dataset.filter(has_text("docket_id") & is_usable())
    ).select(
        "docket_id",
        expr("if(right(docket_id, 1) in ('0', '5'), 'test', 'train') as split"),
        array_distinct(terms("input_case_facts_text")).alias("words"),
        col("ground_truth_offense_level").alias("expected_level"),
    )
    return checkpoint_frame(cases)


def predict_levels(cases: DataFrame) -> DataFrame:
    """Add ``predicted_level`` to ``build_level_cases`` output, using lasso regression on hashed binary word features.

    An offense level is a base level plus adjustments triggered by specific facts, which suits a sparse linear model.
    """
    train_df = cases.filter("split = 'train'")
    has_words, mean_level = train_df.agg(
        bool_or(size("words") > 0), avg("expected_level")
    ).first()
    if has_words:
        hashing_tf = HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=LEVEL_HASH_BUCKETS,
            binary=True,
        )
        lasso = LinearRegression(
            labelCol="expected_level",
            regParam=LEVEL_REG_PARAM,
            elasticNetParam=1.0,
            solver="l-bfgs",
            maxIter=LEVEL_ITERATIONS,
        )
        predictions_df = lasso.fit(hashing_tf.transform(train_df)).transform(
            hashing_tf.transform(cases)
        )
    else:
        predictions_df = cases.withColumn("prediction", lit(mean_level or LOWEST_LEVEL))
    level = least(
        greatest(F.round("prediction"), lit(LOWEST_LEVEL)), lit(HIGHEST_LEVEL)
    )
    return predictions_df.select(
        "docket_id",
        "split",
        "expected_level",
        level.cast("int").alias("predicted_level"),
    )


def evaluate_level_model(predictions_df: DataFrame) -> DataFrame:
    """Compute test mean absolute error and exact-match rate for the ``model`` and a training-median baseline."""
    median = (
        predictions_df.filter("split = 'train'")
        .agg(F.median("expected_level"))
        .first()[0]
    )
    level_by_predictor = create_map(
        lit("model"),
        col("predicted_level").cast("double"),
        lit("constant"),
        lit(median),
    )
    return (
        predictions_df.filter("split = 'test'")
        .select(
            "expected_level", explode(level_by_predictor).alias("predictor", "guess")
        )
        .groupBy("predictor")
        .agg(
            F.count("*").alias("test_cases"),
            expr("avg(abs(guess - expected_level)) as mean_absolute_error"),
            expr("avg(int(guess = expected_level)) as exact_match_rate"),
        )
    )
