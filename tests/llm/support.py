"""Helpers for building small test corpora."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Intermediate and output column names used by the operators.
CONFLICTING_COLUMNS = (
    "_rank _salt block cell copies count digest document group_size id key label lines page payload rank removed row"
    " score size text_hash weight words"
).split()


def create_df(spark, rows, ddl=DOCUMENT_SCHEMA):
    """Create a two-partition DataFrame from tuples, adding dummy columns to expose name collisions."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(2).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names}
    )


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def generate_text(seed, num_words, vocabulary=5000):
    """Generate deterministic text from synthetic words."""
    rng = random.Random(seed)
    syllables = str.maketrans(
        {str(digit): f"{letter}u" for digit, letter in enumerate("bdfgkmnprz")}
    )
    return " ".join(str(rng.randrange(vocabulary)) for _ in range(num_words)).translate(
        syllables
    )


def perturb_text(text, seed, num_changes):
    """Replace `num_changes` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_changes):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)
