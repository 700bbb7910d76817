"""Update, replace and upsert rows by key, returning the resulting DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, nvl2, struct, when

from casewright.operators.frames import union_by_name
from casewright.operators.keyed import salted_lookup_join

MERGE_ACTIONS = ("inserted", "updated", "kept")


def update_rows(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    only_if_null: Sequence[str] = (),
) -> DataFrame:
    """Overwrite ``target`` columns with those of ``updates`` where the keys match, and add a ``matched`` flag.

    ``updates`` must have one row per key; ``target`` may have duplicate keys. Columns in ``only_if_null`` keep their
    existing non-null values.
    """
    update_cols = [name for name in updates.columns if name not in keys]
    joined = salted_lookup_join(
        target, updates.select(*keys, struct(*update_cols).alias("_new")), keys
    )
    new = col("_new")
    values = {
        name: (
            coalesce(name, new[name])
            if name in only_if_null
            else nvl2(new, new[name], name)
        )
        for name in update_cols
    }
    return joined.withColumns(values).select(
        *target.columns, new.isNotNull().alias("matched")
    )


def replace_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``updates``, plus the ``target`` rows whose key is not in ``updates``."""
    unmatched = salted_lookup_join(target, updates.select(*keys), keys, "left_anti")
    return union_by_name([unmatched.select(*target.columns), updates])


def merge_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target`` and add an ``action`` column. Both inputs must have unique keys.

    The action is ``inserted`` (only in ``updates``), ``updated`` (in both) or ``kept`` (only in ``target``).
    """
    values = struct(
        *(
            col(field.name).cast(field.dataType)
            for field in target.schema
            if field.name != key
        )
    )
    values = values.cast(target.drop(key).schema.toNullable())
    old, new = col("old"), col("new")
    joined = target.select(key, values.alias("old")).join(
        updates.select(key, values.alias("new")), key, "full"
    )
    action = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return joined.select(
        key, action.alias("action"), coalesce(new, old).alias("row")
    ).select(key, "action", "row.*")
