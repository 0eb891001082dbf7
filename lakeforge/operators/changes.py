"""Merges, change application and change-feed history on plain tables.

A *change table* holds row images with ``_change_type`` (``insert``,
``update_preimage``, ``update_postimage``, ``delete``), ``_commit_version``
and ``_commit_timestamp``.  Every function returns the next state as a
DataFrame; writing it (to a new folder) is the caller's step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.operators.relational import latest_per_key

CHANGE_TYPE = "_change_type"
VERSION = "_commit_version"
TIMESTAMP = "_commit_timestamp"
CHANGE_COLUMNS = (CHANGE_TYPE, VERSION, TIMESTAMP)

# Operation codes accepted by apply_changes: short codes or full words.
OPERATION_WORDS = {"r": "snapshot", "c": "insert", "u": "update", "d": "delete",
                   "snapshot": "snapshot", "insert": "insert", "update": "update", "delete": "delete"}


class DuplicateKeyError(ValueError):
    """A merge source holds the same key more than once."""


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def normalize_operation(c) -> Column:
    """Lower-cased operation word from a code or word (``r``/``c``/``u``/``d``)."""
    col = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    mapping = F.create_map(*[F.lit(x) for kv in OPERATION_WORDS.items() for x in kv])
    return F.coalesce(mapping[col], col)


def assert_unique_keys(df: DataFrame, keys) -> None:
    """Raise :class:`DuplicateKeyError` when a key occurs twice (one
    aggregate pass; at most one offending key reaches the driver)."""
    dup = df.groupBy(*_keys(keys)).count().filter("count > 1").limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"merge source repeats key {dup[0].asDict()}")


def upsert(target: DataFrame, source: DataFrame, keys, check_unique: bool = True,
           null_safe: bool = False) -> DataFrame:
    """Matching keys take the source row, other source rows are inserted.
    A null key never matches unless ``null_safe`` (then null is one key
    value, as for group-by results).  Type-1 dimension update when used on
    a dimension."""
    k = _keys(keys)
    if check_unique:
        assert_unique_keys(source.filter(" AND ".join(f"`{c}` IS NOT NULL" for c in k)), k)
    if null_safe:
        s = source.select(*[F.col(c).alias(f"__s_{c}") for c in k])
        cond = None
        for c in k:
            e = target[c].eqNullSafe(s[f"__s_{c}"])
            cond = e if cond is None else cond & e
        kept = target.join(s, cond, "left_anti")
        return kept.unionByName(source.select(*target.columns))
    kept = target.join(source.select(*k), k, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def update_matched(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Update only keys already in ``target``; new keys are ignored."""
    k = _keys(keys)
    matched = source.join(target.select(*k), k, "left_semi")
    return upsert(target, matched, k)


def apply_changes(target: DataFrame, events: DataFrame, keys, order_by: Sequence, op_col: str,
                  delete_word: str = "delete") -> DataFrame:
    """Last event per key wins: a delete removes the key, anything else
    replaces the row.  ``target`` rows sort before every event."""
    k = _keys(keys)
    base = target.withColumn("__is_event", F.lit(False))
    ev = events.withColumn("__is_event", F.lit(True))
    both = base.unionByName(ev, allowMissingColumns=True)
    order = [F.col("__is_event").desc()] + [F.col(o).desc_nulls_last() if isinstance(o, str) else o
                                             for o in order_by]
    last = latest_per_key(both, k, order)
    keep = F.coalesce(normalize_operation(op_col) != delete_word, F.lit(True))
    return last.filter(keep).drop("__is_event")


def read_changes(changes: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """Change rows from version ``start`` (inclusive) up to ``end``; a
    filter on the version column, pruned at the scan when partitioned by it."""
    cond = F.col(VERSION) >= start
    if end is not None:
        cond = cond & (F.col(VERSION) <= end)
    return changes.filter(cond)


def as_of_version(changes: DataFrame, keys, value_cols: Sequence[str], version) -> DataFrame:
    """Table state at ``version``: newest non-pre-image row per key, deletes dropped."""
    k = _keys(keys)
    live = changes.filter((F.col(VERSION) <= version) & (F.col(CHANGE_TYPE) != "update_preimage"))
    last = latest_per_key(live, k, [VERSION])
    return last.filter(F.col(CHANGE_TYPE) != "delete").select(*k, *value_cols)


def version_at(changes: DataFrame, at) -> int | None:
    """Greatest version committed at or before ``at`` (a scalar), else None."""
    row = changes.filter(F.col(TIMESTAMP) <= F.lit(at).cast("timestamp")).agg(F.max(VERSION)).first()
    return row[0]


def as_of_timestamp(changes: DataFrame, keys, value_cols: Sequence[str], at) -> DataFrame:
    v = version_at(changes, at)
    if v is None:
        return changes.select(*_keys(keys), *value_cols).limit(0)
    return as_of_version(changes, keys, value_cols, v)


def change_history(changes: DataFrame) -> DataFrame:
    """Per version: commit time and inserted, updated and deleted row counts."""
    t = F.col(CHANGE_TYPE)
    return changes.groupBy(F.col(VERSION).alias("version")).agg(
        F.max(TIMESTAMP).alias("commit_timestamp"),
        F.count_if(t == "insert").alias("num_inserted"),
        F.count_if(t == "update_postimage").alias("num_updated"),
        F.count_if(t == "delete").alias("num_deleted"))


def derive_change_feed(old: DataFrame, new: DataFrame, keys, value_cols: Sequence[str],
                       version: int, at) -> DataFrame:
    """Change rows turning ``old`` into ``new``: inserts, deletes and
    update pre/post images (values compared null-safe); nothing for
    unchanged rows.  One full outer join, one explode."""
    k = _keys(keys)
    o = old.select(*k, F.struct(*value_cols).alias("__old"), F.lit(True).alias("__in_old"))
    n = new.select(*k, F.struct(*value_cols).alias("__new"), F.lit(True).alias("__in_new"))
    j = o.join(n, k, "full")
    in_old, in_new = F.col("__in_old").isNotNull(), F.col("__in_new").isNotNull()
    changed = in_old & in_new & ~F.col("__old").eqNullSafe(F.col("__new"))

    def img(kind, src):
        return F.struct(F.lit(kind).alias("kind"), F.col(src).alias("img"))

    images = (F.when(in_new & ~in_old, F.array(img("insert", "__new")))
              .when(in_old & ~in_new, F.array(img("delete", "__old")))
              .when(changed, F.array(img("update_preimage", "__old"), img("update_postimage", "__new")))
              .otherwise(F.array()))
    exploded = j.select(*k, F.explode(images).alias("__c"))
    return exploded.select(*k, *[F.col(f"__c.img.{c}").alias(c) for c in value_cols],
                           F.col("__c.kind").alias(CHANGE_TYPE),
                           F.lit(version).cast("bigint").alias(VERSION),
                           F.lit(at).cast("timestamp").alias(TIMESTAMP))


def restore_version(changes: DataFrame, keys, value_cols, version: int, at) -> DataFrame:
    """Change rows of a new version (latest + 1) that bring the state back
    to ``version``; earlier versions stay as they are."""
    latest = changes.agg(F.max(VERSION)).first()[0]
    current = as_of_version(changes, keys, value_cols, latest)
    old = as_of_version(changes, keys, value_cols, version)
    return derive_change_feed(current, old, keys, value_cols, latest + 1, at)


def prune_history(changes: DataFrame, keys, value_cols, horizon) -> DataFrame:
    """Fold versions committed at or before ``horizon`` into one baseline of
    inserts at the last such version; later versions are unchanged."""
    base = changes.filter(F.col(TIMESTAMP) <= F.lit(horizon).cast("timestamp")).agg(
        F.max(VERSION).alias("v")).first()["v"]
    if base is None:
        return changes
    base_ts = changes.filter(F.col(VERSION) == base).agg(F.max(TIMESTAMP)).first()[0]
    baseline = as_of_version(changes, keys, value_cols, base).select(
        *_keys(keys), *value_cols, F.lit("insert").alias(CHANGE_TYPE),
        F.lit(base).cast("bigint").alias(VERSION), F.lit(base_ts).cast("timestamp").alias(TIMESTAMP))
    return baseline.unionByName(changes.filter(F.col(VERSION) > base).select(*baseline.columns))


def propagate_changes(target: DataFrame, changes: DataFrame, keys, value_cols, last_version: int):
    """Apply change rows after ``last_version`` to a downstream table: the
    newest non-pre-image change per key wins, deletes remove the key.
    Returns (new state, new mark); the mark is the greatest version read."""
    k = _keys(keys)
    new_rows = changes.filter((F.col(VERSION) > last_version) & (F.col(CHANGE_TYPE) != "update_preimage"))
    mark = new_rows.agg(F.max(VERSION)).first()[0]
    if mark is None:
        return target, last_version
    latest = latest_per_key(new_rows, k, [VERSION])
    kept = target.join(latest.select(*k), k, "left_anti")
    upserts = latest.filter(F.col(CHANGE_TYPE) != "delete").select(*k, *value_cols)
    return kept.unionByName(upserts), int(mark)
