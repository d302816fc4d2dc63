"""Slowly changing dimensions: type-1 merge, the stamp-only variant, type-2 history.

The warehouse stores plain Parquet, so a merge is a DataFrame transform from
(stored target, accepted source) to the next target, written as a new table
version. Each merge is one join of the target with the source on the natural
key plus one anti join for inserts; both sides are dimension-sized.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.functions import parsing as P
from cellar.operators.keys import backfill_keys, max_key, number_rows
from cellar.session import materialize

AUDIT = ("created_at", "created_by", "updated_at")
VALID_FROM, VALID_TO = "valid_from", "valid_to"


def differs(left: str, right: str, tracked: list[str], null_safe: bool = True) -> Column:
    """True when any tracked column differs between two aliased sides.

    With ``null_safe`` two NULLs are equal and NULL differs from a value;
    otherwise plain ``!=`` semantics apply (changes to or from NULL are missed).
    """
    terms = []
    for c in tracked:
        a, b = F.col(f"{left}.`{c}`"), F.col(f"{right}.`{c}`")
        terms.append(~a.eqNullSafe(b) if null_safe else F.coalesce(a != b, F.lit(False)))
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def accept_source(rows: DataFrame, key: list[str], missing_key: Column | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """(one row per key, rejected rows).

    Identical rows collapse to one. Rows matching ``missing_key`` are rejected,
    as are all rows of a key that still has two different rows.
    """
    rejected_missing = rows.where(missing_key) if missing_key is not None else rows.where(F.lit(False))
    usable = rows.where(~missing_key) if missing_key is not None else rows
    distinct = usable.distinct()
    # Counts per key are summed before they move, so a key with many rows stays spread out.
    several = distinct.groupBy(*key).count().where("count > 1")
    same = [F.col(f"d.`{c}`").eqNullSafe(F.col(f"s.`{c}`")) for c in [*key]]
    accepted = distinct.alias("d").join(several.alias("s"), same, "left_anti")
    conflicting = distinct.alias("d").join(several.alias("s"), same, "left_semi")
    return accepted, rejected_missing.unionByName(conflicting)


def initial_dimension(source: DataFrame, key: list[str], key_col: str, stamp: dt.datetime,
                      user: str) -> DataFrame:
    """A first dimension load: keys 1..N in natural-key order, created at ``stamp``."""
    keyed = number_rows(source, key, key_col, dtype="int")
    return keyed.withColumns({
        "created_at": P.timestamp_lit(stamp), "created_by": F.lit(user),
        "updated_at": P.timestamp_lit(None)})


def merge_dimension(target: DataFrame, source: DataFrame, key: list[str], tracked: list[str],
                    key_col: str, stamp: dt.datetime, user: str,
                    overwrite_tracked: bool = True, null_safe: bool = True,
                    start: int | None = None) -> DataFrame:
    """Merge an accepted source (one row per key) into a keyed dimension.

    A matched key whose tracked columns differ gets ``updated_at = stamp`` and,
    with ``overwrite_tracked``, the source's tracked values (type 1); without
    it the old values stay (the stamp-only load). New keys are inserted with
    keys after the stored maximum in natural-key order. Other rows are kept.
    ``start`` gives the first new key when ``target`` is only part of the dimension.
    """
    body = [c for c in target.columns if c != key_col and c not in AUDIT]
    t, s = target.alias("t"), source.select(*key, *tracked).alias("s")
    cond = [F.col(f"t.`{k}`") == F.col(f"s.`{k}`") for k in key]
    joined = t.join(s, cond, "left")
    matched = F.col(f"s.`{key[0]}`").isNotNull()
    change = matched & differs("t", "s", tracked, null_safe)
    cols = []
    for c in target.columns:
        if c in tracked and overwrite_tracked:
            cols.append(F.when(change, F.col(f"s.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c))
        elif c == "updated_at":
            cols.append(F.when(change, P.timestamp_lit(stamp))
                        .otherwise(F.col("t.updated_at")).alias(c))
        else:
            cols.append(F.col(f"t.`{c}`").alias(c))
    kept = joined.select(*cols)
    new = source.join(target.select(*key), key, "left_anti").select(*body)
    inserted = number_rows(new, key, key_col, start=start or max_key(target, key_col) + 1, dtype="int")
    inserted = inserted.withColumns({
        "created_at": P.timestamp_lit(stamp), "created_by": F.lit(user),
        "updated_at": P.timestamp_lit(None)})
    return kept.unionByName(inserted.select(*target.columns))


def match_on_text_keys(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """Inner-join two sides after casting both sides' key columns to text.

    Pairs rows whose keys are typed differently (an integer code on one side,
    its text on the other). Output keys are text. The sides keep the aliases
    ``left`` and ``right``, which tell columns of the same name apart.
    """
    l_keys = left.select(*[F.col(k).cast("string").alias(k) if k in key else F.col(f"`{k}`")
                           for k in left.columns])
    r_keys = right.select(*[F.col(k).cast("string").alias(k) if k in key else F.col(f"`{k}`")
                            for k in right.columns])
    return l_keys.alias("left").join(r_keys.alias("right"), key, "inner")


def change_events(target: DataFrame, source: DataFrame, key: list[str], tracked: list[str],
                  key_col: str, table_name: str, null_safe: bool = True) -> DataFrame:
    """One event per matched key whose tracked columns differ, before merging.

    Keys match as text, so an extract may type its codes differently from the table.

    The event names the first tracked column whichever changed, lists the
    target's tracked values (comma and space, NULLs skipped) and the target
    row's audit times with the age between them in whole days.
    """
    joined = match_on_text_keys(target, source.select(*key, *tracked), key).where(
        differs("left", "right", tracked, null_safe))
    return joined.select(
        F.col(f"left.`{key_col}`").cast("int").alias("surrogate_key"),
        F.lit(table_name).alias("table_name"),
        F.lit(tracked[0]).alias("scd_column"),
        P.join_values(*[F.col(f"left.`{c}`") for c in tracked]).alias("records"),
        F.col("left.created_at").alias("created_at"),
        F.col("left.updated_at").alias("updated_at"),
        P.age_in_days(F.col("left.created_at"), F.col("left.updated_at")).alias("age"))


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on rows matching ``condition``; other rows and columns keep their values."""
    return df.withColumns({
        c: F.when(condition, v).otherwise(F.col(c)) for c, v in assignments.items()})


# -- type-2 history -------------------------------------------------------------

def open_end() -> Column:
    return P.timestamp_lit(P.OPEN_END)


def rebuild_history(history: DataFrame | None, observed: DataFrame, key: list[str],
                    tracked: list[str], carried: list[str], at: str, since: dt.datetime,
                    key_col: str) -> DataFrame:
    """A type-2 version table with everything observed from ``since`` on worked in, in one pass.

    ``observed`` has one row per key and instant ``at``. A version starts where a key
    is first seen or its tracked values differ from those seen before (NULLs equal), and
    lasts until the next one. Absent keys and untracked changes change nothing. Versions are
    half-open [valid_from, valid_to); open ones end at 9999-12-31.

    Stored versions keep their surrogate keys; new ones follow the greatest, ordered by
    (valid_from, natural key). Versions that start at the newest stored instant are
    numbered anew when ``since`` is that instant, as its snapshot is still arriving.
    """
    values = [*key, *tracked, *carried]
    columns = [key_col, *values, VALID_FROM]
    rows = observed.select(F.lit(None).cast("long").alias(key_col), *values, F.col(at).alias(VALID_FROM))
    replaced = None
    if history is not None:
        first = P.timestamp_lit(since)
        rows = history.where(F.col(VALID_FROM) < first).select(*columns).unionByName(rows)
        newest = history.agg(F.max(VALID_FROM)).first()[0]
        if newest is not None and newest > since:
            replaced = history.where(F.col(VALID_FROM) >= first).select(F.col(key_col).alias("__stored"), *key, VALID_FROM)
    over = Window.partitionBy(*key).orderBy(VALID_FROM)
    before = F.lag(F.struct(*tracked)).over(over)
    starts = rows.withColumn("__same", before.eqNullSafe(F.struct(*tracked))).where(~F.col("__same"))
    versions = starts.select(*columns, F.coalesce(F.lead(VALID_FROM).over(over), open_end()).alias(VALID_TO))
    if replaced is not None:
        versions = versions.join(replaced, [*key, VALID_FROM], "left").withColumn(
            key_col, F.coalesce(key_col, "__stored")).select(*columns, VALID_TO)
    versions = materialize(versions)  # read once for the versions with keys and once for those without
    return backfill_keys(versions, key_col, [VALID_FROM, *key], dtype="long",
                         start_after=max_key(history if replaced is not None else versions, key_col))


def history_changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """Versions that a correction ``added``, ``removed`` or ``changed``, told apart by key and valid_from.

    Shows each version as it is after the correction, or as it was if it was removed.
    """
    place = [*key, VALID_FROM]
    values = [c for c in after.columns if c not in place]
    b, a = before.select(*place, F.struct(*values).alias("b")), after.select(*place, F.struct(*values).alias("a"))
    change = (F.when(F.col("b").isNull(), "added").when(F.col("a").isNull(), "removed")
              .when(~F.col("a").eqNullSafe(F.col("b")), "changed"))
    return a.join(b, place, "full").withColumn("change", change).where("change is not null").select(
        *place, "change", *[F.coalesce("a", "b")[c].alias(c) for c in values])


def as_of(history: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of each key valid at instant ``at``."""
    t = P.timestamp_lit(at)
    return history.where((F.col(VALID_FROM) <= t) & (t < F.col(VALID_TO)))
