"""Declarative cleaning rules: rename, cast, required columns.

A rule set is what a silver table needs from its bronze feed. Rules run in a
fixed order (rename, then cast, then required columns), so later rules see
the new names and a key that fails its cast drops the row. Nothing here
deduplicates: repeated rows and record versions pass through.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, _parse_datatype_string

from loanlens.functions.columns import lenient_cast


@dataclass(frozen=True)
class CleanRules:
    """One feed's rule set, using the rule file's field names."""

    source_name: str = ""
    input_path: str = ""
    output_path: str = ""
    rename_columns: Mapping[str, str | None] = field(default_factory=dict)
    cast_columns: Mapping[str, str | None] = field(default_factory=dict)
    drop_nulls: Sequence[str] = ()

    @classmethod
    def from_obj(cls, obj: Mapping[str, Any]) -> "CleanRules":
        """Build from one decoded JSON object; absent rules mean 'no change'."""
        renames = obj.get("rename_columns") or {}
        casts = obj.get("cast_columns") or {}
        required = obj.get("drop_nulls")
        if required is None:
            required = []
        if not isinstance(renames, Mapping) or not isinstance(casts, Mapping):
            raise ValueError("rename_columns and cast_columns must be JSON objects")
        if not isinstance(required, list):
            raise ValueError("drop_nulls must be a JSON list of column names")
        return cls(
            source_name=obj.get("source_name") or "",
            input_path=obj.get("input_path") or "",
            output_path=obj.get("output_path") or "",
            rename_columns=dict(renames),
            cast_columns=dict(casts),
            drop_nulls=tuple(required),
        )


def parse_rule_file(text: str) -> list[CleanRules]:
    """Decode a rule file: a JSON array with one rule set per feed."""
    decoded = json.loads(text)
    if isinstance(decoded, Mapping):
        decoded = [decoded]
    return [CleanRules.from_obj(obj) for obj in decoded]


def _resolve(df: DataFrame, name: str) -> str:
    """The DataFrame's own spelling of a column name, matched case-insensitively."""
    for existing in df.columns:
        if existing.lower() == name.lower():
            return existing
    raise ValueError(f"column {name!r} not found among {df.columns}")


def rename_columns(df: DataFrame, renames: Mapping[str, str | None]) -> DataFrame:
    """Rename all listed columns at once.

    Names match case-insensitively; a NULL or empty target and a missing
    source column are skipped. Because all renames apply together, a swap
    ``{a: b, b: a}`` works and renames never chain. A result with two equal
    names is an error.
    """
    wanted = {old.lower(): new for old, new in renames.items() if new}
    if not wanted:
        return df
    new_names = [wanted.get(c.lower(), c) for c in df.columns]
    lowered = [n.lower() for n in new_names]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"renaming gives duplicate column names: {new_names}")
    if new_names == df.columns:
        return df
    return df.toDF(*new_names)


def cast_columns(df: DataFrame, casts: Mapping[str, str | None]) -> DataFrame:
    """Cast listed columns in place with :func:`lenient_cast`.

    A NULL or empty type is skipped; a missing column is an error. All casts
    go into one projection.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    exprs: dict[str, Column] = {}
    for name, type_string in casts.items():
        if not type_string:
            continue
        actual = _resolve(df, name)
        target = _parse_datatype_string(type_string)
        exprs[actual] = lenient_cast(F.col(actual), fields[actual], target)
    return df.withColumns(exprs) if exprs else df


def required_condition(df: DataFrame, required: Sequence[str]) -> Column | None:
    """True when every required column is non-NULL (and not NaN if floating).

    Written as plain ``IS NOT NULL`` / ``NOT isnan`` predicates, which Spark
    can push into the Parquet scan, unlike ``dropna``.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    conds = []
    for name in required:
        actual = _resolve(df, name)
        cond = F.col(actual).isNotNull()
        if isinstance(fields[actual], (DoubleType, FloatType)):
            cond = cond & ~F.isnan(F.col(actual))
        conds.append(cond)
    return reduce(lambda a, b: a & b, conds) if conds else None


def drop_nulls(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows where any required column is NULL or NaN."""
    cond = required_condition(df, required)
    return df if cond is None else df.where(cond)


def clean(df: DataFrame, rules: CleanRules) -> DataFrame:
    """Apply a rule set in its fixed order: rename, cast, required columns."""
    renamed = rename_columns(df, rules.rename_columns)
    cast = cast_columns(renamed, rules.cast_columns)
    return drop_nulls(cast, rules.drop_nulls)


def split_required(df: DataFrame, rules: CleanRules) -> tuple[DataFrame, DataFrame]:
    """Like :func:`clean`, but also return the failing rows with a reason.

    The second DataFrame holds every row whose required column is NULL or NaN
    after renaming and casting, plus a ``quarantine_reason`` naming the
    failing columns, so no row is lost silently.
    """
    cast = cast_columns(rename_columns(df, rules.rename_columns), rules.cast_columns)
    cond = required_condition(cast, rules.drop_nulls)
    if cond is None:
        empty = cast.where(F.lit(False)).withColumn("quarantine_reason", F.lit(None).cast("string"))
        return cast, empty
    fields = {f.name: f.dataType for f in cast.schema.fields}
    reasons = []
    for name in rules.drop_nulls:
        actual = _resolve(cast, name)
        bad = F.col(actual).isNull()
        if isinstance(fields[actual], (DoubleType, FloatType)):
            bad = bad | F.isnan(F.col(actual))
        reasons.append(F.when(bad, F.lit(f"missing {actual}")))
    reason = F.concat_ws("; ", *reasons)
    kept = cast.where(cond)
    quarantined = cast.where(~F.coalesce(cond, F.lit(False))).withColumn("quarantine_reason", reason)
    return kept, quarantined
