"""Entity selection: key sets, date windows and attribute filters.

A key set is a DataFrame ``entity_id <native type>, created_at timestamp_ntz``
with one row per distinct, non-NULL id. It is never collected; every later
step joins with it.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongbox.functions.text import split_arguments
from strongbox.plans.plan import Chapter, Selection
from strongbox.sources.tables import TableSource


def as_timestamp_text(bound: datetime | date | str) -> str:
    """A bound as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text; a bare date means midnight."""
    if isinstance(bound, datetime):
        return bound.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(bound, date):
        return f"{bound.isoformat()} 00:00:00"
    text = str(bound).strip()
    if len(text) == 10:
        return f"{text} 00:00:00"
    return text.replace("T", " ")


def timestamp_lit(bound: datetime | date | str) -> Column:
    return F.lit(as_timestamp_text(bound)).cast("timestamp_ntz")


def resolve_window(
    start: datetime | date | str | None, end: datetime | date | str | None, now: datetime | None = None
) -> tuple[str | None, str | None]:
    """Resolves the window once per run: with a start only, the end is UTC now."""
    if start is None and end is None:
        return None, None
    if end is None:
        now = now or datetime.now(timezone.utc)
        end = now.astimezone(timezone.utc).replace(tzinfo=None)
    return (as_timestamp_text(start) if start is not None else None, as_timestamp_text(end))


def filter_date_window(
    df: DataFrame, time_column: str, start: datetime | date | str | None, end: datetime | date | str | None
) -> DataFrame:
    """Rows whose ``time_column`` lies in ``[start, end]``; a NULL time is outside.

    With neither bound the window is off and every row passes. The filter is a
    plain comparison, so Parquet row-group statistics can skip data.
    """
    lo, hi = resolve_window(start, end)
    t = F.col(time_column)
    if lo is None and hi is None:
        return df
    cond = t.isNotNull()
    if lo is not None:
        cond = cond & (t >= timestamp_lit(lo))
    if hi is not None:
        cond = cond & (t <= timestamp_lit(hi))
    return df.where(cond)


def attribute_condition(df: DataFrame, arguments: list[str] | tuple[str, ...]) -> Column:
    """AND of ``column = value`` for ``key=value`` arguments; a later key overrides.

    Values compare exactly as text after casting to the column's type; NULL
    never matches.
    """
    cond: Column = F.lit(True)
    types = dict(df.dtypes)
    for key, value in split_arguments(arguments).items():
        if key not in types:
            raise KeyError(f"no column {key!r} to filter on")
        cond = cond & (F.col(key) == F.lit(value).cast(types[key]))
    return cond


def filter_attributes(df: DataFrame, arguments: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows whose columns equal every ``key=value`` argument."""
    return df.where(attribute_condition(df, arguments))


def select_entity_keys(source: TableSource, chapter: Chapter, selection: Selection | None = None) -> DataFrame:
    """The chapter's entities: ``entity_id`` (source type) and ``created_at``.

    NULL ids never match. An id that occurs twice keeps its earliest time.
    Without a time column the entity time is NULL.
    """
    sel = selection or chapter.selection
    df = source.table(chapter.entity_table)
    if sel.where:
        df = df.where(F.expr(sel.where))
    if sel.attributes:
        df = filter_attributes(df, sel.attributes)
    if sel.time_column and (sel.start is not None or sel.end is not None):
        df = filter_date_window(df, sel.time_column, sel.start, sel.end)
    key = F.col(chapter.key_column)
    time = F.col(sel.time_column).cast("timestamp_ntz") if sel.time_column else F.lit(None).cast("timestamp_ntz")
    return (
        df.where(key.isNotNull())
        .select(key.alias("entity_id"), time.alias("created_at"))
        .groupBy("entity_id")
        .agg(F.min("created_at").alias("created_at"))
    )


def chapter_keys(source: TableSource, chapters: list[Chapter]) -> dict[str, DataFrame]:
    return {c.name: select_entity_keys(source, c) for c in chapters}


def all_chapter_keys(keys: dict[str, DataFrame]) -> DataFrame:
    """One DataFrame ``chapter, entity_id, created_at`` over all chapters."""
    parts = [k.select(F.lit(name).alias("chapter"), "entity_id", "created_at") for name, k in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
