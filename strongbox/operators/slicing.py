"""Slices: the rows that selected entities own, and what is left without them.

All slices are joins with a key set of distinct ids, so no row is ever
multiplied by the key set. The key side is small next to the tables it
slices; adaptive execution broadcasts it when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise sort-merge joins with
skewed partitions split, so a hot entity does not land in one task.
"""

from __future__ import annotations

from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongbox.operators.keyfilter import HASHABLE, may_match

ENTITY_ID = "entity_id"
CHILD_KEY = "child_key"
CHAPTER = "chapter"
RESERVED = (ENTITY_ID, "entity_bucket")


def _keys_as(keys: DataFrame, name: str) -> DataFrame:
    return keys.select(F.col(ENTITY_ID).alias(name)).where(F.col(name).isNotNull())


def matched_keys(keys: DataFrame, name: str) -> DataFrame:
    """The values that rows are matched on, as ``name``: child keys if ``keys`` links them to owners, else ids."""
    return keys.select(F.col(CHILD_KEY if CHILD_KEY in keys.columns else ENTITY_ID).alias(name)).where(F.col(name).isNotNull())


def linked_keys(source, owners: str, keys: DataFrame) -> DataFrame:
    """``entity_id, child_key`` from a step's ``owners`` query; a child key with several owners gets the smallest.

    The query sees the entities as ``{ids}`` and any table of ``source`` by its name in braces.
    """
    names = {name for _, name, _, _ in Formatter().parse(owners) if name} - {"ids"}
    links = source.spark.sql(owners, ids=keys.select(ENTITY_ID), **{n: source.table(n) for n in names})
    return links.where(F.col(CHILD_KEY).isNotNull()).groupBy(CHILD_KEY).agg(F.min(ENTITY_ID).alias(ENTITY_ID))


def slice_by_keys(df: DataFrame, key_column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key_column`` equals a selected id (a semi join).

    Every matching row appears exactly as often as in ``df``; NULL keys never
    match; the columns are those of ``df``.
    """
    k = "__slice_key"
    return df.join(_keys_as(keys, k), F.col(key_column) == F.col(k), "left_semi")


def purge_by_keys(df: DataFrame, key_column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` that no selected entity owns (an anti join); NULL keys stay."""
    k = "__purge_key"
    return df.join(_keys_as(keys, k), F.col(key_column) == F.col(k), "left_anti")


def slice_per_entity(df: DataFrame, key_column: str, keys: DataFrame, id_as_text: bool = True) -> DataFrame:
    """Rows of ``df`` once per owning entity, tagged with ``entity_id`` first.

    With ``id_as_text`` the tag is the id as text, the form archive paths and
    catalogs use.
    """
    for name in RESERVED:
        if name in df.columns:
            raise ValueError(f"source already has a column named {name!r}")
    k = "__owner"
    joined = df.join(_keys_as(keys, k), F.col(key_column) == F.col(k), "inner")
    tag = F.col(k).cast("string") if id_as_text else F.col(k)
    return joined.select(tag.alias(ENTITY_ID), *[F.col(f"`{c}`") for c in df.columns])


def slice_for_chapters(df: DataFrame, targets: list[tuple[str, str, DataFrame]], id_as_text: bool = False) -> DataFrame:
    """Slices ``df`` for several chapters in one scan.

    ``targets`` holds ``(chapter, key_column, keys)``. The result has
    ``chapter, entity_id`` and the columns of ``df``; a row owned in two
    chapters appears once in each. Each source row is expanded to one
    candidate per chapter and joined once with the union of all key sets, so
    the table is read once however many chapters slice it. Keys that
    :func:`linked_keys` made are joined on their child keys, each by itself.
    Where the keys are too many to be broadcast, rows that cannot match are
    left out before the shuffle, so the keys should be stored.
    """
    for name in RESERVED + (CHAPTER,):
        if name in df.columns:
            raise ValueError(f"source already has a column named {name!r}")
    key_types = {dict(df.dtypes)[kc] for _, kc, _ in targets}
    if len(targets) == 1 or len(key_types) > 1 or any(CHILD_KEY in keys.columns for _, _, keys in targets):
        parts = []
        for chapter, key_column, keys in targets:
            matched = matched_keys(keys, "__k")
            likely = df
            if dict(matched.dtypes)["__k"] == dict(df.dtypes)[key_column] in HASHABLE:
                likely = df.where(may_match(matched, F.col(key_column)))
            if CHILD_KEY in keys.columns:
                part = slice_through(likely, key_column, keys)
                part = part.withColumn(ENTITY_ID, F.col(ENTITY_ID).cast("string")) if id_as_text else part
            else:
                part = slice_per_entity(likely, key_column, keys, id_as_text=id_as_text)
            parts.append(part.select(F.lit(chapter).alias(CHAPTER), *part.columns))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    all_keys = None
    for chapter, _, keys in targets:
        part = keys.select(F.lit(chapter).alias("__kch"), F.col(ENTITY_ID).alias("__id")).where(F.col("__id").isNotNull())
        all_keys = part if all_keys is None else all_keys.unionByName(part)
    candidates = F.array(
        *[F.struct(F.lit(ch).alias("__ch"), F.col(kc).alias("__k")) for ch, kc, _ in targets]
    )
    expanded = df.select("*", F.inline(candidates)).where(F.col("__k").isNotNull())
    if {dict(all_keys.dtypes)["__id"]} == key_types <= set(HASHABLE):
        expanded = expanded.where(may_match(all_keys, F.col("__ch"), F.col("__k")))
    joined = expanded.join(all_keys, (F.col("__ch") == F.col("__kch")) & (F.col("__k") == F.col("__id")), "inner")
    tag = F.col("__k").cast("string") if id_as_text else F.col("__k")
    return joined.select(
        F.col("__ch").alias(CHAPTER), tag.alias(ENTITY_ID), *[F.col(f"`{c}`") for c in df.columns]
    )


def owned_through(parent: DataFrame, parent_key: str, owner_column: str, keys: DataFrame) -> DataFrame:
    """Keys of ``parent`` rows owned by a selected entity: ``entity_id`` (owner), ``child_key``.

    For example the projects of selected tenants. Repeated parent rows count once.
    """
    owned = parent.join(_keys_as(keys, "__owner"), F.col(owner_column) == F.col("__owner"), "inner")
    return (
        owned.where(F.col(parent_key).isNotNull())
        .select(F.col("__owner").alias(ENTITY_ID), F.col(parent_key).alias("child_key"))
        .distinct()
    )


def slice_through(df: DataFrame, key_column: str, links: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key_column`` is a ``child_key`` of ``links``, tagged with its owner.

    ``links`` comes from :func:`owned_through`. The row's own columns are not
    consulted for ownership, only the link.
    """
    for name in RESERVED:
        if name in df.columns:
            raise ValueError(f"source already has a column named {name!r}")
    l = links.select(F.col(ENTITY_ID).alias("__owner"), F.col("child_key").alias("__child"))
    joined = df.join(l, F.col(key_column) == F.col("__child"), "inner")
    return joined.select(F.col("__owner").alias(ENTITY_ID), *[F.col(f"`{c}`") for c in df.columns])
