"""Archive plans: chapters of entities and the steps that own their rows.

A plan (a "book") has chapters. Each chapter selects entities from one table
by a key column and, optionally, a condition and a time window. Its steps
then name the data each entity owns:

* ``partial``: rows of ``source_table`` whose ``key_column`` equals an entity key;
* ``table``: whole tables, listed per entity in a registry table;
* ``hook``: a shared partial step that runs in every chapter with that
  chapter's own key column.

A step's rows can also belong to an entity through other tables, such as line
items through their order: ``owners`` then holds SQL that yields which entity
owns which value of ``key_column``.

Steps whose name starts with ``_`` are switched off, and hooks of any other
type are ignored. The plan is configuration: it is read once on the driver and
its size grows with the number of steps, never with the data.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTIAL = "partial"
TABLE = "table"
HOOK = "hook"
INDEX = "index"


@dataclass(frozen=True)
class Step:
    """One step of a chapter, or a shared hook when ``chapter`` is None.

    ``owners`` is a query over ``{ids}``, the chapter's entities, and source
    tables in braces. It returns ``entity_id`` and ``child_key``: rows whose
    ``key_column`` equals ``child_key`` belong to that entity.
    """

    name: str
    kind: str
    position: int
    source_table: str
    key_column: str | None = None
    namespace: str | None = None
    chapter: str | None = None
    owners: str | None = None

    @property
    def enabled(self) -> bool:
        return not self.name.startswith("_")


@dataclass(frozen=True)
class Selection:
    """Which rows of the entity table are entities, and their entity time.

    ``where`` is a Spark SQL condition over the entity table. ``time_column``
    gives the entity time; with ``start`` or ``end`` set, both bounds are
    inclusive and a NULL time never matches. A bound given as a bare date
    means midnight.
    """

    where: str | None = None
    time_column: str | None = None
    start: datetime | str | None = None
    end: datetime | str | None = None
    attributes: tuple[str, ...] = ()


@dataclass(frozen=True)
class Chapter:
    name: str
    namespace: str
    entity_table: str
    key_column: str
    steps: tuple[Step, ...] = ()
    selection: Selection = field(default_factory=Selection)

    def partial_steps(self) -> list[Step]:
        return sorted((s for s in self.steps if s.kind == PARTIAL and s.enabled), key=lambda s: s.position)

    def table_steps(self) -> list[Step]:
        return sorted((s for s in self.steps if s.kind == TABLE and s.enabled), key=lambda s: s.position)


@dataclass(frozen=True)
class Plan:
    book: str
    chapters: tuple[Chapter, ...]
    hooks: tuple[Step, ...] = ()

    def chapter(self, name: str) -> Chapter:
        for c in self.chapters:
            if c.name == name:
                return c
        raise KeyError(name)

    def active_hooks(self) -> list[Step]:
        return sorted((h for h in self.hooks if h.kind == HOOK and h.enabled), key=lambda s: s.position)

    def hook_for(self, hook: Step, chapter: Chapter) -> Step:
        """The hook as it runs in ``chapter``: keyed by the chapter's own key column."""
        return replace(hook, key_column=hook.key_column or chapter.key_column, chapter=chapter.name)

    def slice_steps(self, chapter: Chapter) -> list[Step]:
        """Partial steps of the chapter in position order, then its hooks in position order."""
        return chapter.partial_steps() + [self.hook_for(h, chapter) for h in self.active_hooks()]

    def qualified(self) -> Plan:
        """The plan with every table named ``namespace.table``, for databases that share table names."""
        def named(step: Step, namespace: str) -> Step:
            return replace(step, source_table=f"{step.namespace or namespace}.{step.source_table}")

        if self.hooks:
            raise ValueError("hooks run in every chapter and cannot name one database")
        return replace(self, chapters=tuple(
            replace(c, entity_table=f"{c.namespace}.{c.entity_table}", steps=tuple(named(s, c.namespace) for s in c.steps))
            for c in self.chapters
        ))

    def with_selections(self, selections: dict[str, Selection]) -> Plan:
        return replace(
            self,
            chapters=tuple(replace(c, selection=selections.get(c.name, c.selection)) for c in self.chapters),
        )


def load_plan(plan_steps: DataFrame, book: str) -> Plan:
    """Builds a :class:`Plan` from rows of ``book, chapter, namespace, step, step_type,
    position, source_table, key_column``.

    Each chapter has one ``index`` row naming its entity table and key; rows
    with a NULL chapter are shared hooks. Only the plan's rows reach the driver.
    """
    rows = (
        plan_steps.where(F.col("book") == F.lit(book))
        .select("chapter", "namespace", "step", "step_type", "position", "source_table", "key_column")
        .collect()
    )
    chapters: dict[str, dict] = {}
    hooks: list[Step] = []
    for r in rows:
        step = Step(
            name=r["step"],
            kind=r["step_type"],
            position=int(r["position"]),
            source_table=r["source_table"],
            key_column=r["key_column"],
            namespace=r["namespace"],
            chapter=r["chapter"],
        )
        if r["chapter"] is None:
            hooks.append(step)
            continue
        entry = chapters.setdefault(r["chapter"], {"index": None, "steps": []})
        if r["step_type"] == INDEX:
            entry["index"] = step
        else:
            entry["steps"].append(step)
    built = []
    for name in sorted(chapters):
        entry = chapters[name]
        index = entry["index"]
        if index is None:
            raise ValueError(f"chapter {name!r} of book {book!r} has no index row")
        built.append(
            Chapter(
                name=name,
                namespace=index.namespace,
                entity_table=index.source_table,
                key_column=index.key_column,
                steps=tuple(sorted(entry["steps"], key=lambda s: s.position)),
            )
        )
    if not built:
        raise ValueError(f"book {book!r} has no chapters")
    return Plan(book=book, chapters=tuple(built), hooks=tuple(sorted(hooks, key=lambda s: s.position)))
