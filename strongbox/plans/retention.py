"""The ``retention`` book: which tenants and projects are due for archiving.

The plan's structure (chapters, steps, hooks) is data, read from a
``plan_steps`` table. The entity selection of each chapter is the part a user
writes by hand; here it is a closed-tenant rule and an archived-project rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strongbox.plans.plan import Plan, Selection, load_plan

RETENTION_BOOK = "retention"

# Entity selection of each chapter of the retention book: a condition on the
# entity table, the entity time column and an inclusive time window.
RETENTION_SELECTIONS = {
    "tenants": Selection(
        where="status = 'closed'",
        time_column="closed_at",
        start="2022-01-01 00:00:00",
        end="2025-12-31 23:59:59.999999",
    ),
    "projects": Selection(
        where="archived = true",
        time_column="created_at",
        start="2023-01-01 00:00:00",
        end="2024-12-31 23:59:59.999999",
    ),
}


def retention_plan(plan_steps: DataFrame) -> Plan:
    """The retention book with its chapters' entity selections."""
    return load_plan(plan_steps, RETENTION_BOOK).with_selections(RETENTION_SELECTIONS)
