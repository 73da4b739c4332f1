"""Totals agree with per-entity sizes, and sketched quantiles stay within their promised error."""

from strongbox.operators import entities, sizing
from strongbox.plans.retention import retention_plan
from strongbox.session import parquet_source


def test_totals_are_exact_and_quantiles_close(spark, data_root):
    source = parquet_source(spark, str(data_root / "sf0.01"))
    plan = retention_plan(source.table("plan_steps"))
    keys = entities.chapter_keys(source, list(plan.chapters))
    exact = {
        r["chapter"]: (r["n_rows"], r["bytes"])
        for r in sizing.hook_sizes_per_entity(plan, source, keys).groupBy("chapter").sum("n_rows", "bytes")
        .withColumnRenamed("sum(n_rows)", "n_rows").withColumnRenamed("sum(bytes)", "bytes").collect()
    }
    approx = {r["chapter"]: (r["n_rows"], r["bytes"]) for r in sizing.hook_totals(plan, source, keys).collect()}
    for chapter, (n, b) in exact.items():
        an, ab = approx[chapter]
        assert (an, ab) == (float(n), float(b))
    per_entity = sizing.entity_sizes(plan, source, keys, steps=False)
    q = {r["chapter"]: r for r in sizing.size_quantiles(per_entity).collect()}
    for chapter in q:
        sizes = sorted(r["bytes"] for r in per_entity.where(per_entity.chapter == chapter).collect())
        n = len(sizes)
        assert q[chapter]["n_entities"] == n and q[chapter]["max"] == sizes[-1]
        for name, frac in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [i + 1 for i, v in enumerate(sizes) if v == q[chapter][name]]
            assert ranks and min(abs(r - frac * n) for r in ranks) <= max(1, 0.01 * n) + 1
