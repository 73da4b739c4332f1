"""File listings of a written archive, and a stream stopped and restarted as files arrive."""

import datetime
from strongbox.sources.tables import FrameSource


def test_metastore_and_directory_checked_scan(spark):
    import pytest

    from strongbox.sources.tables import MetastoreSource, TableNotListed, scan_source

    spark.createDataFrame([(1, "a")], "id long, v string").createOrReplaceTempView("things")
    directory = spark.createDataFrame([("app", "public", "things")], "namespace string, schema_name string, table_name string")
    got = scan_source(MetastoreSource(spark), directory, "app", "public", "things")
    assert [tuple(r) for r in got.collect()] == [(1, "a")]
    with pytest.raises(TableNotListed):
        scan_source(MetastoreSource(spark), directory, "app", "Public", "things")


def test_routed_source_reads_each_namespace_from_its_store(spark):
    import pytest

    from strongbox.sources.tables import FrameSource, RoutedSource, TableNotListed

    app = FrameSource({"tenants": spark.createDataFrame([(1,)], "tenant_id long")})
    logs = FrameSource({"activity_log": spark.createDataFrame([(1, 1), (2, 1)], "log_id long, tenant_id long")})
    directory = spark.createDataFrame(
        [("app", "tenants"), ("logs", "activity_log"), ("app", "both"), ("logs", "both")], "namespace string, table_name string"
    )
    routed = RoutedSource(directory, {"app": app, "logs": logs})
    assert routed.table("tenants").count() == 1 and routed.table("activity_log").count() == 2
    with pytest.raises(LookupError):
        routed.table("both")
    with pytest.raises(TableNotListed):
        routed.table("unknown")


def test_export_query_csv_round_trips_the_tenants(spark, data_root):
    from strongbox.queries.transfer import export_query_csv

    for name in ("sf0.001", "odd"):
        folder = data_root / name
        if not folder.exists():
            folder = data_root.parent / name
        got = {r["tenant_id"]: r for r in export_query_csv(spark, str(folder)).collect()}
        src = spark.read.parquet(str(folder / "tenants.parquet")).collect()
        assert len(got) == len({r["tenant_id"] for r in src})
        for r in src:
            g = got[str(r["tenant_id"])]
            assert (g["slug"], g["display_name"], g["plan"]) == (r["slug"], r["display_name"], r["plan"])
            assert (g["created_at"] is None) == (r["created_at"] is None)


def test_jdbc_source_reads_in_parallel_ranges(spark):
    # an in-memory embedded Derby database: it lives inside this process and opens no port
    import uuid

    from pyspark.sql import functions as F

    from strongbox.operators import slicing
    from strongbox.sources.tables import JdbcSource

    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.createDataFrame([(i, i % 7, None if i % 5 == 0 else f"n{i}") for i in range(200)], "ID long, OWNER long, NOTE string")
    rows.write.jdbc(url, "APP.ITEMS", properties=props)
    source = JdbcSource(spark, url, props, schema="APP", partitions={"ITEMS": ("ID", 0, 200, 4)})
    items = source.table("ITEMS")
    assert items.rdd.getNumPartitions() == 4
    keys = spark.createDataFrame([(3,), (5,)], "entity_id long")
    part = slicing.slice_by_keys(items, "OWNER", keys)
    assert part.count() == rows.where(F.col("OWNER").isin(3, 5)).count()
    assert source.table("ITEMS").where(F.col("NOTE").isNull()).count() == 40
