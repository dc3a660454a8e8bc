"""Surrogate keys, checked appends and keyed merges."""

import pytest
from pyspark.sql import functions as F
from conftest import data_root
from starmart.operators.keys import with_file_keys, with_row_keys, with_surrogate_key
from starmart.operators.running import before_in_group, max_before
from starmart.operators.tables import KeyViolation, append_table, merge_table
from starmart.sources.readers import read_source

ORDER = ["order_id", "product_id", "unit_price", "quantity", "discount"]


def _pairs(df, key):
    return sorted(tuple(r) for r in df.select(key, *ORDER).collect())


def test_ordered_keys_do_not_depend_on_partitioning(spark):
    lines = read_source(spark, data_root("odd"), "order_details")
    a = with_surrogate_key(lines.repartition(3), "k", ORDER, buckets=5)
    b = with_surrogate_key(lines.repartition(11, "quantity"), "k", ORDER, buckets=17)
    assert _pairs(a, "k") == _pairs(b, "k")
    keys = [r.k for r in a.select("k").collect()]
    assert sorted(keys) == list(range(1, lines.count() + 1))


def test_ordered_keys_follow_the_order_with_nulls_last(spark):
    # Made-up rows: a NULL order id sorts after every other row.
    rows = [(None, 1), (5, 2), (1, 9), (1, 3), (3, 1)]
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    keyed = with_surrogate_key(df, "k", ["order_id", "product_id"], start=10, buckets=2)
    got = [tuple(r) for r in keyed.orderBy("k").collect()]
    assert got == [(10, 1, 3), (11, 1, 9), (12, 3, 1), (13, 5, 2), (14, None, 1)]


def test_row_keys_are_one_to_n_and_stable(spark):
    lines = read_source(spark, data_root("sf0.001"), "order_details")
    a = with_row_keys(lines.repartition(2), "k", start=7)
    b = with_row_keys(lines.repartition(9), "k", start=7)
    keys = sorted(r.k for r in a.select("k").collect())
    assert keys == list(range(7, 7 + lines.count()))
    assert _pairs(a, "k") == _pairs(b, "k")


def test_keys_of_written_rows_are_one_to_n_without_moving_a_row(spark, tmp_path):
    path = str(tmp_path / "rows")
    # Repeated and NULL rows, in several files, one of them empty.
    rows = spark.range(3000, numPartitions=6).select(F.when(F.col("id") % 3 > 0, F.col("id") % 100).alias("v"), F.lit("x").alias("w"))
    rows.write.partitionBy("v").parquet(path)
    rows.drop("v").limit(0).write.mode("append").parquet(f"{path}/v=1")
    table = spark.read.parquet(path)
    assert table.count() == 3000
    keyed = with_file_keys(table, "k", start=5)
    assert sorted(r.k for r in keyed.select("k").collect()) == list(range(5, 3005))
    assert keyed.drop("k").exceptAll(table).count() == 0
    plan = keyed._jdf.queryExecution().optimizedPlan().toString()
    assert "row_number" not in plan and "RepartitionByExpression" not in plan


def test_every_task_numbers_or_searches_one_bucket(spark):
    rows = spark.range(8000).select(F.lit(1).alias("g"), "id", F.col("id").alias("v"))
    results = [
        max_before(rows, "id", "v", "newest", buckets=8),
        before_in_group(rows, "g", ["id"], sums={"before": "v"}),
    ]
    for result in results:
        sizes = [r["count"] for r in result.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == 8
        assert max(sizes) < 2000


def test_append_creates_then_refuses_repeated_keys(spark, tmp_path):
    path = str(tmp_path / "dim")
    # Made-up supplier rows.
    batch = spark.createDataFrame([(1, "A"), (2, "B")], "supplier_id bigint, company_name string")
    append_table(batch, path, ["supplier_id"])
    with pytest.raises(KeyViolation):
        append_table(batch.select("company_name", "supplier_id"), path, ["supplier_id"])
    more = spark.createDataFrame([("C", 3)], "company_name string, supplier_id bigint")
    append_table(more, path, ["supplier_id"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "A"), (2, "B"), (3, "C")]


def test_append_refuses_a_batch_that_repeats_a_key(spark, tmp_path):
    batch = spark.createDataFrame([(1, "A"), (1, "B")], "supplier_id bigint, company_name string")
    with pytest.raises(KeyViolation):
        append_table(batch, str(tmp_path / "dim"), ["supplier_id"])


def test_merge_replaces_inserts_and_keeps(spark, tmp_path):
    path = str(tmp_path / "dim")
    schema = "customer_id bigint, company_name string"
    merge_table(spark.createDataFrame([(1, "old"), (2, "kept")], schema), path, ["customer_id"])
    extract = spark.createDataFrame([(1, "new"), (3, "added")], schema)
    merged = merge_table(extract, path, ["customer_id"])
    expected = [(1, "new"), (2, "kept"), (3, "added")]
    assert sorted(tuple(r) for r in merged.collect()) == expected
    again = merge_table(extract, path, ["customer_id"])
    assert sorted(tuple(r) for r in again.collect()) == expected
    with pytest.raises(KeyViolation):
        merge_table(spark.createDataFrame([(4, "x"), (4, "y")], schema), path, ["customer_id"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == expected


def test_schema_mismatch_stops_a_read(spark, tmp_path):
    from starmart.sources.readers import SchemaMismatch

    folder = tmp_path / "bad"
    # Made-up categories whose id is text.
    bad = spark.createDataFrame(
        [("x", "n", "d")], "category_id string, category_name string, description string"
    )
    bad.write.parquet(str(folder / "categories.parquet"))
    with pytest.raises(SchemaMismatch):
        read_source(spark, str(folder), "categories")


def test_a_missing_source_column_stops_a_job(spark, tmp_path):
    from starmart import jobs
    from starmart.sources.readers import SchemaMismatch

    lines = read_source(spark, data_root("sf0.001"), "order_details")
    lines.drop("discount").write.parquet(str(tmp_path / "order_details.parquet"))
    with pytest.raises(SchemaMismatch, match="discount is missing"):
        jobs.stage_order_details(spark, str(tmp_path))


def test_defaults_fill_only_missing_columns(spark):
    from starmart.sources.staging import timestamp_literal, with_defaults

    df = spark.createDataFrame([(1, None)], "supplier_id bigint, load_date timestamp_ntz")
    kept = with_defaults(df, {"load_date": timestamp_literal("2026-01-01 00:00:00")})
    assert kept.first().load_date is None
    filled = with_defaults(df.drop("load_date"), {"load_date": timestamp_literal("2026-01-01 00:00:00")})
    assert str(filled.first().load_date) == "2026-01-01 00:00:00"


def test_ordered_keys_on_a_hot_first_column(spark):
    # Made-up lines: order 7 holds a third of all rows, with distinct products.
    rows = [(7, p, p % 5) for p in range(600)] + [(o, o % 11, 1) for o in range(1200)]
    df = spark.createDataFrame(rows, "order_id bigint, product_id bigint, quantity int")
    keyed = with_surrogate_key(df.repartition(5), "k", ["order_id", "product_id", "quantity"], buckets=8)
    got = [tuple(r) for r in keyed.orderBy("k").collect()]
    expected = [(i + 1,) + row for i, row in enumerate(sorted(rows))]
    assert got == expected
    sizes = (
        df.repartitionByRange(8, "order_id", "product_id", "quantity")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(r["count"] for r in sizes) < 0.3 * len(rows)


def test_build_refuses_a_dimension_with_a_repeated_key(spark, tmp_path):
    import fixture_tables
    from starmart.plans.marts import MartBuild
    from starmart.sources.schemas import SOURCES

    root = fixture_tables.write(spark, str(tmp_path / "src"))
    # Made-up extract with supplier 1 twice.
    rows = fixture_tables._rows("suppliers", [{"supplier_id": 1, "company_name": "A"},
                                              {"supplier_id": 1, "company_name": "B"}])
    spark.createDataFrame(rows, SOURCES["suppliers"].schema).coalesce(1).write.mode("overwrite").parquet(
        f"{root}/suppliers.parquet"
    )
    build = MartBuild(spark, root, str(tmp_path / "warehouse"))
    build.load_staging()
    with pytest.raises(KeyViolation):
        build.write_dimensions(["dim_supplier"])
    assert not (tmp_path / "warehouse" / "dim_supplier").exists()


def test_shuffles_are_sized_from_the_input(spark):
    from starmart import session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        session.configure(spark, input_bytes=1024**4)
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == 4096
        session.configure(spark, input_bytes=100 * 1024**4)
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == 409_600
        assert session.source_bytes(spark, data_root("sf0.001")) > 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_merge_recovers_a_table_left_aside(spark, tmp_path):
    from starmart.operators.tables import merge_table

    path = tmp_path / "dim"
    merge_table(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), str(path), ["k"])
    path.rename(f"{path}.replaced-stopped")
    merged = merge_table(spark.createDataFrame([(2, "c")], "k long, v string"), str(path), ["k"])
    assert sorted(map(tuple, merged.collect())) == [(1, "a"), (2, "c")]


def test_rows_that_differ_in_which_column_is_null_are_no_repeats(spark):
    from starmart.operators.quality import _table_profile

    rows = spark.createDataFrame([("a", None), (None, "a")], "x string, y string")
    assert _table_profile("t", rows).first()["repeated_rows"] == 0


def test_a_busy_customer_fits_the_reports(spark):
    from decimal import Decimal

    from starmart.operators.facts import fact_customer_sales

    lines = spark.createDataFrame([(1, Decimal("99999999.00"), 40, Decimal(0))], "order_id long, unit_price decimal(10,2), quantity int, discount decimal(7,6)")
    orders = spark.sql("SELECT 1L AS order_id, 5L AS customer_id, DATE'2024-01-02' AS order_date")
    fact = fact_customer_sales(lines, orders, spark.sql("SELECT 5L AS customer_id"), keyed=False, wide=True)
    assert fact.first()["total_amount"] == Decimal("3999999960.00")


def test_a_later_file_without_a_declared_column_stops_the_load(spark, tmp_path):
    import fixture_tables

    from starmart.plans.marts import MartBuild
    from starmart.sources.readers import SchemaMismatch

    root = fixture_tables.write(spark, str(tmp_path / "src"))
    # A made-up second file of suppliers that lacks nearly all columns.
    spark.createDataFrame([(9, "Late Co")], "supplier_id bigint, company_name string").write.mode("append").parquet(f"{root}/suppliers.parquet")
    build = MartBuild(spark, root, str(tmp_path / "warehouse"))
    with pytest.raises(SchemaMismatch, match=r"suppliers\.city is missing"):
        build.load_staging()
    assert not (tmp_path / "warehouse").exists()


def test_defaults_fill_only_missing_columns(spark):
    from starmart.sources.staging import timestamp_literal, with_defaults

    rows = spark.createDataFrame([(1, None), (1, None)], "id int, note string")
    filled = with_defaults(rows, {"note": F.lit("x"), "load_date": timestamp_literal("2026-01-01 00:00:00")})
    assert [(r.id, r.note, str(r.load_date)) for r in filled.collect()] == [(1, None, "2026-01-01 00:00:00")] * 2
