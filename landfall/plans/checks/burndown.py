"""Track source-to-target differences as fixes are applied and listings are recrawled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landfall.operators.joins import join_skewed, apply_bloom_filter
from landfall.plans.checks.rules import missing_count
from landfall.sinks.scratch import stage
from landfall.sources.listings import Capture, read_crawl_numbers, read_all_crawls
from landfall.sources.migrations import Migrations, read_migrations
from landfall.sources.resources import FLAT_RESOURCES


def count_missing_by_crawl(
    capture: Capture,
    migrations: Migrations,
    crawls: Sequence[int],
    name_filter: DataFrame | None = None,
) -> DataFrame:
    """Return source records missing from the target in any crawl, with ``missing`` per crawl.

    ``source_copies`` holds the source counts, and ``workspace`` is the target. A listing remains
    effective until a valid one supersedes it, so invalid recrawls are ignored. All crawls are
    compared in a single join using arrays of counts.

    ``name_filter`` limits the result to the given ``migration_id``, ``resource`` and ``name`` keys.
    A Bloom filter drops nearly all other records before any shuffle, but they are still considered
    when validating listings.
    """
    records = capture.records()
    if name_filter is not None:
        filter_keys = join_skewed(name_filter, migrations.sides(), ["migration_id"])
        records = apply_bloom_filter(
            records, filter_keys.select("workspace", "resource", "name")
        )
    join_keys = ["workspace", "resource", "round_no"]
    replaced_at_sql = (
        "lead(round_no) OVER (PARTITION BY workspace, resource ORDER BY round_no)"
    )
    effective_listings = (
        capture.listings()
        .where("round_no = 0 OR flaw IS NULL")
        .selectExpr(*join_keys, f"{replaced_at_sql} AS replaced_at")
    )
    count_exprs = [
        f"count_if(round_no <= {n} AND coalesce({n} < replaced_at, true))"
        for n in crawls
    ]
    record_counts = stage(
        join_skewed(records, effective_listings, join_keys)
        .groupBy("workspace", "resource", "name", "settings")
        .agg(expr(f"array({', '.join(count_exprs)}) AS copies"))
    )
    missing_sql = missing_count("resource", "wanted", "coalesce(found, 0)")
    by_crawl_sql = f"zip_with(source_copies, coalesce(copies, array()), (wanted, found) -> {missing_sql})"
    missing_records = (
        migrations.expected_in_target(
            record_counts.withColumnRenamed("copies", "source_copies")
        )
        .join(record_counts, ["workspace", "resource", "name", "settings"], "left")
        .selectExpr("* EXCEPT (copies)", f"{by_crawl_sql} AS missing")
        .where("array_max(missing) > 0")
    )
    if name_filter is None:
        return missing_records
    return join_skewed(
        missing_records, name_filter, ["migration_id", "resource", "name"], "left_semi"
    )


def remediation_burndown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count remaining, resolved and new differences per migration, resource and crawl."""
    migrations = read_migrations(spark, data_dir)
    crawls = read_crawl_numbers(spark, data_dir)
    capture = read_all_crawls(spark, data_dir, FLAT_RESOURCES).staged()
    explode_crawls_sql = (
        f"posexplode(array({', '.join(map(str, crawls))})) AS (place, round_no)"
    )
    crawl_counts = (
        count_missing_by_crawl(capture, migrations, crawls)
        .selectExpr("migration_id", "resource", "missing", explode_crawls_sql)
        .selectExpr(
            "*",
            "missing[place] AS now",
            "coalesce(get(missing, place - 1), 0) AS before",
        )
    )
    kinds_sql = ", ".join(repr(resource.kind) for resource in FLAT_RESOURCES)
    zero_counts = migrations.rows.selectExpr(
        "migration_id",
        f"explode(array({kinds_sql})) AS resource",
        "0L AS now",
        "0L AS before",
    ).selectExpr("*", explode_crawls_sql)
    return (
        crawl_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("migration_id", "resource", "round_no")
        .agg(
            expr("sum(now) AS missing_count"),
            expr("sum(greatest(before - now, 0)) AS resolved"),
            expr("sum(greatest(now - before, 0)) AS introduced"),
        )
    )
