"""Read source-to-target workspace migrations and join workspace data to them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from landfall.functions.text import workspace_id
from landfall.operators.joins import fits_broadcast, join_dimension
from landfall.sources.tables import filter_by_workspaces, read_table, get_table_location

UNREGISTERED_ID = 0


class Migrations:
    """The migrations in scope for a job.

    Data can be heavily skewed toward one workspace, so these joins never partition by workspace
    alone. They broadcast the migrations if the row count is small enough, and use a salted join
    otherwise.
    """

    def __init__(self, rows: DataFrame, urls: Sequence[str] = ()) -> None:
        """``urls`` lists the workspaces involved, if they are known without reading ``rows``."""
        workspace_columns = ("source_workspace", "target_workspace")
        self.rows = rows.withColumns(
            {column: workspace_id(column) for column in workspace_columns}
        )
        self._urls = urls

    @cached_property
    def _few(self) -> bool:
        return fits_broadcast(self.rows)

    def with_cutover(self) -> Migrations:
        """Return the migrations that have a cutover time."""
        return Migrations(self.rows.where("cutover_at IS NOT NULL"), self._urls)

    def sides(self) -> DataFrame:
        """Unpivot to two rows per migration: ``migration_id``, ``workspace`` and ``is_source``."""
        return self.rows.selectExpr(
            "migration_id",
            "stack(2, source_workspace, true, target_workspace, false) AS (workspace, is_source)",
        )

    def workspaces(self) -> DataFrame:
        """Return the distinct source and target workspaces."""
        return self.sides().select("workspace").distinct()

    def prefilter(self, raw_df: DataFrame) -> DataFrame:
        """For a single source/target pair, push a workspace filter down to the raw table scan."""
        return filter_by_workspaces(raw_df, *self._urls)

    def involved(self, facts_df: DataFrame, *, sources_only: bool = False) -> DataFrame:
        """Filter to rows whose ``workspace`` is part of any migration, without duplicating them."""
        sides_df = self.sides().where("is_source") if sources_only else self.sides()
        matched_df = self._join(
            facts_df, sides_df.select("workspace").distinct(), "left_semi"
        )
        return matched_df.select(facts_df.columns)

    def of_source(self, facts_df: DataFrame, *columns: str) -> DataFrame:
        """Join rows to migrations on the source workspace, adding ``migration_id`` and ``columns``."""
        sources_df = self.rows.selectExpr(
            "source_workspace AS workspace", "migration_id", *columns
        )
        return self._join(facts_df, sources_df)

    def of_both_sides(self, facts_df: DataFrame) -> DataFrame:
        """Join rows to migrations on either workspace, adding ``migration_id`` and ``is_source``."""
        return self._join(facts_df, self.sides())

    def expected_in_target(self, facts_df: DataFrame, *columns: str) -> DataFrame:
        """Apply ``of_source``, then set ``workspace`` to the target for use as a lookup key.

        Looking rows up in the target, instead of replicating the target's rows per migration,
        keeps the cost linear when many sources are consolidated into one large target.
        """
        source_df = self.of_source(facts_df, "target_workspace", *columns).drop(
            "workspace"
        )
        return source_df.withColumnRenamed("target_workspace", "workspace")

    def _join(
        self, facts_df: DataFrame, dimension: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return join_dimension(facts_df, dimension, ["workspace"], how, small=self._few)


def read_migrations(
    spark: SparkSession,
    data_dir: str,
    source_url: str | None = None,
    target_url: str | None = None,
) -> Migrations:
    """Read all registered migrations, or only the one from ``source_url`` to ``target_url``.

    A pair gets ``UNREGISTERED_ID`` if it isn't registered or the migrations table doesn't exist.
    """
    if source_url is None and target_url is None:
        return Migrations(read_table(spark, data_dir, "migrations"))
    if not source_url or not target_url:
        raise ValueError("Give both a source and a target URL, or neither")
    if get_table_location(spark, data_dir, "migrations").exists():
        registered_df = read_migrations(spark, data_dir).rows.where(
            (col("source_workspace") == workspace_id(lit(source_url)))
            & (col("target_workspace") == workspace_id(lit(target_url)))
        )
        if not registered_df.isEmpty():
            return Migrations(registered_df, [source_url, target_url])
    unregistered_df = spark.range(1, numPartitions=1).select(
        lit(UNREGISTERED_ID).cast("bigint").alias("migration_id"),
        lit(source_url).alias("source_workspace"),
        lit(target_url).alias("target_workspace"),
        lit(None).cast("string").alias("wave"),
        lit(None).cast("timestamp").alias("cutover_at"),
    )
    return Migrations(unregistered_df, [source_url, target_url])
