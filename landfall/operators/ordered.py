"""Order-dependent operators that avoid sending all rows of a key to a single task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, max_by, min_by

from landfall.operators.joins import join_skewed
from landfall.sinks.scratch import stage

# Block size per level: 2**12 sequence numbers, then 2**22 such blocks, then a single block.
_BLOCK_BITS = (12, 34, 64)


class Aggregate(NamedTuple):
    """An aggregate function that supports partial aggregation, and its input SQL expression."""

    function: Literal["sum", "min", "max"]
    value: str

    def of(self, expr: str) -> str:
        """Build SQL that applies the function to ``expr``, such as a column of partial results."""
        return f"{self.function}({expr})"

    def combine(self, left: str, right: str) -> str:
        """Build SQL that merges two partial results, either of which may be NULL."""
        if self.function == "sum":
            return f"coalesce({left}, 0) + coalesce({right}, 0)"
        return f"{'least' if self.function == 'min' else 'greatest'}({left}, {right})"


def _partition_by_clause(*columns: str) -> str:
    """Build a PARTITION BY clause with a leading hash so the sort compares integers, not URLs."""
    return f"PARTITION BY xxhash64({', '.join(columns)}), {', '.join(columns)}"


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key by the ``order_by`` SQL expressions, with ``rank``.

    Spark applies limits of up to 1000 both before and after the shuffle, so a hot key contributes
    at most ``count`` rows from each input partition.
    """
    window = f"{_partition_by_clause(*keys)} ORDER BY {', '.join(order_by)}"
    return rows.selectExpr("*", f"row_number() OVER ({window}) AS rank").where(
        f"rank <= {count}"
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values."""
    return get_top_n_per_key(
        rows, keys, [f"{column} DESC" for column in order_by], 1
    ).drop("rank")


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Aggregate],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add running aggregates per key, ordered by the ``order_by`` columns.

    Rows are split into range partitions of similar size, so a hot key spans many partitions. Each
    partition is scanned independently, then offset by the key's totals from earlier partitions.
    Only a partition's first key can have earlier rows, so there is at most one offset row per
    partition and the offsets are safe to broadcast. ``order_by`` must be unique within each key.
    """
    partitioned = stage(
        rows.repartitionByRange(*keys, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_frame = (
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
        if include_current
        else preceding_frame
    )
    offset_window = f"({_partition_by_clause(*keys)} ORDER BY _slice {preceding_frame})"
    local_window = f"({_partition_by_clause(*keys, '_slice')} ORDER BY {', '.join(order_by)} {running_frame})"
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(
            *(
                F.expr(f"{agg.of(agg.value)} AS _{name}")
                for name, agg in aggregates.items()
            )
        )
        .selectExpr(
            *keys,
            "_slice",
            f"count(*) OVER {offset_window} > 0 AS _continued",
            *(
                f"{agg.of(f'_{name}')} OVER {offset_window} AS _earlier_{name}"
                for name, agg in aggregates.items()
            ),
        )
        .where("_continued")
    )
    local_totals = partitioned.selectExpr(
        "*",
        *(
            f"{agg.of(agg.value)} OVER {local_window} AS _{name}"
            for name, agg in aggregates.items()
        ),
    )
    return join_skewed(
        local_totals, broadcast(offsets), [*keys, "_slice"], "left"
    ).selectExpr(
        *rows.columns,
        *(
            f"{agg.combine(f'_{name}', f'_earlier_{name}')} AS {name}"
            for name, agg in aggregates.items()
        ),
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the prior row's ``order_by`` values (NULL for a key's first)."""
    previous_agg = Aggregate("max", f"struct({', '.join(order_by)})")
    return with_running_totals(
        rows, keys, order_by, {"previous": previous_agg}, include_current=False
    )


def pair_consecutive_rows(
    rows: DataFrame, keys: Sequence[str], seq_col: str, value_col: str
) -> DataFrame:
    """Return each row after a key's first with ``previous_<seq_col>`` and ``previous_<value_col>``.

    For rows with a unique sequence number in ``seq_col``, this is cheaper than ``with_previous``
    because the number itself partitions each key into blocks of bounded size. Adjacent rows are
    paired within blocks, then block boundary rows are paired within progressively larger blocks.
    """
    spans = rows
    last_seq_col = seq_col
    last_value_col = value_col
    pair_dfs = []
    for bits in _BLOCK_BITS:
        block_expr = f"shiftright({seq_col}, {bits})" if bits < 64 else "0"
        blocks = spans.withColumn("_block", F.expr(block_expr))
        window = f"({_partition_by_clause(*keys, '_block')} ORDER BY {seq_col})"
        lagged = blocks.selectExpr(
            *keys,
            seq_col,
            value_col,
            f"lag({last_seq_col}) OVER {window} AS previous_{seq_col}",
            f"lag({last_value_col}) OVER {window} AS previous_{value_col}",
        )
        pair_dfs.append(lagged.where(f"previous_{seq_col} IS NOT NULL"))
        spans = blocks.groupBy(*keys, "_block").agg(
            F.min(seq_col).alias(seq_col),
            min_by(value_col, seq_col).alias(value_col),
            F.max(last_seq_col).alias("_last_serial"),
            max_by(last_value_col, seq_col).alias("_last_value"),
        )
        last_seq_col = "_last_serial"
        last_value_col = "_last_value"
    return reduce(DataFrame.unionByName, pair_dfs)


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Aggregate events as of each distinct key and ``at`` in ``probes`` (an as-of join).

    Both inputs have the key columns and ``at``; the cutoff is inclusive. Probes are unioned into
    the event timeline rather than joined to events, so the cost stays linear when a key has many
    of both. ``probes`` is read twice. Sums over no events are 0.
    """
    probe_ranges = probes.groupBy(*keys).agg(
        F.expr("min(at) AS _first"), F.expr("max(at) AS _last")
    )
    # Events before a key's first probe count towards all its probes, so collapse them into one row.
    relevant_events = (
        join_skewed(events, probe_ranges, keys)
        .where("at <= _last")
        .selectExpr(
            *keys,
            "greatest(at, _first) AS at",
            *(f"{agg.value} AS _own_{name}" for name, agg in aggregates.items()),
        )
    )
    flagged_probes = probes.selectExpr(*keys, "at", "true AS _asked")
    timeline = (
        relevant_events.unionByName(flagged_probes, allowMissingColumns=True)
        .groupBy(*keys, "at")
        .agg(
            F.expr("bool_or(_asked) AS _asked"),
            *(
                F.expr(f"{agg.of(f'_own_{name}')} AS _own_{name}")
                for name, agg in aggregates.items()
            ),
        )
    )
    running_aggs = {
        name: Aggregate(agg.function, f"_own_{name}")
        for name, agg in aggregates.items()
    }
    return (
        with_running_totals(timeline, keys, ["at"], running_aggs)
        .where("_asked")
        .select(*keys, "at", *aggregates)
    )
