"""Join and shuffle helpers for potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pmod
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

BROADCAST_ROWS_SETTING = "spark.landfall.broadcastRows"
BROADCAST_BYTES_SETTING = "spark.landfall.broadcastBytes"
SALTS_SETTING = "spark.landfall.salts"
_DEFAULT_BROADCAST_ROWS = "200000"
_DEFAULT_BROADCAST_BYTES = str(32 << 20)
_DEFAULT_SALTS = "64"
# Maximum size of a broadcast Bloom filter in 64-bit words, regardless of the number of keys.
_SCREEN_WORDS = 1 << 21


def spread(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition rows across all cores before a step with high fan-out.

    Adaptive query execution (AQE) sizes tasks by input, so it would coalesce a small input into one
    task however large the output. It does not override an explicit partition count.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *columns)


def _width(column: StructField) -> str:
    """Build a SQL expression that estimates the size of a column value in bytes."""
    quoted_name = f"`{column.name.replace('`', '``')}`"
    if isinstance(column.dataType, StringType | BinaryType):
        return f"8L + coalesce(octet_length({quoted_name}), 0)"
    if isinstance(column.dataType, AtomicType):
        return "8L"
    return f"8L + octet_length(to_json(array({quoted_name})))"


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` is within the broadcast row and byte limits. Triggers a Spark job."""
    conf = rows.sparkSession.conf
    max_rows = int(conf.get(BROADCAST_ROWS_SETTING, _DEFAULT_BROADCAST_ROWS))
    max_bytes = int(conf.get(BROADCAST_BYTES_SETTING, _DEFAULT_BROADCAST_BYTES))
    row_sizes = rows.selectExpr(f"{' + '.join(map(_width, rows.schema))} AS width")
    row_count, total_bytes = (
        row_sizes.limit(max_rows + 1).selectExpr("count(*)", "sum(width)").first()
    )
    return row_count <= max_rows and (total_bytes or 0) <= max_bytes


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if it passes ``fits_broadcast``."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def add_bloom_filter_flag(
    rows: DataFrame, keys_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key may be in ``keys_df``.

    The keys are broadcast as a fixed-size Bloom filter, so ``rows`` is never shuffled. There are no
    false negatives, but the false positive rate grows with the number of keys.
    """
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word_index = expr(f"{key_hash} >> 18 & {_SCREEN_WORDS - 1}")
    bit_mask = " | ".join(
        f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return joined.selectExpr(
        "* EXCEPT (_word, _bits)", f"({bit_mask}) & ~_bits <=> 0 AS {flag_col}"
    )


def apply_bloom_filter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows that pass a Bloom filter built from ``keys_df``. Equal keys get the same result."""
    return (
        add_bloom_filter_flag(rows, keys_df, "_passes").where("_passes").drop("_passes")
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    small: bool,
) -> DataFrame:
    """Join facts to a dimension on a low-cardinality key, such as the workspace, avoiding skew.

    ``small`` is the result of ``fits_broadcast``. A small dimension is broadcast. Otherwise the
    facts are salted with a row hash, which is deterministic across task retries, and the dimension
    is replicated for each salt. ``facts`` may be a streaming DataFrame.
    """
    if small:
        return facts.join(broadcast(dimension), list(on), how)
    salt_count = int(facts.sparkSession.conf.get(SALTS_SETTING, _DEFAULT_SALTS))
    salted = facts.withColumn("_salt", pmod(F.hash(*facts.columns), salt_count))
    replicated = dimension.selectExpr(
        "*", f"explode(sequence(0, {salt_count - 1})) AS _salt"
    )
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def join_skewed(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join of two large tables that lets AQE split skewed partitions.

    Spark only splits a skewed partition if both sides come directly from a shuffle and nothing
    downstream relies on their partitioning. An aggregation on the join key before or after the join
    prevents this. Prepending a hash to the join key gives the join its own shuffles. It also lets
    the sort compare integers instead of URLs with long common prefixes.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    key_aliases = {name: f"_right_{name}" for name in on}
    right_cols = [] if how in ("left_semi", "left_anti") else right.columns
    hashed_right = right.selectExpr(
        f"{key_hash} AS _right_hash",
        *(f"`{name}` AS `{alias}`" for name, alias in key_aliases.items()),
        *(f"`{name}`" for name in right_cols if name not in key_aliases),
    )
    key_conditions = [f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items()]
    condition = " AND ".join([f"{key_hash} = _right_hash", *key_conditions])
    return left.join(hashed_right, expr(condition), how).drop(
        "_right_hash", *key_aliases.values()
    )
