"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are shuffled and split into blocks, and one block is scheduled per slot.
Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due before
slot ``ceil((j + 1) / w)``. Scheduling released blocks earliest-deadline-first meets every
deadline, so after any number of slots each source is less than one block from its share (Baruah,
Cohen, Plaxton and Varvel, "Proportionate progress", Algorithmica 15, 1996).

Weights are never rounded. The scheduler state at any slot can be rebuilt from a warm-up as long as
the lowest-weight source's period, so tasks compute segments of the schedule independently.
"""

import heapq
import math
import sys
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from landfall.llm.batches import Columns, map_batches
from landfall.operators.ordered import Aggregate, with_running_totals
from landfall.sinks.scratch import stage_as_table

MAX_SOURCES = 100_000
# Floats that represent fractions with this denominator, such as thousandths, thirds and sevenths,
# are treated as those exact fractions.
_COMMON_DENOMINATOR = 63_000
_SLOTS_PER_BATCH = 1 << 15

Weights = Mapping[str | None, float]


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to the smallest integers in the same ratio, with no upper bound."""

    def to_scaled_fraction(weight: float) -> Fraction:
        exact = Fraction(float(weight)) * _COMMON_DENOMINATOR
        return (
            Fraction(round(exact))
            if round(exact) / _COMMON_DENOMINATOR == weight
            else exact
        )

    fractions = [to_scaled_fraction(weight) for weight in weights]
    scale = math.lcm(*(fraction.denominator for fraction in fractions))
    shares = [int(fraction * scale) for fraction in fractions]
    divisor = math.gcd(*shares)
    return [share // divisor for share in shares]


def earliest_deadline_cycle(
    shares: Sequence[int], block_counts: Sequence[int] = (), end: int | None = None
) -> list[list[int]]:
    """Return each source's slots for one cycle, or resume from ``block_counts`` up to ``end``.

    Deadline ties are broken by lowest source index.
    """
    cycle = sum(shares)
    next_blocks = list(block_counts) or [0] * len(shares)
    slots = [[] for _ in shares]
    pending = sorted(
        (next_blocks[i] * cycle // share, i) for i, share in enumerate(shares)
    )
    released = []
    for slot in range(sum(next_blocks), cycle if end is None else end):
        while pending and pending[0][0] <= slot:
            _, source = heapq.heappop(pending)
            deadline = -(-(next_blocks[source] + 1) * cycle // shares[source])
            heapq.heappush(released, (deadline, source))
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        next_blocks[source] += 1
        heapq.heappush(pending, (next_blocks[source] * cycle // shares[source], source))
    return slots


def _generate_schedule(
    shares: Sequence[int], block_counts: list[int], end: int
) -> Iterator[Columns]:
    """Yield the schedule up to ``end`` in batches, updating ``block_counts`` in place."""
    for start in range(sum(block_counts), end, _SLOTS_PER_BATCH):
        batch = {"source_no": [], "block": [], "slot": []}
        assignments = earliest_deadline_cycle(
            shares, block_counts, min(start + _SLOTS_PER_BATCH, end)
        )
        for source, source_slots in enumerate(assignments):
            batch["source_no"] += [source] * len(source_slots)
            batch["block"] += range(
                block_counts[source], block_counts[source] + len(source_slots)
            )
            batch["slot"] += source_slots
            block_counts[source] += len(source_slots)
        yield batch


def _count_blocks_before(shares: Sequence[int], slot: int) -> list[int]:
    """Count the blocks scheduled for each source before ``slot``.

    The warm-up starts at the earliest release of a block that is not yet due. All blocks released
    before that have earlier deadlines, so it only matters how many of them are pending, not which.
    """
    cycle = sum(shares)
    start = min((slot * share // cycle * cycle // share for share in shares), default=0)
    block_counts = [start * share // cycle for share in shares]
    mid_period_sources = [
        source for source, share in enumerate(shares) if start * share % cycle
    ]
    for source in mid_period_sources[: start - sum(block_counts)]:
        block_counts[source] += 1
    deque(_generate_schedule(shares, block_counts, slot), maxlen=0)
    return block_counts


def _find_block_slot(
    shares: Sequence[int], blocks: Sequence[int], *, last: bool
) -> int:
    """Given one block per source, return the earliest of their slots, or the latest if ``last``."""
    cycle, agg_fn = sum(shares), max if last else min
    start = agg_fn(block * cycle // share for block, share in zip(blocks, shares))
    end = agg_fn(
        -(-(block + 1) * cycle // share) for block, share in zip(blocks, shares)
    )
    if end > sys.maxsize:
        raise ValueError(
            "The weights are too far apart for the mix to end; give a number of slots"
        )
    block_counts = _count_blocks_before(shares, start)
    matches = []
    num_required = (
        sum(count <= block for count, block in zip(block_counts, blocks)) if last else 1
    )
    for batch in _generate_schedule(shares, block_counts, end):
        matches += [
            slot
            for source, block, slot in zip(*batch.values())
            if block == blocks[source]
        ]
        if len(matches) >= num_required:
            break
    return agg_fn(matches)


def _build_schedule_df(
    spark: SparkSession, shares: Sequence[int], slots: int
) -> DataFrame:
    """Build one row per slot. No segment is shorter than its warm-up, so the work stays linear."""
    cycle = sum(shares)
    segment_size = max(min(cycle // min(shares, default=1), slots), _SLOTS_PER_BATCH)

    def schedule_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            for columns in _generate_schedule(
                shares,
                _count_blocks_before(shares, start),
                min(start + segment_size, slots),
            ):
                block_shares = list(
                    zip(columns["block"], (shares[i] for i in columns["source_no"]))
                )
                yield {
                    **columns,
                    "release": [
                        block * cycle // share for block, share in block_shares
                    ],
                    "deadline": [
                        -(-(block + 1) * cycle // share)
                        for block, share in block_shares
                    ],
                }

    num_partitions = min(
        slots // segment_size + 1, spark.sparkContext.defaultParallelism
    )
    schema = (
        "source_no bigint, block bigint, release bigint, slot bigint, deadline bigint"
    )
    return stage_as_table(
        map_batches(
            spark.range(0, slots, segment_size, num_partitions),
            schedule_segments,
            schema,
        )
    )


def _count_docs_by_source(docs: DataFrame) -> dict[str | None, int]:
    counts = (
        docs.groupBy("source")
        .count()
        .orderBy("source")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(counts) > MAX_SOURCES:
        raise ValueError(f"There are more than {MAX_SOURCES} sources; group them first")
    return dict(counts)


def _resolve_target_weights(
    sizes: Weights, weights: Weights | None, temperature: float
) -> Weights:
    if weights is None:
        max_size = max(sizes.values(), default=1)
        scaled = {
            name: (size / max_size) ** (1 / temperature) for name, size in sizes.items()
        }
        return {
            name: max(weight, sys.float_info.min) for name, weight in scaled.items()
        }
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    if unweighted := [name for name in sizes if name not in weights]:
        raise ValueError(
            f"No weight for the sources {unweighted[:5]}; give 0 to leave one out"
        )
    return {name: weights[name] for name in sizes if weights[name] > 0}


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    temperature: float = 2.0,
    block_size: int = 8,
    slots: int | Literal["all_seen", "no_repeats"] = "all_seen",
    seed: int = 0,
) -> DataFrame:
    """Return a document read order in which every segment matches the sources' target weights.

    If ``weights`` is omitted, a source's weight is its document count raised to
    ``1 / temperature``. An exhausted source restarts in a new ``epoch``. The mix ends after a fixed
    number of ``slots``, once every document has been scheduled (``"all_seen"``), or just before
    any document would repeat (``"no_repeats"``).

    Each output row is one document read: its zero-based ``position``, ``doc_id``, ``source``,
    ``epoch``, the source's effective ``weight``, and its ``block`` with that block's ``release``,
    ``slot`` and ``deadline``.

    Documents are deduplicated on ``source`` and ``doc_id``. NULL is treated as a regular value in
    both, and no other column is read or kept. The weight of a source with no documents is
    redistributed proportionally to the others. Empty input produces an empty result.
    """
    if block_size < 1 or temperature <= 0:
        raise ValueError("block_size and temperature must be positive")
    spark = docs.sparkSession
    deduped_df = stage_as_table(
        docs.selectExpr("string(source) AS source", "doc_id").distinct()
    )
    sizes = _count_docs_by_source(deduped_df)
    target_weights = _resolve_target_weights(sizes, weights, temperature)
    shares = to_integer_weights(list(target_weights.values()))
    cycle = sum(shares)
    doc_counts = [sizes[name] for name in target_weights]
    if not shares:
        slots = 0
    elif slots == "all_seen":
        slots = (
            _find_block_slot(
                shares, [(count - 1) // block_size for count in doc_counts], last=True
            )
            + 1
        )
    elif slots == "no_repeats":
        slots = _find_block_slot(
            shares, [count // block_size for count in doc_counts], last=False
        )
    block_counts = _count_blocks_before(shares, slots)

    # This table is bounded by MAX_SOURCES.
    plan = {
        "name": pa.array(list(target_weights), pa.string()),
        "source_no": pa.array(range(len(target_weights)), pa.int64()),
        "weight": pa.array([share / cycle for share in shares], pa.float64()),
        "size": pa.array(doc_counts, pa.int64()),
        "readings": pa.array(
            [count * block_size for count in block_counts], pa.int64()
        ),
    }
    hashed_df = deduped_df.selectExpr("*", f"xxhash64({seed}, doc_id) AS lot")
    ranked_df = with_running_totals(
        hashed_df,
        ["source"],
        ["lot", "doc_id"],
        {"place": Aggregate("sum", "1")},
        include_current=False,
    )
    return (
        ranked_df.join(
            broadcast(spark.createDataFrame(pa.table(plan))), expr("source <=> name")
        )
        .where("place < readings")
        .selectExpr(
            "*", "explode(sequence(0L, (readings - 1 - place) DIV size)) AS epoch"
        )
        .selectExpr("*", "epoch * size + place AS reading")
        .selectExpr("*", f"reading DIV {block_size} AS block")
        .join(
            _build_schedule_df(spark, shares, slots).hint("merge"),
            ["source_no", "block"],
        )
        .selectExpr(
            f"slot * {block_size} + reading % {block_size} AS position",
            "doc_id",
            "source",
            "epoch",
            "weight",
            "block",
            "release",
            "slot",
            "deadline",
        )
    )
