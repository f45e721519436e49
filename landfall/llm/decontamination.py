"""Detect benchmark items in documents, even when their numbers, names or units have changed.

Items and documents are normalised to templates, whose token windows are joined by hash. Aligned
windows form a passage, which is a leak if it fills the item's slots consistently: wherever the
item repeats a value, the passage repeats the same substitute. A window that is mostly slots is
*loose*: it would match any sequence of numbers, so it can only extend a passage that already has
an *anchor* (non-loose) window.

The windows that a text shares with the benchmark are its *excerpt*. Items are compared with
deduplicated excerpts rather than texts, so boilerplate that appears in many items and many
documents is checked once per item.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from landfall.llm.batches import (
    Columns,
    map_batches,
    map_texts,
    unique_column_name,
    text_key,
)
from landfall.llm.ragged import Ragged
from landfall.llm.templates import Slot, Templates, is_mostly_slots
from landfall.operators.joins import broadcast_if_small, join_skewed
from landfall.sinks.scratch import stage_as_table

_PASSAGE_TYPE = (
    "struct<first_window: int, last_window: int, matched_tokens: int, coverage: double, "
    "changed_slots: int, slot_consistency: double>"
)
# Alignments that differ by at most this many inserted or deleted tokens merge into one passage.
_MAX_SHIFT = 4
# The Bloom filter uses a few 64-bit words per benchmark window, capped at this many (32 MB).
_MAX_BLOOM_FILTER_WORDS = 1 << 22


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for classifying a passage as a leak of a benchmark item.

    The passage's windows of ``window`` tokens must match at least ``min_tokens`` of the item's
    tokens or a ``min_coverage`` fraction of them, and a ``min_consistency`` fraction of its slots
    must agree with a single substitution. Items shorter than a window must match in full, and
    those under ``shortest_item`` tokens must also keep their original values. If such an item also
    has fewer than ``min_letters`` letters, like "yes", it could appear anywhere by chance, so it
    must match the entire text. For ``min_tokens`` and ``shortest_item``, a character in a script
    written without spaces counts as a fraction of a token.
    """

    window: int = 8
    shortest_item: int = 5
    min_tokens: int = 13
    min_coverage: float = 0.6
    min_consistency: float = 0.85
    min_letters: int = 12


def _extract_item_windows(
    texts: list[str], rows: pa.RecordBatch, rule: LeakRule
) -> Iterator[Columns]:
    items = Templates(texts)
    word_counts = items.words()
    is_short = word_counts < rule.shortest_item
    is_trivial = is_short & (items.by_text.sums(items.letters) < rule.min_letters)
    widths = np.where(is_short, items.lengths, np.minimum(items.lengths, rule.window))
    for width in np.unique(widths[widths > 0]).tolist():
        for is_eligible, starts, hashes, is_loose in (
            (is_trivial, *items.whole_texts(width), False),
            (~is_trivial, *items.literal_windows(width), False),
            (~is_short, *items.template_windows(width)),
        ):
            mask = (is_eligible & (widths == width))[items.owners[starts]]
            starts, item_indices = starts[mask], items.owners[starts[mask]]
            yield {
                "window": hashes[mask],
                "loose": (mask & is_loose)[mask],
                "item_key": rows["item_key"].take(item_indices),
                "item_tokens": items.lengths[item_indices],
                "tokens_per_word": items.lengths[item_indices]
                / word_counts[item_indices],
                "item_place": items.places[starts],
                "slots": Ragged.cut(items.slots, starts, starts + width).to_arrow(),
                "expected": Ragged.cut(items.values, starts, starts + width).to_arrow(),
            }


def _build_bloom_filter(windows: DataFrame, count: int) -> np.ndarray:
    """Build a size-capped Bloom filter that sets two bits in a single word per window."""
    num_words = min(8 << count.bit_length(), _MAX_BLOOM_FILTER_WORDS)
    bitmask_expr = (
        "shiftleft(1L, int(window & 63)) | shiftleft(1L, int(window >> 6 & 63))"
    )
    nonzero_words = (
        windows.groupBy(expr(f"window >> 12 & {num_words - 1} AS word"))
        .agg(expr(f"bit_or({bitmask_expr}) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _prefilter_windows(
    texts: list[str],
    rows: pa.RecordBatch,
    widths: Sequence[int],
    reach: int,
    screen: Broadcast,
) -> Iterator[Columns]:
    """Yield the windows that pass the Bloom filter ``screen``.

    Loose windows are kept only within ``reach`` tokens of an anchor window.
    """

    def apply_bloom_filter(
        starts: np.ndarray, hashes: np.ndarray, *extra: np.ndarray
    ) -> list[np.ndarray]:
        word = screen.value[(hashes >> 12) & (len(screen.value) - 1)]
        bitmask = (1 << (hashes & 63)) | (1 << ((hashes >> 6) & 63))
        passed = (word & bitmask) == bitmask
        return [column[passed] for column in (starts, hashes, *extra)]

    docs = Templates(texts)
    for width in widths:
        full_text = apply_bloom_filter(*docs.whole_texts(width))
        literal = apply_bloom_filter(*docs.literal_windows(width))
        positions, template_hashes, is_loose = apply_bloom_filter(
            *docs.template_windows(width)
        )
        anchors = np.union1d(literal[0], positions[~is_loose])
        near_anchor = np.searchsorted(
            anchors, positions + reach, "right"
        ) > np.searchsorted(anchors, positions - reach)
        for starts, hashes in (
            full_text,
            literal,
            (positions[near_anchor], template_hashes[near_anchor]),
        ):
            yield {
                "window": hashes,
                "text_key": rows["text_key"].take(docs.owners[starts]),
                "place": docs.places[starts],
                "start": docs.starts[starts],
                "end": docs.ends[starts + width - 1],
                "found": Ragged.cut(docs.values, starts, starts + width).to_arrow(),
            }


def slot_consistency(slot_values: Sequence[tuple[int, int, int]]) -> float:
    """Return the fraction of (slot, item value, passage value) tuples that fit one substitution.

    Each item value may map to only one passage value, and no two names may map to the same value.
    """
    mapped = set()
    used_values = set()
    num_consistent = 0
    for (slot, expected, found), count in Counter(slot_values).most_common():
        if (slot, expected) not in mapped and (
            slot != Slot.NAME or found not in used_values
        ):
            num_consistent += count
            mapped.add((slot, expected))
            used_values.add(found)
    return num_consistent / len(slot_values) if slot_values else 1.0


def _summarise_passage(alignments: list[list[dict]], item_tokens: int) -> dict:
    """Compute a passage's window range and match statistics.

    If two alignments cover the same item token, the one with more windows takes precedence.
    """
    windows = [
        window for alignment in sorted(alignments, key=len) for window in alignment
    ]
    tokens = {}
    for window in windows:
        aligned_tokens = zip(window["slots"], window["expected"], window["found"])
        tokens.update(enumerate(aligned_tokens, window["item_place"]))
    slot_values = [
        token for _, token in sorted(tokens.items()) if token[0] != Slot.FIXED
    ]
    return {
        "first_window": min(window["number"] for window in windows),
        "last_window": max(windows, key=lambda w: w["place"] + len(w["found"]))[
            "number"
        ],
        "matched_tokens": len(tokens),
        "coverage": len(tokens) / item_tokens,
        "changed_slots": sum(expected != found for _, expected, found in slot_values),
        "slot_consistency": slot_consistency(slot_values),
    }


def _extend_alignment(alignment: list[dict], loose: list[dict]) -> list[dict]:
    """Extend an alignment with loose windows that have the same shift.

    A loose window must connect to an anchor window, directly or through other loose windows.
    """
    width = len(alignment[0]["slots"])
    shift = alignment[0]["place"] - alignment[0]["item_place"]
    aligned_loose = [
        {**window, "item_place": window["place"] - shift}
        for window in loose
        if window["place"] - shift in window["item_places"]
    ]
    if not aligned_loose:
        return alignment
    runs = []
    for window in sorted(alignment + aligned_loose, key=lambda w: w["place"]):
        if not runs or window["place"] > runs[-1][-1]["place"] + width:
            runs.append([])
        runs[-1].append(window)

    def has_anchor(run: list[dict]) -> bool:
        return not all(
            is_mostly_slots(np.count_nonzero(w["slots"]), width) for w in run
        )

    return alignment + [
        w for run in filter(has_anchor, runs) for w in run if w["loose"]
    ]


def _find_passages(windows: list[dict], item_tokens: int, rule: LeakRule) -> list[dict]:
    """Group the windows shared by one text and one item into passages by alignment.

    Loose windows are included only if the passage stays consistent, so they never mask a leak.
    """
    loose = [window for window in windows if window["loose"]]
    by_shift = defaultdict(list)
    for window in windows:
        for item_position in () if window["loose"] else window["item_places"]:
            by_shift[window["place"] - item_position].append(
                {**window, "item_place": item_position}
            )

    def build_passage(alignments: list[list[dict]]) -> dict:
        extended = _summarise_passage(
            [_extend_alignment(a, loose) for a in alignments], item_tokens
        )
        is_consistent = extended["slot_consistency"] >= rule.min_consistency
        return (
            extended if is_consistent else _summarise_passage(alignments, item_tokens)
        )

    shifts = np.array(sorted(by_shift))
    groups = np.split(shifts, np.flatnonzero(np.diff(shifts) > _MAX_SHIFT) + 1)
    return [build_passage([by_shift[shift] for shift in group]) for group in groups]


def _check_slots(
    batches: Iterator[pa.RecordBatch], rule: LeakRule
) -> Iterator[Columns]:
    for batch in batches:
        matches = zip(batch["windows"], batch["item_tokens"].to_pylist())
        passages = [
            _find_passages(windows.as_py(), num_tokens, rule)
            for windows, num_tokens in matches
        ]
        keys = {
            name: batch[name] for name in ("excerpt_key", "item_key", "tokens_per_word")
        }
        yield {**keys, "passages": passages}


def _build_benchmark_windows(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the distinct windows of each distinct item, with their positions in the item."""
    item_windows = map_texts(
        items.drop("item_id").distinct(),
        partial(_extract_item_windows, rule=rule),
        "window bigint, loose boolean, item_key binary, item_tokens int, tokens_per_word double, "
        "item_place int, slots array<tinyint>, expected array<bigint>",
    )
    return stage_as_table(
        item_windows.groupBy(item_windows.drop("item_place").columns).agg(
            expr("collect_list(item_place) AS item_places")
        )
    )


def _extract_excerpts(
    docs: DataFrame, benchmark_windows: DataFrame, reach: int
) -> DataFrame:
    """Return the ``excerpt`` and its window ``starts`` and ``ends`` per matching ``text_key``.

    Positions are relative to the excerpt's first window, so its key is independent of the
    surrounding text.
    """
    count, widths = benchmark_windows.selectExpr(
        "count(*)", "collect_set(size(slots))"
    ).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_windows, count)
    )
    candidates = map_texts(
        docs.select("text", text_key().alias("text_key")),
        partial(_prefilter_windows, widths=widths, reach=reach, screen=bloom_filter),
        "window bigint, text_key binary, place int, start int, end int, found array<bigint>",
    )
    relative_hit_expr = (
        "struct(number, hit.place - hits[0].place AS place, hit.window, hit.found)"
    )
    return stage_as_table(
        join_skewed(
            candidates.distinct(),
            benchmark_windows.select("window").distinct(),
            ["window"],
            "left_semi",
        )
        .groupBy("text_key")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, window, found, start, end))) AS hits"
            )
        )
        .selectExpr(
            "text_key",
            "hits.start AS starts",
            "hits.end AS ends",
            f"transform(hits, (hit, number) -> {relative_hit_expr}) AS excerpt",
        )
        .selectExpr("*", "unhex(md5(to_json(excerpt))) AS excerpt_key")
    )


def _find_leaked_passages(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> tuple[DataFrame, DataFrame]:
    """Return the excerpts and the leaks, one per ``excerpt_key``, ``item_id`` and passage."""
    items = benchmark.select("item_id", "text", text_key().alias("item_key"))
    benchmark_windows = _build_benchmark_windows(items, rule)
    # The item's length bounds how far a passage can extend from its anchor.
    (reach,) = (
        benchmark_windows.where("loose")
        .selectExpr("coalesce(max(item_tokens), 0)")
        .first()
    )
    excerpts = _extract_excerpts(docs, benchmark_windows, reach)
    hits = excerpts.selectExpr("excerpt_key", "inline(excerpt)").distinct()
    matches = join_skewed(hits, benchmark_windows.where("NOT loose"), ["window"])
    if reach:
        matches = matches.unionByName(
            matches.select("excerpt_key", "item_key")
            .distinct()
            .transform(join_skewed, benchmark_windows.where("loose"), ["item_key"])
            .transform(join_skewed, hits, ["excerpt_key", "window"])
        )
    window_struct = "struct(number, place, found, loose, item_places, slots, expected)"
    shared_windows = matches.groupBy(
        "excerpt_key", "item_key", "item_tokens", "tokens_per_word"
    ).agg(expr(f"collect_list({window_struct}) AS windows"))
    meets_min_tokens = f"matched_tokens >= {rule.min_tokens} * tokens_per_word"
    passages = (
        map_batches(
            shared_windows,
            partial(_check_slots, rule=rule),
            "excerpt_key binary, item_key binary, tokens_per_word double, "
            f"passages array<{_PASSAGE_TYPE}>",
        )
        .selectExpr("excerpt_key", "item_key", "tokens_per_word", "inline(passages)")
        .where(f"{meets_min_tokens} OR coverage >= {rule.min_coverage}")
        .where(f"slot_consistency >= {rule.min_consistency}")
    )
    leaks = join_skewed(passages, items.drop("text").distinct(), ["item_key"])
    return excerpts.drop("excerpt"), leaks.drop("item_key", "tokens_per_word")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a ``leaks`` column listing the passages in each text that match a ``benchmark`` item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each leak contains the ``item_id``,
    its ``start`` and ``end`` in the text, the ``matched_tokens`` and their ``coverage`` of the
    item, the number of ``changed_slots`` (0 for a verbatim copy) and the ``slot_consistency``.
    Leaks are sorted by those fields, in that order.

    Only windows that pass a Bloom filter of the benchmark are shuffled, and identical excerpts
    are checked once. NULL and empty texts never match on either side; long texts are searched in
    full. Items with the same text are all reported, but duplicate items are reported once.
    Duplicate documents are preserved, and an existing ``leaks`` column is replaced.
    """
    join_key = unique_column_name(docs, "text_key")
    excerpts, leaks = _find_leaked_passages(docs, benchmark, rule)
    passage_struct = struct(*leaks.drop("excerpt_key").columns)
    leaks_by_excerpt = leaks.groupBy("excerpt_key").agg(
        collect_list(passage_struct).alias("passages")
    )
    leak_struct = """struct(
        p.item_id, starts[p.first_window] AS start, ends[p.last_window] AS end,
        p.matched_tokens, p.coverage, p.changed_slots, p.slot_consistency)"""
    leaks_by_text = join_skewed(excerpts, leaks_by_excerpt, ["excerpt_key"]).selectExpr(
        f"text_key AS {join_key}",
        f"array_sort(transform(passages, p -> {leak_struct})) AS leaks",
    )
    joined = join_skewed(
        docs.drop("leaks").withColumn(join_key, text_key()),
        leaks_by_text,
        [join_key],
        "left",
    )
    return joined.withColumn("leaks", expr("coalesce(leaks, array())")).drop(join_key)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would flag and return the rest unchanged."""
    join_key = unique_column_name(docs, "text_key")
    excerpts, leaks = _find_leaked_passages(docs, benchmark, rule)
    leaked_excerpt_keys = leaks.select("excerpt_key").distinct()
    contaminated = join_skewed(
        excerpts, leaked_excerpt_keys, ["excerpt_key"], "left_semi"
    )
    keys_to_drop = broadcast_if_small(
        stage_as_table(contaminated.selectExpr(f"text_key AS {join_key}"))
    )
    return join_skewed(
        docs.withColumn(join_key, text_key()), keys_to_drop, [join_key], "left_anti"
    ).drop(join_key)
