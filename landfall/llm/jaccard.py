"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Let A be the binary incidence matrix of shingle sets by shingles. A times its transpose holds all
overlap counts, and two sets are linked if their overlap reaches a bound derived from their sizes.
The product is computed only where these bounds allow a link:

1. Identical sets are deduplicated to one row, however many documents share them.
2. A row is pruned if, for its size, too many of its shingles are singletons (in no other set).
3. Prefix filtering: linked rows share one of the rarest few shingles of each (Bayardo, Ma and
   Srikant, "Scaling up all pairs similarity search", WWW 2007). Those shingles determine the
   blocking keys (``hubs``) that assign rows to candidate groups.
4. Each group is split into blocks of bounded size, and each pair of blocks is multiplied in one
   task. The task emits link counts and a spanning forest, never the pairs themselves.
5. In a large group, the rows close to its consensus set (the ``core``) form a clique by the
   triangle inequality. Core blocks aren't multiplied with each other, so a large cluster of near
   duplicates takes linear work.

Shingles and sets are identified by 64-bit hashes; nothing else is approximate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from landfall.llm.batches import (
    Columns,
    annotate,
    map_batches,
    map_texts,
    map_groups,
    unique_column_name,
    text_key,
    iter_text_slices,
)
from landfall.llm.overlap import connected_components, overlap_counts
from landfall.llm.ragged import (
    Ragged,
    SliceHasher,
    lengths_to_offsets,
    run_starts,
    hash_int64,
)
from landfall.llm.text import Texts, window_hashes
from landfall.operators.graph import find_component_roots
from landfall.operators.joins import broadcast_if_small, join_skewed
from landfall.sinks.folders import create_empty_df
from landfall.sinks.scratch import stage_as_table

# DuckDB reference query for ``jaccard_classes`` with default settings, assuming unique IDs.
NEAR_DUPLICATE_CLASSES_SQL = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id,
               regexp_extract_all(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^ \t-\r]+') AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                                        FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM worded WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), sized AS (
        SELECT * FROM shingles JOIN sizes USING (doc_id)
    ), links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 4 * count(*) >= 3 * (a.n_shingles + b.n_shingles - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
    )
    SELECT doc_id, n_shingles,
           (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
           (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
    FROM sizes"""

_COLUMN_BLOCK_ENTRIES = 1 << 19
_SLICES_PER_ROW_BLOCK = 32
# The prefilter's column sampling rate, as a multiple of the singleton fraction allowed per row.
_PREFILTER_MARGIN = 1.5


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria, and upper bounds on the average rows and entries per block."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    block_rows: int = 1024
    block_entries: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs a word"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold's numerator and denominator, so that ties are decided exactly."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def spare_shingles(self) -> str:
        """SQL expression for how many of a set's ``n_shingles`` a linked set may be missing."""
        numerator, denominator = self.ratio
        return f"n_shingles * {denominator - numerator} DIV {denominator}"

    def blocks_for(self, condition: str = "true") -> str:
        """Return a SQL aggregate for the number of blocks needed by rows matching ``condition``."""
        by_rows = f"count_if({condition}) / {self.block_rows}"
        by_entries = f"sum(IF({condition}, n_shingles, 0)) / {self.block_entries}"
        return f"int(ceil(greatest({by_rows}, {by_entries})))"


def shingle_sets(texts: list[str], width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's shingles of ``width`` words.

    A shorter text has one shingle of all its words. Words are split on ASCII whitespace, and only
    A to Z are lowercased.
    """
    batch = Texts(texts)
    codes = batch.codes
    spans = batch.runs(
        (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
    )
    lowercased = np.where(
        (codes >= ord("A")) & (codes <= ord("Z")), codes | 0x20, codes
    )
    word_counts = np.diff(spans.offsets)
    padded_offsets = lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    )
    word_hashes = np.zeros(padded_offsets[-1], np.int64)
    positions = Ragged.ranges(padded_offsets[:-1], word_counts).values
    word_hashes[positions] = SliceHasher(lowercased)(spans.starts, spans.ends)
    ends = np.maximum(padded_offsets[1:] - width + 1, padded_offsets[:-1])
    return Ragged.cut(
        window_hashes(word_hashes, width), padded_offsets[:-1], ends
    ).distinct()


def _hash_sets(sets: Ragged) -> np.ndarray:
    return hash_int64(sets.sums(sets.values))


def _fingerprint_texts(texts: list[str], width: int) -> Columns:
    sets = shingle_sets(texts, width)
    return {
        "set_id": pa.array(_hash_sets(sets), mask=sets.lengths == 0),
        "n_shingles": sets.lengths,
    }


def _build_prefilter_tiles(
    batches: Iterator[pa.RecordBatch], width: int, share: float, column_blocks: int
) -> Iterator[Columns]:
    """Sample the matrix columns and yield one compressed tile per row block and column block.

    ``share`` is the sampling fraction. In a shingle's hash, 8 bits decide whether it is sampled,
    24 select its block and 32 identify it within the block. A collision is safe: at worst, an
    extra row is kept for the exact steps.
    """

    def sample_entries(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sets = shingle_sets(texts, width)
        sampled = sets.where(((sets.values >> 56) & 0xFF) < 256 * share)
        return _hash_sets(sets)[sampled.owners], sampled.values

    slices = (
        sample_entries(texts)
        for batch in batches
        for texts, _ in iter_text_slices(batch)
    )
    for row_block in batched(slices, _SLICES_PER_ROW_BLOCK):
        rows, columns = _find_singleton_columns(*map(np.concatenate, zip(*row_block)))
        blocks = ((columns >> 32) & 0xFFFFFF) % column_blocks
        order = np.argsort(
            blocks.astype(np.min_scalar_type(column_blocks)), kind="stable"
        )
        rows = rows[order]
        columns = columns[order]
        blocks = blocks[order]
        is_tile_start = run_starts(blocks)
        is_row_start = is_tile_start | run_starts(rows)
        tile_offsets = np.append(np.flatnonzero(is_tile_start), len(blocks))
        set_ids = Ragged(rows, tile_offsets).where(is_row_start)
        lengths = np.diff(np.flatnonzero(is_row_start), append=len(rows))
        yield {
            "column_block": blocks[is_tile_start],
            "set_ids": set_ids.to_arrow(),
            "lengths": Ragged(lengths, set_ids.offsets).to_arrow(),
            "shingles": Ragged(columns.astype(np.int32), tile_offsets).to_arrow(),
        }


def _find_singleton_columns(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each distinct column with its only row ID, or 0 if it occurs in several rows.

    Keeping one entry per column stops hot shingles from causing skew.
    """
    codes, unique_columns = pd.factorize(columns)
    row_ids = np.empty(len(unique_columns), np.int64)
    row_ids[codes] = rows
    row_ids[codes[row_ids[codes] != rows]] = 0
    return row_ids, unique_columns


def _flatten_columns(tiles: pa.Table, *names: str) -> list[np.ndarray]:
    return [Ragged.from_arrow(tiles[name]).values for name in names]


def _count_singleton_shingles(tiles: pa.Table, row_ranges: int) -> Columns:
    """Count each row's singleton shingles in a column block, returning one tile per row range."""
    set_ids, lengths, shingles = _flatten_columns(
        tiles, "set_ids", "lengths", "shingles"
    )
    row_ids, _ = _find_singleton_columns(np.repeat(set_ids, lengths), shingles)
    set_ids, counts = np.unique(row_ids[row_ids != 0], return_counts=True)
    range_ids = (((set_ids >> 32) + 2**31) * row_ranges) >> 32
    offsets = np.append(np.flatnonzero(run_starts(range_ids)), len(range_ids))
    packed = {
        "set_ids": Ragged(set_ids, offsets).to_arrow(),
        "lone": Ragged(counts, offsets).to_arrow(),
    }
    return {"row_range": range_ids[offsets[:-1]], **packed}


def _sum_singleton_shingles(tiles: pa.Table) -> Columns:
    set_ids, counts = _flatten_columns(tiles, "set_ids", "lone")
    codes, unique_set_ids = pd.factorize(set_ids)
    return {
        "set_id": unique_set_ids,
        "lone": np.bincount(codes, counts).astype(np.int64),
    }


def _find_candidate_sets(
    texts: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the distinct sets that pass the prefilter, with a ``text_key`` and ``copies``."""
    sample_rate = min(1.0, _PREFILTER_MARGIN * (1 - settings.threshold) + 1 / 256)
    num_entries = members.selectExpr("coalesce(sum(n_shingles), 0)").first()[0]
    column_blocks = max(1, math.ceil(num_entries * sample_rate / _COLUMN_BLOCK_ENTRIES))
    tiles = map_batches(
        texts.select("text"),
        partial(
            _build_prefilter_tiles,
            width=settings.shingle_words,
            share=sample_rate,
            column_blocks=column_blocks,
        ),
        "column_block int, set_ids array<bigint>, lengths array<int>, shingles array<int>",
    )
    block_counts = map_groups(
        tiles,
        ["column_block"],
        partial(_count_singleton_shingles, row_ranges=column_blocks),
        "row_range int, set_ids array<bigint>, lone array<int>",
    )
    singleton_counts = map_groups(
        block_counts,
        ["row_range"],
        _sum_singleton_shingles,
        "set_id bigint, lone bigint",
    )
    sets = (
        members.where("n_shingles > 0")
        .groupBy("set_id", "n_shingles")
        .agg(expr("count(*) AS copies"), expr("min(text_key) AS text_key"))
    )
    return (
        sets.join(singleton_counts, "set_id", "left")
        .where(f"coalesce(lone, 0) <= {settings.spare_shingles}")
        .drop("lone")
    )


def _build_matrix_rows(
    texts: list[str], rows: pa.RecordBatch, width: int
) -> Iterator[Columns]:
    _, first_indices = np.unique(rows["set_id"].to_numpy(), return_index=True)
    sets = shingle_sets([texts[i] for i in first_indices], width)
    passthrough = {
        name: rows[name].take(first_indices)
        for name in ("set_id", "n_shingles", "copies")
    }
    yield {**passthrough, "shingles": sets.to_arrow()}


def _build_incidence_matrix(
    texts: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return one row per candidate set, with its ``shingles``."""
    candidates = stage_as_table(_find_candidate_sets(texts, members, settings))
    rows = map_texts(
        join_skewed(texts, broadcast_if_small(candidates), ["text_key"]),
        partial(_build_matrix_rows, width=settings.shingle_words),
        "set_id bigint, n_shingles bigint, copies bigint, shingles array<bigint>",
    )
    return rows.dropDuplicates(["set_id"])


def _assign_blocking_keys(matrix: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each ``set_id`` with its size and blocking keys (``hubs``); linked sets share a key.

    Each prefix shingle maps to the smallest set ID with it in its prefix, and from there to the
    smallest set ID sharing a prefix shingle with that set. Near duplicates therefore get one key
    instead of one per shingle, without groups growing along chains of unrelated documents.
    """
    set_columns = ["set_id", "n_shingles"]
    entries = matrix.selectExpr("set_id", "explode(shingles) AS shingle")
    shared_shingles = (
        entries.groupBy("shingle").agg(expr("count(*) AS sets")).where("sets > 1")
    )
    ranked = (
        join_skewed(entries, shared_shingles, ["shingle"])
        .groupBy("set_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(sets, shingle))).shingle AS rarest_first"
            )
        )
    )
    # Singleton shingles sort first in a prefix, so subtract them from its length.
    prefix_length = f"int(greatest({settings.spare_shingles} + 1 - n_shingles + size(rarest_first), 0))"
    prefixes = stage_as_table(
        ranked.join(matrix.select(set_columns), "set_id").selectExpr(
            *set_columns, f"explode(slice(rarest_first, 1, {prefix_length})) AS shingle"
        )
    )
    shingle_keys = (
        prefixes.groupBy("shingle")
        .agg(expr("min(set_id) AS home"), expr("count(*) AS sets"))
        .where("sets > 1")
    )
    initial_keys = (
        join_skewed(prefixes, shingle_keys, ["shingle"])
        .select(*set_columns, "home")
        .distinct()
    )
    blocking_keys = initial_keys.groupBy("set_id").agg(expr("min(home) AS hub"))
    return (
        join_skewed(
            initial_keys, blocking_keys.selectExpr("set_id AS home", "hub"), ["home"]
        )
        .groupBy(*set_columns)
        .agg(expr("collect_set(hub) AS hubs"))
    )


def _find_core_sets(
    matrix: DataFrame, placed: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the sets in the ``core`` of each multi-block group, with their ``copies``.

    Core sets are within half the Jaccard distance threshold of the group's consensus set: the
    shingles that occur in more than half of its sets.
    """
    large_groups = stage_as_table(
        placed.groupBy("hub")
        .agg(expr("count(*) AS sets"), expr(f"{settings.blocks_for()} AS blocks"))
        .where("blocks > 1")
    )
    if large_groups.isEmpty():
        return create_empty_df(
            matrix.sparkSession, "set_id bigint, copies bigint, core bigint"
        )
    rows = join_skewed(placed.select("set_id", "hub"), large_groups, ["hub"]).join(
        matrix, "set_id"
    )
    consensus_sets = (
        rows.selectExpr("hub", "sets", "explode(shingles) AS shingle")
        .groupBy("hub", "sets", "shingle")
        .count()
        .where("2 * count > sets")
        .groupBy("hub")
        .agg(expr("collect_list(shingle) AS centre"))
    )
    numerator, denominator = settings.ratio
    union_size = "n_shingles + size(centre) - both"
    return stage_as_table(
        join_skewed(rows, consensus_sets, ["hub"])
        .selectExpr("*", "bigint(size(array_intersect(shingles, centre))) AS both")
        .where(
            f"both * {2 * denominator} >= ({union_size}) * {numerator + denominator}"
        )
        .groupBy("set_id", "copies")
        .agg(expr("min(hub) AS core"))
    )


def _link_core_sets(cores: DataFrame) -> DataFrame:
    """Return link counts and roots for pairs within each core, as ``_multiply_tile`` would."""
    totals = cores.groupBy("core").agg(
        expr("min(set_id) AS root"), expr("sum(copies) AS docs")
    )
    return join_skewed(cores, totals, ["core"]).selectExpr(
        "set_id AS node", "root", "docs - copies AS links"
    )


def _product_tiles(
    matrix: DataFrame, placed: DataFrame, cores: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Replicate rows into tiles, each keyed by a ``hub`` and a block pair (``low``, ``high``).

    Core blocks are numbered last and are paired only with non-core (``fringe``) blocks.
    """
    flagged = placed.join(cores.drop("copies"), "set_id", "left").selectExpr(
        "*", "core <=> hub AS in_core"
    )
    block_counts = flagged.groupBy("hub").agg(
        expr(f"{settings.blocks_for('in_core')} AS central"),
        expr(f"{settings.blocks_for('NOT in_core')} AS fringe"),
    )
    return (
        join_skewed(flagged, block_counts.where("fringe > 0"), ["hub"])
        .join(matrix.drop("n_shingles"), "set_id")
        .selectExpr(
            "*",
            "IF(in_core, fringe + pmod(set_id, central), pmod(set_id, fringe)) AS own",
            "explode(sequence(0, fringe - 1 + IF(in_core, 0, central))) AS other",
        )
        .selectExpr(
            "hub",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "own",
            "set_id",
            "copies",
            "shingles",
            "coalesce(core, 0) AS core",
            "filter(hubs, earlier -> earlier < hub) AS earlier_hubs",
        )
    )


def _multiply_tile(tile: pa.Table, ratio: tuple[int, int]) -> Columns:
    """Return each linked set in a tile, with its linked document count and component root.

    The root is the smallest reachable set ID. To avoid double counting, pairs in the same core are
    left to ``_link_core_sets``, and other pairs count only under their first shared blocking key.
    """
    tile = tile.sort_by("set_id")
    set_ids, copies, block_ids, cores = (
        tile[c].to_numpy() for c in ("set_id", "copies", "own", "core")
    )
    low, high = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    sets = Ragged.from_arrow(tile["shingles"])
    earlier_keys = Ragged.from_arrow(tile["earlier_hubs"])

    numerator, denominator = ratio
    size_sums = np.add.outer(sets.lengths[low], sets.lengths[high])
    adjacency = (
        overlap_counts(sets.take(low), sets.take(high)) * (numerator + denominator)
        >= numerator * size_sums
    )
    if np.array_equal(low, high):
        adjacency = np.triu(adjacency, 1)
    if cores.any():
        adjacency &= np.not_equal.outer(cores[low], cores[high]) | (cores[high] == 0)
    if len(earlier_keys.values):
        adjacency &= (
            overlap_counts(earlier_keys.take(low), earlier_keys.take(high)) == 0
        )

    link_counts = np.zeros(len(tile), np.int64)
    link_counts[low] += adjacency @ copies[high]
    link_counts[high] += copies[low] @ adjacency
    edge_rows, edge_columns = np.nonzero(adjacency)
    roots = connected_components(len(tile), low[edge_rows], high[edge_columns])
    linked = np.flatnonzero(link_counts)
    return {
        "node": set_ids[linked],
        "root": set_ids[roots[linked]],
        "links": link_counts[linked],
    }


def _assign_components(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each row to a connected component, represented by its ``leader`` document.

    Returns ``doc_id``, ``text_key``, ``n_shingles``, ``n_links`` and ``leader``.
    """
    texts = docs.select("doc_id", "text", text_key().alias("text_key"))
    fingerprint = partial(_fingerprint_texts, width=settings.shingle_words)
    fingerprinted = annotate(texts, fingerprint, "set_id bigint, n_shingles bigint")
    members = stage_as_table(fingerprinted.drop("text"))
    matrix = stage_as_table(
        _build_incidence_matrix(texts.drop("doc_id"), members, settings)
    )
    blocking_keys = stage_as_table(_assign_blocking_keys(matrix, settings))
    keyed_sets = blocking_keys.selectExpr("*", "explode(hubs) AS hub")
    cores = _find_core_sets(matrix, keyed_sets, settings)
    tile_links = map_groups(
        _product_tiles(matrix, keyed_sets, cores, settings),
        ["hub", "low", "high"],
        partial(_multiply_tile, ratio=settings.ratio),
        "node bigint, root bigint, links bigint",
    )
    forests = stage_as_table(tile_links.union(_link_core_sets(cores)))
    linked_sets = (
        forests.groupBy("node")
        .agg(expr("sum(links) AS links"))
        .join(find_component_roots(forests), "node", "left")
        .withColumnRenamed("node", "set_id")
    )
    doc_sort_key = "struct(doc_id IS NULL AS nameless, doc_id, text_key)"
    sets = (
        members.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(expr("count(*) AS copies"), expr(f"min({doc_sort_key}) AS first"))
        .join(linked_sets, "set_id", "left")
        .selectExpr(
            "set_id",
            "first",
            "coalesce(root, set_id) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    representatives = sets.groupBy("root").agg(expr("min(first) AS leader"))
    components = join_skewed(sets.drop("first"), representatives, ["root"])
    return join_skewed(members, components, ["set_id"], "left").selectExpr(
        "doc_id",
        "text_key",
        "n_shingles",
        "coalesce(n_links, 0) AS n_links",
        f"coalesce(leader, {doc_sort_key}) AS leader",
    )


def jaccard_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is greater than or
    equal to the threshold. ``component_id`` is the smallest document ID in the component. A text
    shorter than a shingle has one shingle of all its words, and long texts are not truncated.

    NULL, empty and blank texts have no shingles and no links. Every row is a separate document, so
    duplicate rows link to each other, and a shared or NULL ID does not create a link by itself.
    Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_components(docs, settings).selectExpr(
        "doc_id", "n_shingles", "leader.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest ID, unchanged, from each ``jaccard_classes`` component."""
    key_column = unique_column_name(docs, "text_key")
    join_keys = ["doc_id", key_column]
    is_representative = "leader.doc_id <=> doc_id AND leader.text_key = text_key"
    duplicates = stage_as_table(
        _assign_components(docs, settings)
        .groupBy(
            "doc_id",
            col("text_key").alias(key_column),
            expr(f"{is_representative} AS leads"),
        )
        .count()
        .where("count > 1 OR NOT leads")
    )
    keyed_docs = docs.withColumn(key_column, text_key())
    unique_docs = join_skewed(
        keyed_docs, broadcast_if_small(duplicates), join_keys, "left_anti"
    )
    repeated_docs = join_skewed(
        keyed_docs,
        broadcast_if_small(duplicates.where("leads")),
        join_keys,
        "left_semi",
    )
    return unique_docs.union(repeated_docs.dropDuplicates(join_keys)).drop(key_column)
