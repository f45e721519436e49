"""Graph algorithms implemented as iterative joins.

Edges are directed from ``tail`` to ``head``. ``scope`` lists additional key columns, such as the
workspace, that separate independent subgraphs. Work is partitioned by node, never by scope alone.
A chain of n nodes takes about log n passes; one pass per level is needed only where paths
repeatedly branch and rejoin. All algorithms accept cyclic graphs.
"""

import itertools
from collections.abc import Iterator, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from landfall.operators.joins import join_skewed
from landfall.sinks.scratch import stage, stage_as_table

_PASSES_PER_TABLE = 6
# Cap on path lengths, which double every pass in a cycle. No acyclic path is this long.
_INFINITE_HOPS = 2**31 - 1


def _keep(rows: DataFrame, pass_no: int) -> DataFrame:
    """Materialise the result of a pass to truncate its lineage.

    A checkpoint inherits Spark's size estimate, whose digit count doubles with every self-join
    until query planning stalls. Periodically writing a table resets it to the actual size.
    """
    return stage(rows) if pass_no % _PASSES_PER_TABLE else stage_as_table(rows)


def find_reachable_pairs(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the transitive closure as ``tail``, ``head`` and minimum ``hops``, without self-pairs.

    Once all pairs within a radius are known, those at exactly that radius are extended by known
    paths of up to ``stride`` hops. The stride doubles while the graph is sparse, like a tree or a
    chain. It stays short around high-degree nodes, where long strides would create many duplicates.
    """
    distinct_edges = (
        edges.where("tail != head").select(*scope, "tail", "head").distinct()
    )
    pairs = stage(distinct_edges.selectExpr("*", "1 AS hops"))
    edge_count = frontier_size = pairs.count()
    radius = stride = 1
    for pass_no in itertools.count(1):
        if not frontier_size:
            break
        frontier = pairs.where(f"hops = {radius}").selectExpr(
            *scope, "tail", "head AS middle"
        )
        extensions = pairs.where(f"hops <= {stride}").withColumnRenamed(
            "tail", "middle"
        )
        extended = join_skewed(frontier, extensions, [*scope, "middle"]).selectExpr(
            *scope, "tail", "head", f"hops + {radius} AS hops"
        )
        grouped = pairs.unionByName(extended.where("tail != head")).groupBy(
            *scope, "tail", "head"
        )
        pairs = _keep(grouped.agg(expr("min(hops) AS hops")), pass_no)
        radius += stride
        pair_count, frontier_size = pairs.selectExpr(
            "count(*)", f"count_if(hops = {radius})"
        ).first()
        if pair_count <= 2 * radius * edge_count:
            stride = radius
    return pairs


def _iter_pointer_jumping_passes(
    paths: DataFrame, scope: Sequence[str], agg_function: Literal["min", "max"]
) -> Iterator[tuple[DataFrame, int, int]]:
    """Propagate path lengths iteratively, using pointer jumping to skip non-branching nodes.

    A row is either an *open* path from ``tail`` to ``head`` or, if the head is NULL, the best known
    *complete* path from ``tail``. Each pass completes open paths using the known length at their
    head, and advances the head only if it has a single successor, so rows never fan out. After
    each pass, yields the paths, the open path count and the number of complete paths that improved.
    """
    for pass_no in itertools.count(1):
        successors = paths.groupBy(*scope, "tail").agg(
            expr("max(IF(head IS NULL, length, NULL)) AS known"),
            expr("count(head) AS ways"),
            expr("max(head) AS next_head"),
            expr("max(IF(head IS NULL, NULL, length)) AS next_length"),
        )
        next_paths_expr = f"""
            stack(2,
                  known IS NOT NULL, CAST(NULL AS string), least(length + known, {_INFINITE_HOPS}),
                  ways > 0, IF(ways = 1, next_head, head),
                  IF(ways = 1, least(length + next_length, {_INFINITE_HOPS}), length)
            ) AS (possible, head, length)"""
        open_paths = paths.where("head IS NOT NULL")
        extended = (
            join_skewed(
                open_paths,
                successors.withColumnRenamed("tail", "head"),
                [*scope, "head"],
            )
            .selectExpr(*scope, "tail", next_paths_expr)
            .where("possible")
            .selectExpr(
                *scope, "tail", "head", "length", "CAST(NULL AS bigint) AS before"
            )
        )
        complete_paths = paths.where("head IS NULL").withColumn("before", col("length"))
        grouped = extended.unionByName(complete_paths).groupBy(*scope, "tail", "head")
        paths = _keep(
            grouped.agg(
                expr(f"{agg_function}(length) AS length"), expr("max(before) AS before")
            ),
            pass_no,
        )
        open_count, improved_count = paths.selectExpr(
            "count(head)", "count_if(head IS NULL AND NOT length <=> before)"
        ).first()
        yield paths, open_count, improved_count


def compute_depths(
    edges: DataFrame, roots: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Return each non-root ``node`` reachable from the roots, with its minimum ``depth``."""
    is_root = col("tail").isin(*roots)
    reversed_edges = edges.where(~col("head").isin(*roots)).select(
        *scope,
        col("head").alias("tail"),
        when(~is_root, col("tail")).alias("head"),
        expr("1L AS length"),
    )
    for paths, open_count, improved_count in _iter_pointer_jumping_passes(
        stage(reversed_edges.distinct()), scope, "min"
    ):
        if not open_count or not improved_count:
            break
    return paths.where("head IS NULL").selectExpr(
        *scope, "tail AS node", "int(length) AS depth"
    )


def longest_paths(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return the ``length`` of the longest path from each ``node`` that appears in ``edges``.

    The length is NULL if a cycle is reachable from the node.
    """
    initial_paths_expr = "stack(2, tail, head, 1L, head, CAST(NULL AS string), 0L) AS (tail, head, length)"
    initial_paths = stage(edges.selectExpr(*scope, initial_paths_expr).distinct())
    prev_open_count = None
    for paths, open_count, _ in _iter_pointer_jumping_passes(
        initial_paths, scope, "max"
    ):
        # Each pass closes a path while any can terminate. The remaining ones lead into cycles.
        if open_count in (0, prev_open_count):
            break
        prev_open_count = open_count
    return paths.groupBy(*scope, expr("tail AS node")).agg(
        expr("IF(count(head) = 0, int(max(length)), NULL) AS length")
    )


def find_reachable_marked_nodes(
    edges: DataFrame, marked_nodes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each ``node`` with every ``mark`` reachable from it and the minimum ``hops``.

    ``marked_nodes`` lists the targets in its ``node`` column; each reaches itself in 0 hops. Only
    these are propagated, so unlike in ``find_reachable_pairs`` the row count never exceeds the
    number of edges plus results.
    """
    edge_paths = edges.where("tail != head").selectExpr(
        *scope, "tail", "head", "false AS arrived", "1L"
    )
    paths = stage(
        edge_paths.union(marked_nodes.selectExpr(*scope, "node", "node", "true", "0L"))
        .toDF(*scope, "tail", "head", "arrived", "length")
        .distinct()
    )
    for pass_no in itertools.count(1):
        open_paths = paths.where("NOT arrived")
        complete_paths = paths.where("arrived")
        extensions = (
            open_paths.groupBy(*scope, "tail")
            .agg(
                expr("IF(count(*) = 1, max(head), tail)"),
                lit(False),
                expr("IF(count(*) = 1, max(length), 0)"),
            )
            .union(complete_paths.select(*scope, "tail", "head", "arrived", "length"))
            .toDF(*scope, "middle", "head", "arrived", "further")
        )
        frontier = open_paths.selectExpr(*scope, "tail", "head AS middle", "length")
        extended = (
            join_skewed(frontier, extensions, [*scope, "middle"])
            .where("tail != head")
            .withColumn("length", expr(f"least(length + further, {_INFINITE_HOPS})"))
        )
        known_paths = complete_paths.withColumn("before", col("length"))
        paths = _keep(
            extended.unionByName(known_paths, allowMissingColumns=True)
            .groupBy(*scope, "tail", "head", "arrived")
            .agg(expr("min(length) AS length"), expr("max(before) AS before")),
            pass_no,
        )
        is_improved = "arrived AND NOT length <=> before"
        if not all(
            paths.selectExpr("bool_or(NOT arrived)", f"bool_or({is_improved})").first()
        ):
            return paths.where("arrived").selectExpr(
                *scope, "tail AS node", "head AS mark", "int(length) AS hops"
            )


def _aggregate_subtrees(
    nodes: DataFrame, aggregates: Mapping[str, Column], scope: Sequence[str]
) -> DataFrame:
    """Return each ``node`` with its tree root (``top``) and subtree aggregates, given ``parent``.

    In pass k, each node sends its partial aggregates to its ancestor 2 ** k levels up, doubling
    the depth they cover. Cycles of parent pointers are broken at the node with the smallest hash.
    """
    node_keys = [*scope, "node"]
    rows = stage(
        nodes.selectExpr(
            *node_keys,
            "parent AS above",
            "node AS top",
            "xxhash64(node) AS least",
            *aggregates,
        )
    )
    has_min_hash = "above IS NOT NULL AND least = xxhash64(node)"
    prev_counts = None
    for pass_no in itertools.count(1):
        counts = rows.selectExpr("count(above)", f"count_if({has_min_hash})").first()
        if not counts[0]:
            return rows.select(*node_keys, "top", *aggregates)
        if counts == prev_counts:
            cycle_breaks = rows.where(has_min_hash).selectExpr(
                *node_keys, "true AS cut"
            )
            parent = expr("IF(cut, NULL, parent)")
            acyclic_nodes = (
                join_skewed(nodes, cycle_breaks, node_keys, "left")
                .withColumn("parent", parent)
                .drop("cut")
            )
            return _aggregate_subtrees(acyclic_nodes, aggregates, scope)
        prev_counts = counts
        active = rows.where("above IS NOT NULL")
        ancestors = rows.selectExpr(
            *scope, "node AS above", "struct(above, top, least) AS next"
        )
        advanced = join_skewed(active, ancestors, [*scope, "above"]).selectExpr(
            *node_keys,
            "next.above",
            "next.top",
            "least(least, next.least) AS least",
            *aggregates,
        )
        contributions = active.selectExpr(*scope, "above AS node", *aggregates)
        inactive = rows.where("above IS NULL")
        merged = advanced.unionByName(inactive).unionByName(
            contributions, allowMissingColumns=True
        )
        pointers = [F.max(name).alias(name) for name in ("above", "top", "least")]
        rows = _keep(
            merged.groupBy(*node_keys).agg(*pointers, *aggregates.values()), pass_no
        )


def aggregate_reachable_nodes(
    edges: DataFrame,
    node_values: DataFrame,
    agg_functions: Mapping[str, Literal["sum", "max"]],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Aggregate over each ``node`` and all nodes reachable from it, counting each once.

    ``node_values`` has a row for every ``node``, with the columns named in ``agg_functions``. Nodes
    with in-degree 1 form trees, which are aggregated directly. Only tree roots with several
    incoming edges can be reached more than once, so only those are tracked individually.
    """
    node_keys = [*scope, "node"]
    aggregates = {
        name: expr(f"{function}({name}) AS {name}")
        for name, function in agg_functions.items()
    }
    distinct_edges = stage(
        edges.where("tail != head").select(*scope, "tail", "head").distinct()
    )
    parents = distinct_edges.groupBy(*scope, expr("head AS node")).agg(
        expr("IF(count(*) = 1, max(tail), NULL) AS parent")
    )
    trees = _aggregate_subtrees(
        join_skewed(node_values, parents, node_keys, "left"), aggregates, scope
    )
    shared_roots = stage(
        join_skewed(trees.where("node = top"), parents, node_keys, "left_semi")
    )
    if shared_roots.isEmpty():
        return trees.drop("top")
    reachable_roots = find_reachable_marked_nodes(
        distinct_edges, shared_roots, scope
    ).selectExpr(*node_keys, "mark AS top")
    reachable_trees = join_skewed(
        reachable_roots, shared_roots.drop("node"), [*scope, "top"]
    )
    own_subtrees = join_skewed(trees, reachable_roots, [*node_keys, "top"], "left_anti")
    return (
        reachable_trees.unionByName(own_subtrees)
        .groupBy(*node_keys)
        .agg(*aggregates.values())
    )


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Label each non-isolated ``node`` with a representative node of its ``component``.

    Edges are treated as undirected. Uses randomised contraction (Boegeholz, Brand and Todor,
    "In-database connected component analysis", ICDE 2020): each node merges into the neighbour with
    the smallest hash, so the graph shrinks by a constant factor per pass and never gains an edge.
    """

    def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
        renamed = labels.selectExpr(*scope, f"node AS {column}", "component AS merged")
        joined = join_skewed(rows, renamed, [*scope, column], "left")
        return joined.withColumn(column, coalesce("merged", column)).drop("merged")

    undirected_edges = edges.selectExpr(
        *scope, "stack(2, tail, head, head, tail) AS (tail, head)"
    )
    remaining_edges = stage(undirected_edges.where("tail != head").distinct())
    labels_by_pass = []
    for pass_no in itertools.count(1):
        neighbours = remaining_edges.selectExpr(
            *scope, "tail AS node", "explode(array(tail, head)) AS other"
        )
        representative = expr(
            f"min(struct(xxhash64({pass_no}, other), other)).other AS component"
        )
        labels = stage(neighbours.groupBy(*scope, "node").agg(representative))
        labels_by_pass.append(labels)
        contracted = relabel(relabel(remaining_edges, "tail", labels), "head", labels)
        remaining_edges = _keep(contracted.where("tail != head").distinct(), pass_no)
        if remaining_edges.isEmpty():
            break
    components = labels_by_pass.pop()
    for labels in reversed(labels_by_pass):
        components = relabel(labels, "component", components)
    return components


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` point from a ``node`` to a smaller ``root``. Alternates large-star and small-star
    steps (Kiveris et al., "Connected components in MapReduce and beyond", SoCC 2014). Unlike
    contraction, these are no-ops for star-shaped components, the usual case after a local merge.
    """

    def get_min_roots(rows: DataFrame, key_alias: str) -> DataFrame:
        return (
            rows.groupBy("node")
            .agg(expr("min(root) AS least"))
            .toDF(key_alias, "least")
        )

    edges = edges.where("root < node").select("node", "root")
    for pass_no in itertools.count(1):
        endpoints = edges.selectExpr("stack(2, node, root, root, root) AS (node, root)")
        nodes = endpoints.groupBy("node").agg(expr("min(root) < max(root) AS torn"))
        if nodes.where("torn").isEmpty():
            return edges.distinct()
        large_star_edges = join_skewed(
            edges, get_min_roots(edges, "root"), ["root"], "left"
        ).selectExpr("node", "coalesce(least, root) AS root")
        small_star_edges = join_skewed(
            large_star_edges, get_min_roots(large_star_edges, "node"), ["node"]
        ).selectExpr("IF(root = least, node, root) AS node", "least AS root")
        edges = _keep(small_star_edges.distinct(), pass_no)
