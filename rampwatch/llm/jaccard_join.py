"""Exact Jaccard similarity self-join on word shingles, using the size-aware heavy-light algorithm.

Two sets that meet the threshold share at least two shingles in their *prefixes* (their rarest few
shingles). Small sets generate candidates by enumerating the shingle pairs in their prefixes. Large
sets would produce too many pairs, so they probe an inverted index with each prefix shingle and count
the matches. The size boundary is chosen to minimise the combined cost. See Deng, Tao and Li, "Overlap
Set Similarity Joins with Theoretical Guarantees", 2018.

To avoid emitting a row per pair of near-duplicates, sets with similar size and the same minimum hash
are grouped into bounded-size *cells*, and both indexes reference cells instead of sets. Each candidate
cell pair is verified exactly with one matrix multiplication and emits at most one row per set.
"""

import math
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rampwatch.llm.common.components import component_roots
from rampwatch.llm.common.identity import semi_join_documents, anti_join_documents
from rampwatch.llm.common.scratch import Scratch
from rampwatch.llm.common.skew import salted_join
from rampwatch.llm.common.workers import MEGABYTE
from rampwatch.llm.crowds import find_large_components, find_cliques
from rampwatch.llm.shingle_sets import ShingleSets
from rampwatch.llm.tiles import find_similar_pairs, spanning_links
from rampwatch.operators.frames import (
    broadcast_if_small,
    union_by_name,
    with_columns,
    select_columns,
    aggregate_by,
)
from rampwatch.session import checkpoint, run_concurrently

SUBSET_SIZE = 2

_SHINGLES_PER_CELL = 1 << 16
_LIST_CELLS_PER_PARTITION = 256
_CLASS_ROWS_PER_PARTITION = 256
_NO_FAMILY = "0L"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria, plus tuning parameters that affect performance but never the result."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    block_bytes: int = 8 * MEGABYTE
    cell_sets: int = 256
    # For groups with more cells than this, it is cheaper to find components before generating candidate pairs.
    crowd_cells: int = 32
    # The smallest size class treated as large. If None, it is chosen from cost estimates.
    boundary: int | None = None


def assign_similarity_classes(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``class_id`` for every row.

    A text's shingle set holds its distinct word n-grams (five words by default), or a single shingle of
    all its words if it is shorter. Words are split on ASCII whitespace and A to Z are lower-cased. Two
    rows are linked if the Jaccard similarity of their sets is at least the threshold. ``component_id``
    is the smallest id in the connected component, and ``class_id`` the smallest id with an identical set.

    Null or blank texts have no shingles and no links. Duplicate rows are linked to each other. Rows with
    the same id but different text are separate documents, and null ids sort last.

    Exact duplicates add no comparisons. In a very large group of near-duplicates, links between sets
    near its centre are counted without pairwise comparison; every other set is compared with the whole group.
    """
    with Scratch(documents.sparkSession) as scratch:
        sets, cells = _build_sets_and_cells(documents, settings, scratch)
        edges = scratch.store(
            _build_spanning_edges(sets, cells, settings, scratch, count_links=True)
        )
        link_counts = aggregate_by(edges, ["node"], links="sum(links)")
        classes = sets.classes.join(component_roots(edges), "node", "left").join(
            link_counts, "node", "left"
        )
        results = select_columns(
            _join_to_members(sets, classes),
            doc_id="document.doc_id",
            n_shingles="n_shingles",
            component_id="coalesce(root, node, document).doc_id",
            n_links="coalesce(copies - 1, 0) + coalesce(links, 0)",
            class_id="coalesce(node, document).doc_id",
        )
        return checkpoint(results)


def find_similar_class_pairs(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each similar pair of distinct sets once: ``class_id``, the larger ``other_class_id``, and ``jaccard``."""
    with Scratch(documents.sparkSession) as scratch:
        _, cells = _build_sets_and_cells(documents, settings, scratch)
        similar_pairs = find_similar_pairs(
            cells, _find_candidate_pairs(cells, settings, scratch), settings.threshold
        )
        id_exprs = (
            "least(node, other).doc_id AS class_id",
            "greatest(node, other).doc_id AS other_class_id",
        )
        return checkpoint(similar_pairs.selectExpr(*id_exprs, "jaccard"))


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep a single row, the one with the smallest id, per component of :func:`assign_similarity_classes`.

    Link counts are not needed here, so the sets in a very large group are first compared with one of
    its cells. Sets that this shows to be connected skip pairwise comparison.
    """
    with Scratch(documents.sparkSession) as scratch:
        sets, cells = _build_sets_and_cells(documents, settings, scratch)
        roots = component_roots(
            _build_spanning_edges(sets, cells, settings, scratch, count_links=False)
        )
        members = _join_to_members(
            sets, sets.classes.join(roots, "node", "left")
        ).filter("n_shingles > 0")
        doc_stats = aggregate_by(
            members,
            ["document"],
            leads="bool_and(document = coalesce(root, node))",
            repeats="count(*)",
        )
        duplicates = scratch.store(doc_stats.filter("NOT leads OR repeats > 1"))
        duplicated_roots = semi_join_documents(
            documents, duplicates.filter("leads").select("document")
        )
        return anti_join_documents(documents, duplicates.select("document")).union(
            duplicated_roots.dropDuplicates(["doc_id", "text"])
        )


def _build_sets_and_cells(
    documents: DataFrame, settings: JoinSettings, scratch: Scratch
) -> tuple[ShingleSets, DataFrame]:
    if not 0 < settings.threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    sets = ShingleSets.of(
        documents,
        settings.shingle_words,
        settings.threshold,
        scratch,
        settings.block_bytes,
    )
    return sets, scratch.store(
        _group_into_cells(with_columns(sets.linkable, family=_NO_FAMILY), settings)
    )


def _build_spanning_edges(
    sets: ShingleSets,
    cells: DataFrame,
    settings: JoinSettings,
    scratch: Scratch,
    count_links: bool,
) -> DataFrame:
    """Return edges from ``node`` to ``other`` that span the connected components.

    If ``count_links`` is set, summing ``links`` by node gives each node's link count.
    """
    if cells.filter(f"cell.part >= {settings.crowd_cells}").count() == 0:
        return spanning_links(
            cells, _find_candidate_pairs(cells, settings, scratch), settings.threshold
        )

    initial_edges = _connect_large_groups(cells, settings, scratch)
    families = scratch.store(find_large_components(initial_edges, settings.cell_sets))
    if count_links:
        families = scratch.store(
            find_cliques(sets.linkable, families, settings.threshold)
        )
    sets_with_family = with_columns(
        sets.linkable.join(families, "node", "left"),
        family=f"coalesce(family, {_NO_FAMILY})",
    )
    cells = scratch.store(_group_into_cells(sets_with_family, settings))
    remaining_edges = spanning_links(
        cells,
        _find_candidate_pairs(cells, settings, scratch, has_families=True),
        settings.threshold,
    )
    return union_by_name(
        [remaining_edges, initial_edges.join(families, "node", "left")]
    )


def _join_to_members(sets: ShingleSets, classes: DataFrame) -> DataFrame:
    return salted_join(
        sets.members,
        classes,
        "signature",
        "block, place",
        _CLASS_ROWS_PER_PARTITION,
        "left",
    )


def _group_into_cells(linkable_sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Group sets into one row per cell. Size classes are wide enough that only equal or adjacent ones can match."""
    growth_factor = float(1 / settings.threshold) + 0.01
    group_cols = ["size_class", "family", "anchor"]
    keyed_sets = with_columns(
        linkable_sets,
        size_class=f"floor(log({growth_factor}D, size))",
        anchor="array_min(shingles)",
    )
    num_parts_expr = f"ceil(greatest(count(*) / {settings.cell_sets}, sum(size(shingles)) / {_SHINGLES_PER_CELL}))"
    oversized_groups = aggregate_by(
        keyed_sets, group_cols, parts=num_parts_expr
    ).filter("parts > 1")
    sets_with_cell = with_columns(
        keyed_sets.join(broadcast_if_small(oversized_groups), group_cols, "left"),
        cell=f"struct({', '.join(group_cols)}, pmod(xxhash64(node), coalesce(parts, 1)) AS part)",
    )
    return aggregate_by(
        sets_with_cell,
        ["cell"],
        members="sort_array(collect_list(struct(node, copies, size, shingles)))",
    )


def _find_candidate_pairs(
    cells: DataFrame,
    settings: JoinSettings,
    scratch: Scratch,
    has_families: bool = False,
) -> DataFrame:
    """Return candidate cell pairs, using subset enumeration for small sets and the inverted index for large ones."""
    prefixes = _build_prefixes(cells, settings.threshold)
    shingle_index = scratch.store(
        _build_inverted_index(select_columns(prefixes, "cell", key="explode(prefix)"))
    )
    boundary = (
        choose_size_boundary(*_estimate_costs(prefixes, shingle_index))
        if settings.boundary is None
        else settings.boundary
    )

    def find_small_set_pairs() -> DataFrame:
        subset_index = scratch.store(
            _build_inverted_index(
                _hash_subsets(prefixes.filter(f"cell.size_class < {boundary}"))
            )
        )
        return _join_on_shared_keys(subset_index, subset_index, 1, has_families)

    def find_large_set_pairs() -> DataFrame:
        probes, entries = (
            shingle_index.filter(f"cell.size_class >= {min_class}")
            for min_class in (boundary, boundary - 1)
        )
        return _join_on_shared_keys(probes, entries, SUBSET_SIZE, has_families)

    return union_by_name(
        run_concurrently(cells.sparkSession, find_small_set_pairs, find_large_set_pairs)
    )


def _connect_large_groups(
    cells: DataFrame, settings: JoinSettings, scratch: Scratch
) -> DataFrame:
    """Map each ``node`` to the smallest ``other`` reachable through the first cell of each group."""
    first_cell = col("cell").withField("part", lit(0).cast("long"))
    intra_group_pairs = cells.filter("cell.part > 0").select(
        "cell", first_cell.alias("other")
    )
    pairs = _find_candidate_pairs(
        cells.filter("cell.part = 0"), settings, scratch
    ).union(intra_group_pairs)
    return component_roots(spanning_links(cells, pairs, settings.threshold)).toDF(
        "node", "other"
    )


def _build_prefixes(cells: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's cell and prefix. All sets get the same padding so even the smallest can overlap enough."""
    min_overlap_expr = f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    padded_expr = f"concat(shingles, sequence(1L, {SUBSET_SIZE - 1}))"
    prefix_expr = f"slice({padded_expr}, 1, CAST(size(shingles) - {min_overlap_expr} + {SUBSET_SIZE} AS INT))"
    return select_columns(
        cells.selectExpr("cell", "inline(members)"), "cell", prefix=prefix_expr
    )


def _hash_subsets(prefixes: DataFrame) -> DataFrame:
    """Hash every ``SUBSET_SIZE`` combination of prefix shingles, adding one later shingle per iteration."""
    subsets = with_columns(prefixes, key="0L")
    for _ in range(SUBSET_SIZE):
        exploded = subsets.selectExpr("*", "posexplode(prefix) AS (place, shingle)")
        subsets = with_columns(
            exploded,
            key="xxhash64(key, shingle)",
            prefix="slice(prefix, place + 2, size(prefix))",
        )
        subsets = subsets.drop("place", "shingle")
    return subsets


def _build_inverted_index(cell_keys: DataFrame) -> DataFrame:
    return aggregate_by(cell_keys, ["key", "cell"], holders="count(*)")


def _estimate_costs(prefixes: DataFrame, shingle_index: DataFrame) -> list[Counter]:
    """Estimate two costs per size class: subsets enumerated if treated as small, index entries scanned if large."""
    num_subsets_expr = " * ".join(
        f"(size(prefix) - {i}) / {i + 1}" for i in range(SUBSET_SIZE)
    )
    enumeration_costs = select_columns(
        prefixes, size_class="cell.size_class", cost=num_subsets_expr
    )
    probes = aggregate_by(
        select_columns(shingle_index, "key", size_class="cell.size_class"),
        ["key", "size_class"],
        cells="count(*)",
    )
    scan_costs = with_columns(
        probes, cost="1D * cells * sum(cells) OVER (PARTITION BY key)"
    )
    actions = (
        aggregate_by(costs, ["size_class"], total="sum(cost)").collect
        for costs in (enumeration_costs, scan_costs)
    )
    return [
        Counter(dict(rows))
        for rows in run_concurrently(shingle_index.sparkSession, *actions)
    ]


def choose_size_boundary(small_costs: Counter, large_costs: Counter) -> int:
    """Return the first size class to treat as large, chosen to minimise the total cost over all classes."""
    size_classes = range(max([*small_costs, *large_costs], default=0) + 2)
    return min(
        size_classes,
        key=lambda boundary: math.fsum(
            (small_costs if i < boundary else large_costs)[i] for i in size_classes
        ),
    )


def _join_on_shared_keys(
    probes: DataFrame, entries: DataFrame, hits: int, has_families: bool
) -> DataFrame:
    """Return the cell pairs with ``other <= cell`` that share at least ``hits`` keys."""
    if has_families:
        # Split each posting list by family so that probes skip entries from their own family.
        family_probes = probes.join(
            select_columns(entries, "key", wanted="cell.family").distinct(), "key"
        )
        probes = with_columns(
            family_probes.filter(f"wanted != cell.family OR wanted = {_NO_FAMILY}"),
            key="xxhash64(key, wanted)",
        )
        entries = with_columns(entries, key="xxhash64(key, cell.family)")
    joined = salted_join(
        probes,
        select_columns(entries, "key", other="cell"),
        "key",
        "cell",
        _LIST_CELLS_PER_PARTITION,
    )
    candidates = joined.filter(
        "IF(cell = other, holders > 1, cell > other AND cell.size_class - other.size_class <= 1)"
    )
    return (
        aggregate_by(candidates, ["cell", "other"], hits="count(*)")
        .filter(col("hits") >= hits)
        .drop("hits")
    )
