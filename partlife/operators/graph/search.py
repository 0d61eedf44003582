"""Ordered depth-first search for the first root reachable from each node.

Each node has ordered choices, each either a root or a parent node. The search tries them in order,
recurses into parents, skips nodes already on its path, and stops at the first root. This is neither
a shortest-path nor a connected-components problem: within a cycle, the result depends on the start
node. The work is split into tiers by difficulty, and each tier is exact:

1. Almost all nodes reach a root within one or two first choices. These are resolved with one
   aggregation and one join.
2. The remaining choices are shuffled by neighbourhood into partitions of bounded size, and each
   task searches its own partition within a step budget.
3. Searches that cross partitions or exceed the budget are regrouped by connected component. Each
   component is replicated across tasks according to its measured work, with its start nodes split
   among them.
4. A component too large for one task is contracted with joins. Whatever is still too large is
   traversed with iterative joins.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from partlife.operators.graph.chains import find_cycle_members, resolve_parent_chains
from partlife.operators.graph.groups import find_connected_components
from partlife.operators.graph.inheritance import find_nodes_reaching
from partlife.operators.graph.search_in_task import (
    SEARCH_RESULT_SCHEMA,
    search_partition,
)
from partlife.operators.keyed import first_per_key, lookup, union_all
from partlife.operators.ordered import running_sum, with_running_aggregates
from partlife.operators.sieve import prefilter_by_keys
from partlife.storage.scratch import materialize, materialize_with_metric
from partlife.storage.shipping import ship_library

type Search = Callable[[DataFrame, DataFrame], DataFrame]

_CHOICES_PER_TASK = 500_000
_STEPS_PER_TASK = 10_000_000
_STEPS_PER_PASS = 4


def find_first_roots(choices: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return one row per `node` with the first `root` found from it, or null if there is none.

    `choices` is read twice, so it should be materialized. Its columns are `node`, `place` (the
    order within the node), at most one of `parent` and `root`, and `neighbourhood`, a partitioning
    key that linked nodes tend to share. The neighbourhood affects only performance. Nodes and
    roots are strings. `extra_aggregates` are aliased per-node aggregates to include in the result,
    which saves a shuffle.
    """
    is_usable = F.expr("root IS NOT NULL OR parent != node")
    priority = F.when(is_usable, F.col("place"))
    first_choices = choices.groupBy("node").agg(
        F.count(priority).alias("degree"),
        F.min_by(F.struct("parent", "root"), priority).alias("head"),
        *extra_aggregates,
    )
    first_choices = materialize(first_choices.select("*", "head.*").drop("head"))
    children = first_choices.where("parent IS NOT NULL")
    child_results = (
        lookup(
            children,
            prefilter_by_keys(_as_parents(first_choices), children, ["parent"]),
            ["parent"],
        )
        .withColumn("root", F.coalesce("root", "parent_root"))
        .drop("parent", "parent_root", "has_choices")
    )
    shallow_results = (
        first_choices.where("parent IS NULL")
        .drop("parent")
        .unionByName(materialize(child_results))
    )

    candidates = prefilter_by_keys(
        choices.where(is_usable), shallow_results.where("root IS NULL"), ["node"]
    )
    unresolved_choices = _get_unresolved_choices(candidates, shallow_results)
    # Rebalancing co-locates a neighbourhood only if it fits Spark's advisory partition size.
    rebalanced = unresolved_choices.hint("rebalance", "neighbourhood")
    rebalanced = rebalanced.withColumns({"share": F.lit(0), "is_start": F.lit(True)})
    results, unfinished_count = _search_within_partitions(rebalanced, _STEPS_PER_TASK)
    roots = results.where("root IS NOT NULL").select("node", "root")
    if unfinished_count:
        partial_results = results.where(
            "root IS NOT NULL OR work_left IS NOT NULL"
        ).selectExpr("node", "degree", "IF(on_any_path, root, NULL) AS root")
        remaining_choices = _get_unresolved_choices(
            unresolved_choices.drop("degree"), partial_results.distinct()
        )
        search_contracted = partial(_search_by_component, search_large=_search_forks)
        search_large = partial(search_by_joins, search_contracted=search_contracted)
        roots = roots.unionByName(
            _search_by_component(
                remaining_choices, _get_unfinished_searches(results), search_large
            )
        )
    return (
        shallow_results.join(roots.withColumnRenamed("root", "found"), "node", "left")
        .withColumn("root", F.coalesce("root", "found"))
        .drop("found")
    )


def _as_parents(results: DataFrame) -> DataFrame:
    return results.selectExpr(
        "node AS parent", "degree > 0 AS has_choices", "root AS parent_root"
    )


def _get_unresolved_choices(choices: DataFrame, results: DataFrame) -> DataFrame:
    """Return the choices and `degree` of the nodes whose `root` in `results` is null.

    Resolved parents are replaced by their roots, so those roots must be path-independent, as roots
    reached without entering a cycle are. Parents missing from `results` are dead ends and are set
    to null.
    """
    unresolved_nodes = results.where("root IS NULL").select("node", "degree")
    return (
        lookup(
            lookup(choices, unresolved_nodes, ["node"], "inner"),
            _as_parents(results),
            ["parent"],
        )
        .withColumns(
            {
                "root": F.coalesce("root", "parent_root"),
                "parent": F.expr(
                    "IF(has_choices AND parent_root IS NULL, parent, NULL)"
                ),
            }
        )
        .drop("parent_root", "has_choices")
    )


def _search_within_partitions(choices: DataFrame, steps: int) -> tuple[DataFrame, int]:
    """Search each partition locally and return the results and the number of unfinished searches.

    Each start node gets a `root`, a path-independence flag (`on_any_path`) and, if unfinished,
    `work_left`. A node's choices may be split across partitions; `degree` is used to detect this.
    """
    ship_library(choices.sparkSession)
    results = (
        choices.sortWithinPartitions("share", "place")
        .select("share", "node", "degree", "parent", "root", "is_start")
        .mapInArrow(
            partial(search_partition, steps=steps),
            from_arrow_schema(SEARCH_RESULT_SCHEMA),
        )
    )
    return materialize_with_metric(results, F.count("work_left"))


def _get_unfinished_searches(results: DataFrame) -> DataFrame:
    return results.where("work_left IS NOT NULL").select("node", "work_left").distinct()


def _search_by_component(
    choices: DataFrame, starts: DataFrame, search_large: Search
) -> DataFrame:
    """Find the roots of the distinct `starts` per connected component, omitting those with none."""
    if "work_left" not in starts.columns:
        starts = starts.withColumn("work_left", F.lit(0))
    choices = materialize(choices.select("node", "degree", "place", "parent", "root"))
    labels = find_connected_components(choices.select("node", "parent"))
    labelled = lookup(choices, labels, ["node"]).withColumn(
        "label", F.coalesce("label", "node")
    )
    labelled = materialize(labelled)
    sizes, max_size = materialize_with_metric(
        labelled.groupBy("label").count(), F.max("count")
    )
    fits_in_task = F.col("count") <= _CHOICES_PER_TASK

    root_dfs = [choices.select("node", "root").limit(0)]
    if (max_size or 0) > _CHOICES_PER_TASK:
        oversized = lookup(labelled, sizes.where(~fits_in_task), ["label"], "semi")
        root_dfs.append(
            search_large(
                oversized, starts.select("node").join(oversized, "node", "semi")
            )
        )
    members = labelled.select("node", "label").distinct()
    for attempt in count(1):
        estimated_work = (
            starts.join(members, "node")
            .groupBy("label")
            .agg(F.sum("work_left").alias("work"))
        )
        plans, totals = materialize_with_metric(
            estimated_work.join(sizes.where(fits_in_task), "label").selectExpr(
                "label", "count", f"work DIV {_STEPS_PER_TASK} + 1 AS shares"
            ),
            F.expr("struct(sum(shares * count) AS choices, sum(shares - 1) AS copies)"),
        )
        if not totals.choices:
            break
        num_partitions = (
            math.ceil(totals.choices / _CHOICES_PER_TASK) + 4 * totals.copies
        )
        replicated = _in_shares(labelled, starts, plans).repartition(
            num_partitions, "label", "share"
        )
        results, unfinished_count = _search_within_partitions(
            replicated, _STEPS_PER_TASK << attempt
        )
        root_dfs.append(results.where("root IS NOT NULL").select("node", "root"))
        if not unfinished_count:
            break
        starts = _get_unfinished_searches(results)
    return union_all(root_dfs)


def _in_shares(choices: DataFrame, starts: DataFrame, plans: DataFrame) -> DataFrame:
    """Replicate each component's choices `shares` times and hash each start node to one replica."""
    start_hashes = starts.selectExpr("node", "xxhash64(node) AS draw")
    return (
        lookup(lookup(choices, plans, ["label"], "inner"), start_hashes, ["node"])
        .withColumn("share", F.expr("explode(sequence(0, shares - 1))"))
        .withColumn("is_start", F.expr("pmod(draw, shares) <=> share"))
    )


def search_by_joins(
    choices: DataFrame, starts: DataFrame, search_contracted: Search | None = None
) -> DataFrame:
    """Compute the same roots as `find_first_roots` for the nodes in `starts`, using only joins.

    Once choices that cannot reach a root are pruned, a search backtracks only at cycles, so
    following first choices resolves most nodes in a logarithmic number of iterations. Cycles are
    then contracted, and the remainder is traversed with joins or passed to `search_contracted`.
    """
    choices = materialize(choices.select("node", "place", "parent", "root"))
    root_choices = choices.where("root IS NOT NULL")
    links = choices.where("parent IS NOT NULL")
    viable_parents = find_nodes_reaching(root_choices, links).selectExpr(
        "node AS parent"
    )
    viable_links = lookup(links, viable_parents, ["parent"], "semi")
    viable_choices = materialize(
        first_per_key(
            root_choices.unionByName(viable_links), ["node", "parent"], "place"
        )
    )

    first_choices = materialize(first_per_key(viable_choices, ["node"], "place"))
    chains = resolve_parent_chains(
        first_choices.where("root IS NULL").select("node", "parent")
    )
    direct_roots = first_choices.where("root IS NOT NULL").select("node", "root")
    inherited_roots = lookup(
        chains, direct_roots.withColumnRenamed("node", "top"), ["top"]
    )
    results, unresolved_count = materialize_with_metric(
        direct_roots.unionByName(inherited_roots.select("node", "root")),
        F.count_if(F.isnull("root")),
    )
    start_results = lookup(results, starts.distinct(), ["node"], "semi")
    if not unresolved_count:
        return start_results

    degrees = viable_choices.groupBy("node").agg(F.count("*").alias("degree"))
    cyclic_choices = _get_unresolved_choices(
        viable_choices, results.join(degrees, "node")
    )
    contracted_choices, representatives = _contract_graph(
        cyclic_choices, start_results.where("root IS NULL")
    )
    cyclic_results = (search_contracted or _search_forks)(
        contracted_choices, representatives.select("node").distinct()
    )
    cyclic_results = lookup(representatives, cyclic_results, ["node"]).selectExpr(
        "start AS node", "root"
    )
    return start_results.where("root IS NOT NULL").unionByName(cyclic_results)


def _contract_graph(
    choices: DataFrame, starts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a smaller, equivalent set of choices and the representative `node` of each `start`.

    A node with a single choice has the same result as its parent, even on a cycle. Bypassing such
    nodes collapses a cycle with one exit into one node, which may in turn be a single-choice node
    on a larger cycle. Contraction therefore repeats while it removes over 10% of the nodes.
    """

    def apply_shortcuts(df: DataFrame, column: str, shortcuts: DataFrame) -> DataFrame:
        joined = lookup(df, shortcuts.selectExpr(f"node AS {column}", "top"), [column])
        return joined.withColumn(column, F.coalesce("top", column)).drop("top")

    representatives = starts.selectExpr("node AS start", "node")
    prev_node_count = math.inf
    choices, counts = _deduplicate_choices(choices)
    while counts.nodes < 0.9 * prev_node_count:
        prev_node_count = counts.nodes
        if counts.singles <= 0.1 * prev_node_count:
            choices, counts = _deduplicate_choices(_drop_chords(choices))
        if counts.singles:
            links = choices.where("is_single").select("node", "parent")
            shortcuts = materialize(resolve_parent_chains(links))
            representatives = materialize(
                apply_shortcuts(representatives, "node", shortcuts)
            )
            choices, counts = _deduplicate_choices(
                apply_shortcuts(choices.where("NOT is_single"), "parent", shortcuts)
            )
    return choices, representatives


def _deduplicate_choices(choices: DataFrame) -> tuple[DataFrame, Row]:
    """Remove self-loops and duplicate choices.

    Also returns the counts of `nodes` and of `singles`, the nodes whose only choice is a parent.
    """
    choices = choices.select("node", "place", "parent", "root").where(
        "NOT node <=> parent"
    )
    choices = first_per_key(choices, ["node", "parent"], "place")
    node_stats = choices.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("place").alias("first")
    )
    flagged = lookup(choices, node_stats, ["node"]).selectExpr(
        *choices.columns,
        "degree",
        "place = first AS is_first",
        "degree = 1 AND parent IS NOT NULL AS is_single",
    )
    counts_expr = "struct(count_if(is_first) AS nodes, count_if(is_single) AS singles)"
    return materialize_with_metric(flagged, F.expr(counts_expr))


def _drop_chords(choices: DataFrame) -> DataFrame:
    """Drop later choices within a first-choice cycle, since their targets are already visited."""
    links = choices.where("is_first AND parent IS NOT NULL").select("node", "parent")
    cycles = materialize(find_cycle_members(links).select("node", "cycle"))
    labelled = lookup(
        lookup(choices, cycles, ["node"]), cycles.toDF("parent", "ahead"), ["parent"]
    )
    return labelled.where("is_first OR (cycle = ahead) IS NOT TRUE")


def _search_forks(choices: DataFrame, starts: DataFrame) -> DataFrame:
    """Find the root of each node in `starts`, given choices from `_deduplicate_choices`.

    All nodes must reach a root. Searches run from the first-choice cycles first. A node whose first
    choices lead to such a cycle reuses the root found there, unless that search left the cycle and
    so might have visited the node.
    """
    choices = materialize(choices.select("node", "place", "parent", "root"))
    first_choices = materialize(first_per_key(choices, ["node"], "place"))
    links = first_choices.where("root IS NULL").select("node", "parent")
    cycles = materialize(find_cycle_members(links))
    entries, steps = _contract_cycles(choices, cycles)

    cycle_results = _search_with_joins(entries.join(cycles, "node", "semi"), steps)
    reusable_roots = union_all(
        [first_choices.where("root IS NOT NULL"), cycle_results.where("NOT went_on")]
    )
    chains = resolve_parent_chains(materialize(links.join(cycles, "node", "anti")))
    inherited_roots = lookup(
        chains, reusable_roots.selectExpr("node AS top", "root"), ["top"], "inner"
    )
    results = union_all(
        [first_choices.where("root IS NOT NULL"), cycle_results, inherited_roots]
    )
    results = materialize(starts.join(results.select("node", "root"), "node", "left"))
    remaining_results = _search_with_joins(
        entries.join(results.where("root IS NULL"), "node", "semi"), steps
    )
    return results.where("root IS NOT NULL").unionByName(
        remaining_results.drop("went_on")
    )


def _contract_cycles(
    choices: DataFrame, cycles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Contract each first-choice cycle into a supernode (`unit`) with a circular list of exits.

    A search traverses the whole cycle before backtracking, so it first tries the exits of the node
    preceding its entry point. Every other node is its own supernode. Returns each node's `entry`
    (supernode, first exit and exit count) and a `steps` table with one row per exit.
    """
    nodes = choices.select("node").distinct().join(cycles, "node", "left")
    nodes = materialize(
        nodes.selectExpr("node", "coalesce(cycle, node) AS unit", "hops")
    )
    parents = nodes.selectExpr("node AS parent", "unit AS parent_unit")
    exits = lookup(lookup(choices, nodes, ["node"]), parents, ["parent"])
    exits = exits.where("NOT unit <=> parent_unit").withColumn("is_exit", F.lit(1))
    numbered = with_running_aggregates(
        union_all([exits, nodes.withColumn("is_exit", F.lit(0))]),
        ["unit"],
        ["hops", F.desc("is_exit"), "place"],
        {"passed": running_sum("is_exit")},
    )
    exit_counts = numbered.groupBy("unit").agg(F.sum("is_exit").alias("exits"))
    numbered = materialize(lookup(numbered, exit_counts, ["unit"]))
    entries = numbered.where("is_exit = 0").selectExpr(
        "node", "struct(unit, passed % exits AS number, exits AS remaining) AS entry"
    )
    steps = numbered.where("is_exit = 1").selectExpr(
        "unit",
        "passed - 1 AS number",
        "passed % exits AS following",
        "parent",
        "root AS exit",
    )
    return entries, materialize(
        lookup(steps, entries.toDF("parent", "entry"), ["parent"])
    )


def _search_with_joins(entries: DataFrame, steps: DataFrame) -> DataFrame:
    """Search from all `entries` in parallel, trying one exit per join.

    Returns each node's `root` and whether its search entered another supernode (`went_on`). The
    state of a search is one row: visited supernodes (`seen`) and a stack of pending exits (`todo`).
    """
    searches = entries.selectExpr(
        "node",
        "string(NULL) AS root",
        "array(entry.unit) AS seen",
        "array(entry) AS todo",
    )
    finished, running = [], True
    while running:
        # Take only one step in the first iteration, since most searches end at their first exit.
        for _ in range(_STEPS_PER_PASS if finished else 1):
            searches = _try_next_exit(searches, steps)
        searches, running = materialize_with_metric(
            searches, F.count_if(F.isnull("root"))
        )
        finished.append(searches.where("root IS NOT NULL"))
        searches = searches.where("root IS NULL")
    return union_all(finished).selectExpr("node", "root", "size(seen) > 1 AS went_on")


def _try_next_exit(searches: DataFrame, steps: DataFrame) -> DataFrame:
    should_visit = "root IS NULL AND NOT array_contains(seen, entry.unit)"
    remaining_exits = "struct(unit, following AS number, remaining - 1 AS remaining)"
    with_current_exit = searches.withColumn("at", F.get("todo", 0)).select("*", "at.*")
    return lookup(with_current_exit, steps, ["unit", "number"]).selectExpr(
        "node",
        "coalesce(root, exit) AS root",
        f"IF({should_visit}, array_append(seen, entry.unit), seen) AS seen",
        f"""concat(
            IF({should_visit}, array(entry), array()),
            IF(remaining > 1, array({remaining_exits}), array()),
            slice(todo, 2, size(todo))
        ) AS todo""",
    )
