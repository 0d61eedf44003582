"""Check the graph operators against brute force, on batches of random graphs and on deep graphs."""

import math
import random
from itertools import batched

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from partlife.operators.graph import search
from partlife.operators.graph.chains import find_cycle_members, resolve_parent_chains
from partlife.operators.graph.groups import (
    find_connected_components,
    find_cyclic_components,
)
from partlife.operators.graph.inheritance import inherit
from partlife.operators.graph.search import find_first_roots, search_by_joins
from partlife.operators.graph.search_in_task import search_partition
from partlife.storage.scratch import materialize
from tests.comparing import rows_of

type Graph = dict[str, list[str]]


def make_random_graphs(count: int, root_share: float = 0.0) -> Graph:
    """Build small disjoint graphs with self-loops and parallel edges. Root names start with B."""
    rng, graph = random.Random(count), {}
    for graph_id in range(count):
        nodes = [f"{graph_id}-{n}" for n in range(rng.randint(1, 7))]
        for node in nodes:
            graph[node] = [
                f"B{node}-{n}" if rng.random() < root_share else rng.choice(nodes)
                for n in range(rng.randint(0, 3))
            ]
    return graph


def make_ladder_graph(prefix: str, length: int) -> Graph:
    """Build a graph with two outgoing edges per node, giving exponentially many paths."""
    return {
        f"{prefix}{n}": [f"{prefix}{n + 1}", f"{prefix}{n + 2}"] for n in range(length)
    }


def make_cycle_graph(prefix: str, length: int) -> Graph:
    return {f"{prefix}{n}": [f"{prefix}{(n + 1) % length}"] for n in range(length)}


def create_edges_df(spark, graph: Graph):
    rows = [(node, parent) for node, parents in graph.items() for parent in parents]
    return materialize(spark.createDataFrame(rows, "node string, parent string"))


def create_choices_df(spark, graph: Graph, neighbourhood_expr: str):
    rows = [
        (node, position, *((None, target) if target[0] == "B" else (target, None)))
        for node, targets in graph.items()
        for position, target in enumerate(targets)
    ]
    random.Random(0).shuffle(rows)
    choices_df = spark.createDataFrame(
        rows, "node string, place int, parent string, root string"
    )
    return materialize(
        choices_df.withColumn("neighbourhood", F.expr(neighbourhood_expr))
    )


def find_roots_by_brute_force(graph: Graph) -> list[tuple[str, str]]:
    """Enumerate all acyclic paths to a root and return each node's first root in edge order."""
    paths = [((), (node,)) for node in graph]
    root_paths = []
    for positions, nodes in paths:
        for position, target in enumerate(graph[nodes[-1]]):
            if target[0] == "B":
                root_paths.append(((*positions, position), nodes[0], target))
            elif target not in nodes:
                paths.append(((*positions, position), (*nodes, target)))
    return sorted(
        {node: root for _, node, root in sorted(root_paths, reverse=True)}.items()
    )


def compute_distances(graph: Graph, start: str) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for parent in graph.get(node, []):
            if parent not in distances:
                distances[parent] = distances[node] + 1
                queue.append(parent)
    return distances


def group_nodes_by_label(labels_df) -> set[frozenset]:
    assert labels_df.count() == labels_df.select("node").distinct().count()
    return {
        frozenset(row[1])
        for row in labels_df.groupBy("label").agg(F.collect_set("node")).collect()
    }


def collect_resolved_roots(result_df) -> list[tuple]:
    return rows_of(result_df.filter("root IS NOT NULL"), "node", "root")


@pytest.mark.parametrize("neighbourhood", ["split_part(node, '-', 1)", "node"])
def test_search_is_independent_of_neighbourhood_partitioning(
    spark, as_on_a_cluster, neighbourhood
):
    graph = make_random_graphs(1500, root_share=0.2)
    result_df = find_first_roots(create_choices_df(spark, graph, neighbourhood))
    assert collect_resolved_roots(result_df) == find_roots_by_brute_force(graph)


def test_in_task_search_matches_brute_force(spark):
    graph = make_random_graphs(3000, root_share=0.15)
    assert collect_resolved_roots(
        find_first_roots(create_choices_df(spark, graph, "1"))
    ) == find_roots_by_brute_force(graph)


def test_search_by_joins_matches_brute_force(spark):
    graph = make_random_graphs(1000, root_share=0.2)
    choices_df = create_choices_df(spark, graph, "1")
    assert rows_of(
        search_by_joins(choices_df, choices_df.select("node"))
    ) == find_roots_by_brute_force(graph)


def test_search_has_no_depth_limit(spark):
    graph = (
        make_ladder_graph("dead", 1200)
        | make_ladder_graph("live", 1200)
        | {"live1200": ["dead0", "B1"]}
    )
    # The search traverses the entire cycle, then backtracks to the last exit edge it passed.
    graph |= make_cycle_graph("r", 30_000) | {
        "r0": ["r1", "B2"],
        "r9000": ["r9001", "B3"],
    }
    expected = sorted(
        [(f"live{n}", "B1") for n in range(1201)]
        + [(f"r{n}", "B2" if 0 < n <= 9000 else "B3") for n in range(30_000)]
    )
    choices_df = create_choices_df(spark, graph, "1")
    assert collect_resolved_roots(find_first_roots(choices_df)) == expected
    assert rows_of(search_by_joins(choices_df, choices_df.select("node"))) == expected


def test_search_scales_to_long_cycle_branching_at_every_node(spark):
    size = 30_000
    graph = {
        f"r{n}": [f"r{(n + 1) % size}", f"r{(n - 1) % size}", f"B{n}"]
        for n in range(size)
    }
    graph |= {
        f"t{n}": [f"t{n - 1}" if n else "r8", "B of the tail"] for n in range(500)
    }
    expected = sorted(
        [(f"r{n}", f"B{(n - 1) % size}") for n in range(size)]
        + [(f"t{n}", "B7") for n in range(500)]
    )
    choices_df = create_choices_df(spark, graph, "1")
    assert collect_resolved_roots(find_first_roots(choices_df)) == expected
    assert rows_of(search_by_joins(choices_df, choices_df.select("node"))) == expected


def test_cycle_members_are_detected_and_numbered(spark):
    graph = (
        make_cycle_graph("a", 1)
        | make_cycle_graph("b", 4)
        | make_cycle_graph("c", 7)
        | {"0 tail": ["b2"]}
    )
    graph |= {f"line{n}": [f"line{n + 1}"] for n in range(20)}
    assert rows_of(find_cycle_members(create_edges_df(spark, graph))) == [
        (f"{prefix}{n}", f"{prefix}0", -n % size)
        for prefix, size in (("a", 1), ("b", 4), ("c", 7))
        for n in range(size)
    ]


def test_parent_chains_resolve_to_root_or_null_on_cycle(spark):
    chain = {f"n{n}": [f"n{n + 1}"] for n in range(300)}
    graph = (
        chain
        | make_cycle_graph("r", 9)
        | {"tail": ["r3"], "self": ["self"], "short": ["top"]}
    )
    expected = {node: (None, None) for node in graph} | {"short": ("top", 1)}
    expected |= {f"n{n}": ("n300", 300 - n) for n in range(300)}
    actual = rows_of(resolve_parent_chains(create_edges_df(spark, graph)))
    assert actual == sorted(
        (node, *root_and_depth) for node, root_and_depth in expected.items()
    )


@pytest.mark.parametrize("shortcuts_per_node", [1, 8])
def test_inherited_facts_have_minimum_hop_count(spark, shortcuts_per_node):
    graph = make_random_graphs(200) | make_ladder_graph("l", 60)
    facts_df = spark.createDataFrame(
        [(n, n, 0) for n in graph], "node string, origin string, hops int"
    )
    actual_df = inherit(
        materialize(facts_df), create_edges_df(spark, graph), shortcuts_per_node
    )
    assert rows_of(actual_df) == sorted(
        (node, origin, hops)
        for node in graph
        for origin, hops in compute_distances(graph, node).items()
        if origin in graph
    )


def test_cyclic_components_are_strongly_connected(spark):
    graph = (
        make_random_graphs(300)
        | make_cycle_graph("r", 70)
        | make_ladder_graph("l", 40)
        | {"l40": ["r5"]}
    )
    reachable = {node: compute_distances(graph, node) for node in graph}
    components = {
        frozenset(b for b in reachable[a] if a in reachable.get(b, ())) for a in graph
    }
    assert group_nodes_by_label(
        find_cyclic_components(create_edges_df(spark, graph))
    ) == {c for c in components if len(c) > 1}


def test_connected_components_ignore_edge_direction(spark):
    star_graph = {f"spoke{n}": ["hub"] for n in range(300)}
    graph = (
        make_random_graphs(200)
        | star_graph
        | {f"n{n:03}": [f"n{n + 1:03}"] for n in range(200)}
    )
    undirected: Graph = {}
    for node, parents in graph.items():
        for parent in parents:
            undirected.setdefault(node, []).append(parent)
            undirected.setdefault(parent, []).append(node)
    components = {frozenset(compute_distances(undirected, node)) for node in undirected}
    labels_df = materialize(find_connected_components(create_edges_df(spark, graph)))
    assert group_nodes_by_label(labels_df) == {c for c in components if len(c) > 1}


def make_nested_cycles(
    sizes: list[int], seed: int, root_share: float, is_regular: bool = False
) -> Graph:
    """Build nested cycles, innermost first. Irregular cycles use random entry and exit nodes."""
    rng, cycles = random.Random(seed), [
        [f"{seed}-{n}"] for n in range(math.prod(sizes))
    ]
    graph = {node: [] for (node,) in cycles}
    select_node = min if is_regular else rng.choice
    for size in sizes:
        for members in batched(cycles, size):
            for cycle, next_cycle in zip(members, members[1:] + members[:1]):
                graph[select_node(cycle)].append(select_node(next_cycle))
        cycles = [
            [node for cycle in members for node in cycle]
            for members in batched(cycles, size)
        ]
    for node in rng.sample(list(graph), max(2, round(root_share * len(graph)))):
        graph[node].append(f"B{node}")
    return graph


def make_irreducible_graph(size: int, num_roots: int, seed: int = 0) -> Graph:
    """Build a graph whose random edges prevent contraction."""
    rng = random.Random(seed)
    nodes = [f"t{seed}-{n}" for n in range(size)]
    graph = {node: rng.sample(nodes, 4) for node in nodes}
    return graph | {node: [*graph[node], f"B{node}"] for node in nodes[:num_roots]}


def find_root_by_dfs(graph: Graph, start: str) -> str | None:
    visited, stack = set(), [start]
    while stack and stack[-1][0] != "B":
        if (node := stack.pop()) not in visited:
            visited.add(node)
            stack += reversed(graph[node])
    return stack[-1] if stack else None


def find_all_roots_by_dfs(graph: Graph) -> list[tuple[str, str]]:
    return sorted(
        (node, root) for node in graph if (root := find_root_by_dfs(graph, node))
    )


def find_roots_in_single_task(graph: Graph, steps: int) -> dict[str, str | None]:
    rows = [
        (
            0,
            node,
            len(targets),
            *((None, target) if target[0] == "B" else (target, None)),
            True,
        )
        for node, targets in graph.items()
        for target in targets
    ]
    (result_batch,) = search_partition(
        [pa.record_batch(list(zip(*rows)), list("abcdef"))], steps
    )
    return dict(zip(result_batch["node"].to_pylist(), result_batch["root"].to_pylist()))


def make_random_nested_cycles(count: int) -> Graph:
    graph = {}
    for seed in range(count):
        rng = random.Random(seed)
        sizes = [rng.randint(2, 4) for _ in range(rng.randint(1, 4))]
        subgraph = make_nested_cycles(
            sizes, seed, rng.choice([0, 0.1, 0.6]), rng.random() < 0.3
        )
        for node in rng.choices(list(subgraph), k=rng.choice([0, 0, 3, len(subgraph)])):
            subgraph[node].insert(rng.randint(0, 2), rng.choice(list(subgraph)))
        graph |= subgraph
    return graph


def test_search_matches_dfs_on_random_nested_cycles():
    graph = (
        make_random_nested_cycles(400)
        | make_irreducible_graph(300, 3)
        | make_nested_cycles([3, 5, 4, 9], 1000, 0)
    )
    assert find_roots_in_single_task(graph, 10**9) == {
        node: find_root_by_dfs(graph, node) for node in graph
    }


@pytest.mark.parametrize(
    "sizes, is_regular",
    [([2, 3, 5000], True), ([3, 2, 5000], False), ([30, 20, 50], False)],
)
def test_large_nested_cycles_resolve_with_zero_step_budget(sizes, is_regular):
    graph = make_nested_cycles(sizes, 1, 0.0001, is_regular)
    roots = find_roots_in_single_task(graph, steps=0)
    assert None not in roots.values()
    assert all(
        roots[node] == find_root_by_dfs(graph, node) for node in list(graph)[::1009]
    )


def test_maximally_nested_cycles_resolve_with_zero_step_budget():
    graph = {f"n{n}": [f"n{abs(n - 1)}", f"n{n + 1}"] for n in range(30_000)}
    graph |= {"n30000": ["n29999", "last", "B1"], "last": ["n30000", "B2"]}
    assert find_roots_in_single_task(graph, steps=0) == dict.fromkeys(graph, "B2") | {
        "last": "B1"
    }


def test_cycle_of_two_node_cycles_resolves(spark):
    size = 15_000
    graph = {f"a{n}": [f"b{n}", f"a{(n + 1) % size}", f"B{n}"] for n in range(size)}
    graph |= {f"b{n}": [f"a{n}"] for n in range(size)}
    expected = sorted(
        (f"{prefix}{n}", f"B{(n - 1) % size}") for prefix in "ab" for n in range(size)
    )
    assert (
        collect_resolved_roots(find_first_roots(create_choices_df(spark, graph, "1")))
        == expected
    )


def test_searches_exceeding_step_budget_are_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(search, "_STEPS_PER_TASK", 40_000)
    original_search = search._in_shares
    shard_counts = []

    def search_spy(choices_df, starts_df, plans_df):
        shard_counts.extend(rows_of(plans_df, "shares"))
        return original_search(choices_df, starts_df, plans_df)

    monkeypatch.setattr(search, "_in_shares", search_spy)
    graph = make_irreducible_graph(500, 3) | {
        f"leaf{n}": [f"t0-{n}"] for n in range(50)
    }
    assert collect_resolved_roots(
        find_first_roots(create_choices_df(spark, graph, "1"))
    ) == find_all_roots_by_dfs(graph)
    assert max(shard_counts) > (1,)


def test_components_too_large_for_one_task_are_contracted_with_joins(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(search, "_CHOICES_PER_TASK", 60)
    monkeypatch.setattr(search, "_search_forks", None)
    graph = make_nested_cycles(
        [3, 3, 3, 4], 1, 0, is_regular=True
    ) | make_nested_cycles([2, 4], 2, 0.5)
    assert collect_resolved_roots(
        find_first_roots(create_choices_df(spark, graph, "node"))
    ) == find_all_roots_by_dfs(graph)
