"""Check association rules for component types retired together against brute-force pair counts."""

import random
from collections import Counter
from itertools import permutations

import pytest

from partlife.plans.lists import get_listed_components
from partlife.reports.maintenance import compute_retirement_associations
from partlife.sources.tables import read_table
from tests.building import make_listing, write_tables
from tests.comparing import rows_of


@pytest.mark.parametrize("types_per_block", [3, 256])
def test_associations_are_independent_of_block_size(
    spark, as_on_a_cluster, tmp_path, types_per_block
):
    rng = random.Random(0)
    types = [f"type {n}" for n in range(40)]
    baskets = [
        types,
        types[:30],
        *(rng.sample(types, rng.randint(1, 5)) for _ in range(60)),
    ]
    baskets += baskets[-5:]
    retired_at = "2024-05-01T10:00:00Z"
    rows = [
        make_listing(
            f"{n} {item}", "retired", type=item, user_id=f"u{n}", retired_at=retired_at
        )
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    listings_df = read_table(
        spark, write_tables(tmp_path, component_list=rows), "component_list"
    )
    actual = rows_of(
        compute_retirement_associations(
            get_listed_components(listings_df), 2, types_per_block
        )
    )

    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    assert actual == sorted(
        (
            a,
            b,
            count,
            count / item_counts[a],
            count / item_counts[a] / (item_counts[b] / len(baskets)),
        )
        for (a, b), count in pair_counts.items()
        if count >= 2
    )
