"""Check that the approximate reports match the exact results within their error bounds."""

import numpy as np

from partlife.functions.expressions_sql import parse_timestamp, product
from partlife.plans.terms_sql import LISTED_SQL, STORED_ENTRIES_SQL
from partlife.reports import estimates
from tests.building import make_listing, write_tables
from tests.comparing import run_sql


def test_quantile_ranks(spark, large_sample_dir, hostile_dir):
    sql = f"""
        WITH {LISTED_SQL}
        SELECT type, year(retired_time) AS retired_year, list(km) AS km FROM worn_out
        WHERE type IS NOT NULL AND retired_time IS NOT NULL
        GROUP BY type, ROLLUP (retired_year)
    """
    for data_dir in (large_sample_dir, hostile_dir):
        exact = {
            (row["type"], row["retired_year"]): np.array(row["km"])
            for row in run_sql(data_dir, sql).to_pylist()
        }
        approx = estimates.approx_lifetime_quantiles(spark, data_dir).collect()
        assert {row[:2]: row.retired for row in approx} == {
            k: len(v) for k, v in exact.items()
        }
        for row in approx:
            km = exact[row[:2]]
            for quantile, value in zip((0.1, 0.5, 0.9, 0.99), row[3:]):
                assert (km < value).sum() <= (quantile + 0.002) * len(km) + 1
                assert (km <= value).sum() >= (quantile - 0.002) * len(km) - 1


def test_distinct_counts(spark, large_sample_dir, hostile_dir):
    sql = f"""
        WITH {STORED_ENTRIES_SQL}, dated AS (
            SELECT *, date_trunc('month', {parse_timestamp("added_at")})::DATE AS own FROM stored_entries
        )
        SELECT month, count(*) FILTER (own = month) AS entries,
               count(DISTINCT user_id) FILTER (own = month) AS accounts,
               count(DISTINCT component_id) FILTER (own = month) AS components,
               count(DISTINCT user_id) AS accounts_12m,
               count(DISTINCT component_id) AS components_12m
        FROM (SELECT DISTINCT own AS month FROM dated)
        JOIN dated ON own BETWEEN month - INTERVAL 11 MONTH AND month
        GROUP BY month ORDER BY month
    """
    for data_dir in (large_sample_dir, hostile_dir):
        exact = run_sql(data_dir, sql).to_pandas().set_index(["month", "entries"])
        approx = (
            estimates.approx_active_counts(spark, data_dir).orderBy("month").toPandas()
        )
        approx = approx.set_index(["month", "entries"])
        assert approx.index.equals(exact.index)
        assert ((approx - exact).abs() <= np.maximum(0.04 * exact, 1)).all(axis=None)


def test_frequent_names(spark, large_sample_dir, hostile_dir):
    sql = f"""
        SELECT {product("name")} AS product, count(*) AS n FROM component_list
        WHERE product IS NOT NULL GROUP BY 1
    """
    for data_dir in (large_sample_dir, hostile_dir):
        exact = dict(zip(*run_sql(data_dir, sql).to_pydict().values()))
        total = sum(exact.values())
        approx = estimates.frequent_component_names(spark, data_dir).collect()
        assert {name for name, n in exact.items() if n >= 0.002 * total} <= {
            r[0] for r in approx
        }
        for name, estimate, total_rows in approx:
            assert total_rows == total
            assert exact[name] >= 0.001 * total
            assert abs(estimate - exact[name]) <= 0.0005 * total


def test_frequent_names_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    names = (
        [f"rare {n}" for n in range(600_000)] + ["Common"] * 1300 + ["uncommon"] * 550
    )
    rows = [make_listing(None, "installed", name=name) for name in names]
    frequent_df = estimates.frequent_component_names(
        spark, write_tables(tmp_path, component_list=rows)
    )
    [(name, estimate, total)] = frequent_df.collect()
    assert (name, total) == ("common", len(names))
    assert abs(estimate - 1300) <= 0.0005 * total
