"""Tests for physical plan regressions that would go unnoticed on small datasets."""

import re

import pytest

from partlife.jobs.relations import normalize_installations
from partlife.plans.histories import get_first_install_times
from partlife.plans.lists import get_listed_components, filter_worn_out
from partlife.reports.estimates import approx_active_counts
from partlife.reports.syncs import refresh_plan
from partlife.reports.usage import net_usage
from partlife.sources.backups import get_component_observations
from partlife.sources.tables import read_table
from tests.comparing import get_physical_plan


def get_scanned_fields(plan: str) -> set[str]:
    schemas = "".join(re.findall(r"ReadSchema: (.*)", plan))
    return set(re.findall(r"(\w+):", schemas))


def test_refresh_plan_prunes_document_columns_and_pushes_down_filters(
    spark, sample_dir
):
    plan = get_physical_plan(refresh_plan(spark, sample_dir))
    assert get_scanned_fields(plan) == {
        "list_pos",
        "run_id",
        "feed",
        "id",
        "type",
        "file_name",
    }
    assert "PushedFilters: [IsNotNull(id), In(feed" in plan


def test_history_scan_prunes_nested_array_fields(spark, sample_dir):
    plan = get_physical_plan(
        get_first_install_times(read_table(spark, sample_dir, "component_details"))
    )
    assert get_scanned_fields(plan) == {
        "file_name",
        "installations",
        "id",
        "component_id",
        "added_at",
    }


def test_duplicates_are_dropped_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(normalize_installations(spark, sample_dir))
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


def test_filters_do_not_reparse_json(spark, sample_dir):
    worn_out_df = filter_worn_out(
        get_listed_components(read_table(spark, sample_dir, "component_list"))
    )
    observations_df = get_component_observations(
        read_table(spark, sample_dir, "list_backups")
    ).filter("distance > 0")
    assert (
        get_physical_plan(worn_out_df).count("parseJson")
        == get_physical_plan(observations_df).count("from_json")
        == 1
    )


@pytest.mark.parametrize("query, shuffles", [(net_usage, 1), (approx_active_counts, 2)])
def test_number_of_shuffles(spark, sample_dir, query, shuffles):
    assert (
        len(
            re.findall(r"\(\d+\) Exchange", get_physical_plan(query(spark, sample_dir)))
        )
        == shuffles
    )
