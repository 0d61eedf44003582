"""Test reports on small inputs against manually calculated results."""

from datetime import UTC, date

import pytest

from partlife.reports import (
    backups,
    explore,
    hierarchy,
    inputs,
    lifetimes,
    maintenance,
    syncs,
    timelines,
)
from partlife.reports.usage import net_usage, usage_cube
from tests.building import (
    at,
    backup,
    bike,
    component,
    detail,
    make_successful_feed_requests,
    make_listing,
    make_installation,
    usage,
    write_tables,
)
from tests.comparing import rows_of


@pytest.fixture
def report(spark, tmp_path):
    """Run a report on the given raw tables."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def make_listing_with_distance(
    component_id: str, feed: str, km: float, **fields: object
) -> dict:
    return make_listing(component_id, feed, usage=usage(1000 * km), **fields)


def make_mount_period(
    component_id: str, target: str, start: str, end: str | None = None
) -> dict:
    timestamps = {"added_at": f"{start}:00:00Z", "removed_at": end and f"{end}:00:00Z"}
    return make_installation(
        component_id, target, id=f"{component_id} {target} {start}", **timestamps
    )


def day_number(moment) -> int | None:
    return moment and (moment.astimezone(UTC) - at()).days


def test_spare_allocation_assigns_least_used_spare_to_most_worn_component(report):
    listings = [
        make_listing_with_distance("worn out", "retired", 1000),
        *(
            make_listing_with_distance(f"at {km}", "installed", km)
            for km in (799, 800, 900, 1200)
        ),
        make_listing_with_distance("used spare", "not_installed", 50),
        make_listing("new spare", "not_installed"),
        make_listing("someone else's", "not_installed", user_id="u2"),
    ]
    result_df = report(maintenance.spare_allocation, component_list=listings)
    assert rows_of(
        result_df, "priority", "component_id", "spare_id", "spare_km", "must_buy"
    ) == [
        (1, "at 1200", "new spare", 0.0, False),
        (2, "at 900", "used spare", 50.0, False),
        (3, "at 800", None, None, True),
    ]


def test_survival_curve_keeps_censored_components_at_risk_through_their_interval(
    report,
):
    listings = [
        make_listing_with_distance("a", "retired", 100),
        make_listing_with_distance("b", "installed", 1),
        make_listing_with_distance("c", "retired", 101),
        make_listing_with_distance("d", "retired", 300),
        make_listing_with_distance("never ridden", "retired", 0),
    ]
    assert rows_of(report(lifetimes.survival_curve, component_list=listings)) == [
        ("chain", 100, 4, 1, 3 / 4),
        ("chain", 200, 2, 1, 3 / 8),
        ("chain", 300, 1, 1, 0.0),
    ]


def test_installed_base_is_counted_at_each_month_start(report):
    history = [
        make_mount_period("c1", "B1", "2020-01-01T00", "2020-03-01T00"),
        make_mount_period("c1", "B2", "2020-01-15T00", "2020-02-02T00"),
    ]
    result_df = report(
        timelines.monthly_installed_base, component_details=[detail("c1", *history)]
    )
    rows = rows_of(result_df)
    assert len(rows) == 7 * 12 + 6
    assert [row for row in rows if any(row[2:])] == [
        (None, date(2020, 1, 1), 1, 2, 0),
        (None, date(2020, 2, 1), 1, 0, 1),
        (None, date(2020, 3, 1), 0, 0, 1),
    ]


def test_service_visits_sessionize_events_at_most_one_day_apart(report):
    details = [
        detail("c1", make_mount_period("c1", "B1", "2025-01-01T00", "2025-01-03T00")),
        detail("c2", make_mount_period("c2", "B1", "2025-01-02T00", "2025-01-04T01")),
        detail("c3", make_mount_period("c3", "c1", "2025-01-03T12")),
    ]
    rows = rows_of(report(timelines.service_visits, component_details=details))
    assert [(*row[:2], *map(day_number, row[2:4]), *row[4:]) for row in rows] == [
        ("B1", 1, 0, 2, 2, 1, 2),
        ("B1", 2, 3, 3, 0, 1, 1),
    ]


def make_backups_for_day(day: int, **ids: str) -> list[dict]:
    return [
        backup(
            feed,
            [component(component_id) for component_id in component_ids.split()],
            taken_at=at(days=day),
        )
        for feed, component_ids in ids.items()
    ]


def test_backup_diff_compares_only_complete_backups(report):
    files = [
        *make_backups_for_day(
            1, installed="stays wears goes", retired="", not_installed=""
        ),
        *make_backups_for_day(2, installed="", retired=""),
        *make_backups_for_day(
            3, installed="stays wears", retired="wears", not_installed="comes"
        ),
    ]
    result_df = report(backups.backup_diff, list_backups=files)
    assert rows_of(result_df, "component_id", "change", "old_status", "new_status") == [
        ("comes", "appeared", None, "not_installed"),
        ("goes", "vanished", "installed", None),
        ("wears", "status", "installed", "retired"),
    ]
    timestamps = rows_of(result_df, "previous_at", "taken_at")
    assert {tuple(map(day_number, pair)) for pair in timestamps} == {(1, 3)}


def test_status_history_keeps_version_open_when_component_is_missing_from_backup(
    report,
):
    feed_by_day = {1: "installed", 3: "installed", 4: "retired", 6: "not_installed"}
    files = [
        file
        for day, feed in feed_by_day.items()
        for file in make_backups_for_day(day, **{feed: "c1"})
    ]
    rows = rows_of(
        report(
            backups.status_history,
            list_backups=files + make_backups_for_day(2, installed=""),
        )
    )
    assert [(*row[1:3], *map(day_number, row[5:7]), *row[7:]) for row in rows] == [
        (1, "installed", 1, 4, 2, False),
        (2, "retired", 4, 6, 1, False),
        (3, "not_installed", 6, None, 1, True),
    ]


def test_net_usage_subtracts_initial_usage_when_present(report):
    embedded = component("c1", usage=usage(500, rides=5, component_id="other"))
    listings = [
        make_listing(
            "c1", "installed", usage=usage(9), initial_usage=usage(700, moving_time=60)
        ),
        make_listing("c2", "retired", usage=usage(30), initial_usage="{}"),
        make_listing("c3", "retired", initial_usage=usage(1)),
    ]
    result_df = report(
        net_usage,
        bike_list=[bike("B1", components=[embedded])],
        component_list=listings,
    )
    assert rows_of(result_df) == [
        ("c1", 5, -200.0, None, None, True),
        ("c2", None, 30.0, None, None, False),
    ]


def test_attribution_audit_flags_only_components_installed_longer_on_another_bike(
    report,
):
    def make_moved_detail(component_id: str, day: str) -> dict:
        first_period = make_mount_period(
            component_id, "B1", "2020-01-01T00", f"2020-01-{day}T00"
        )
        return detail(
            component_id,
            first_period,
            make_mount_period(component_id, "B2", f"2020-01-{day}T00", "2020-01-11T00"),
        )

    result_df = report(
        hierarchy.bike_attribution_audit,
        component_list=[
            make_listing(component_id, "retired")
            for component_id in ("early", "midway", "late")
        ],
        component_details=[
            make_moved_detail("early", "03"),
            make_moved_detail("midway", "06"),
            make_moved_detail("late", "09"),
        ],
    )
    [flagged] = rows_of(result_df)
    assert {"early", "B1", 2.0, "B2", 8.0} <= set(flagged)


def test_only_retired_details_that_differ_from_their_listing_are_outdated(report):
    listings = [
        make_listing("same", "retired", name="old"),
        make_listing_with_distance("renamed", "retired", 5),
    ]
    result_df = report(
        syncs.outdated_retired_details,
        component_list=[*listings, make_listing("back in use", "installed")],
        component_details=[
            detail(component_id, suffix="chain--RETIRED")
            for component_id in ("same", "renamed", "back in use")
        ],
    )
    assert rows_of(result_df, "component_id", "fields") == [
        ("renamed", "name,distance")
    ]


def test_assembly_rollup_deduplicates_members_reachable_by_multiple_paths(report):
    parents_by_child = {
        "valve": "tube",
        "tube": "tire rim",
        "tire": "rim",
        "rim": "hub",
        "hub": "rim",
    }
    details = [
        detail(child, *(make_installation(child, parent) for parent in parents.split()))
        for child, parents in parents_by_child.items()
    ]
    listings = [
        make_listing_with_distance("valve", "retired", 7),
        make_listing_with_distance("hub", "installed", 9, type="hub"),
    ]
    result_df = report(
        hierarchy.assembly_rollup, component_details=details, component_list=listings
    )
    assert rows_of(result_df) == [
        ("hub", "hub", 1, 4, 3, 1, 7.0),
        ("rim", None, 3, 4, 2, 1, 9.0),
        ("tire", None, 1, 2, 2, 1, 7.0),
        ("tube", None, 1, 1, 1, 1, 7.0),
    ]


def test_assembly_rollup_avoids_pairwise_expansion_for_deep_linear_hierarchy(
    report, monkeypatch
):
    original_inherit = hierarchy.inherit
    edge_counts = []

    def inherit_spy(facts, links):
        edge_counts.append(links.count())
        return original_inherit(facts, links)

    monkeypatch.setattr(hierarchy, "inherit", inherit_spy)
    chain = detail(
        "c0", *(make_installation(f"c{n}", f"c{n + 1}") for n in range(10_000))
    )
    result_df = report(hierarchy.assembly_rollup, component_details=[chain])
    expected = sorted((f"c{n}", n, n) for n in range(1, 10_001))
    assert rows_of(
        result_df, "carrier_id", "all_members", "levels"
    ) == expected and edge_counts == [0]


def test_input_reports_count_rows_duplicate_keys_and_orphans(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bike_list=[
            bike(
                "B1",
                usage=usage(1, bike_id=""),
                components=[component("c1"), component("c2")],
            ),
            bike("B1"),
            bike(None),
        ],
        component_list=[
            *[make_listing("c1", "installed")] * 2,
            *[make_listing("c2", "retired")] * 2,
            make_listing(None, "retired"),
        ],
        component_details=[
            detail(
                "c1",
                make_installation("c1", "B9"),
                make_installation("c7", "B9"),
                make_installation("c1", "gone", id=None),
            ),
            detail("c1", make_installation("c1", "B9"), suffix="tire"),
            detail("c3", component=None, installations=None),
        ],
    )
    assert dict(inputs.load_report(spark, data_dir).collect()) == {
        "bikes": 3,
        "components_installed": 2,
        "components_retired": 3,
        "components_notinstalled": 0,
        "detail_files": 3,
        "detailed_components": 1,
        "installations": 4,
    }
    assert rows_of(inputs.primary_key_violations(spark, data_dir)) == [
        ("bikes", "B1", 2),
        ("components", "c2", 3),
        ("installations", "c1 on B9", 2),
    ]
    assert rows_of(inputs.foreign_key_orphans(spark, data_dir)) == [
        ("bike_usage.bike_id", "", 1),
        ("installations.bike_id", "B9", 2),
        ("installations.component_id", "c7", 1),
    ]


def test_failed_request_does_not_invalidate_successful_feed(report):
    failed_request = make_successful_feed_requests(1, ("bikes",))[0] | {
        "request_id": 99,
        "failure": "decode",
    }
    requests = [
        *make_successful_feed_requests(1),
        failed_request,
        failed_request,
        *make_successful_feed_requests(2, ("installed", "other")),
    ]
    runs_df = report(syncs.snapshot_completeness, feed_requests=requests)
    assert rows_of(runs_df.drop("started_at")) == [
        (1, "u1", 4, "", True, 1),
        (2, "u1", 1, "bikes,not_installed,retired", False, 0),
    ]


def test_facets_rank_nulls_last_and_separately_from_empty_strings(report):
    listings = [
        *(make_listing(component_id, "retired") for component_id in ("c1", "c2")),
        make_listing("c3", "installed", type=""),
        make_listing("c4", "installed", type=None),
    ]
    assert rows_of(report(explore.lifetime_facets, component_list=listings)) == [
        ("bike", None, 3, 4, 1),
        ("currently_installed", "0", 1, 2, 2),
        ("currently_installed", "1", 2, 2, 1),
        ("retired_count", "0", 2, 2, 1),
        ("retired_count", "2", 1, 2, 2),
        ("type", None, 1, 1, 3),
        ("type", "", 1, 1, 1),
        ("type", "chain", 1, 2, 2),
    ]


def test_replacement_due_prefers_account_baseline_given_three_retirements(report):
    listings = [
        *(
            make_listing_with_distance(f"own {km}", "retired", km)
            for km in (0, 900, 1000, 1100)
        ),
        make_listing_with_distance("other", "retired", 5000, user_id="u2"),
        make_listing_with_distance("a", "installed", 1000),
        make_listing_with_distance("b", "installed", 1600, user_id="u2"),
        make_listing_with_distance("c", "installed", 1000, user_id=None),
        make_listing_with_distance("d", "installed", 5, type="bell"),
        make_listing("unmeasured", "installed"),
    ]
    assert rows_of(report(maintenance.replacement_due, component_list=listings)) == [
        ("a", "u1", "chain", 1000, 1000, "account", 1.0, "overdue"),
        ("b", "u2", "chain", 1600, 2000, "type", 0.8, "soon"),
        ("c", None, "chain", 1000, 2000, "type", 0.5, "ok"),
        ("d", "u1", "bell", 5, None, "none", None, "unknown"),
    ]


def test_forecast_requires_three_observations_and_positive_slope(report):
    km_series = {
        "steady": (100, 200, 300),
        "past": (0, 20, 40),
        "reset": (9, 8, 7),
        "new": (1, 2),
    }

    def make_components_at_step(step: int) -> list[dict]:
        totals = {
            component_id: kms[step]
            for component_id, kms in km_series.items()
            if step < len(kms)
        }
        return [
            component(component_id, usage={"distance": 1000 * km})
            for component_id, km in totals.items()
        ]

    listings = [
        make_listing_with_distance(
            component_id, "installed", 1200 if component_id == "past" else 400
        )
        for component_id in km_series
    ]
    result_df = report(
        maintenance.wear_out_forecast,
        component_list=[
            *listings,
            make_listing_with_distance("worn out", "retired", 1000),
        ],
        list_backups=[
            backup("installed", make_components_at_step(n), taken_at=at(days=10 * n))
            for n in range(3)
        ],
    )
    assert rows_of(result_df, "component_id", "km_per_day", "days_left") == [
        ("past", pytest.approx(2), 0),
        ("reset", 0, None),
        ("steady", pytest.approx(10), pytest.approx(60)),
    ]


def test_time_in_service_merges_adjacent_intervals_and_truncates_open_interval(report):
    history = [
        make_mount_period("c", "B1", "2025-01-01T00", "2025-01-05T00"),
        make_mount_period("c", "B2", "2025-01-03T00", "2025-01-04T00"),
        make_mount_period("c", "wheel", "2025-01-05T00", "2025-01-11T12"),
        make_mount_period("c", "B1", "2025-06-29T00"),
        make_mount_period("later", "B1", "2025-07-01T00"),
    ]
    (row,) = rows_of(
        report(timelines.time_in_service, component_details=[detail("c", *history)])
    )
    assert (*row[:2], *map(day_number, row[2:4]), *row[4:]) == (
        "c",
        2,
        0,
        181,
        12.5,
        10.5,
        168.5,
    )


def test_usage_cube_distinguishes_subtotals_from_null_values(report):
    listings = [
        make_listing_with_distance(
            "c1", "retired", 10, retired_at="2023-12-31T23:00:00-02:00"
        ),
        make_listing("c2", "retired", type=None, user_id=None),
    ]
    cube = rows_of(report(usage_cube, component_list=listings))
    assert len(cube) == 6 * 2 + 2
    assert [row for row in cube if row[0] in (3, 6, 7)] == [
        (3, None, None, None, 1, 0, None, None),
        (3, "chain", None, None, 1, 1, 10, 10),
        (6, None, None, None, 1, 0, None, None),
        (6, None, None, 2024, 1, 1, 10, 10),
        (7, None, None, None, 2, 1, 10, 10),
    ]
