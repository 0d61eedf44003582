"""Check and materialize conversion inputs for reuse by the base tables, quarantine and report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.operators.keyed import lookup, flag_duplicates
from partlife.operators.sieve import (
    flag_bloom_matches,
    build_bloom_filter,
    build_duplicate_bloom_filter,
)
from partlife.plans import normalize
from partlife.plans.histories import explode_history_entries, placements
from partlife.service import NOT_INSTALLED, REQUIRED_FIELDS, RETIRED
from partlife.sources.tables import Snapshot
from partlife.storage.scratch import materialize_lazily

_VALID_RECORD_PREDICATE = "id IS NOT NULL AND NOT is_repeat"


class ScreenedSnapshot:
    """A snapshot's records, with duplicates of an earlier record flagged as `is_repeat`.

    Each input is scanned at most twice: to find the first record per id, and to flag duplicates.
    Intermediate results are materialized on first use, so a table waits only for those it needs.
    """

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot
        self.bike_list = materialize_lazily(self._bike_list)
        self._all_entries = materialize_lazily(self._entries)
        self._contested_entries = materialize_lazily(
            lambda: flag_duplicates(
                self._all_entries().filter("may_repeat"), "id", "place"
            )
        )
        self.records = materialize_lazily(self._records)
        self.faulty_listings = materialize_lazily(self._faulty_listings)

    def entries(self) -> DataFrame:
        """Return all history entries, plus a null-position row for each file without entries."""
        unique_entries = (
            self._all_entries()
            .filter("NOT may_repeat")
            .withColumn("is_repeat", F.lit(False))
        )
        return unique_entries.unionByName(self._contested_entries()).drop("may_repeat")

    def base_table(self, name: str) -> DataFrame:
        """Build one of the six base tables. Apply `widen` to expand its dynamic columns."""
        explicit_nulls = self._snapshot.explicit_nulls
        match name:
            case "bikes":
                return normalize.build_bikes(
                    self.bike_list().filter(_VALID_RECORD_PREDICATE), explicit_nulls
                )
            case "bike_usage":
                return normalize.bike_usage(
                    self.bike_list().filter(_VALID_RECORD_PREDICATE)
                )
            case "bike_strava":
                return normalize.build_bike_profiles(
                    self.bike_list().filter(_VALID_RECORD_PREDICATE)
                )
            case "components":
                component_placements = placements(
                    self.entries().filter(_VALID_RECORD_PREDICATE)
                )
                return normalize.components(
                    self.records(), component_placements, explicit_nulls
                )
            case "component_usage":
                return normalize.component_usage(self.records())
            case "installations":
                return normalize.build_installations(
                    self.entries().filter(_VALID_RECORD_PREDICATE)
                )
        raise ValueError(f"{name} is not a base table")

    def _bike_list(self) -> DataFrame:
        return flag_duplicates(self._snapshot.bike_list, "id", "list_pos")

    def _entries(self) -> DataFrame:
        """Return history entries in file order. Only rows flagged `may_repeat` get shuffled."""
        entries = self._snapshot.details.selectExpr(
            "file_name",
            "user_id AS account",
            "component.id AS document_id",
            "posexplode_outer(installations) AS (pos, entry)",
        ).selectExpr(
            "struct(file_name, pos) AS place", "account", "document_id", "entry.*"
        )
        ids = explode_history_entries(self._snapshot.details, "id").filter(
            "id IS NOT NULL"
        )
        return flag_bloom_matches(
            entries, build_duplicate_bloom_filter(ids, ["id"]), ["id"], "may_repeat"
        )

    def _records(self) -> DataFrame:
        return normalize.merge_records(self.bike_list(), self._snapshot.component_list)

    def _faulty_listings(self) -> DataFrame:
        """Return component listings that are rejected duplicates or lack a required field."""
        conflicting_records = self.records().filter("is_contested")
        retained_records = conflicting_records.selectExpr(
            "id", "status AS won_feed", "precedence.list_pos AS won_pos"
        )
        is_superseded = F.expr("(feed != won_feed OR list_pos != won_pos) IS TRUE")
        is_incomplete = " OR ".join(
            f"{name} IS NULL" for name in REQUIRED_FIELDS["listed"]
        )
        bloom_filter = build_bloom_filter(retained_records, ["id"])
        listings = flag_bloom_matches(
            self._snapshot.component_list, bloom_filter, ["id"], "may_lose"
        )
        return (
            lookup(
                listings.filter(f"may_lose OR {is_incomplete}").drop("may_lose"),
                retained_records,
                ["id"],
            )
            .withColumn(
                "is_repeat", is_superseded & F.col("feed").isin(RETIRED, NOT_INSTALLED)
            )
            .filter(f"is_repeat OR {is_incomplete}")
            .drop("won_feed", "won_pos")
        )
