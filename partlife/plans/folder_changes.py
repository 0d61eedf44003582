"""The ids referenced by each folder, and impact analysis for changes to its records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.service import COMPONENT_TARGET

# The roles in which a folder can reference an id: it contains a record of that bike, component or
# installation, an entry in that component's history, or an entry that mounts something on it.
BIKE = "bike"
COMPONENT = "component"
INSTALLATION = "installation"
HISTORY = "history"
CARRIER = "carrier"


def mentions(records: DataFrame) -> DataFrame:
    """Extract distinct (`role`, `id`, `folder`) references from `get_valid_folder_records` rows."""
    listed_ids = F.array(F.when(F.isnotnull("feed"), F.col("component.id")))
    carrier_mounts = F.filter(
        "installations", lambda entry: entry.target_type == COMPONENT_TARGET
    )
    ids_by_role = {
        BIKE: F.array("bike.id"),
        COMPONENT: F.coalesce("bike.components.id", listed_ids),
        INSTALLATION: F.col("installations.id"),
        HISTORY: F.col("installations.component_id"),
        CARRIER: carrier_mounts["target_id"],
    }
    role_map = F.map_from_arrays(
        F.lit(list(ids_by_role)), F.array(*ids_by_role.values())
    )
    exploded = records.select("folder", F.explode(role_map).alias("role", "ids"))
    return (
        exploded.select("role", F.explode("ids").alias("id"), "folder")
        .dropna()
        .distinct()
    )


def filter_by_role(references: DataFrame, role: str) -> DataFrame:
    return references.filter(F.col("role") == role)


def get_initial_lookup_keys(changed_references: DataFrame) -> DataFrame:
    """Return the initial keys for the folder search, given the references in changed records.

    Extends `get_related_lookup_keys` by flagging changed installations as `may_move`: deduplication
    may now keep or drop another copy of one, so that copy's component may move too.
    """
    seed_keys = changed_references.select("role", "id", F.lit(True).alias("may_move"))
    return filter_by_role(seed_keys, INSTALLATION).unionByName(
        get_related_lookup_keys(seed_keys)
    )


def get_related_lookup_keys(references: DataFrame) -> DataFrame:
    """Return the (`role`, `id`) keys for looking up other folders related to these histories.

    Resolving a component's placement requires its full history, its carriers' histories, and every
    copy of their installations. Its `may_move` flag propagates to anything mounted on it.
    """

    def build_lookup_key(role: str, may_move: bool = False) -> Column:
        return F.struct(F.lit(role).alias("role"), F.lit(may_move).alias("may_move"))

    role = F.col("role")
    component_may_move = (role == HISTORY) & F.col("may_move")
    lookup_keys = F.array(
        F.when(role == INSTALLATION, build_lookup_key(INSTALLATION)),
        F.when((role == CARRIER) | component_may_move, build_lookup_key(HISTORY)),
        F.when(component_may_move, build_lookup_key(CARRIER, may_move=True)),
    )
    return references.select("id", F.inline(F.array_compact(lookup_keys)))
