"""Constants defined by the upstream maintenance service."""

# Sentinel value the service sends for an unset timestamp.
UNSET_TIME = "0001-01-01T00:00:00Z"

# The four feeds requested by a sync run. A component's status is the feed it appears in.
# If it appears in several, the first in COMPONENT_FEEDS takes precedence.
BIKES = "bikes"
INSTALLED = "installed"
RETIRED = "retired"
NOT_INSTALLED = "not_installed"
COMPONENT_FEEDS = (INSTALLED, RETIRED, NOT_INSTALLED)
FEEDS = (BIKES, *COMPONENT_FEEDS)

# The two endpoints whose responses are combined into a component's detail document.
COMPONENT_ENDPOINT = "component"
HISTORY_ENDPOINT = "installations"

# Installation target types.
BIKE_TARGET = "bike"
COMPONENT_TARGET = "component"

# Detail files are named <id>--<type>.json, or <id>--<type>--RETIRED.json once retired.
NAME_SEPARATOR = "--"
ACTIVE_SUFFIX = ".json"
RETIRED_SUFFIX = "--RETIRED.json"
UNKNOWN_TYPE = "unknown"

# Usage is reported in metres and seconds.
METRES_PER_KM = 1000
SECONDS_PER_HOUR = 3600

# Required fields by record type.
REQUIRED_FIELDS = {
    "bike": ("id", "name", "user_id"),
    "embedded": ("id", "name", "type", "user_id"),
    "listed": ("id", "name", "type", "user_id"),
    "detail": ("id",),
    "installation": ("id", "user_id", "component_id", "target_type", "target_id"),
}
