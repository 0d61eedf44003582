"""Explicit schemas for the seven raw tables. Schema inference is never used."""

# Fields of the service's records. Payloads (usage, initial_usage) are stored as JSON strings.
COMPONENT_TEXT_FIELDS = ("id", "name", "type", "user_id", "notes", "retired_at")
COMPONENT_PAYLOADS = ("usage", "initial_usage")
COMPONENT_FIELDS = (*COMPONENT_TEXT_FIELDS, *COMPONENT_PAYLOADS)
INSTALLATION_TEXT_FIELDS = (
    "id",
    "user_id",
    "component_id",
    "target_type",
    "target_id",
    "bike_id",
    "added_at",
    "removed_at",
)
TAG_LISTS = ("ride_tags", "included_ride_tags", "excluded_ride_tags")
INSTALLATION_FIELDS = (*INSTALLATION_TEXT_FIELDS, *TAG_LISTS)


def _build_fields_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_COMPONENT = _build_fields_ddl(COMPONENT_FIELDS, "STRING")
_INSTALLATION = ", ".join(
    [
        _build_fields_ddl(INSTALLATION_TEXT_FIELDS, "STRING"),
        _build_fields_ddl(TAG_LISTS, "ARRAY<STRING>"),
    ]
)

TABLE_SCHEMAS = {
    "bike_list": f"""
        list_pos BIGINT, run_id BIGINT, id STRING, name STRING, user_id STRING,
        is_default BOOLEAN, picture_attachment_id STRING, picture_url STRING, retired_at STRING,
        usage STRING, strava_bike STRING, components ARRAY<STRUCT<{_COMPONENT}>>
    """,
    "component_list": f"list_pos BIGINT, run_id BIGINT, feed STRING, {_COMPONENT}",
    "component_details": f"""
        file_name STRING, user_id STRING, saved_at TIMESTAMP,
        component STRUCT<{_COMPONENT}>, installations ARRAY<STRUCT<{_INSTALLATION}>>
    """,
    "detail_responses": """
        response_id BIGINT, run_id BIGINT, user_id STRING, component_id STRING, endpoint STRING,
        fetched_at TIMESTAMP, logged_at TIMESTAMP, http_status INT, body STRING
    """,
    "feed_requests": """
        request_id BIGINT, run_id BIGINT, user_id STRING, feed STRING,
        requested_at TIMESTAMP, logged_at TIMESTAMP, http_status INT, failure STRING
    """,
    "list_backups": """
        file_id BIGINT, user_id STRING, feed STRING,
        taken_at TIMESTAMP, uploaded_at TIMESTAMP, body STRING
    """,
    "account_files": """
        file_id BIGINT, folder STRING, run_id BIGINT, path STRING, saved_at TIMESTAMP, body STRING
    """,
}
