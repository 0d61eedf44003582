"""Row-by-row Python reference implementations of the folder jobs, used to verify the Spark jobs."""

import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from partlife.service import COMPONENT_FEEDS, FEEDS, UNSET_TIME
from partlife.sources.folders import LIST_FILES

type Folders = dict[str, dict[str, str | None]]


def read_sample_rows(sample_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def build_folders_from_saves(saves: list[dict]) -> Folders:
    folders = defaultdict(dict)
    for save in sorted(saves, key=lambda save: (save["saved_at"], save["file_id"])):
        folders[save["folder"]][save["path"]] = save["body"]
    return dict(sorted(folders.items()))


def parse(text: str | None, expected_type: type) -> object:
    try:
        return typed_or_none(json.loads(text or ""), expected_type)
    except ValueError:
        return None


def typed_or_none(value: object, *allowed_types: type) -> object:
    return value if type(value) in allowed_types else None


def at(value: object, *keys: str) -> object:
    for key in keys:
        value = (typed_or_none(value, dict) or {}).get(key)
    return value


def get_string(value: object, *keys: str) -> str | None:
    return typed_or_none(at(value, *keys), str)


def get_list(value: object, key: str) -> list:
    return typed_or_none(at(value, key), list) or []


def parse_list_files(files: dict) -> dict[str, list | None]:
    return {
        feed: parse(files.get(filename, "[]"), list)
        for feed, filename in LIST_FILES.items()
    }


def parse_detail_files(files: dict) -> dict[str, dict | None]:
    matches = (
        re.fullmatch(r"component_details/([^/]*\.json)", path) for path in sorted(files)
    )
    return {match[1]: parse(files[match[0]], dict) for match in matches if match}


def get_expected_converted_components(folders: Folders) -> list[tuple]:
    """Return the expected output rows of `convert_json_folders`."""
    records_by_feed = defaultdict(list)
    installations = {}
    for files in folders.values():
        folder_feeds, documents = (
            parse_list_files(files),
            parse_detail_files(files).values(),
        )
        if None not in [*folder_feeds.values(), *documents]:
            for feed in FEEDS:
                records_by_feed[feed] += folder_feeds[feed]
            for entry in (
                e for document in documents for e in get_list(document, "installations")
            ):
                installations.setdefault(get_string(entry, "id"), entry)
    installations.pop(None, None)
    histories = defaultdict(list)
    bikes = {}
    candidates = defaultdict(list)
    for entry in installations.values():
        histories[get_string(entry, "component_id")].append(entry)
    for bike in records_by_feed["bikes"]:
        bikes.setdefault(get_string(bike, "id"), bike)
        for record in get_list(bike, "components"):
            candidates[get_string(record, "id")].append((record, "installed", bike))
    for feed in COMPONENT_FEEDS:
        for record in records_by_feed[feed]:
            candidates[get_string(record, "id")].append((record, feed, None))
    for lookup in (bikes, candidates):
        lookup.pop(None, None)

    def resolve_bike_id(component_id: str, visited: set) -> str | None:
        visited.add(component_id)
        for entry in histories[component_id]:
            target_type = get_string(entry, "target_type")
            target_id = get_string(entry, "target_id")
            if target_type == "bike" and get_string(entry, "bike_id"):
                return entry["bike_id"]
            if target_type == "component" and target_id and target_id not in visited:
                if resolved_id := resolve_bike_id(target_id, visited):
                    return resolved_id
        return None

    rows = []
    for component_id, (
        (record, status, parent_bike),
        *duplicates,
    ) in candidates.items():
        history = histories[component_id]
        parent_component_ids = [
            get_string(e, "target_id")
            for e in history
            if at(e, "target_type") == "component"
        ]
        bike_id = (
            get_string(parent_bike, "id")
            if parent_bike
            else resolve_bike_id(component_id, set())
        )
        usage_sources = [
            record,
            *(
                dup
                for dup, feed, parent in duplicates
                if feed == "installed" and not parent
            ),
        ]
        usage = next(
            filter(
                None,
                (typed_or_none(at(source, "usage"), dict) for source in usage_sources),
            ),
            None,
        )
        metres = typed_or_none(at(usage, "distance"), int, float)
        has_valid_distance = metres is not None and get_string(
            usage, "component_id"
        ) in (None, component_id)
        km = has_valid_distance and Decimal(repr(metres / 1000)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        install_times = {get_string(entry, "added_at") for entry in history} - {
            None,
            UNSET_TIME,
        }
        ride_tags = history and min(history, key=lambda entry: entry["id"]).get(
            "ride_tags", []
        )
        retired_at = get_string(record, "retired_at")
        rows.append(
            (
                component_id,
                get_string(record, "name"),
                get_string(record, "type"),
                typed_or_none(record.get("notes", ""), str),
                get_string(record, "user_id"),
                status,
                bike_id,
                (
                    parent_component_ids[0]
                    if parent_component_ids and not parent_bike
                    else None
                ),
                None if retired_at == UNSET_TIME else retired_at,
                get_string(bikes, bike_id, "name"),
                min(install_times, default=None),
                float(km) if has_valid_distance else None,
                (
                    typed_or_none(bikes[bike_id].get("default", False), bool)
                    if bike_id in bikes
                    else None
                ),
                len(history),
                (
                    json.dumps(ride_tags, ensure_ascii=False, separators=(",", ":"))
                    if history
                    else None
                ),
            )
        )
    group_counts = Counter((row[9], row[2]) for row in rows)
    return [(*row, group_counts[row[9], row[2]]) for row in rows]


def get_expected_synced_details(
    saves: list[dict], requests: list[dict], responses: list[dict]
) -> list[tuple]:
    """Return the expected output rows of `sync_json_folders`."""
    run_ids = dict(sorted((save["folder"], save["run_id"]) for save in saves))
    successful_feeds = {
        (request["run_id"], request["feed"])
        for request in requests
        if request["http_status"] in range(200, 300) and request["failure"] is None
    }
    fetched_details = defaultdict(dict)
    payload_types = {"component": dict, "installations": list}
    for response in sorted(
        responses, key=lambda row: (row["fetched_at"], row["response_id"])
    ):
        payload = parse(response["body"], payload_types.get(response["endpoint"]))
        if response["http_status"] in range(200, 300) and payload is not None:
            fetched_details[response["run_id"], response["component_id"]][
                response["endpoint"]
            ] = payload

    rows = []
    for folder, files in build_folders_from_saves(saves).items():
        records_by_feed, documents, components_by_stem = (
            parse_list_files(files),
            parse_detail_files(files),
            {},
        )
        is_run_complete = all(
            (run_ids[folder], feed) in successful_feeds for feed in FEEDS
        )
        if is_run_complete and all(
            records_by_feed[feed] is not None for feed in COMPONENT_FEEDS
        ):
            for feed in ("retired", "installed", "not_installed"):
                for record in records_by_feed[feed]:
                    component_id = get_string(record, "id")
                    component_type = get_string(record, "type")
                    if component_id is not None and "/" not in component_id:
                        component_type = (
                            "unknown"
                            if component_type is None
                            else re.sub("[/ ]", "-", component_type)
                        )
                        components_by_stem[f"{component_id}--{component_type}"] = (
                            component_id,
                            feed == "retired",
                        )
        actions = {}
        outcomes = dict.fromkeys(documents, "kept")
        existing_files = set(documents)
        for stem, (component_id, is_retired) in components_by_stem.items():
            target_file, stale_file = [f"{stem}.json", f"{stem}--RETIRED.json"][
                :: -1 if is_retired else 1
            ]
            match_action, transition_action = (
                ("skip", "retire") if is_retired else ("update", "reactivate")
            )
            actions[target_file] = (
                match_action
                if target_file in existing_files
                else transition_action if stale_file in existing_files else "insert"
            )
            outcomes.setdefault(target_file, "missing")
            if actions[target_file] != "skip" and stale_file in existing_files:
                outcomes[stale_file], documents[stale_file] = "removed", None
            if (
                actions[target_file] != "skip"
                and len(payloads := fetched_details[run_ids[folder], component_id]) == 2
            ):
                outcomes[target_file], documents[target_file] = "written", payloads
        for filename, outcome in outcomes.items():
            document = documents.get(filename)
            detail_fields = (
                get_string(document, "component", "name"),
                typed_or_none(
                    at(document, "component", "usage", "distance"), int, float
                ),
                None if document is None else len(get_list(document, "installations")),
            )
            rows.append(
                (folder, filename, actions.get(filename), outcome, *detail_fields)
            )
    return rows
