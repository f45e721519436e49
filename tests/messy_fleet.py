"""Generate random fleets from low-cardinality values, so ties, cycles and collisions are common.

All data is synthetic, and the API responses and log files are deliberately corrupted.
"""

import copy
import itertools
import json
import random
from datetime import timedelta

from tests import fleet as make
from tests.fleet import ENVELOPES, START_TIME, Fleet, parse_utc

WORKSPACES = [f"https://w{n}.example/" for n in range(6)]
SIMILAR_NAMES = ["etl", "ETL", " etl", "etl2", "caf\u00e9", "cafe\u0301"]
NAMES = [*SIMILAR_NAMES, "", 'a/"b"', "\U0001f600x", "Untitled"]
USER_NAMES = ["ann", "Ann", "bob", "cy", "dee"]
DIRECTORIES = [
    *(
        "/Users",
        "/FileStore/scripts",
        "/Shared",
        "/Shared/a",
        "/Shared/a/b",
        "/Elsewhere",
    ),
    *(
        f"/Users/{user}{subpath}"
        for user in USER_NAMES[:4]
        for subpath in ("", "/x", "/x/y")
    ),
]
FILES = [f"{folder}/{name}" for folder in DIRECTORIES[:8] for name in ("f", "g")]
LOCATIONS = [
    "s://t",
    "s://t/",
    "s://t/u",
    "s://t/u/v",
    "s://t_old",
    "s://T",
    "plain",
    "s://w/x",
]
OPERATIONS = ["WRITE", "MERGE", "OPTIMIZE", "VACUUM END", "optimize", None]
TIMESTAMPS = [
    parse_utc(text)
    for text in (
        "2023-12-01",
        "2024-01-02",
        "2024-07-05",
        "2024-10-03",
        "2024-12-02",
        "2025-01-01",
    )
]
WRONG_TYPE_VALUES = [None, "60", 1.5, 7, True, "true", [], {}, [1, "a"], {"a": None}]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "null",
    '"text"',
    '{"jobs": [',
    "{} trailing",
    "{}}",
    "{}",
]


class _RandomGenerator(random.Random):
    def chance(self, probability):
        return self.random() < probability

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def url(self, workspace):
        return workspace.removesuffix("/") if self.chance(0.4) else workspace

    def id(self):
        return None if self.chance(0.05) else self.randint(1, 12)

    def moment(self, base_timestamps=TIMESTAMPS):
        micros = self.choice(
            [0, 0, 0, 1, -1, 120_000, 1_800_000_000, 1_800_000_001, 3_600_000_000]
        )
        return self.choice(base_timestamps) + timedelta(
            self.choice([0, 0, 0, -1, -6, -7]), 0, micros
        )


def _random_task(rng):
    return {
        "task_key": rng.choice(["a", "b", "c", None]),
        "notebook_task": rng.choice([None, {"notebook_path": rng.choice(FILES)}]),
        "existing_cluster_id": rng.id(),
        "run_job_task": {"job_id": rng.id()} if rng.chance(0.6) else None,
    }


def _random_element(rng, resource, path):
    name = rng.choice(NAMES)
    if resource == "secret_scopes":
        vault = {"resource_id": "/vault", "dns_name": rng.choice("ab")}
        backend = rng.choice(["PLATFORM", "AZURE_KEYVAULT", "OTHER"])
        return {"name": name, "backend_type": backend, "keyvault_metadata": vault}
    if resource == "instance_pools":
        return make.make_pool(name, rng.id(), min_idle_instances=rng.randint(0, 1))
    if resource == "clusters":
        return make.make_cluster(
            name,
            rng.id(),
            autotermination_minutes=rng.choice([0, 60]),
            instance_pool_id=rng.id(),
            creator_user_name=rng.choice(USER_NAMES),
            init_scripts=rng.some(lambda: {"destination": rng.choice(FILES)}, 3),
        )
    if resource == "jobs":
        pause_status = {
            "pause_status": rng.choice(["PAUSED", "UNPAUSED", "paused", None])
        }
        cron = (
            make.make_schedule(rng.choice(["0 0 2 * * ?", "0 0 2 L * ?"]))
            | pause_status
        )
        return {"creator_user_name": rng.choice([*USER_NAMES, None])} | make.make_job(
            name,
            rng.id(),
            schedule=rng.choice([None, cron, cron]),
            timeout_seconds=rng.choice([None, None, 0]),
            tasks=rng.some(lambda: _random_task(rng), 3),
        )
    if resource == "groups":
        return make.make_group(name, rng.id(), rng.some(rng.id, 3), rng.some(rng.id, 3))
    if resource == "users":
        display_name = {"displayName": rng.choice([None, None, "", "Someone"])}
        return (
            make.make_user(rng.choice(USER_NAMES), rng.id(), rng.chance(0.6))
            | display_name
        )
    children = [
        directory for directory in DIRECTORIES if directory.rpartition("/")[0] == path
    ]
    if children and rng.chance(0.55):
        return make.make_entry(rng.choice(children), "DIRECTORY")
    if rng.chance(0.08):
        return make.make_entry(
            rng.choice(DIRECTORIES), rng.choice(["DIRECTORY", "REPO"])
        )
    file_path = (
        rng.choice(FILES) if rng.chance(0.15) else f"{path}/{rng.choice([*'fgFh', ''])}"
    )
    size = rng.choice([None, 0, 5, 70])
    return make.make_entry(
        file_path, rng.choice(["FILE", "NOTEBOOK"]), object_id=rng.id(), size=size
    )


def _corrupt_value(rng, value, replacements=WRONG_TYPE_VALUES):
    """Return a copy of the value with one part, at any depth, dropped or given another JSON type."""
    if not isinstance(value, dict | list) or not value or rng.chance(0.2):
        return rng.choice([*replacements, json.dumps(value)])
    corrupted = copy.copy(value)
    key = rng.choice(list(value) if isinstance(value, dict) else range(len(value)))
    corrupted[key] = _corrupt_value(rng, value[key], replacements)
    if rng.chance(0.2):
        del corrupted[key]
    return corrupted


def _add_listing(fleet, rng, workspace, resource, path, round_no):
    """Add a random listing. Two workspaces are uncorrupted in round 0 so some strict runs complete."""
    error_rate = 0 if workspace in WORKSPACES[:2] and not round_no else 0.08
    pages = [
        0,
        *rng.choice([[], [0], [1], [1, 1]]),
        *([3] if rng.chance(error_rate) else []),
    ]
    for page in [] if rng.chance(error_rate) else pages:
        elements = rng.some(
            lambda: _random_element(rng, resource, path), 4 if path else 9
        )
        elements = [
            _corrupt_value(rng, element) if rng.chance(error_rate) else element
            for element in elements
        ]
        key = (
            ENVELOPES[resource].swapcase()
            if rng.chance(error_rate / 2)
            else ENVELOPES[resource]
        )
        payload = (
            rng.choice(WRONG_TYPE_VALUES) if rng.chance(error_rate / 2) else elements
        )
        json_options = {
            "ensure_ascii": rng.chance(0.5),
            "indent": rng.choice([None, 1]),
        }
        body = json.dumps({key: payload}, **json_options)
        fleet.listing(
            rng.url(workspace),
            resource,
            rng.choice(MALFORMED_BODIES) if rng.chance(error_rate) else body,
            path if resource == "objects" else rng.choice([None, "/ignored"]),
            page=page,
            status=(
                rng.choice([None, 302, 404, 429, 500])
                if rng.chance(error_rate)
                else 200
            ),
            captured_at=START_TIME
            + timedelta(7 * round_no, rng.choice([0, 0, 899, 900, 3600])),
            round_no=round_no,
        )


def _add_table(fleet, rng, workspace):
    def random_table_name():
        return f"{rng.choice(['a', 'a', 'a', 'B', 'c', 'd', 'e', 'f'])}.{rng.choice('stu')}"

    properties = {"Comment": "not the Provider: csv"}
    if rng.chance(0.3):
        sources = rng.some(
            lambda: f"{rng.choice(['FROM', 'join', 'xfrom'])}\t {random_table_name()}",
            2,
        )
        properties["View Text"] = " ".join(["SELECT 1", *sources])
    else:
        properties["Provider"] = rng.choice(
            ["delta", "delta", "delta", "DELTA", "parquet", ""]
        )
        properties["Statistics"] = rng.choice(
            ["12 bytes", "340 bytes, 7 rows", "unknown"]
        )
        if rng.chance(0.9):
            properties["Location"] = rng.choice([*LOCATIONS, "s://unwritten"])
    columns = rng.some(
        lambda: (rng.choice(["id", "ID", "Provider", "x"]), rng.choice("pq")), 4
    )
    fleet.table(
        random_table_name(), rng.url(workspace), columns, rng.chance(0.9), **properties
    )
    overrides = rng.choice(
        [{"is_temporary": True}, {"catalog_name": "other"}, {"information": None}]
    )
    fleet.rows["table_info"][-1].update(overrides if rng.chance(0.15) else {})


def _add_commits(fleet, rng, location):
    timestamps = TIMESTAMPS[: 1 + LOCATIONS.index(location)]
    for version in rng.sample([*range(30), 4095, 4096, 2**40], 20):
        fleet.commit(
            location,
            version,
            rng.moment(timestamps),
            operation=rng.choice(OPERATIONS),
            user_name=rng.choice([*USER_NAMES, None]),
            job_id=rng.choice([None, str(rng.randint(1, 30))]),
            metrics=rng.choice(
                [None, {"num_rows": None}, {"num_rows": 3, "num_files": 1}]
            ),
            exported_at=rng.moment(),
        )
    for version in rng.sample(range(40), 8):
        millis = int(rng.moment().timestamp() * 1000)
        commit_info = {
            "timestamp": rng.choice([millis, millis, str(millis), None]),
            "operation": rng.choice(OPERATIONS),
            "userName": rng.choice([*USER_NAMES, None]),
        }
        line = json.dumps({"commitInfo": commit_info})
        variants = [
            line,
            line[:-1],
            line + "x",
            line.replace("I", "\\u0049", 1),
            '{"commitInfo": 1}',
        ]
        lines = rng.some(
            lambda: rng.choice([*variants, '{"add": {"path": "commitInfo"}}', ""]), 4
        )
        fleet.add(
            "commit_logs",
            file_path=make.commit_file_path(location, version)
            + rng.choice(["", "", "", ".crc"]),
            modified_at=rng.moment(),
            content=None if rng.chance(0.1) else "\n".join(lines),
        )


def _add_second_capture_and_table_types(fleet, rng):
    second_capture = Fleet(fleet.folder)
    for workspace, path in itertools.product(WORKSPACES, DIRECTORIES[::2]):
        _add_listing(second_capture, rng, workspace, "objects", path, 1)
    fleet.rows["folder_relistings"] = (
        second_capture.rows["relistings"] + second_capture.rows["relistings"][::5]
    )
    table_types = {}
    for row in fleet.rows["table_info"]:
        if row["information"] and row["table_id"] not in table_types:
            table_types[row["table_id"]] = rng.choice(
                ["MANAGED", "EXTERNAL", "managed", ""]
            )
            row["information"] += f"Type: {table_types[row['table_id']]}\n"


def build_corrupted_fleet(data_dir, seed, num_workspaces=400):
    """Build many workspaces, each with one short page of mostly corrupted elements per resource."""
    rng = _RandomGenerator(seed)
    fleet = Fleet(data_dir)
    replacements = [*WRONG_TYPE_VALUES, "", " {}", 14.0, -3, [{}], {"b": 1, "a": 2}]

    def make_element(resource):
        value = _random_element(rng, resource, "/Users")
        for _ in range(rng.randint(0, 3)):
            value = _corrupt_value(rng, value, replacements)
        return value

    for resource, workspace_index in itertools.product(
        ENVELOPES, range(num_workspaces)
    ):
        elements = [make_element(resource) for _ in range(rng.randint(1, 4))]
        fleet.listing(
            f"https://w{workspace_index}.example/", resource, elements, "/Users"
        )
    return fleet


def build_messy_fleet(data_dir, seed):
    """Build a ready-to-write fleet from a seed, with some duplicate rows and random row order."""
    rng = _RandomGenerator(seed)
    fleet = Fleet(data_dir)
    urls = [*WORKSPACES, "https://mistyped.example/"]
    pairs = [
        WORKSPACES[:2],
        [WORKSPACES[0]] * 2,
        *(rng.choices(urls, k=2) for _ in range(10)),
    ]
    for migration_id, pair in enumerate(pairs):
        cutover = None if rng.chance(0.15) else rng.choice(TIMESTAMPS)
        wave = rng.choice(["one", "none", "ALL", None])
        fleet.migration(
            *map(rng.url, pair), migration_id, wave=wave, cutover_at=cutover
        )
    for workspace in WORKSPACES:
        fleet.listing(workspace, "tokens", '{"tokens": [{}]}')
        for path in [*DIRECTORIES, None]:
            _add_listing(fleet, rng, workspace, "objects", path, 0)
        for resource in list(ENVELOPES)[:-1]:
            for round_no in [0, *rng.sample([1, 2, 3], 2)]:
                _add_listing(fleet, rng, workspace, resource, None, round_no)
        for _ in range(22):
            _add_table(fleet, rng, workspace)
    for location in LOCATIONS:
        _add_commits(fleet, rng, location)
    for request_id in range(150):
        success_body = json.dumps({"instance_pool_id": rng.id()})
        fleet.add(
            "pool_creations",
            request_id=request_id,
            migration_id=rng.randint(0, len(pairs)),
            source_pool_id=str(rng.randint(1, 6)),
            sent_at=START_TIME
            + timedelta(rng.choice([-7, 0, 7]), rng.choice([0, 900, -1])),
            status=rng.choice([200, 200, 200, 400, None]),
            body=rng.choice(
                [success_body, success_body, success_body, *MALFORMED_BODIES[:3]]
            ),
        )
    for table, rows in fleet.rows.items():
        rows += [] if table == "migrations" else rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    _add_second_capture_and_table_types(fleet, rng)
    return fleet
