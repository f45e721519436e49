"""Tests for parsing captured listing pages. The malformed responses are synthetic."""

import json

import pytest

from landfall.jobs import JOBS
from landfall.plans.captures import inventories, quality
from landfall.plans.captures.ingest import ingest_listing_files
from landfall.sinks.report import read_report
from landfall.sources.listings import IngestMismatchError, read_capture, with_ingest
from landfall.sources.resources import ALL_RESOURCES
from tests.fleet import (
    TARGET_URL,
    SOURCE_URL,
    make_entry,
    make_job,
    make_pool,
    make_schedule,
    make_user,
    parse_utc,
)
from tests.messy_fleet import build_corrupted_fleet
from tests.support import (
    CODEGEN_CONF,
    assert_matches_definition,
    assert_rows,
    collect_multiset,
    get_definition_rows,
    count_scanned_rows,
    settings,
)


def test_uses_latest_response_even_if_it_failed(spark, fleet):
    tied_timestamp = parse_utc("2025-01-02")
    fleet.listing(SOURCE_URL, "users", [make_user("superseded")])
    fleet.listing(SOURCE_URL, "users", [make_user("failed")], status=503)
    fleet.listing(
        SOURCE_URL,
        "users",
        [make_user("wins the tie")],
        page=1,
        captured_at=tied_timestamp,
        response_id=99,
    )
    fleet.listing(
        SOURCE_URL.rstrip("/"),
        "users",
        [make_user("loses the tie")],
        page=1,
        captured_at=tied_timestamp,
    )
    users_df = inventories.normalize_users(spark, fleet.write())
    assert_rows(users_df, [(SOURCE_URL, "wins the tie")], "workspace", "userName")


def test_rejects_invalid_pages_and_reports_empty_pages(spark, fleet):
    responses = {
        "/no key": (200, "{}", "empty"),
        "/null": (200, '{"objects": null}', "empty"),
        "/no entries": (200, ' {"objects" : [ ]}\n', "empty"),
        "/wrong case": (200, '{"OBJECTS": [{}]}', "empty"),
        "/absent": (404, "<html>", "empty"),
        "/forbidden": (403, '{"objects": []}', "BAD_STATUS"),
        "/timeout": (None, None, "BAD_STATUS"),
        "/no body": (200, None, "MALFORMED"),
        "/html": (200, "<html>", "MALFORMED"),
        "/array": (200, "[]", "MALFORMED"),
        "/cut off": (
            200,
            '{"objects": [{"path": "/a", "object_type": "FILE"}',
            "MALFORMED",
        ),
        "/trailing": (200, '{"objects": []}}', "MALFORMED"),
        "/trailing member": (200, '{"objects": []},"x":1', "MALFORMED"),
        "/two objects": (200, '{"objects": []},{}', "MALFORMED"),
        "/reopened": (200, '{}],"frame":[{},{"objects": []}', "MALFORMED"),
        "/single quotes": (200, "{'objects': []}", "MALFORMED"),
        "/text envelope": (200, '{"objects": "[]"}', "MALFORMED"),
        "/object envelope": (200, '{"objects": {}}', "MALFORMED"),
    }
    for path, (status, body, _) in responses.items():
        fleet.listing(SOURCE_URL, "objects", body, path, status=status)
    fleet.listing(SOURCE_URL, "jobs", "{}", status=404)
    data_dir = fleet.write()
    rejected = [
        (path, outcome)
        for path, (_, _, outcome) in responses.items()
        if outcome != "empty"
    ]
    empty = [
        (path,) for path, (_, _, outcome) in responses.items() if outcome == "empty"
    ]
    quarantine_df = quality.rejected_records(spark, data_dir)
    assert_rows(
        quarantine_df, [*rejected, (None, "BAD_STATUS")], "request_path", "reason"
    )
    assert_rows(quality.empty_listings(spark, data_dir), empty, "request_path")


def test_rejects_invalid_elements_without_affecting_rest_of_page(spark, fleet):
    elements = [
        (make_job("fine", schedule=None, timeout_seconds=None), None),
        (make_job("odd tasks", tasks="none"), None),
        (None, "MALFORMED"),
        (json.dumps(make_job("in a string")), "MALFORMED"),
        (make_job("a", timeout_seconds="60"), "MALFORMED"),
        (make_job("a", timeout_seconds=60.0), "MALFORMED"),
        (make_job("a", timeout_seconds=2**70), "MALFORMED"),
        (make_job("a", schedule="daily"), "MALFORMED"),
        (make_job(None, timeout_seconds=True), "MALFORMED"),
        ({"settings": []}, "MALFORMED"),
        ({}, "MISSING_FIELD"),
        (make_job("a", schedule={}), "MISSING_FIELD"),
        (make_job("a", schedule=make_schedule("0 0 2 * * ?", None)), "MISSING_FIELD"),
        ({"settings": {"Name": "a", "format": "X"}}, "MISSING_FIELD"),
        ("{}", "MALFORMED"),
        (make_job([1, True]), None),
    ]
    fleet.listing(SOURCE_URL, "jobs", [element for element, _ in elements])
    data_dir = fleet.write()
    expected_reasons = [
        (position, reason) for position, (_, reason) in enumerate(elements) if reason
    ]
    quarantine_df = quality.rejected_records(spark, data_dir)
    assert_rows(quarantine_df, expected_reasons, "position", "reason")
    assert all(
        json.loads(row.element) == elements[row.position][0]
        for row in quarantine_df.collect()
    )
    expected_names = [("fine",), ("odd tasks",), ("[1,true]",)]
    assert_rows(inventories.normalize_jobs(spark, data_dir), expected_names, "job_name")


def test_record_parses_identically_with_or_without_invalid_elements_on_page(
    spark, fleet
):
    element = '{"userName": "first", "userName": 14.0, "active": true, "displayName": {"b": 1}}'
    for page, suffix in enumerate(["", ", 7", ', "{}"', ", {}"]):
        fleet.listing(
            SOURCE_URL, "users", f'{{"Resources": [{element}{suffix}]}}', page=page
        )
    users_df = inventories.normalize_users(spark, fleet.write())
    assert_rows(users_df, [(SOURCE_URL, '{"b":1}', "14.0", True)] * 4)


def test_duplicate_json_key_uses_last_value_without_dropping_page(spark, fleet):
    duplicate_key_json = '{"userName":"ann","active":true,"k":1,"k":"two"}'
    fleet.listing(
        SOURCE_URL,
        "users",
        f'{{"Resources": [{duplicate_key_json}, {json.dumps(duplicate_key_json)}, 7]}}',
    )
    data_dir = fleet.write()
    expected_elements = [
        (duplicate_key_json,),
        (json.dumps(duplicate_key_json),),
        ("7",),
    ]
    assert_rows(inventories.normalize_users(spark, data_dir), [("ann",)], "userName")
    assert_rows(
        inventories.listed_elements(spark, data_dir), expected_elements, "element"
    )
    assert_rows(
        quality.rejected_records(spark, data_dir), expected_elements[1:], "element"
    )
    expected_fields = [
        ("userName", "string", 1),
        ("active", "boolean", 1),
        ("k", "string", 1),
    ]
    profile_df = quality.element_field_profile(spark, data_dir)
    assert_rows(profile_df, expected_fields, "field", "json_type", "elements")


def test_record_validity_is_independent_of_requested_detail_fields(spark, fleet):
    task = '{"task_key": "a", "task_key": "b"}'
    task_lists = {
        f"[{task}]": ["b"],
        f'[7, {task}, {json.dumps(task)}, {{"notebook_task": 1, "task_key": "c"}}]': (
            [None, "b", None, "c"]
        ),
        json.dumps(f"[{task}]"): None,
        task: None,
    }
    for page, tasks in enumerate(task_lists):
        settings_json = f'{{"tasks": {tasks}, "name": "n", "format": "X"}}'
        fleet.listing(
            SOURCE_URL,
            "jobs",
            f'{{"jobs": [{{"settings": {settings_json}}}]}}',
            page=page,
        )
    sizes = [5, "5", 5.5, 2**70, {"a": 1}]
    fleet.listing(
        SOURCE_URL, "objects", [make_entry("/f", size=size) for size in sizes], "/"
    )
    records_df = read_capture(spark, fleet.write(), details=["tasks", "size"]).records()
    sorted_df = records_df.orderBy("resource", "page", "position")
    rows = sorted_df.select("tasks.task_key", "size").collect()
    assert [row.task_key for row in rows[:4]] == list(task_lists.values())
    assert [row.size for row in rows[4:]] == [5, None, None, None, None]


def test_key_vault_fields_are_parsed_only_for_key_vault_scopes(spark, fleet):
    vault = {"resource_id": "/vault", "dns_name": "kv.example"}
    scopes = [("vault", "AZURE_KEYVAULT", vault), ("bad", "AZURE_KEYVAULT", "hidden")]
    scopes += [("own", "PLATFORM", "hidden"), ("other", "EXTERNAL", vault)]
    keys = ("name", "backend_type", "keyvault_metadata")
    fleet.listing(
        SOURCE_URL, "secret_scopes", [dict(zip(keys, scope)) for scope in scopes]
    )
    assert_rows(
        inventories.normalize_secret_scopes(spark, fleet.write()),
        [
            (SOURCE_URL, "vault", "false", "true", "/vault", "kv.example"),
            (SOURCE_URL, "own", "true", "false", None, None),
            (SOURCE_URL, "other", "false", "false", None, None),
        ],
    )


def test_quarantine_matches_its_definition(spark, messy_dir):
    quarantine_df = quality.rejected_records(spark, messy_dir)
    assert_matches_definition(
        quarantine_df.drop("element"), "rejection_reasons", messy_dir
    )
    assert quarantine_df.where("(position = -1) != (element IS NULL)").isEmpty()


def test_results_match_definitions_for_thousands_of_corrupted_elements(spark, tmp_path):
    data_dir = build_corrupted_fleet(tmp_path, seed=1).write()
    inventory_jobs = [f"normalize_{resource.kind}" for resource in ALL_RESOURCES]
    with settings(spark, CODEGEN_CONF):
        quarantine_df = quality.rejected_records(spark, data_dir)
        assert_matches_definition(
            quarantine_df.drop("element"), "rejection_reasons", data_dir
        )
        for name in [
            *inventory_jobs,
            "broken_references",
            "list_files",
            "element_field_profile",
        ]:
            assert_matches_definition(JOBS[name](spark, data_dir), name, data_dir)


def test_listed_elements_preserve_fields_unused_by_checks(spark, fleet):
    elements = [make_pool("a", tags={"team": "x"}), None, "redacted"]
    fleet.listing(SOURCE_URL, "instance_pools", elements)
    fleet.listing(SOURCE_URL, "jobs", [])
    rows = (
        inventories.listed_elements(spark, fleet.write()).orderBy("position").collect()
    )
    assert [json.loads(row.element) for row in rows] == elements


def test_fingerprints_depend_only_on_values_and_their_counts(spark, fleet):
    ann = make_user("ann", "1")
    bob = make_user("bob", "2")
    inventories_by_url = {
        "same/": [[ann, bob]],
        "same in two pages/": [[make_user("bob", "8")], [make_user("ann", "9")]],
        "three anns/": [[ann, ann, ann, bob]],
        "three bobs/": [[ann, bob, bob, bob]],
        "blank display name/": [[ann | {"displayName": ""}, bob]],
        "display name null as text/": [[ann | {"displayName": "null"}, bob]],
        "capital/": [[make_user("Ann"), bob]],
    }
    for url, pages in inventories_by_url.items():
        for page, elements in enumerate(pages):
            fleet.listing(url, "users", elements, page=page)
    rows = inventories.inventory_fingerprints(spark, fleet.write()).collect()
    digests = {row.workspace: row.fingerprint for row in rows}
    assert digests.pop("same in two pages/") == digests["same/"]
    assert len(set(digests.values())) == len(digests) == 6
    assert sorted(row.record_count for row in rows) == [2, 2, 2, 2, 2, 4, 4]


def test_ingest_reads_crawler_files_and_writes_tables_even_when_empty(
    spark, fleet, tmp_path
):
    fleet.listing(SOURCE_URL, "users", [make_user("ann"), {}])
    fleet.listing(TARGET_URL, "users", None, status=500)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for index, response in enumerate(fleet.rows["listings"] * 2):
        line = json.dumps(response, default=lambda timestamp: timestamp.isoformat())
        (landing_dir / f"{index}.json").write_text(line)
    output_dir = str(tmp_path / "out")
    counts_df = ingest_listing_files(
        spark, "unused", landing_dir=str(landing_dir), output_dir=output_dir
    )
    assert_rows(
        counts_df,
        [(SOURCE_URL, "users", 1, 0, 1, 1), (TARGET_URL, "users", 1, 1, 0, 0)],
    )
    assert_rows(
        read_report(spark, output_dir, "users"), [(SOURCE_URL, None, "ann", True)]
    )
    jobs_df = read_report(spark, output_dir, "jobs")
    assert jobs_df.isEmpty() and "timeout_seconds" in jobs_df.columns


def test_ingest_finds_rejected_entries_without_rescanning_records(spark, fleet):
    # Parquet data skipping has a granularity of 20,000 rows.
    num_pages = 41
    files = [make_entry(f"/Shared/{index}") for index in range(1000)]
    for page in range(num_pages):
        fleet.listing(SOURCE_URL, "objects", files, "/Shared", page=page)
        fleet.listing(TARGET_URL, "objects", None, "/Shared", page=page, status=500)
    data_dir = fleet.write()
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        scanned_rows = count_scanned_rows(
            spark, lambda: ingest_listing_files(spark, data_dir)
        )
    # Each record is scanned three times: for its inventory, the page count and the record count.
    assert round(scanned_rows / (num_pages * len(files))) == 3


def test_ingest_handles_null_duplicate_and_empty_responses(spark, fleet, tmp_path):
    fleet.listing(
        SOURCE_URL, "users", [{}, make_user("ann", "1"), 7, make_user("ann", "1")]
    )
    fleet.listing(SOURCE_URL, "users", [], page=1)
    fleet.listing(SOURCE_URL, "users", None, page=None)
    fleet.listing(None, "objects", [make_entry("/a")])
    fleet.listing(None, "objects", [make_entry("/b")], "/", status=None)
    fleet.rows["listings"] *= 2
    output_dir = str(tmp_path / "out")
    counts_df = ingest_listing_files(spark, fleet.write(), output_dir=output_dir)
    assert_rows(
        counts_df, [(SOURCE_URL, "users", 3, 1, 2, 2), (None, "objects", 2, 1, 1, 0)]
    )
    rejected = [
        (0, "MISSING_FIELD"),
        (2, "MALFORMED"),
        (-1, "MALFORMED"),
        (-1, "BAD_STATUS"),
    ]
    assert_rows(
        read_report(spark, output_dir, "quarantine"), rejected, "position", "reason"
    )


@pytest.fixture(scope="module")
def ingested(spark, messy_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("ingested"))
    ingest_listing_files(spark, messy_dir, output_dir=output_dir)
    return output_dir


@pytest.mark.parametrize("kind", [resource.kind for resource in ALL_RESOURCES])
def test_ingested_inventories_match_their_definitions(spark, messy_dir, ingested, kind):
    assert_rows(
        read_report(spark, ingested, kind),
        get_definition_rows(f"normalize_{kind}", messy_dir),
    )


@pytest.mark.parametrize(
    "name",
    ["migration_strict_run", "broken_references", "empty_listings", "normalize_jobs"],
)
def test_jobs_return_same_result_from_ingested_listings(
    spark, messy_dir, ingested, name
):
    result_df = JOBS[name](spark, with_ingest(spark, messy_dir, ingested))
    assert not any("listings.parquet" in path for path in result_df.inputFiles())
    assert collect_multiset(result_df)
    assert_matches_definition(result_df, name, messy_dir)


def test_with_ingest_raises_on_mismatched_listings(spark, fleet, ingested):
    fleet.listing(SOURCE_URL, "users", [make_user("of another fleet")])
    with pytest.raises(IngestMismatchError):
        with_ingest(spark, fleet.write(), ingested)
