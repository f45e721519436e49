"""Test the remediation requests that recreate resources missing from the target."""

import json
import re

from landfall.plans.checks.fleet import check_verdicts
from landfall.plans.workloads.remediation import remediation_requests
from tests.fleet import (
    TARGET_URL,
    SOURCE_URL,
    make_run_job_tasks,
    make_cluster,
    make_group,
    make_job,
    make_pool,
    make_schedule,
    make_user,
)


def test_references_are_rewritten_deferred_or_flagged(spark, fleet):
    fleet.migration()
    fleet.listing(SOURCE_URL, "users", [make_user("ann", "u1"), make_user("bob", "u2")])
    fleet.listing(TARGET_URL, "users", [make_user("ann", "u9")])
    fleet.listing(
        SOURCE_URL, "groups", [make_group("team", "g1", ["u1", "u2"], ["g1"])]
    )
    dependencies = {1: [], 2: [1], 3: [2], 4: [404], 5: [6], 6: [5], 7: [4], 8: [7, 2]}
    jobs = [
        make_job(f"job {n}", n, tasks=make_run_job_tasks(*ids))
        for n, ids in dependencies.items()
    ]
    fleet.listing(SOURCE_URL, "jobs", jobs)
    fleet.listing(TARGET_URL, "jobs", [make_job("job 1", 91, timeout_seconds=5)])
    rows = remediation_requests(spark, fleet.write()).collect()
    assert {(r.name, r.action): (r.step, r.status, r.unresolved) for r in rows} == {
        ("bob", "CREATE"): (0, "READY", None),
        ("team", "CREATE"): (0, "READY", None),
        ("team", "ADD_MEMBERS"): (1, "READY", None),
        ("job 1", "UPDATE"): (2, "READY", None),
        ("job 2", "CREATE"): (2, "READY", None),
        ("job 3", "CREATE"): (3, "READY", None),
        ("job 4", "CREATE"): (2, "UNRESOLVED", "jobs:404"),
        ("job 5", "CREATE"): (None, "CYCLE", None),
        ("job 6", "CREATE"): (None, "CYCLE", None),
        ("job 7", "CREATE"): (3, "BLOCKED", None),
        ("job 8", "CREATE"): (4, "BLOCKED", None),
    }
    update_targets = {
        (row.name, row.target_id) for row in rows if row.action != "CREATE"
    }
    assert update_targets == {("job 1", "91"), ("team", "<groups:g1>")}
    bodies = {(row.name, row.action): json.loads(row.request_json) for row in rows}
    members = [member["value"] for member in bodies["team", "ADD_MEMBERS"]["members"]]
    assert members == ["u9", "<users:u2>", "<groups:g1>"]
    for name, dependency_id in (("job 2", 91), ("job 3", "<jobs:2>")):
        assert bodies[name, "CREATE"]["settings"]["tasks"][0]["run_job_task"] == {
            "job_id": dependency_id
        }


def test_duplicate_names_are_created_once_and_all_ids_map_to_that_resource(
    spark, fleet
):
    fleet.migration()
    fleet.listing(
        SOURCE_URL,
        "users",
        [make_user("ann", "u1"), make_user("ann", "u2", active=False)],
    )
    fleet.listing(
        SOURCE_URL,
        "groups",
        [make_group("team", "g1", ["u1"]), make_group("team", "g2", ["u2"])],
    )
    rows = remediation_requests(spark, fleet.write()).collect()
    assert sorted(row.source_id for row in rows if row.action == "CREATE") == [
        "g1",
        "u1",
    ]
    member_requests = [
        (r.target_id, json.loads(r.request_json)) for r in rows if r.action != "CREATE"
    ]
    assert (
        member_requests
        == [("<groups:g1>", {"members": [{"value": "<users:u1>", "type": "User"}]})] * 2
    )


def test_task_cluster_ids_and_cluster_pool_ids_are_remapped(spark, fleet):
    fleet.migration()
    fleet.listing(SOURCE_URL, "instance_pools", [make_pool("shared", "p1")])
    fleet.listing(TARGET_URL, "instance_pools", [make_pool("shared", "p9")])
    missing_cluster = make_cluster("lost", "c2", instance_pool_id="p1")
    fleet.listing(
        SOURCE_URL, "clusters", [make_cluster("arrived", "c1"), missing_cluster]
    )
    fleet.listing(TARGET_URL, "clusters", [make_cluster("arrived", "c9")])
    tasks = [None, {"existing_cluster_id": "c2"}, {}, {"existing_cluster_id": "c1"}]
    fleet.listing(SOURCE_URL, "jobs", [make_job("etl", 1, tasks=tasks)])
    requests = remediation_requests(spark, fleet.write()).collect()
    bodies = {row.name: json.loads(row.request_json) for row in requests}
    assert bodies["lost"]["instance_pool_id"] == "p9"
    cluster_ids = [
        task.get("existing_cluster_id") for task in bodies["etl"]["settings"]["tasks"]
    ]
    assert cluster_ids == ["<clusters:c2>", None, "c9"]


def test_target_built_from_requests_passes_all_checks(spark, fleet):
    vault = {"resource_id": "/vault", "dns_name": "kv.example"}
    source = {
        "secret_scopes": [
            {"name": "a", "backend_type": "AZURE_KEYVAULT", "keyvault_metadata": vault},
            {"name": "b", "backend_type": "EXTERNAL"},
        ],
        "instance_pools": [make_pool("a", "p")],
        "clusters": [
            make_cluster(
                "a", "c", instance_pool_id="p", init_scripts=[{"destination": "/s"}]
            )
        ],
        "jobs": [
            make_job(
                '"a"', 1, schedule=make_schedule("0 0 2 * * ?"), timeout_seconds=0
            ),
            make_job("b", 2),
        ],
        "groups": [make_group("a", "g")],
        "users": [make_user("a", "u", active=False) | {"displayName": ""}],
    }
    source["users"].append(make_user("without an id"))
    source["jobs"] += [
        make_job("Untitled", 3),
        make_job("Untitled", 4),
        make_job("Untitled", timeout_seconds=9),
    ]
    target = {"jobs": [make_job("Untitled", 93)]}
    fleet.migration()
    for resource, elements in source.items():
        fleet.listing(SOURCE_URL, resource, elements)
        fleet.listing(TARGET_URL, resource, target.get(resource, []))
    requests = remediation_requests(spark, fleet.write()).collect()
    assert len(requests) == 11
    for resource in source:
        created = [
            json.loads(row.request_json) for row in requests if row.resource == resource
        ]
        fleet.listing(TARGET_URL, resource, created, page=1)
    totals = check_verdicts(spark, fleet.write()).selectExpr(
        "sum(source_count)", "every(matches)"
    )
    assert tuple(totals.first()) == (12, True)


def test_every_placeholder_is_resolved_by_earlier_step_or_reported(spark, messy_dir):
    rows = remediation_requests(spark, messy_dir).collect()
    create_requests = {
        (row.migration_id, f"{row.resource}:{row.source_id}"): row
        for row in rows
        if row.action == "CREATE"
    }
    dependencies = [
        (create_requests[row.migration_id, reference], row)
        for row in rows
        for reference in re.findall(
            r"<(\w+:[^>]+)>", f"{row.request_json} {row.target_id}"
        )
        if row.status != "CYCLE" and reference not in (row.unresolved or "").split(", ")
    ]
    assert dependencies and all(
        upstream.step < downstream.step for upstream, downstream in dependencies
    )
    assert all(
        upstream.status == "READY"
        for upstream, downstream in dependencies
        if downstream.status == "READY"
    )
