"""Test instance pool config export and the recreate and sync plans."""

from landfall.plans.pools.configs import export_pool_configs
from landfall.plans.pools.recreate import (
    pool_recreate_plan,
    pool_recreate_resume,
    pool_sync_plan,
)
from landfall.sinks.report import read_report
from tests.fleet import TARGET_URL, SOURCE_URL, START_TIME, make_pool
from tests.support import assert_rows


def test_exported_configs_are_valid_json_with_only_portable_attributes(
    spark, fleet, tmp_path
):
    fleet.migration()
    fleet.migration(SOURCE_URL, "https://third.example/", 2)
    fleet.migration(TARGET_URL, SOURCE_URL, 3)
    fleet.listing(
        SOURCE_URL, "instance_pools", [make_pool('é/"b"', "p1", state="ACTIVE")]
    )
    output_dir = str(tmp_path / "out")
    config = (
        '{"instance_pool_name":"é/\\"b\\"","node_type_id":"small","min_idle_instances":0,'
        '"idle_instance_autotermination_minutes":60,"azure_attributes":{"availability":"SPOT"},'
        '"enable_elastic_disk":true}'
    )
    exported = export_pool_configs(spark, fleet.write(), output_dir=output_dir)
    assert_rows(exported, [(SOURCE_URL, 'é/"b"', 'é/"b".json', config)])
    assert_rows(
        read_report(spark, output_dir, "configs", "json"), [(config,)], "config_json"
    )
    assert_rows(
        read_report(spark, output_dir, "sources_without_pools"), [(TARGET_URL,)]
    )


def test_recreate_plan_includes_all_pools_and_sync_plan_changes_only_differences(
    spark, fleet
):
    fleet.migration()
    conflicting_pools = [
        make_pool("unsure", "4"),
        make_pool("unsure", "5", node_type_id="large"),
    ]
    fleet.listing(
        SOURCE_URL,
        "instance_pools",
        [make_pool("kept", "1"), make_pool("edited", "2"), make_pool("new", "3")],
    )
    fleet.listing(SOURCE_URL, "instance_pools", conflicting_pools, page=1)
    drifted_pools = [
        make_pool("kept", "6", min_idle_instances=1),
        make_pool("edited", "8", min_idle_instances=1),
    ]
    fleet.listing(
        TARGET_URL, "instance_pools", [make_pool("kept", "7"), *drifted_pools]
    )
    data_dir = fleet.write()
    assert (
        pool_recreate_plan(
            spark, data_dir, source=SOURCE_URL, target=TARGET_URL
        ).count()
        == 5
    )
    assert_rows(
        pool_sync_plan(spark, data_dir).selectExpr(
            "* EXCEPT (config_json)", "isnull(config_json)"
        ),
        [
            (1, "kept", "KEEP", "7", True),
            (1, "edited", "EDIT", "8", False),
            (1, "new", "CREATE", None, False),
            (1, "unsure", "CONFLICT", None, True),
        ],
    )


def test_resume_merges_new_responses_and_is_idempotent(spark, fleet, tmp_path):
    def resume():
        pending = pool_recreate_resume(
            spark, fleet.write(), state_dir=str(tmp_path / "state")
        )
        return pending.select("source_pool_id", "attempts", "last_status")

    def add_creation_response(request_id, pool_id, body):
        request = {
            "request_id": request_id,
            "migration_id": 1,
            "source_pool_id": pool_id,
        }
        fleet.add(
            "pool_creations", **request, sent_at=START_TIME, status=200, body=body
        )

    fleet.migration()
    fleet.listing(
        SOURCE_URL, "instance_pools", [make_pool(name, name) for name in "abc"]
    )
    assert_rows(resume(), [("a", 0, None), ("b", 0, None), ("c", 0, None)])

    add_creation_response(1, "a", '{"instance_pool_id": "new"}')
    add_creation_response(2, "b", "<html>A made-up sign-in page</html>")
    fleet.listing(
        SOURCE_URL, "instance_pools", [make_pool(name, name) for name in "ab"]
    )
    assert_rows(resume(), [("b", 1, 200)])

    files = set((tmp_path / "state").rglob("*"))
    assert_rows(resume(), [("b", 1, 200)])
    assert set((tmp_path / "state").rglob("*")) == files
