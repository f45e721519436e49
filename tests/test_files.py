"""Tests for file tree jobs on listings with duplicates, cycles and missing entries."""

from landfall.plans.files.copying import file_copy_batches
from landfall.plans.files.homes import missing_homes, moved_files
from landfall.plans.files.signoff import folder_signoff
from landfall.plans.files.sizes import resized_files
from landfall.plans.files.trees import deep_tree_difference, directory_subtree_totals
from landfall.sinks.report import read_report
from tests.fleet import TARGET_URL, SOURCE_URL, make_entry, make_user
from tests.support import assert_rows


def _make_directory_entry(path):
    return make_entry(path, "DIRECTORY")


def test_subtree_totals_deduplicate_paths_and_handle_cycles(spark, fleet):
    duplicates = [make_entry("/Shared/f", size=5), make_entry("/Shared/f", size=7)]
    fleet.listing(
        SOURCE_URL,
        "objects",
        [_make_directory_entry("/Shared/a"), duplicates[0]],
        "/Shared",
    )
    children = [
        duplicates[1],
        make_entry("/Shared/a/g"),
        _make_directory_entry("/Shared/a"),
        _make_directory_entry("/Shared/a/b"),
    ]
    fleet.listing(SOURCE_URL, "objects", children, "/Shared/a")
    fleet.listing(
        SOURCE_URL,
        "objects",
        [make_entry("/Shared/unlisted/h", size=100)],
        "/Shared/unlisted",
    )
    fleet.listing(SOURCE_URL, "objects", "", "/Users", status=404)
    assert_rows(
        directory_subtree_totals(spark, fleet.write()).drop("workspace"),
        [
            ("/Shared", 2, 7, 2, False),
            ("/Shared/a", 2, 7, 1, False),
            ("/Shared/a/b", 0, 0, 0, False),
            ("/Users", 0, 0, 0, True),
            ("/FileStore/scripts", 0, 0, 0, False),
        ],
    )


def test_only_root_of_missing_subtree_is_flagged_topmost(spark, fleet):
    fleet.migration()
    fleet.listing(
        SOURCE_URL, "objects", [_make_directory_entry("/Shared/a")], "/Shared"
    )
    for workspace in (SOURCE_URL, TARGET_URL):
        fleet.listing(workspace, "objects", [make_entry("/Shared/a/f")], "/Shared/a")
    assert_rows(
        deep_tree_difference(spark, fleet.write()),
        [(1, "/Shared/a", "DIRECTORY", 1, True), (1, "/Shared/a/f", "FILE", 2, False)],
    )


def test_reports_only_unambiguous_moves_within_same_home(spark, fleet):
    fleet.migration()
    source_paths = [
        "/Users/u/moved",
        "/Users/u/a/two",
        "/Users/u/b/two",
        "/Users/u/given away",
    ]
    target_paths = ["/Users/u/old/moved", "/Users/u/two", "/Users/v/given away"]
    fleet.listing(
        SOURCE_URL, "objects", [make_entry(path) for path in source_paths], "/Users/u"
    )
    fleet.listing(
        TARGET_URL, "objects", [make_entry(path) for path in target_paths], "/Users/u"
    )
    assert_rows(
        moved_files(spark, fleet.write()),
        [(1, source_paths[0], "FILE", target_paths[0])],
    )


def test_missing_home_counts_only_files_under_its_own_path(spark, fleet):
    fleet.migration()
    fleet.listing(
        SOURCE_URL,
        "objects",
        [_make_directory_entry("/Users/ann"), _make_directory_entry("/Users/anna")],
        "/Users",
    )
    fleet.listing(
        SOURCE_URL,
        "objects",
        [make_entry("/Users/anna/a/b/f", size=3)],
        "/Users/anna/a/b",
    )
    fleet.listing(TARGET_URL, "users", [make_user("ann", active=False)])
    homes_df = missing_homes(spark, fleet.write())
    assert_rows(
        homes_df, [(1, "/Users/ann", 0, 0, True), (1, "/Users/anna", 1, 3, False)]
    )


def test_copy_batches_add_one_megabyte_overhead_per_missing_file(spark, fleet):
    fleet.migration()
    sizes_mb = {"/a": 2, "/b": None, "/c": 9, "/d": 0, "/arrived": 50}
    files = [
        make_entry(path, size=size and size << 20) for path, size in sizes_mb.items()
    ]
    fleet.listing(SOURCE_URL, "objects", [*files, _make_directory_entry("/e")], "/")
    fleet.listing(TARGET_URL, "objects", files[-1:], "/")
    batches_df = file_copy_batches(spark, fleet.write(), batch_megabytes=4)
    assert_rows(
        batches_df,
        [("/a", 0), ("/b", 0), ("/c", 1), ("/d", 3)],
        "file_path",
        "batch_no",
    )


def test_resized_files_uses_second_capture_only_when_valid(spark, fleet):
    def make_files(folder, **sizes):
        return [
            make_entry(f"{folder}/{name}", size=size) for name, size in sizes.items()
        ]

    fleet.migration()
    fleet.listing(
        SOURCE_URL,
        "objects",
        make_files("/a", cut=9, mended=5, unknown=1, deleted=2),
        "/a",
    )
    fleet.listing(
        TARGET_URL,
        "objects",
        make_files("/a", cut=9, mended=4, unknown=2, deleted=3),
        "/a",
    )
    fleet.folder_relisting(
        TARGET_URL, make_files("/a", cut=0, mended=5, unknown="2"), "/a"
    )
    fleet.listing(
        SOURCE_URL,
        "objects",
        make_files("/b", grown=1) + make_files("/b", grown=3),
        "/b",
    )
    fleet.listing(TARGET_URL, "objects", make_files("/b", grown=2**40), "/b")
    fleet.folder_relisting(TARGET_URL, [*make_files("/b", grown=3), {}], "/b")
    expected = [(1, "/a/cut", "FILE", 9, 0), (1, "/b/grown", "FILE", 3, 2**40)]
    assert_rows(resized_files(spark, fleet.write()), expected)


def test_folder_signoff_covers_entire_subtree(spark, fleet, tmp_path):
    fleet.migration()
    folders = [
        _make_directory_entry(f"/Shared/{name}") for name in ("a", "ab", "unlisted")
    ]
    for workspace in (SOURCE_URL, TARGET_URL):
        fleet.empty_workspace(workspace)
        fleet.listing(workspace, "objects", folders, "/Shared")
        fleet.listing(
            workspace, "objects", [make_entry("/Shared/a/f")] * 2, "/Shared/a"
        )
    fleet.listing(SOURCE_URL, "objects", [make_entry("/Shared/ab/lost")], "/Shared/ab")
    data_dir = fleet.write()
    output_dir = str(tmp_path / "out")
    expected = [
        (1, "/Shared", 5, 1, 1, "MISMATCH"),
        (1, "/Shared/a", 1, 0, 0, "PASSED"),
        (1, "/Shared/ab", 1, 1, 0, "MISMATCH"),
        (1, "/Shared/unlisted", 0, 0, 1, "UNPROVEN"),
        (1, "/Users", 0, 0, 0, "PASSED"),
        (1, "/FileStore/scripts", 0, 0, 0, "PASSED"),
    ]
    assert_rows(folder_signoff(spark, data_dir), expected)
    folder_options = {
        "folder": "/Shared",
        "script_folder": "/Shared/ab",
        "home_root": "/Shared",
    }
    single_folder_df = folder_signoff(
        spark,
        data_dir,
        source=SOURCE_URL,
        target=TARGET_URL,
        output_dir=output_dir,
        **folder_options,
    )
    assert_rows(single_folder_df, expected[:1])
    for name in ("missing_init_scripts", "missing_home_files"):
        assert_rows(
            read_report(spark, output_dir, name), [("/Shared/ab/lost",)], "file_path"
        )
