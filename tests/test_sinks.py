"""Test the report, keyed table and scratch storage sinks."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from landfall.sinks.folders import Folder, read_written_table, write_report
from landfall.sinks.keyed_table import KeyedTable
from landfall.sinks.report import Report, ReportExistsError, read_report
from landfall.sinks.scratch import resolve_output_folder, stage_as_table
from tests.fleet import parse_utc
from tests.support import assert_rows


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_every_format_round_trips_and_rejects_overwrite(spark, tmp_path, file_format):
    timestamp = parse_utc("2024-01-01 00:00:00.123456")
    rows = [(text, timestamp, 1) for text in ("", None, " a ", 'x,"y"\nz\\', "é")]
    rows.append((None, None, None))
    df = spark.createDataFrame(rows, "name string, at timestamp, size bigint")
    path = str(tmp_path / "table")
    write_report(df, path, file_format)
    assert_rows(read_written_table(df, path, file_format), rows)
    with pytest.raises(AnalysisException, match="already exists"):
        write_report(df, path, file_format)


def test_published_report_stays_readable_until_replacement_is_complete(
    spark, fleet, tmp_path
):
    data_dir = fleet.write()
    output_dir = str(tmp_path / "out")
    Report(spark, data_dir, output_dir).publish("numbers", spark.range(1))
    with pytest.raises(ReportExistsError):
        Report(spark, data_dir, output_dir)
    replacement = Report(spark, data_dir, output_dir, replace=True)
    replacement.write("numbers", spark.range(2))
    assert read_report(spark, output_dir, "numbers").count() == 1
    replacement.finish()
    assert read_report(spark, output_dir, "numbers").count() == 2


def test_restart_reuses_tables_only_when_options_and_input_are_unchanged(
    spark, fleet, tmp_path
):
    def restart_and_count(num_rows, *options):
        report = Report(spark, fleet.write(), str(tmp_path / "out"), options=options)
        return report.write("numbers", spark.range(num_rows)).count()

    assert [restart_and_count(1), restart_and_count(2), restart_and_count(3, "x")] == [
        1,
        1,
        3,
    ]
    fleet.migration()
    assert restart_and_count(4) == 4
    fleet.commit("a table that the report doesn't read", 0, parse_utc("2024-01-01"))
    assert restart_and_count(5) == 4
    os.utime(next(fleet.folder.glob("migrations.parquet/*")))
    assert restart_and_count(6) == 6


def test_report_path_is_logged(spark, fleet, caplog):
    report = Report(spark, fleet.write())
    with caplog.at_level("INFO", "landfall"):
        report.publish("numbers", spark.range(1))
    assert report.folder.path in caplog.text


def test_keyed_table_stays_consistent_across_batch_replays_and_snapshots(
    spark, tmp_path
):
    folder = Folder(spark, str(tmp_path))
    table = KeyedTable(folder, "id bigint, batch int", ["id"], max_change_sets=2)
    expected_states = [{}]
    for batch in range(1, 7):
        upserts = spark.range(batch, batch + 3).selectExpr("id", f"{batch} AS batch")
        table.merge(10 * batch, upserts, deletes=spark.range(batch - 2, batch - 1))
        table.merge(10 * batch, upserts.selectExpr("id", "-1 AS batch"))
        expected_states.append(
            expected_states[-1] | dict.fromkeys(range(batch, batch + 3), batch)
        )
        expected_states[-1].pop(batch - 2, None)
        assert_rows(table.read(), list(expected_states[-1].items()))
    assert_rows(table.read(before=40), list(expected_states[3].items()))
    assert table.read(before=10).isEmpty()
    assert_rows(table.read(matching=spark.range(4, 7)), [(5, 5), (6, 6)])
    required_files = [*table.read().inputFiles(), *table.read(before=60).inputFiles()]
    superseded = table.superseded_paths()
    assert superseded and not any(
        f"{path}/" in file for path in superseded for file in required_files
    )
    with pytest.raises(ValueError, match="Batch 15"):
        table.merge(15, table.read())


def _get_bucket_dirs(files):
    return {Path(file).parent.name for file in files}


def test_single_key_batch_reads_and_rewrites_only_its_bucket(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(
        Folder(spark, str(tmp_path)), "id bigint, n int", ["id"], max_change_sets=1
    )
    table.merge(0, spark.range(200).selectExpr("id", "0 AS n"))
    initial_files = set(tmp_path.rglob("*.parquet"))
    key_df = spark.range(7, 8)
    for batch in (1, 2):
        table.merge(
            batch, key_df.selectExpr("id", f"{batch} AS n"), note={"through": batch}
        )
    new_files = set(tmp_path.rglob("*.parquet")) - initial_files
    assert (
        len(_get_bucket_dirs(initial_files)) == 8
        and len(_get_bucket_dirs(new_files)) == 1
    )
    assert any("compacted" in str(path) for path in new_files)

    monkeypatch.delattr(Folder, "glob")
    matched = table.read(matching=key_df.selectExpr("int(id) AS id"))
    assert_rows(matched, [(7, 2)])
    assert _get_bucket_dirs(matched.inputFiles()) == _get_bucket_dirs(new_files)
    assert table.read().count() == 200 and table.note() == {"through": 2}


def test_bucket_count_increases_as_table_grows(spark, tmp_path):
    table = KeyedTable(
        Folder(spark, str(tmp_path)), "id bigint", ["id"], bucket_bytes=4000
    )
    table.merge(0, spark.range(10))
    table.merge(1, spark.range(5, 10_000), deletes=spark.range(2))
    assert (
        len(_get_bucket_dirs(table.read().inputFiles())) == 32
        and table.read().count() == 9998
    )
    assert_rows(table.read(matching=spark.range(4)), [(2,), (3,)])
    assert_rows(table.read(before=1, matching=spark.range(2)), [(0,), (1,)])


def test_uncommitted_merge_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(Folder(spark, str(tmp_path)), "id bigint", ["id"])
    table.merge(0, spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "publish")
        table.merge(1, spark.range(5))
    assert_rows(table.read(), [(0,)])
    table.merge(1, spark.range(2))
    assert_rows(table.read(), [(0,), (1,)])


def test_staged_tables_use_session_checkpoint_dir(spark):
    files = stage_as_table(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_output_folder_never_falls_back_to_local_path_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_output_folder(SimpleNamespace(conf={}, sparkContext=context))
