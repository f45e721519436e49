"""Test data builder for small sets of raw tables. All URLs, names and responses are synthetic."""

import itertools
import json
import os
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

SOURCE_URL = "https://old.example/"
TARGET_URL = "https://new.example/"
START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

ENVELOPES = {
    "secret_scopes": "scopes",
    "instance_pools": "instance_pools",
    "clusters": "clusters",
    "jobs": "jobs",
    "groups": "Resources",
    "users": "Resources",
    "objects": "objects",
}

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us", "UTC")
_RESPONSE_COLUMNS = {
    "response_id": _LONG,
    "workspace": _TEXT,
    "resource": _TEXT,
    "request_path": _TEXT,
    "page": _INT,
    "status": _INT,
    "body": _TEXT,
    "captured_at": _TIME,
}
_TABLE_COLUMNS = {
    "migrations": {
        "migration_id": _LONG,
        "source_workspace": _TEXT,
        "target_workspace": _TEXT,
        "wave": _TEXT,
        "cutover_at": _TIME,
    },
    "listings": _RESPONSE_COLUMNS,
    "relistings": {**_RESPONSE_COLUMNS, "round_no": _INT},
    "folder_relistings": _RESPONSE_COLUMNS,
    "pool_creations": {
        "request_id": _LONG,
        "migration_id": _LONG,
        "source_pool_id": _TEXT,
        "sent_at": _TIME,
        "status": _INT,
        "body": _TEXT,
    },
    "job_reviews": {
        "review_id": _LONG,
        "migration_id": _LONG,
        "source_job_id": _TEXT,
        "target_job_id": _TEXT,
        "same_job": pa.bool_(),
        "reviewed_at": _TIME,
    },
    "table_info": {
        "table_id": _LONG,
        "workspace": _TEXT,
        "catalog_name": _TEXT,
        "database_name": _TEXT,
        "table_name": _TEXT,
        "is_temporary": pa.bool_(),
        "information": _TEXT,
    },
    "table_descriptions": {
        "table_id": _LONG,
        "line_no": _INT,
        "col_name": _TEXT,
        "data_type": _TEXT,
        "col_comment": _TEXT,
    },
    "table_history": {
        "location": _TEXT,
        "version": _LONG,
        "committed_at": _TIME,
        "operation": _TEXT,
        "user_name": _TEXT,
        "job_id": _TEXT,
        "metrics": pa.struct([("num_rows", _LONG), ("num_files", _LONG)]),
        "exported_at": _TIME,
    },
    "commit_logs": {"file_path": _TEXT, "modified_at": _TIME, "content": _TEXT},
}


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_job(name, job_id=None, **settings):
    return {
        "job_id": job_id,
        "settings": {"name": name, "format": "MULTI_TASK", **settings},
    }


def make_schedule(cron, timezone="UTC"):
    return {"quartz_cron_expression": cron, "timezone_id": timezone}


def make_run_job_tasks(*job_ids):
    return [
        {"task_key": f"call {job_id}", "run_job_task": {"job_id": job_id}}
        for job_id in job_ids
    ]


def make_pool(name, pool_id=None, **fields):
    return {
        "instance_pool_id": pool_id,
        "instance_pool_name": name,
        "min_idle_instances": 0,
        "node_type_id": "small",
        "idle_instance_autotermination_minutes": 60,
        "azure_attributes": {"availability": "SPOT", "spot_bid_max_price": -1.0},
        "enable_elastic_disk": True,
        **fields,
    }


def make_cluster(name, cluster_id=None, **fields):
    return {
        "cluster_id": cluster_id,
        "cluster_name": name,
        "spark_version": "rt-1",
        "azure_attributes": {"first_on_demand": 1, "availability": "SPOT"},
        "autotermination_minutes": 60,
        "node_type_id": "small",
        **fields,
    }


def make_user(name, user_id=None, active=True):
    return {"id": user_id, "userName": name, "active": active}


def make_group(name, group_id=None, users=(), groups=()):
    members = [{"value": member_id, "type": "User"} for member_id in users]
    members += [{"value": member_id, "type": "Group"} for member_id in groups]
    return {"id": group_id, "displayName": name, "members": members}


def make_entry(path, entry_type="FILE", **fields):
    return {"path": path, "object_type": entry_type, **fields}


def commit_file_path(location, version):
    return f"{location}/_delta_log/{version:020d}.json"


class Fleet:
    """Buffers raw table rows. Each ``write`` flushes the pending rows to a new file per table."""

    def __init__(self, folder):
        self.folder = folder
        self.rows = defaultdict(list)
        self._numbers = itertools.count(1)

    def add(self, table, **row):
        self.rows[table].append(row)

    def migration(self, source=SOURCE_URL, target=TARGET_URL, migration_id=1, **fields):
        workspaces = {"source_workspace": source, "target_workspace": target}
        self.add("migrations", migration_id=migration_id, **workspaces, **fields)

    def listing(self, workspace, resource, elements, path=None, **fields):
        """Add a response from a list of elements or a raw body. Later calls get later timestamps."""
        sequence_no = next(self._numbers)
        is_list = isinstance(elements, list)
        response = {
            "response_id": sequence_no,
            "workspace": workspace,
            "resource": resource,
            "request_path": path,
            "page": 0,
            "status": 200,
            "body": (
                json.dumps({ENVELOPES[resource]: elements}) if is_list else elements
            ),
            "captured_at": START_TIME + timedelta(seconds=sequence_no),
        }
        self.add(
            "relistings" if fields.get("round_no") else "listings",
            **(response | fields),
        )

    def folder_relisting(self, workspace, elements, path, **fields):
        """Add a response from the second directory crawl."""
        self.listing(workspace, "objects", elements, path, **fields)
        self.rows["folder_relistings"].append(self.rows["listings"].pop())

    def empty_workspace(self, workspace):
        """Add valid, empty listings for all eight checks."""
        for resource in ENVELOPES:
            for path in (
                ("/Users", "/FileStore/scripts") if resource == "objects" else (None,)
            ):
                self.listing(workspace, resource, [], path)

    def table(
        self,
        name,
        workspace=SOURCE_URL,
        columns=(("id", "int"),),
        described=True,
        **properties,
    ):
        """Add a persistent table named ``database.table`` with properties such as ``Provider``."""
        table_id = next(self._numbers)
        database, table = name.split(".")
        self.add(
            "table_info",
            table_id=table_id,
            workspace=workspace,
            catalog_name="hive_metastore",
            database_name=database,
            table_name=table,
            is_temporary=False,
            information="".join(
                f"{key}: {value}\n" for key, value in properties.items()
            ),
        )
        lines = [
            *columns,
            ("", ""),
            ("# Detailed Table Information", ""),
            *properties.items(),
        ]
        for line_no, (key, value) in enumerate(lines if described else ()):
            line = {"line_no": line_no, "col_name": key, "data_type": value}
            self.add("table_descriptions", table_id=table_id, **line)
        return table_id

    def commit(self, location, version, timestamp, **fields):
        row = {
            "location": location,
            "version": version,
            "committed_at": timestamp,
            "exported_at": timestamp,
        }
        self.add("table_history", **(row | fields))

    def write(self):
        sequence_no = next(self._numbers)
        for table, columns in _TABLE_COLUMNS.items():
            folder = self.folder / f"{table}.parquet"
            rows = self.rows.pop(table, [])
            if rows or not folder.exists():
                folder.mkdir(parents=True, exist_ok=True)
                temp_file = folder / ".landing"
                pq.write_table(
                    pa.Table.from_pylist(rows, pa.schema(columns.items())), temp_file
                )
                # Streaming sources need atomic writes and read files in modification time order.
                os.utime(temp_file, (START_TIME.timestamp() + sequence_no,) * 2)
                temp_file.rename(folder / f"part-{sequence_no:06d}.parquet")
        return str(self.folder)
