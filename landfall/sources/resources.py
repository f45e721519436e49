"""Schema definitions for the resources returned by the workspace list APIs.

A single definition drives parsing, validation and the typed inventory table. Every parsed record
has a ``name`` and ``settings``, an array of its other compared values as strings. This common
schema lets all resources share one scan and one shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from landfall.functions.json import (
    CORRUPT_RECORD_COLUMN,
    parse_array_at_path,
    enum_flag,
    value_or_default,
    optional_field,
    parse_entry,
    struct_type,
    parse_raw_array_at_path,
    bind_value,
)
from landfall.functions.text import base_name

ALWAYS, NEVER = "true", "false"


@dataclass(frozen=True)
class Field:
    """A compared column, read from the field at ``path`` in a parsed ``element``.

    If ``flag_for`` is set, the column indicates whether the field equals that value.
    ``required_if`` and ``read_if`` are SQL predicates on the element. A field that isn't read is
    NULL and never fails validation.
    """

    column: str
    path: str
    type: str = "string"
    flag_for: str | None = None
    required_if: str = ALWAYS
    read_if: str = ALWAYS

    @property
    def text(self) -> str:
        """SQL expression for the column's value as a string."""
        value_sql = optional_field("element", self.path)
        string_sql = (
            enum_flag(value_sql, self.flag_for)
            if self.flag_for
            else f"string({value_sql})"
        )
        return value_or_default(self.read_if, string_sql)

    @property
    def is_missing(self) -> str:
        """SQL predicate that is true if the field is required but absent or JSON null."""
        is_absent = f"{optional_field('element', self.path)} IS NULL"
        return f"({is_absent} AND {self.required_if} AND {self.read_if})"


@dataclass(frozen=True)
class Detail:
    """An optional field excluded from comparisons. Values of the wrong type are treated as absent.

    If ``entry_paths`` is set, the field is an array of objects with strings at those dotted paths.
    """

    column: str
    path: str
    scalar_type: str = "string"
    entry_paths: tuple[str, ...] = ()

    @property
    def _entry_type(self) -> str:
        return struct_type(dict.fromkeys(self.entry_paths, "string"))

    @property
    def type(self) -> str:
        """The field's SQL type."""
        return f"array<{self._entry_type}>" if self.entry_paths else self.scalar_type

    def read_apart(self, element_json: str) -> str:
        """Build SQL to parse the field separately, so a type mismatch can't invalidate its element."""
        if not self.entry_paths:
            return optional_field(
                parse_entry(element_json, {self.path: self.type}), self.path
            )
        entry_sql = value_or_default(
            "startswith(item, '{')", f"from_json(item, '{self._entry_type}')"
        )
        return f"transform({parse_raw_array_at_path(element_json, self.path)}, item -> {entry_sql})"


@dataclass(frozen=True)
class Resource:
    """A resource type returned by a list API. ``envelope`` is the key of the array in a response."""

    kind: str
    envelope: str
    id_path: str
    name_column: str
    fields: tuple[Field, ...]
    details: tuple[Detail, ...] = ()

    @property
    def name(self) -> Field:
        """The compared field that holds the record's name."""
        return next(field for field in self.fields if field.column == self.name_column)

    @property
    def settings(self) -> tuple[Field, ...]:
        """The compared fields other than the name, in the order of a record's ``settings``."""
        return tuple(field for field in self.fields if field.column != self.name_column)

    def entries(self, body_sql: str, details: Sequence[str]) -> str:
        """Build SQL that parses a response's elements into a struct type shared by all resources.

        The struct holds the validation error (``problem``), if any; the id, name and settings; and
        the requested details, which are NULL if this resource lacks them. The array is parsed in a
        single pass if it matches the schema. Otherwise each element is parsed separately, so that
        a malformed one doesn't affect the rest.
        """
        selected_details = [
            detail for detail in self.details if detail.column in details
        ]
        non_string_details = [
            detail for detail in selected_details if detail.type != "string"
        ]
        base_schema = {
            self.id_path: "string",
            **{
                f.path: f.type
                for f in (*self.fields, *selected_details)
                if f not in non_string_details
            },
        }
        full_schema = {
            **base_schema,
            **{d.path: d.type for d in non_string_details},
            CORRUPT_RECORD_COLUMN: "string",
        }
        detail_exprs = {
            d.column: optional_field("element", d.path) for d in selected_details
        }
        single_pass_sql = parse_array_at_path(
            body_sql, self.envelope, struct_type(full_schema)
        )
        raw_array_sql = parse_raw_array_at_path(body_sql, self.envelope)
        element_sql = parse_entry("text", base_schema)
        entry_sql = self._entry(details, detail_exprs)
        if not non_string_details:
            elements_sql = f"coalesce({single_pass_sql}, transform({raw_array_sql}, text -> {element_sql}))"
            return f"transform({elements_sql}, element -> {entry_sql})"
        isolated_exprs = {
            detail.column: detail.read_apart("text") for detail in non_string_details
        }
        fallback_sql = bind_value(
            "element", element_sql, self._entry(details, detail_exprs | isolated_exprs)
        )
        return f"""
            coalesce(transform({single_pass_sql}, element -> {entry_sql}),
                     transform({raw_array_sql}, text -> {fallback_sql}))"""

    def _entry(self, details: Sequence[str], detail_exprs: Mapping[str, str]) -> str:
        """Build SQL for the entry struct of a parsed ``element``, given its detail expressions."""
        field_exprs = {
            "problem": self._problem,
            "record_id": optional_field("element", self.id_path),
            "name": self.name.text,
            "settings": f"CAST(array({', '.join(s.text for s in self.settings)}) AS array<string>)",
            **{name: detail_exprs.get(name, "NULL") for name in details},
        }
        return f"struct({', '.join(f'{sql} AS {name}' for name, sql in field_exprs.items())})"

    @property
    def _problem(self) -> str:
        """SQL for the validation error of a parsed ``element``: MALFORMED, MISSING_FIELD or NULL."""
        # Top-level string fields accept any value, so only other fields can have a type mismatch.
        type_checked_fields = [
            f for f in self.fields if f.type != "string" or "." in f.path
        ]
        is_not_object = f"NOT startswith(element.{CORRUPT_RECORD_COLUMN}, '{{')"
        should_reject = " OR ".join(
            [is_not_object, *dict.fromkeys(f.read_if for f in type_checked_fields)]
        )
        required_fields = [f for f in self.fields if f.required_if != NEVER]
        return f"""
            CASE WHEN element IS NULL OR (element.{CORRUPT_RECORD_COLUMN} IS NOT NULL AND ({should_reject}))
                     THEN 'MALFORMED'
                 WHEN {" OR ".join(f.is_missing for f in required_fields)} THEN 'MISSING_FIELD'
            END"""

    def value(self, column: str, settings_sql: str = "settings") -> str:
        """Build SQL for one compared column of a parsed record, cast to its declared type."""
        if column == self.name_column:
            return "name"
        index = [field.column for field in self.settings].index(column)
        return f"CAST(get({settings_sql}, {index}) AS {self.settings[index].type})"

    @property
    def settings_json(self) -> str:
        """SQL that serializes a record's settings as a JSON object, for tables of mixed resources."""
        pairs = [
            f"'{field.column}', {self.value(field.column)}" for field in self.settings
        ]
        return f"to_json(named_struct({', '.join(pairs)}))"

    def columns(self) -> list[Column]:
        """Return the compared columns of a parsed record, cast to their declared types."""
        derived_columns = (
            [base_name("name").alias("file_name")] if self is OBJECTS else []
        )
        return [
            *derived_columns,
            *(expr(f"{self.value(f.column)} AS {f.column}") for f in self.fields),
        ]


_IS_KEY_VAULT_BACKED = "element.backend_type = 'AZURE_KEYVAULT'"
_IS_SCHEDULED = "element.settings.schedule IS NOT NULL"
_TASK_FIELD_PATHS = (
    "task_key",
    "notebook_task.notebook_path",
    "existing_cluster_id",
    "run_job_task.job_id",
)

SECRET_SCOPES = Resource(
    kind="secret_scopes",
    envelope="scopes",
    id_path="name",
    name_column="name",
    fields=(
        Field("name", "name"),
        Field("platform_scope", "backend_type", flag_for="PLATFORM"),
        Field("azure_keyvault_scope", "backend_type", flag_for="AZURE_KEYVAULT"),
        Field(
            "keyvault_resource_id",
            "keyvault_metadata.resource_id",
            read_if=_IS_KEY_VAULT_BACKED,
        ),
        Field(
            "keyvault_dns_name",
            "keyvault_metadata.dns_name",
            read_if=_IS_KEY_VAULT_BACKED,
        ),
    ),
    details=(Detail("backend_type", "backend_type"),),
)
INSTANCE_POOLS = Resource(
    kind="instance_pools",
    envelope="instance_pools",
    id_path="instance_pool_id",
    name_column="name",
    fields=(
        Field("name", "instance_pool_name"),
        Field("min_idle_instances", "min_idle_instances", "bigint"),
        Field("node_type_id", "node_type_id"),
        Field(
            "autotermination_minutes", "idle_instance_autotermination_minutes", "bigint"
        ),
        Field("instance_availability", "azure_attributes.availability"),
        Field("elastic_disk_enabled", "enable_elastic_disk", "boolean"),
    ),
)
CLUSTERS = Resource(
    kind="clusters",
    envelope="clusters",
    id_path="cluster_id",
    name_column="cluster_name",
    fields=(
        Field("cluster_name", "cluster_name"),
        Field("dbr_version", "spark_version"),
        Field("first_on_demand", "azure_attributes.first_on_demand", "bigint"),
        Field("availability", "azure_attributes.availability"),
        Field("autotermination_minutes", "autotermination_minutes", "bigint"),
        Field("instance_type", "node_type_id"),
    ),
    details=(
        Detail("owner", "creator_user_name"),
        Detail("pool_id", "instance_pool_id"),
        Detail("num_workers", "num_workers", "bigint"),
        Detail("init_scripts", "init_scripts", entry_paths=("destination",)),
    ),
)
JOBS = Resource(
    kind="jobs",
    envelope="jobs",
    id_path="job_id",
    name_column="job_name",
    fields=(
        Field("job_name", "settings.name"),
        Field("job_type", "job_type", required_if=NEVER),
        Field("job_format", "settings.format"),
        Field(
            "cron_schedule",
            "settings.schedule.quartz_cron_expression",
            required_if=_IS_SCHEDULED,
        ),
        Field("timezone", "settings.schedule.timezone_id", required_if=_IS_SCHEDULED),
        Field(
            "timeout_seconds", "settings.timeout_seconds", "bigint", required_if=NEVER
        ),
    ),
    details=(
        Detail("owner", "creator_user_name"),
        Detail("pause_status", "settings.schedule.pause_status"),
        Detail("tasks", "settings.tasks", entry_paths=_TASK_FIELD_PATHS),
    ),
)
GROUPS = Resource(
    kind="groups",
    envelope="Resources",
    id_path="id",
    name_column="displayName",
    fields=(Field("displayName", "displayName"),),
    details=(Detail("members", "members", entry_paths=("value", "type")),),
)
USERS = Resource(
    kind="users",
    envelope="Resources",
    id_path="id",
    name_column="userName",
    fields=(
        Field("displayName", "displayName", required_if=NEVER),
        Field("userName", "userName"),
        Field("active", "active", "boolean"),
    ),
)
OBJECTS = Resource(
    kind="objects",
    envelope="objects",
    id_path="object_id",
    name_column="file_path",
    fields=(Field("file_path", "path"), Field("file_type", "object_type")),
    details=(Detail("size", "size", "bigint"),),
)

# Resources with one listing per workspace; objects have one per directory.
FLAT_RESOURCES = (SECRET_SCOPES, INSTANCE_POOLS, CLUSTERS, JOBS, GROUPS, USERS)
ALL_RESOURCES = (*FLAT_RESOURCES, OBJECTS)
# Resources that get a new id when they are copied to another workspace.
NUMBERED_RESOURCES = (INSTANCE_POOLS, CLUSTERS, JOBS, GROUPS, USERS)
ALL_DETAILS = tuple(
    dict.fromkeys(d.column for resource in ALL_RESOURCES for d in resource.details)
)
