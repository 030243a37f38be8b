"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Source types that can be losslessly widened to each declared type.
_WIDENABLE_FROM = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
}


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has an incompatible column type."""


@dataclass(frozen=True)
class TableSchema:
    """A table's name, column types and optional columns."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Return exactly the declared columns, with nulls for missing optional ones.

        Raises :class:`SchemaError` if ``df`` is incompatible with the schema.
        """
        if df.dtypes == list(self.columns.items()):
            return df
        actual_types, errors = dict(df.dtypes), []
        for name, dtype in self.columns.items():
            if name not in actual_types:
                if name not in self.optional:
                    errors.append(f"column {name} is missing")
            elif actual_types[name] != dtype and actual_types[
                name
            ] not in _WIDENABLE_FROM.get(dtype, ()):
                errors.append(f"column {name} is {actual_types[name]}, not {dtype}")
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df.selectExpr(
            *(
                (
                    name
                    if actual_types.get(name) == dtype
                    else f"cast({name if name in actual_types else 'null'} AS {dtype}) AS {name}"
                )
                for name, dtype in self.columns.items()
            )
        )


HEADERS_TYPE = "array<struct<header_key:string,header_value:binary>>"

RECORDS = TableSchema(
    "topic_records",
    {
        "topic": "string",
        "partition_no": "int",
        "record_offset": "bigint",
        "record_ts": "timestamp",
        "timestamp_type": "int",
        "record_key": "binary",
        "record_value": "binary",
        "headers": HEADERS_TYPE,
        "appended_at": "timestamp",
        "producer_id": "bigint",
        "txn_id": "bigint",
        "txn_state": "string",
    },
)

PARTITIONS = TableSchema(
    "topic_partitions",
    {"topic": "string", "partition_no": "int", "created_at": "timestamp"},
)

# A registry without history needs only topic names; such rows are treated as always listed.
REGISTRY = TableSchema(
    "topic_registry",
    {
        "entry_id": "bigint",
        "topic_name": "string",
        "added_at": "timestamp",
        "removed_at": "timestamp",
        "owner_team": "string",
    },
    optional=("entry_id", "added_at", "removed_at", "owner_team"),
)

POLLS = TableSchema("registry_polls", {"poll_id": "bigint", "poll_ts": "timestamp"})

COMMITS = TableSchema(
    "group_commits",
    {
        "commit_id": "bigint",
        "group_name": "string",
        "topic": "string",
        "partition_no": "int",
        "committed_offset": "bigint",
        "committed_at": "timestamp",
    },
)

# Start bounds are inclusive, stop bounds are exclusive, and null means unset.
_BOUND_COLUMNS = {
    "start_offset": "bigint",
    "start_time": "timestamp",
    "stop_offset": "bigint",
    "stop_time": "timestamp",
}

DESCRIPTORS = TableSchema(
    "source_descriptors",
    {
        "topic": "string",
        "partition_no": "int",
        **_BOUND_COLUMNS,
        "bootstrap_servers": "array<string>",
    },
    optional=(*_BOUND_COLUMNS, "bootstrap_servers"),
)

# Resolver output: descriptors and the time each became discoverable (null means always).
RESOLVED_PARTITIONS = TableSchema(
    "resolved_partitions",
    {**DESCRIPTORS.columns, "created_at": "timestamp"},
    optional=(*DESCRIPTORS.optional, "created_at"),
)

REPLAY_REQUESTS = TableSchema(
    "replay_requests",
    {
        "request_id": "bigint",
        "topic": "string",
        "partition_no": "int",
        **_BOUND_COLUMNS,
    },
)

_DESCRIPTOR_FIELDS = ",".join(
    f"{name}:{dtype}" for name, dtype in DESCRIPTORS.columns.items()
)

DESCRIPTOR_FEED = TableSchema(
    "descriptor_feed",
    {
        "poll_ts": "timestamp",
        "pair_key": "binary",
        "source_descriptor": f"struct<{_DESCRIPTOR_FIELDS}>",
    },
)

LINKS = TableSchema("topic_links", {"from_topic": "string", "to_topic": "string"})

RULES = TableSchema(
    "topic_rules",
    {
        "rule_id": "bigint",
        "feed_name": "string",
        "name_pattern": "string",
        "effect": "string",
    },
)
