"""Table definitions for all inputs and outputs. Schemas are always explicit, never inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Sentinel values for unknown fields in the jobs table.
UNSCORED = -1.0
UNKNOWN_COMPENSATION = -1
UNKNOWN_EMPLOYMENT = "IDK"

FULL_TIME = "FT"


@dataclass(frozen=True)
class Table:
    """A table's schema (column name to SQL type), storage layout and constraints.

    `unique` lists unique constraints in addition to the primary `key`. `parents` maps each
    foreign key column to the table whose `id` it references.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    unique: tuple[tuple[str, ...], ...] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    defaults_to_run_time: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, for readers and `createDataFrame`."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type}) AS `{name}`"
                for name, sql_type in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        empty_df = spark.range(0).filter("false")
        return self.conform(
            empty_df.selectExpr(*(f"NULL AS `{name}`" for name in self.columns))
        )


# Store tables.

COMPANIES = Table(
    "companies",
    {
        "id": "bigint",
        "name": "string",
        "type": "string",
        "description": "string",
        "platform": "string",
        "updated_at": "timestamp_ntz",
    },
    key=("id",),
    required=("id", "name", "platform"),
    max_lengths={"name": 255, "type": 100, "platform": 50},
    unique=(("name", "platform"),),
    defaults_to_run_time=("updated_at",),
)
COMPANY_KEY = ["name", "platform"]

JOBS = Table(
    "jobs",
    {
        "id": "bigint",
        "title": "string",
        "employment_type": "string",
        "company_id": "bigint",
        "platform_job_id": "string",
        "location": "string",
        "published_date": "timestamp_ntz",
        "compensation": "int",
        "description_path": "string",
        "url": "string",
        "score": "double",
    },
    key=("id",),
    required=("id", "title", "url"),
    max_lengths={
        "title": 255,
        "employment_type": 50,
        "platform_job_id": 255,
        "location": 255,
        "description_path": 255,
    },
    parents={"company_id": COMPANIES},
    defaults={
        "employment_type": UNKNOWN_EMPLOYMENT,
        "compensation": UNKNOWN_COMPENSATION,
        "score": UNSCORED,
    },
    defaults_to_run_time=("published_date",),
)
JOB_KEY = ["company_id", "platform_job_id"]

APPLICATIONS = Table(
    "applications",
    {
        "id": "bigint",
        "job_id": "bigint",
        "status": "string",
        "applied_date": "timestamp_ntz",
        "notes": "string",
    },
    key=("id",),
    required=("id",),
    max_lengths={"status": 50},
    parents={"job_id": JOBS},
    defaults_to_run_time=("applied_date",),
)

DESCRIPTIONS = Table(
    "job_descriptions",
    {
        "description_path": "string",
        "platform": "string",
        "company_code": "string",
        "platform_job_id": "string",
        "description": "string",
    },
    key=("description_path",),
    partition_by=("platform",),
)

REQUIRED_TABLES = (COMPANIES, JOBS, APPLICATIONS)
CORE_TABLES = (*REQUIRED_TABLES, DESCRIPTIONS)

# Raw inputs produced by crawlers, editors and applicants.

PAYLOADS = Table(
    "board_payloads",
    {
        "fetch_id": "bigint",
        "platform": "string",
        "company_code": "string",
        "fetched_at": "timestamp_ntz",
        "landed_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    key=("fetch_id",),
)

POSTING_PAGES = Table(
    "posting_pages",
    {"url": "string", "fetched_at": "timestamp_ntz", "html": "string"},
    key=("url", "fetched_at"),
)

SEARCH_PAGES = Table(
    "search_pages",
    {
        "search_id": "bigint",
        "page_no": "int",
        "platform": "string",
        "search_role": "string",
        "url_pattern": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    key=("search_id", "page_no"),
)

JOB_CHANGES = Table(
    "job_changes",
    {
        "change_id": "bigint",
        "job_id": "bigint",
        "change_kind": "string",
        "changed_at": "timestamp_ntz",
        "attributes": "string",
    },
    key=("change_id",),
)

COMPANY_LISTS = Table(
    "company_lists", {"list_id": "bigint", "line_no": "int", "line": "string"}
)

OPERATION_LOGS = Table(
    "operation_logs", {"log_id": "bigint", "line_no": "int", "line": "string"}
)

RESUMES = Table(
    "resumes",
    {"resume_id": "bigint", "uploaded_at": "timestamp_ntz", "resume_text": "string"},
)

GAZETTEER = Table("gazetteer", {"location": "string", "country_code": "string"})

# Canonical schema that postings from every platform are normalized to.

POSTINGS = Table(
    "postings",
    {
        "fetch_id": "bigint",
        "posting_no": "int",
        "platform": "string",
        "company_code": "string",
        "fetched_at": "timestamp_ntz",
        "platform_job_id": "string",
        "title": "string",
        "location": "string",
        "employment_type": "string",
        "description": "string",
        "published_date": "timestamp_ntz",
        "compensation": "string",
        "url": "string",
    },
    key=("fetch_id", "posting_no"),
)
