"""Explicit schemas for the warehouse and landing tables. Schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
INSTANT = TimestampType()
IDS = ArrayType(LongType())


def build_schema(*required: str, **columns: DataType) -> StructType:
    """Build a schema with the columns in the given order. Columns named in `required` are non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in columns.items()
        ]
    )


PROJECTS = build_schema(
    "project_id",
    "tag_ids",
    "synced_at",
    project_id=LONG,
    name=TEXT,
    description=TEXT,
    status=TEXT,
    sub_status=TEXT,
    category_id=LONG,
    category_name=TEXT,
    company_id=LONG,
    client_name=TEXT,
    owner_id=LONG,
    is_billable=FLAG,
    start_date=DATE,
    end_date=DATE,
    health=TEXT,
    budget_capacity=DOUBLE,
    budget_used=DOUBLE,
    budget_left=DOUBLE,
    tag_ids=IDS,
    web_link=TEXT,
    created_at=INSTANT,
    created_by=LONG,
    updated_at=INSTANT,
    updated_by=LONG,
    completed_at=INSTANT,
    completed_by=LONG,
    archived_at=INSTANT,
    synced_at=INSTANT,
    budget_type=TEXT,
)

TASKS = build_schema(
    "task_id",
    "assignee_user_ids",
    "tag_ids",
    "synced_at",
    task_id=LONG,
    project_id=LONG,
    tasklist_id=LONG,
    tasklist_name=TEXT,
    parent_task_id=LONG,
    sequence_id=LONG,
    name=TEXT,
    description=TEXT,
    status=TEXT,
    priority=TEXT,
    progress_pct=LONG,
    estimate_minutes=LONG,
    start_date=DATE,
    due_date=DATE,
    assignee_user_ids=IDS,
    tag_ids=IDS,
    is_private=FLAG,
    is_archived=FLAG,
    activity=TEXT,
    web_link=TEXT,
    created_at=INSTANT,
    created_by=LONG,
    updated_at=INSTANT,
    updated_by=LONG,
    synced_at=INSTANT,
    is_deleted=FLAG,
)

PEOPLE = build_schema(
    "user_id",
    "synced_at",
    user_id=LONG,
    first_name=TEXT,
    last_name=TEXT,
    full_name=TEXT,
    email=TEXT,
    title=TEXT,
    user_type=TEXT,
    is_admin=FLAG,
    company_id=LONG,
    is_deleted=FLAG,
    last_login=INSTANT,
    timezone=TEXT,
    user_cost=DOUBLE,
    user_rate=DOUBLE,
    created_at=INSTANT,
    updated_at=INSTANT,
    synced_at=INSTANT,
)

TIMELOGS = build_schema(
    "timelog_id",
    "log_date",
    "synced_at",
    "tag_ids",
    timelog_id=LONG,
    task_id=LONG,
    project_id=LONG,
    user_id=LONG,
    logged_by_user_id=LONG,
    log_date=DATE,
    logged_at=INSTANT,
    minutes=LONG,
    hours=DOUBLE,
    is_billable=FLAG,
    billable_rate=DOUBLE,
    cost_rate=DOUBLE,
    description=TEXT,
    is_locked=FLAG,
    created_at=INSTANT,
    updated_at=INSTANT,
    synced_at=INSTANT,
    tag_ids=IDS,
    is_out_of_scope=FLAG,
    edited_by_user_id=LONG,
)

USER_MINIMUMS = build_schema(
    user_id=LONG,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    as_of=DATE,
    pto_day=DOUBLE,
    min_bill=DOUBLE,
    min_value=DOUBLE,
)

ACTIVITY_GROUPS = build_schema(
    "activity",
    "activity_group",
    "ag_sort",
    "activity_sort",
    "color",
    activity=TEXT,
    activity_group=TEXT,
    ag_sort=LONG,
    activity_sort=LONG,
    color=TEXT,
)

_PAGE_FIELDS = dict(
    page_seq=LONG,
    endpoint=TEXT,
    request_id=LONG,
    page_no=LONG,
    fetched_at=INSTANT,
    body=TEXT,
)
PAGES = build_schema(**_PAGE_FIELDS)
TIMELOG_PAGES = build_schema(
    **_PAGE_FIELDS, pull_id=LONG, pull_mode=TEXT, window_start=DATE, window_end=DATE
)

SYNCED_SCHEMAS = {
    "projects": PROJECTS,
    "tasks": TASKS,
    "people": PEOPLE,
    "timelogs": TIMELOGS,
}
WAREHOUSE_SCHEMAS = {
    **SYNCED_SCHEMAS,
    "user_minimums": USER_MINIMUMS,
    "activity_groups": ACTIVITY_GROUPS,
}
PAGED_SCHEMAS = {
    "timelog_pages": TIMELOG_PAGES,
    "task_pages": PAGES,
    "entity_pages": PAGES,
    "lookup_pages": PAGES,
}
LANDING_SCHEMAS = {
    **PAGED_SCHEMAS,
    "task_pull_pages": build_schema(**_PAGE_FIELDS, pull_id=LONG, run_at=INSTANT),
    "task_field_replies": build_schema(task_id=LONG, fetched_at=INSTANT, body=TEXT),
    "reference_files": build_schema(file_name=TEXT, content=TEXT),
}
ALL_SCHEMAS = WAREHOUSE_SCHEMAS | LANDING_SCHEMAS

# The source always populates these columns, so a missing value means that a field stopped loading.
ALWAYS_POPULATED_COLUMNS = {
    "projects": ("project_id", "name", "status", "web_link", "created_at"),
    "tasks": ("task_id", "project_id", "name", "status", "web_link", "created_at"),
    "people": ("user_id", "full_name"),
    "timelogs": ("timelog_id", "user_id", "project_id", "log_date", "minutes"),
}

# Maps the source system's option colors to the names used in the activity lookup.
COLOR_NAMES = {
    "#4461d7": "blue",
    "#4ecd97": "green",
    "#bba1ff": "purple",
    "#ffc63c": "yellow",
}
