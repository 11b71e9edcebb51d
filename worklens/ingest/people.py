"""Ingest people, including former staff so that historical time entries still resolve to a name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from worklens import schemas
from worklens.functions.payload import (
    cents_to_dollars,
    coalesce_ids,
    is_invalid_amount,
    iso_instant,
)
from worklens.functions.text import first_non_empty, trimmed
from worklens.operators.picks import keep_max_per_key
from worklens.settings import Settings
from worklens.sources.pages import (
    NO_ID,
    REF_TYPE,
    arrival_order,
    filter_live_records,
    read_records,
)
from worklens.sources.tables import Tables

FIELDS = f"""
    id: bigint, firstName: string, lastName: string, email: string, title: string, type: string, isAdmin: boolean,
    companyId: bigint, company: {REF_TYPE}, deleted: boolean, lastLogin: string, timezone: string,
    userCost: variant, userRate: variant, createdAt: string, updatedAt: string
"""


def parse_people(tables: Tables) -> DataFrame:
    """Parse people records into typed columns. Unlike time entry rates, these rates arrive in cents."""
    record = col("record")
    columns = {
        "user_id": record["id"],
        "first_name": record["firstName"],
        "last_name": record["lastName"],
        "full_name": first_non_empty(
            trimmed(concat_ws(" ", record["firstName"], record["lastName"]))
        ),
        "email": record["email"],
        "title": record["title"],
        "user_type": record["type"],
        "is_admin": record["isAdmin"],
        "company_id": coalesce_ids(record["companyId"], record["company"]["id"]),
        "is_deleted": record["deleted"],
        "last_login": iso_instant(record["lastLogin"]),
        "timezone": record["timezone"],
        "user_cost": cents_to_dollars(record["userCost"]),
        "user_rate": cents_to_dollars(record["userRate"]),
        "created_at": iso_instant(record["createdAt"]),
        "updated_at": iso_instant(record["updatedAt"]),
        "has_junk_amount": is_invalid_amount(record["userCost"])
        | is_invalid_amount(record["userRate"]),
    }
    return read_records(
        tables["entity_pages"],
        "people",
        FIELDS,
        columns,
        {NO_ID: record["id"].isNull()},
    )


def build_people_table(people_df: DataFrame, settings: Settings) -> DataFrame:
    """Build the people table from the latest record for each person."""
    latest_df = keep_max_per_key(
        filter_live_records(people_df), ["user_id"], arrival_order()
    )
    return latest_df.withColumn("synced_at", lit(settings.now)).select(
        *schemas.PEOPLE.names
    )
