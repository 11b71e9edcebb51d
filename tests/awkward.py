"""Generate small tables in which nearly every value is an edge case. All data is synthetic,
and the malformed JSON and CSV are intentional."""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.support import make_page, write_tables

MISSING = object()
LARGE_ID_BASE = 2**40

USERS = [1, 2, 3, 4, 5, 6, LARGE_ID_BASE + 7]
PROJECTS = [9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 100, 101, LARGE_ID_BASE + 19]
TASKS = [7001, *range(200, 260), LARGE_ID_BASE + 20]
CATEGORIES = [
    "Books Maintenance",
    "Monthly Close",
    "Monthly Close",
    "Non-Monthly",
    "Payroll",
    "payroll",
    "Functional",
    "",
    None,
]
NAMES = ["Ann", "ann", "Åsa", "Zoë 𝒵", "ﬀ", " padded\u2003", "\u00a0", "", None]
GROUPS = [
    "Ledger Work",
    "Cash & Billing",
    "People Ops",
    "Planning",
    "Assurance",
    "Account Care",
]
TASKLISTS = [
    "Close 2026-08",
    "Close 2026-08",
    "Close 2026-13",
    "Close 2026-08\n",
    "HR Advisory",
    None,
]
ACTIVITIES = [f"Work {index}" for index in range(6)]
DAYS = [
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(2026, 3, 8),
    date(2026, 3, 31),
    date(2026, 5, 2),
    date(2026, 6, 27),
    date(2026, 6, 28),
    date(2026, 6, 30),
    date(2026, 7, 1),
    date(2026, 8, 31),
    date(2026, 9, 1),
    date(2026, 9, 30),
    *(date(2026, 10, day) for day in (1, 10, 11, 12, 13, 14, 15, 17, 31)),
    date(2026, 11, 1),
    date(2027, 1, 3),
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>",
    '{"timelogs":[{"id":1},',
    '{"tasks":[{"id":1}]} trailing',
    "{'a':1}",
    "{}{}",
]
PULLS = [
    (1, "backfill", date(2025, 12, 1), date(2026, 1, 1)),
    (2, "backfill", date(2026, 3, 1), date(2026, 4, 1)),
    (3, "rolling", date(2026, 8, 1), date(2026, 10, 1)),
    (4, "backfill", date(2026, 3, 1), date(2026, 4, 1)),
    (5, "rolling", date(2026, 9, 1), date(2026, 11, 1)),
    (6, "backfill", date(2026, 10, 11), date(2026, 10, 14)),
    (7, "backfill", date(2026, 5, 1), date(2026, 6, 1)),
]


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    generator = _EdgeCaseGenerator(random.Random(seed))
    return write_tables(output_dir, **generator.stored(), **generator.landed())


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.dice = rng
        self.page_seq = 0

    def one(self, *choices):
        return self.dice.choice(choices)

    def some(self, *choices) -> list:
        return self.dice.choices(choices, k=self.dice.randint(0, 3))

    def flag(self):
        return self.one(True, True, False, None)

    def day(self):
        return self.one(*DAYS, None)

    def instant(self, *extra_choices):
        day = self.one(*DAYS)
        midnight = datetime(day.year, day.month, day.day, tzinfo=UTC)
        return self.one(
            midnight + timedelta(hours=self.one(0, 3, 6.5, 23)), *extra_choices
        )

    def user(self):
        return self.one(*USERS, 99, None)

    def stored(self) -> dict:
        sync_times = [
            datetime(2026, 10, 14, 8, 30, second, tzinfo=UTC) for second in (0, 1, 59)
        ]
        projects = [
            self.project(project_id) | {"synced_at": self.one(*sync_times)}
            for project_id in PROJECTS
        ]
        timelogs = [
            self.entry() | {"synced_at": self.one(*sync_times)} for _ in range(400)
        ]
        return {
            "projects": projects + projects[:3],
            "tasks": [self.task(task_id) for task_id in TASKS],
            "people": [self.person(user_id) for user_id in USERS],
            "timelogs": timelogs + timelogs[:20],
            "user_minimums": [
                {"user_id": self.user(), "as_of": self.day()}
                | {
                    name: self.one(0.0, 7.5, 32.0, None)
                    for name in ("pto_day", "min_bill", "min_value")
                }
                for _ in range(12)
            ],
            "activity_groups": [
                {
                    "activity": name,
                    "activity_group": group,
                    "ag_sort": index,
                    "activity_sort": index,
                    "color": "blue",
                }
                for index, (name, group) in enumerate(zip(ACTIVITIES, GROUPS))
            ],
        }

    def project(self, project_id: int) -> dict:
        return {
            "project_id": project_id,
            "name": self.one(*NAMES),
            "status": self.one("active", " ", None),
            "category_name": self.one(*CATEGORIES),
            "company_id": self.one(501, 502, 503, None),
            "client_name": self.one("Acme", "Acme", "acme", "", None),
            "owner_id": self.user(),
            "is_billable": self.flag(),
            "start_date": self.one(self.day(), None),
            "end_date": self.one(self.day(), None),
            "budget_capacity": self.one(0.0, -5.0, 20.0, 1000.0, None),
            "budget_used": self.one(0.0, 0.23, 1000.5, None),
            "budget_type": self.one("FINANCIAL", "FINANCIAL", "TIME", "", None),
            "created_by": self.user(),
            "completed_by": self.user(),
            "updated_at": self.instant(None),
            "completed_at": self.instant(None, None),
            "archived_at": self.instant(None, None, None),
        }

    def task(self, task_id: int) -> dict:
        return {
            "task_id": task_id,
            "project_id": self.one(*PROJECTS[:6], 77, None),
            "tasklist_id": self.one(1, 1, 1, None),
            "tasklist_name": self.one(*TASKLISTS),
            "parent_task_id": self.one(
                self.one(*TASKS), task_id - 1, task_id, 88, None, None
            ),
            "sequence_id": self.one(4, None),
            "name": self.one(*NAMES),
            "description": self.one(*NAMES),
            "status": self.one("completed", "Completed", "new", None),
            "estimate_minutes": self.one(0, -30, 16, 400, None),
            "due_date": self.day(),
            "assignee_user_ids": self.some(*USERS, 99),
            "activity": self.one(*ACTIVITIES[:3], "Other", "", *[None] * 6),
            "updated_at": self.instant(None),
            "is_deleted": self.one(True, False, False, False, None),
        }

    def person(self, user_id: int) -> dict:
        return {
            "user_id": user_id,
            "first_name": self.one(*NAMES),
            "full_name": self.one(*NAMES),
            "email": self.one("a@x.test", None),
            "is_deleted": self.one(True, False, False, None),
            "user_rate": self.one(0.0, 100.0, 100.1, None),
        }

    def entry(self) -> dict:
        minutes = self.one(0, -15, 3, 49, 120, 121, 1440, None)
        return {
            "timelog_id": self.dice.randint(1, 300),
            "task_id": self.one(*TASKS[:25], 7001, 88, None, None),
            "project_id": self.one(*PROJECTS, 77, None),
            "user_id": self.user(),
            "logged_by_user_id": self.user(),
            "edited_by_user_id": self.user(),
            "log_date": self.one(*DAYS),
            "minutes": minutes,
            "hours": self.one(
                None if minutes is None else round(minutes / 60, 4), 2.0, None
            ),
            "is_billable": self.flag(),
            "billable_rate": self.one(0.0, 100.0, 100.1, 5005.0, None),
            "cost_rate": self.one(40.5, None),
            "created_at": self.instant(None),
            "updated_at": self.instant(None),
            "tag_ids": self.some(9037, 5),
            "is_out_of_scope": self.flag(),
            "logged_at": self.instant(None),
        }

    def landed(self) -> dict:
        timelog_pages = [
            page
            | {
                "pull_id": pull_id,
                "pull_mode": mode,
                "window_start": start,
                "window_end": end,
            }
            for pull_id, mode, start, end in PULLS
            for page in self.request(
                "timelogs", self.time_record, 0 if pull_id == 7 else 25
            )
        ]
        return {
            "timelog_pages": timelog_pages,
            "task_pages": self.request(
                "tasks", self.task_record, 60, with_sideload=self.dice.random() < 0.7
            ),
            "entity_pages": [
                *self.request("projects", self.project_record, 10),
                *self.request("budgets", self.budget_record, 15),
                *self.request("companies", self.named_record, 3, "Companies"),
                *self.request("people", self.person_record, 5),
            ],
            "lookup_pages": [
                *self.request(
                    "projectcategories", self.named_record, 3, "projectCategories"
                ),
                *self.request("customfields", self.field_record, 3),
            ],
            "task_field_replies": [
                {
                    "task_id": task_id,
                    "body": self.one(*[self.reply()] * 30, *MALFORMED_BODIES),
                }
                for task_id in TASKS
            ],
            "reference_files": [
                {"file_name": f"v{version:02}.csv", "content": self.lookup_file()}
                for version in range(25)
            ],
        }

    def request(
        self,
        endpoint: str,
        make_record,
        page_size: int,
        alternate_key: str | None = None,
        with_sideload: bool = False,
    ) -> list[dict]:
        request_id, pages = self.page_seq, []
        for page_no in (1, 2, self.one(2, 3), self.one(3, 5), 2):
            self.page_seq += self.one(1, 700, LARGE_ID_BASE)
            meta = self.sparse(
                {"count": self.one(page_size, None), "hasMore": self.flag()}
            )
            sideload = [self.field_entry() for _ in range(30)]
            sideload_by_id = {
                str(1000 - index): entry for index, entry in enumerate(sideload)
            }
            included = {
                "customfieldTasks": (
                    self.one(sideload, sideload_by_id, None) if with_sideload else None
                )
            }
            key = self.one(
                *[endpoint] * 6, *[alternate_key or endpoint] * 3, endpoint.upper()
            )
            payload = json.dumps(
                {
                    key: [make_record() for _ in range(page_size)],
                    "included": included,
                    "meta": {"page": meta},
                }
            )
            body = self.one(*[payload] * 50, payload[:-1], *MALFORMED_BODIES)
            pages.append(
                make_page(
                    self.page_seq,
                    endpoint,
                    body,
                    request_id=request_id,
                    page_no=page_no,
                )
            )
        self.dice.shuffle(pages)
        return pages

    def sparse(self, record: dict) -> dict:
        return {
            key: value
            for key, value in record.items()
            if value is not MISSING and self.dice.random() < 0.93
        }

    def either(self, *values):
        return self.one(*values, 0, None, MISSING)

    def link(self, *ids):
        return self.one({"id": self.one(*ids, 0, None), "type": "x"}, {}, None, MISSING)

    def stamp(self):
        valid_ts = self.instant().strftime("%Y-%m-%dT%H:%M:%SZ")
        return self.one(
            *[valid_ts] * 12,
            valid_ts[:10],
            "2026-02-30T00:00:00Z",
            "0001-01-01T00:00:00Z",
            "soon",
            "",
            None,
        )

    def cents(self):
        return self.one(
            12345, 0, 99.5, 1e21, "4500", "-12.50", "1e3", "NaN", "n/a", "", None
        )

    def time_record(self) -> dict:
        return self.sparse(
            {
                "id": self.one(*[self.dice.randint(0, 300)] * 9, None),
                "taskId": self.either(*TASKS[:3]),
                "task": self.link(201),
                "projectId": self.either(*PROJECTS),
                "project": self.link(10),
                "userId": self.either(*USERS),
                "user": self.link(2),
                "loggedByUserId": self.either(1),
                "loggedBy": self.either(2),
                "editedByUserId": self.either(3),
                "updatedBy": self.either(4, {"id": 5}, {"id": 0}, {}),
                "timeLogged": self.stamp(),
                "minutes": self.either(1, 49),
                "isBillable": self.flag(),
                "billable": self.flag(),
                "billableRate": self.either(100, 100.1),
                "costRate": self.either(4),
                "description": self.one(*NAMES),
                "isLocked": self.flag(),
                "createdAt": self.stamp(),
                "dateCreated": self.stamp(),
                "updatedAt": self.stamp(),
                "dateEdited": self.stamp(),
                "tagIds": self.one(self.some(9037, "9037", 5, None), None),
                "tags": self.one(
                    [{"id": tag} for tag in self.some(9037, 6, None)], None
                ),
                "deleted": self.one(*[False] * 9, True, None),
                "deletedAt": self.one(*[""] * 9, "x", None),
            }
        )

    def task_record(self) -> dict:
        meta = self.sparse(
            {"projectId": self.either(*PROJECTS), "name": self.one(*NAMES)}
        )
        return self.sparse(
            {
                "id": self.one(*TASKS, None),
                "tasklist": self.one(
                    self.sparse({"id": self.one(1, 0), "meta": meta}), None
                ),
                "projectId": self.either(*PROJECTS),
                "project": self.link(*PROJECTS),
                "tasklistId": self.either(2),
                "parentTaskId": self.either(200),
                "sequenceId": self.either(3),
                "sequence": self.link(4),
                "name": self.one(*NAMES),
                "status": self.one("new", None),
                "progress": self.either(50),
                "estimateMinutes": self.either(30),
                "startDate": self.stamp(),
                "dueDate": self.stamp(),
                "assigneeUserIds": self.one(self.some(*USERS), None),
                "tagIds": self.one(self.some(2, 1), None),
                "isPrivate": self.flag(),
                "isArchived": self.flag(),
                "createdAt": self.stamp(),
                "createdByUserId": self.either(1),
                "createdBy": self.either(2),
                "updatedAt": self.stamp(),
                "dateUpdated": self.stamp(),
                "updatedBy": self.either(3),
                "deletedAt": self.one("", "x", None),
            }
        )

    def project_record(self) -> dict:
        return self.sparse(
            {
                "id": self.one(*PROJECTS, None),
                "name": self.one(*NAMES),
                "Name": "another key",
                "status": self.one(
                    "active",
                    "active",
                    "\u2003ACTIVE\n",
                    "inactive",
                    "deleted",
                    "Deleted",
                    " ",
                    None,
                ),
                "categoryId": self.either(1, 2, 9),
                "category": self.link(3),
                "companyId": self.either(1, 9),
                "company": self.link(2),
                "projectOwnerId": self.either(1),
                "ownerId": self.either(2),
                "startAt": self.stamp(),
                "startDate": self.stamp(),
                "endAt": self.stamp(),
                "endDate": self.stamp(),
                "tagIds": self.one(self.some(2, 1), None),
                "createdAt": self.stamp(),
                "createdBy": self.either(1),
                "completedAt": self.stamp(),
                "archivedAt": self.one(self.stamp(), None),
                "deletedAt": self.one(*[""] * 5, "x", None),
            }
        )

    def budget_record(self) -> dict:
        return self.sparse(
            {
                "id": self.dice.randint(1, 99),
                "projectId": self.either(*PROJECTS[:5]),
                "project": self.link(10, 77),
                "status": self.one("ACTIVE", "active", "CLOSED", None),
                "startDate": self.one(self.stamp(), "2026-03-08T00:00:00Z"),
                "type": self.one("FINANCIAL", "FINANCIAL", "TIME", None),
                "capacity": self.cents(),
                "capacityUsed": self.cents(),
            }
        )

    def person_record(self) -> dict:
        return self.sparse(
            {
                "id": self.one(*USERS, None),
                "firstName": self.one(*NAMES),
                "lastName": self.one(*NAMES),
                "type": "account",
                "companyId": self.either(501),
                "company": self.link(502),
                "deleted": self.flag(),
                "lastLogin": self.stamp(),
                "userCost": self.cents(),
                "userRate": self.cents(),
            }
        )

    def named_record(self) -> dict:
        return self.sparse({"id": self.one(0, 1, 2, 3, None), "name": self.one(*NAMES)})

    def field_record(self) -> dict:
        choices = [
            self.one(self.choice(), self.choice(), "stray", '{"id":"text"}')
            for _ in range(12)
        ]
        options = self.one(
            choices, {"choices": choices}, {"choices": choices}, {}, None
        )
        name = self.one("\N{NO-BREAK SPACE}ACTIVITY ", "Size", None)
        return self.sparse(
            {"id": self.one(811, 812, None), "name": name, "options": options}
        )

    def choice(self) -> dict:
        label_values = [*ACTIVITIES[:3], "Other", "", None]
        color = self.one("#4461D7", "#4ecd97", "#123ABC", "", None)
        labels = {key: self.one(*label_values) for key in ("label", "name", "value")}
        return self.sparse(
            {"id": self.one("a", "b", "", None), "color": color, **labels}
        )

    def field_entry(self) -> dict:
        value = self.one(
            "a",
            "b",
            "",
            "Other",
            "free text",
            '{"label":"only text"}',
            None,
            self.choice(),
        )
        return self.sparse(
            {
                "customfield": self.link(811, 812),
                "customfieldId": self.one(811, 812, None),
                "taskId": self.one(*TASKS[:20], None),
                "task": self.link(*TASKS),
                "value": value,
            }
        )

    def reply(self) -> str:
        entries = [self.field_entry() for _ in range(self.dice.randint(0, 4))]
        return json.dumps(self.sparse({"customfieldTasks": entries}))

    def lookup_file(self) -> str:
        header = "activity_group,ag_sort,activity,activity_sort,color"
        valid_rows = [
            "A,1,x,10,blue",
            ' A ,+01,"y, ""z""",11,green,extra',
            "B,2,w,-3,yellow",
            "\u2003,,,,,note",
            "",
            "B,2,X,12,purple",
        ]
        invalid_rows = [
            "A,2,v,13,blue",
            "C,1,u,14,blue",
            "A,1,x,010,blue",
            "A,one,t,1.5,Blue",
            "A,1",
            "A,1,,15,",
        ]
        lines = [
            self.one(
                *[header] * 8, f"\ufeff {header} ", header + ",", header.upper(), ""
            ),
            *self.dice.sample(valid_rows, self.dice.randint(0, 6)),
            *self.dice.sample(invalid_rows, self.one(0, 0, 1, 3)),
        ]
        return self.one("\n", "\r\n").join(lines) + self.one("", "\n")
