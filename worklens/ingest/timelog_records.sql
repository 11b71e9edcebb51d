-- Every timelogs record, typed, whether live or not.
WITH raw AS (
    SELECT page_seq, position, record, from_json(record, '{
        "id": "BIGINT", "taskId": "BIGINT", "task": {"id": "BIGINT"}, "projectId": "BIGINT", "project": {"id": "BIGINT"},
        "userId": "BIGINT", "user": {"id": "BIGINT"}, "loggedByUserId": "BIGINT", "loggedBy": "BIGINT",
        "editedByUserId": "BIGINT", "timeLogged": "VARCHAR", "minutes": "BIGINT", "isBillable": "BOOLEAN",
        "billable": "BOOLEAN", "billableRate": "DOUBLE", "costRate": "DOUBLE", "description": "VARCHAR",
        "isLocked": "BOOLEAN", "createdAt": "VARCHAR", "dateCreated": "VARCHAR", "updatedAt": "VARCHAR",
        "dateEdited": "VARCHAR", "tagIds": ["BIGINT"], "tags": [{"id": "BIGINT"}], "deleted": "BOOLEAN",
        "deletedAt": "VARCHAR"}') AS r
    FROM ${landed_records} WHERE source_table = 'timelog_pages' AND endpoint = 'timelogs'
), chosen AS (
    SELECT *, coalesce(nullif(r.createdAt, ''), r.dateCreated) AS created,
           coalesce(nullif(r.updatedAt, ''), r.dateEdited) AS updated,
           [tag.id FOR tag IN r.tags] AS linked_tags
    FROM raw
)
SELECT p.pull_id, p.pull_mode, p.window_start, p.window_end, page_seq, position,
       r.id AS timelog_id,
       coalesce(nullif(r.taskId, 0), nullif(r.task.id, 0)) AS task_id,
       coalesce(nullif(r.projectId, 0), nullif(r.project.id, 0)) AS project_id,
       coalesce(nullif(r.userId, 0), nullif(r.user.id, 0)) AS user_id,
       coalesce(nullif(r.loggedByUserId, 0), nullif(r.loggedBy, 0)) AS logged_by_user_id,
       CASE WHEN r.timeLogged >= '1900' THEN try_cast(left(r.timeLogged, 10) AS DATE) END AS log_date,
       CASE WHEN r.timeLogged >= '1900' THEN try_cast(r.timeLogged AS TIMESTAMPTZ) END AS logged_at,
       r.minutes AS minutes,
       round(r.minutes / 60, 4) AS hours,
       coalesce(r.isBillable, r.billable) AS is_billable,
       r.billableRate AS billable_rate,
       r.costRate AS cost_rate,
       r.description AS description,
       r.isLocked AS is_locked,
       CASE WHEN created >= '1900' THEN try_cast(created AS TIMESTAMPTZ) END AS created_at,
       CASE WHEN updated >= '1900' THEN try_cast(updated AS TIMESTAMPTZ) END AS updated_at,
       TIMESTAMPTZ '2026-10-15 02:30:00+00' AS synced_at,
       list_sort(list_distinct(coalesce(r.tagIds, linked_tags, []))) AS tag_ids,
       list_contains(tag_ids, 9037) AS is_out_of_scope,
       nullif(coalesce(r.editedByUserId, try_cast(record ->> '$.updatedBy.id' AS BIGINT),
                       try_cast(record ->> 'updatedBy' AS BIGINT)), 0) AS edited_by_user_id,
       list_contains(list_distinct(list_concat(r.tagIds, linked_tags, [0])), 9037) AS carries_tag,
       coalesce(r.deleted OR r.deletedAt <> '', false) AS is_deleted,
       NOT is_deleted AND timelog_id IS NOT NULL AND log_date IS NOT NULL AS is_live
FROM chosen JOIN timelog_pages p USING (page_seq)
