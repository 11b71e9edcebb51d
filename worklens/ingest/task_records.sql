-- Every tasks record, typed, with its outcome in the load.
WITH raw AS (
    SELECT page_seq, position, from_json(record, '{
        "id": "BIGINT", "tasklist": {"id": "BIGINT", "meta": {"projectId": "BIGINT", "name": "VARCHAR"}},
        "projectId": "BIGINT", "project": {"id": "BIGINT"}, "tasklistId": "BIGINT", "parentTaskId": "BIGINT",
        "sequenceId": "BIGINT", "sequence": {"id": "BIGINT"}, "name": "VARCHAR", "description": "VARCHAR",
        "status": "VARCHAR", "priority": "VARCHAR", "progress": "BIGINT", "estimateMinutes": "BIGINT",
        "startDate": "VARCHAR", "dueDate": "VARCHAR", "assigneeUserIds": ["BIGINT"], "tagIds": ["BIGINT"],
        "isPrivate": "BOOLEAN", "isArchived": "BOOLEAN", "createdAt": "VARCHAR", "createdByUserId": "BIGINT",
        "createdBy": "BIGINT", "updatedAt": "VARCHAR", "dateUpdated": "VARCHAR", "updatedBy": "BIGINT",
        "deletedAt": "VARCHAR"}') AS r
    FROM ${landed_records} WHERE source_table = 'task_pages' AND endpoint = 'tasks'
), typed AS (
    SELECT page_seq, position, r.id AS task_id,
           coalesce(nullif(r.tasklist.meta.projectId, 0), nullif(r.projectId, 0), nullif(r.project.id, 0)) AS project_id,
           coalesce(nullif(r.tasklistId, 0), nullif(r.tasklist.id, 0)) AS tasklist_id,
           r.tasklist.meta.name AS tasklist_name, nullif(r.parentTaskId, 0) AS parent_task_id,
           coalesce(nullif(r.sequenceId, 0), nullif(r.sequence.id, 0)) AS sequence_id,
           r.name AS name, r.description AS description, r.status AS status, r.priority AS priority,
           r.progress AS progress_pct, r.estimateMinutes AS estimate_minutes,
           CASE WHEN r.startDate >= '1900' THEN try_cast(left(r.startDate, 10) AS DATE) END AS start_date,
           CASE WHEN r.dueDate >= '1900' THEN try_cast(left(r.dueDate, 10) AS DATE) END AS due_date,
           coalesce(r.assigneeUserIds, []) AS assignee_user_ids, coalesce(r.tagIds, []) AS tag_ids,
           coalesce(r.isPrivate, false) AS is_private, r.isArchived AS is_archived,
           CASE WHEN r.createdAt >= '1900' THEN try_cast(r.createdAt AS TIMESTAMPTZ) END AS created_at,
           coalesce(nullif(r.createdByUserId, 0), nullif(r.createdBy, 0)) AS created_by,
           CASE WHEN coalesce(nullif(r.updatedAt, ''), r.dateUpdated) >= '1900'
                THEN try_cast(coalesce(nullif(r.updatedAt, ''), r.dateUpdated) AS TIMESTAMPTZ) END AS updated_at,
           r.updatedBy AS updated_by, coalesce(r.deletedAt, '') <> '' AS is_deleted
    FROM raw
), scoped AS (
    SELECT *, coalesce(project_id IN (SELECT project_id FROM ${live_projects} WHERE in_scope), false) AS in_scope
    FROM typed
)
SELECT *,
       CASE WHEN task_id IS NULL THEN 'no_id'
            WHEN project_id IS NULL THEN 'no_project_id'
            WHEN NOT in_scope THEN 'out_of_scope'
            WHEN row_number() OVER (PARTITION BY task_id, in_scope ORDER BY page_seq DESC, position DESC) > 1 THEN 'duplicate'
            WHEN is_deleted THEN 'kept_deleted'
            ELSE 'kept' END AS outcome
FROM scoped
