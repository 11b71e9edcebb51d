-- Every live projects record, typed, with what decides its task scope.
WITH raw AS (
    SELECT page_seq, position, from_json(record, '{
        "id": "BIGINT", "name": "VARCHAR", "description": "VARCHAR", "status": "VARCHAR", "subStatus": "VARCHAR",
        "categoryId": "BIGINT", "category": {"id": "BIGINT"}, "companyId": "BIGINT", "company": {"id": "BIGINT"},
        "projectOwnerId": "BIGINT", "ownerId": "BIGINT", "isBillable": "BOOLEAN", "startAt": "VARCHAR",
        "startDate": "VARCHAR", "endAt": "VARCHAR", "endDate": "VARCHAR", "health": "VARCHAR", "tagIds": ["BIGINT"],
        "createdAt": "VARCHAR", "createdBy": "BIGINT", "updatedAt": "VARCHAR", "updatedBy": "BIGINT",
        "completedAt": "VARCHAR", "completedBy": "BIGINT", "archivedAt": "VARCHAR", "deletedAt": "VARCHAR"}') AS r
    FROM ${landed_records} WHERE source_table = 'entity_pages' AND endpoint = 'projects'
), parsed AS (
    SELECT *,
           [CASE WHEN t >= '1900' THEN try_cast(left(t, 10) AS DATE) END FOR t IN [
               coalesce(nullif(r.startAt, ''), r.startDate), coalesce(nullif(r.endAt, ''), r.endDate), r.archivedAt]] AS days,
           [CASE WHEN t >= '1900' THEN try_cast(t AS TIMESTAMPTZ) END FOR t IN [
               r.createdAt, r.updatedAt, r.completedAt, r.archivedAt]] AS instants
    FROM raw
    WHERE r.id IS NOT NULL AND r.status IS DISTINCT FROM 'deleted' AND coalesce(r.deletedAt, '') = ''
)
SELECT r.id AS project_id, r.name AS name, r.description AS description, r.status AS status, r.subStatus AS sub_status,
       coalesce(nullif(r.categoryId, 0), nullif(r.category.id, 0)) AS category_id,
       coalesce(nullif(r.companyId, 0), nullif(r.company.id, 0)) AS company_id,
       coalesce(nullif(r.projectOwnerId, 0), nullif(r.ownerId, 0)) AS owner_id,
       r.isBillable AS is_billable, days[1] AS start_date, days[2] AS end_date, r.health AS health,
       coalesce(r.tagIds, []) AS tag_ids, instants[1] AS created_at, r.createdBy AS created_by,
       instants[2] AS updated_at, r.updatedBy AS updated_by, instants[3] AS completed_at, r.completedBy AS completed_by,
       instants[4] AS archived_at, days[3] AS archived_on, coalesce(r.archivedAt, '') AS archive_text,
       coalesce(lower(regexp_replace(r.status, '^[\s\x0B\x85\pZ]+|[\s\x0B\x85\pZ]+$', '', 'g')), '') AS plain_status,
       coalesce(archived_on >= DATE '2026-01-01', plain_status = 'active') AS in_scope, page_seq, position
FROM parsed
