WITH replies AS (
    SELECT task_id, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM task_field_replies
), entries AS (
    SELECT task_id, generate_subscripts(list, 1) AS place, unnest(list) AS entry
    FROM (SELECT task_id, json_extract(doc, '$.customfieldTasks[*]') AS list FROM replies)
), first AS (
    SELECT task_id, entry FROM entries
    WHERE coalesce(entry ->> '$.customfield.id', entry ->> 'customfieldId')::BIGINT
              IN (SELECT field_id FROM ${field_definitions} WHERE defines_activity)
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY place) = 1
)
SELECT task_id,
       CASE WHEN json_type(entry, '$.value') = 'OBJECT' THEN coalesce(nullif(entry ->> '$.value.label', ''),
                 nullif(entry ->> '$.value.name', ''), nullif(entry ->> '$.value.value', ''))
            WHEN o.option_key IS NOT NULL THEN o.label
            ELSE entry ->> 'value' END AS activity,
       doc IS NULL AS fetch_failed
FROM replies LEFT JOIN first USING (task_id)
LEFT JOIN ${custom_field_options} o ON o.is_activity_field AND o.option_key = (entry ->> 'value')
