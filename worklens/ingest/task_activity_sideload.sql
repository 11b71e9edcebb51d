WITH sideloads AS (
    SELECT page_seq,
           CASE json_type(doc, '$.included.customfieldTasks')
                WHEN 'ARRAY' THEN json_extract(doc, '$.included.customfieldTasks[*]')
                WHEN 'OBJECT' THEN json_extract(doc, '$.included.customfieldTasks.*') END AS entries
    FROM ${landed_pages} WHERE source_table = 'task_pages'
), entries AS (
    SELECT page_seq, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry FROM sideloads
), last AS (
    SELECT coalesce(entry ->> 'taskId', entry ->> '$.task.id')::BIGINT AS task_id, entry,
           count(*) OVER (PARTITION BY task_id) AS entry_count
    FROM entries
    WHERE coalesce(entry ->> '$.customfield.id', entry ->> 'customfieldId')::BIGINT
              IN (SELECT field_id FROM ${field_definitions} WHERE defines_activity)
      AND task_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY page_seq DESC, place DESC) = 1
)
SELECT task_id,
       CASE WHEN json_type(entry, '$.value') = 'OBJECT' THEN coalesce(nullif(entry ->> '$.value.label', ''),
                 nullif(entry ->> '$.value.name', ''), nullif(entry ->> '$.value.value', ''))
            WHEN o.option_key IS NOT NULL THEN o.label
            ELSE entry ->> 'value' END AS activity,
       entry_count
FROM last LEFT JOIN ${custom_field_options} o ON o.is_activity_field AND o.option_key = (entry ->> 'value')
