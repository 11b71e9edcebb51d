-- Every choice of every customfields record.
SELECT * EXCLUDE (choice), coalesce(choice ->> 'id', choice ->> 'value') AS option_key,
       coalesce(nullif(choice ->> 'label', ''), nullif(choice ->> 'name', ''), nullif(choice ->> 'value', '')) AS label,
       CASE lower(choice ->> 'color') WHEN '#4461d7' THEN 'blue' WHEN '#4ecd97' THEN 'green' WHEN '#bba1ff' THEN 'purple'
            WHEN '#ffc63c' THEN 'yellow' ELSE nullif(choice ->> 'color', '') END AS color
FROM (SELECT * EXCLUDE (choices), generate_subscripts(choices, 1) AS place, unnest(choices) AS choice FROM ${field_definitions})
WHERE json_type(choice) = 'OBJECT'
