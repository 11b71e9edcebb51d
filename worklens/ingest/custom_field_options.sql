SELECT field_id, field_name,
       field_id IN (SELECT field_id FROM ${field_definitions} WHERE defines_activity) AS is_activity_field,
       option_key, label, color
FROM ${field_choices}
WHERE is_first AND option_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY field_id, option_key ORDER BY place DESC) = 1
