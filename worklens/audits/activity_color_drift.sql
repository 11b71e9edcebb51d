SELECT g.activity, arg_max(c.color, c.place) AS source_color, g.color AS reference_color
FROM activity_groups g JOIN ${field_choices} c ON c.label = g.activity
WHERE c.defines_activity AND c.color IS NOT NULL
GROUP BY g.activity, g.color HAVING source_color <> reference_color
