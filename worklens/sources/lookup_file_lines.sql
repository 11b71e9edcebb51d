-- The header (line 1) and the non-blank rows of every lookup file. Quoted line breaks are not covered.
WITH split AS (
    SELECT file_name, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r\n|\n|\r') AS lines
    FROM reference_files
), lines AS (
    SELECT file_name, generate_subscripts(lines, 1) AS line, unnest(lines) AS text FROM split
), cells AS (
    SELECT file_name, line,
           [regexp_replace(
                CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END,
                '^[\s\x0B\x85\pZ]+|[\s\x0B\x85\pZ]+$', '', 'g')
            FOR cell IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS sent
    FROM lines
)
SELECT file_name, line, sent, [coalesce(sent[i], '') FOR i IN range(1, 6)] AS cells
FROM cells
WHERE line = 1 OR array_to_string(sent[1:5], '') <> ''
