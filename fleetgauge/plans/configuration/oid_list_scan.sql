WITH lines AS (
    SELECT list_id, generate_subscripts(string_split(content, chr(10)), 1)::INT AS line_no,
           ltrim(unnest(string_split(content, chr(10))), ' ' || chr(9)) AS line
    FROM oid_files
)
SELECT * FROM lines WHERE line != '' AND NOT starts_with(line, '#')
