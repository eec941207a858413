-- Every line of every inbox file, numbered from 1.
SELECT path, modified_at, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM inbox_files)
