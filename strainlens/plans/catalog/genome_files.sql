-- The files that a mask ending in *.fna can match, with their names before that ending.
SELECT path, folder, file_name[:length(file_name) - 4] AS stem
FROM ${listed_files}
WHERE suffix(file_name, '.fna') AND NOT prefix(file_name, '.')
