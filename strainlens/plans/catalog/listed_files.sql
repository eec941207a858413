SELECT *, string_split(path, '/')[-1] AS file_name, path[:length(path) - length(file_name)] AS folder
FROM file_listing
