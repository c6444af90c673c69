SELECT path, sha256(arg_max(content, file_id)) AS sha256,
       strlen(arg_max(content, file_id)) AS size_bytes
FROM raw_files
WHERE starts_with(path, 'exports/') AND regexp_matches(lower(path), '\.(csv|json|xml)$')
GROUP BY path
