SELECT commit_version, max(commit_timestamp) AS committed_at,
       count(*) FILTER (change_type = 'insert') AS inserted_rows,
       count(*) FILTER (change_type = 'update_postimage') AS updated_rows,
       count(*) FILTER (change_type = 'delete') AS deleted_rows,
       count(DISTINCT file_name) FILTER (change_type = 'insert') AS loaded_files,
       commit_version = max(commit_version) OVER () AS is_latest
FROM trip_changes
GROUP BY commit_version
