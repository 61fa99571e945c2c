SELECT * EXCLUDE (change_type, commit_timestamp)
FROM trip_changes
WHERE change_type = 'insert' AND commit_version = (SELECT max(commit_version) FROM trip_changes)
