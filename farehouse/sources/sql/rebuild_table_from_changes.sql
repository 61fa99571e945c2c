WITH earlier AS (
    SELECT * EXCLUDE (commit_version, commit_timestamp)
    FROM trip_changes
    WHERE commit_version < (SELECT max(commit_version) FROM trip_changes)
)
SELECT * EXCLUDE (change_type) FROM earlier WHERE change_type IN ('insert', 'update_postimage')
EXCEPT ALL
SELECT * EXCLUDE (change_type) FROM earlier WHERE change_type IN ('delete', 'update_preimage')
