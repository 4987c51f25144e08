-- uses: flatten_logs
SELECT * EXCLUDE (
    timestamp, received_at, resource_type, configuration_name, project_id, location, service_name, revision_name
)
FROM flatten_logs
