-- uses: delivered_entries
SELECT row_id, resource_type, configuration_name, project_id, location, service_name, revision_name
FROM delivered_entries
