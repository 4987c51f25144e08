-- uses: load_projection
SELECT * FROM loaded_sessions UNION ALL SELECT * FROM load_projection
