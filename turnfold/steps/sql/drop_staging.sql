-- uses: load_projection
SELECT * FROM load_projection
