-- uses: flatten_logs
SELECT * FROM flatten_logs
