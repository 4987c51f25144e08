-- uses: report_in_target_form, target_rows
WITH fresh AS (SELECT * FROM report_in_target_form WHERE load_date BETWEEN DATE '2024-01-08' AND DATE '2024-01-25')
SELECT * FROM fresh
UNION ALL
SELECT * FROM target_rows ANTI JOIN fresh USING (load_date)
