-- uses: report_in_target_form, target_rows
SELECT *, 'updated' AS action FROM report_in_target_form SEMI JOIN target_rows USING (load_date, sessionid)
UNION ALL
SELECT *, 'inserted' FROM report_in_target_form ANTI JOIN target_rows USING (load_date, sessionid)
UNION ALL
SELECT *, 'kept' FROM target_rows ANTI JOIN report_in_target_form USING (load_date, sessionid)
