-- uses: report_in_target_form
SELECT * FROM report_in_target_form
