-- uses: scan_attachments
SELECT folder_cik, filing_id, file_name, right(file_name, 3) AS file_format,
       count(*) OVER filing - count(*) OVER (PARTITION BY folder_cik, filing_id, right(file_name, 3)) AS n_passed_over
FROM scan_attachments
WHERE role = 'exhibit'
WINDOW filing AS (PARTITION BY folder_cik, filing_id)
QUALIFY right(file_name, 3) = max(right(file_name, 3)) OVER filing
