-- uses: pick_envelope, envelope_filers
SELECT folder_cik, envelope_path, cik AS header_cik, company_name AS header_name
FROM pick_envelope LEFT JOIN envelope_filers ON path = envelope_path
QUALIFY row_number() OVER (PARTITION BY folder_cik ORDER BY cik IS DISTINCT FROM ltrim(folder_cik, '0'), filer_no) = 1
