-- uses: envelope_headers, explode_submissions
SELECT folder_cik, replace(accession, '-', '') AS filing_id,
       translate(printf('%04d-(%s)_%s%s', sequence, doc_type, coalesce(description || '_', ''), original_name),
                 ' /', '__') AS file_name,
       year(filed_date) || 'Q' || quarter(filed_date) AS filing_quarter, encode(body) AS content
FROM explode_submissions JOIN envelope_headers USING (path, folder_cik)
WHERE accession IS NOT NULL AND form_type = '8-K' AND filed_date >= DATE '2004-01-01'
  AND doc_type IS NOT NULL AND sequence IS NOT NULL AND original_name IS NOT NULL AND body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY folder_cik, filing_id, file_name ORDER BY path, position) = 1
