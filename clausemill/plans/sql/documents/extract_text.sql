-- uses: load_documents, without_markup
SELECT folder_cik, filing_id, file_name, regexp_matches(decoded, '(?i)<html>|<\?xml') AS is_markup,
       CASE WHEN is_markup THEN visible ELSE decoded END AS text
FROM load_documents JOIN without_markup USING (decoded)
