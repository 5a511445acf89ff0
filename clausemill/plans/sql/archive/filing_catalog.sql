WITH parts AS (
    SELECT folder_cik, filing_id, file_name,
           nullif(regexp_extract(replace(filing_id, '-', ''), '^[0-9]{18}$'), '') AS digits,
           nullif(upper(regexp_extract(file_name, '^[0-9]{4}-\(([^)]+)\)', 1)), '') AS doc_type
    FROM attachments
)
SELECT folder_cik, filing_id, file_name,
       digits[1:10] || '-' || digits[11:12] || '-' || digits[13:18] AS accession,
       2000 + digits[11:12]::INT AS filing_year, digits[13:18]::INT AS filing_serial,
       CASE WHEN doc_type IS NOT NULL THEN file_name[1:4]::INT END AS sequence, doc_type,
       try_cast(regexp_extract(doc_type, '^EX-([0-9]{1,4})(?:[^0-9]|$)', 1) AS INT) AS exhibit_no,
       coalesce(exhibit_no = 10, false) AS is_material_contract,
       CASE WHEN contains(file_name, '.') THEN lower(string_split(file_name, '.')[-1]) END AS file_format
FROM parts
