SELECT folder_cik, filing_id, file_name,
       CASE WHEN contains(upper(file_name), '(8-K)') THEN 'main_form'
            WHEN replace(left(file_name, -4), '-', '') = replace(filing_id, '-', '') THEN 'envelope_copy'
            ELSE 'exhibit' END AS role,
       filing_id || '_' || file_name AS contract_id,
       CASE WHEN regexp_full_match(replace(filing_id, '-', ''), '[0-9]{18}')
            THEN 2000 + substr(replace(filing_id, '-', ''), 11, 2)::INT END AS filing_year
FROM attachments
WHERE regexp_full_match(folder_cik, '[0-9]+') AND NOT contains(file_name, '/') AND right(file_name, 4) IN ('.htm', '.txt')
