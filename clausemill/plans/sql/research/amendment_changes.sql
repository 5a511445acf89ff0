-- uses: contract_parents, records
SELECT child.folder_cik, child.filing_id, child.file_name,
       lower(regexp_replace(sentence, '{space}+', ' ', 'g')) AS clause,
       parent_contract_id,
       CASE WHEN bool_and(records.contract_id = child.contract_id) THEN 'new'
            WHEN bool_and(records.contract_id = parent_contract_id) THEN 'omitted' ELSE 'repeated' END AS status
FROM contract_parents AS child
JOIN records ON records.folder_cik = child.folder_cik AND records.contract_id IN (child.contract_id, parent_contract_id)
WHERE parent_contract_id IS NOT NULL
GROUP BY ALL
