-- uses: dated_contracts
SELECT child.*, parent.contract_id AS parent_contract_id
FROM dated_contracts AS child
LEFT JOIN dated_contracts AS parent ON parent.folder_cik = child.folder_cik AND parent.effective_on = child.cited_on
QUALIFY row_number() OVER (PARTITION BY child.folder_cik, child.filing_id, child.file_name
                           ORDER BY parent.filing_id, right(parent.file_name, 3), parent.file_name) = 1
