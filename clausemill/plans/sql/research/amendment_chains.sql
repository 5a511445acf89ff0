-- uses: contract_parents
WITH RECURSIVE descent AS (
    SELECT *, contract_id AS root_contract_id, 0 AS depth FROM contract_parents WHERE parent_contract_id IS NULL
    UNION ALL
    SELECT child.*, root_contract_id, depth + 1
    FROM contract_parents AS child
    JOIN descent ON child.folder_cik = descent.folder_cik AND child.parent_contract_id = descent.contract_id
)
SELECT folder_cik, filing_id, file_name, effective_on, parent_contract_id, root_contract_id, depth FROM descent
