SELECT *, regexp_replace(string_split(file_path, '/')[-1], '\.txt$', '') AS accession,
       replace(accession, '-', '') AS filing_id
FROM filing_index
