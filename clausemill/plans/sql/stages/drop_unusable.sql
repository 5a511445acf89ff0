-- uses: exhibit_texts
SELECT folder_cik, filing_id, file_name, length(text)::INT AS n_chars FROM exhibit_texts WHERE text <> ''
