-- uses: texts_by_format
SELECT folder_cik, filing_id, file_name, length(raw_text)::INT AS n_chars,
       len(regexp_extract_all(raw_text, '[^\x20-\x7E\t\n\r]'))::INT AS n_odd,
       n_odd / nullif(n_chars, 0) AS odd_share, 10 * n_odd > 3 * n_chars AS is_garbled
FROM texts_by_format
