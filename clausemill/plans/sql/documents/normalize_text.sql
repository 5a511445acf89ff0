-- uses: texts_by_format
SELECT folder_cik, filing_id, file_name,
       trim(regexp_replace(regexp_replace(raw_text, '[\x00-\x08\x0E-\x1F\x7F-\x{84}\x{86}-\x{9F}\x{FEFF}]', '', 'g'),
                           '{space}+', ' ', 'g'), ' ') AS text,
       (length(raw_text) - length(text))::INT AS n_removed
FROM texts_by_format
