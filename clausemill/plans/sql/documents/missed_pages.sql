-- uses: exhibit_texts, without_markup
SELECT folder_cik, filing_id, file_name, decoded, visible
FROM exhibit_texts JOIN without_markup ON text = decoded
WHERE NOT is_markup AND regexp_matches(decoded, '(?i)<!doctype html|<html{space}')
