-- uses: records, effective_date_iso, checked_dates, load_firm_map
WITH rejected_files AS (
    SELECT folder_cik, filing_id, file_name FROM (SELECT DISTINCT * FROM contract_reviews)
    GROUP BY ALL HAVING avg(is_loan::INT) < 0.5
), rejected_wordings AS (
    SELECT regexp_replace(sentence, '[{spaces}"''“”’]', '', 'g') AS wording
    FROM (SELECT DISTINCT * FROM sentence_reviews)
    GROUP BY ALL HAVING avg(is_relevant::INT) < 0.5
), copies AS (
    SELECT folder_cik, filing_id, file_name, contract_id, sentence
    FROM records ANTI JOIN rejected_files USING (folder_cik, filing_id, file_name)
    ANTI JOIN rejected_wordings ON wording = regexp_replace(sentence, '[{spaces}"''“”’]', '', 'g')
    QUALIFY row_number() OVER (PARTITION BY folder_cik, sentence ORDER BY filing_id, right(file_name, 3), file_name) = 1
)
SELECT folder_cik AS firm_id, coalesce(company_name, 'unknown') AS firm_name, contract_id,
       if(is_checked, coalesce(checked_on::VARCHAR, 'unknown'), effective_date) AS effective_date, sentence,
       if(is_checked, 'review', 'rule') AS date_source
FROM copies JOIN effective_date_iso USING (folder_cik, filing_id, file_name)
LEFT JOIN checked_dates USING (folder_cik, filing_id, file_name) LEFT JOIN load_firm_map ON cik = folder_cik
