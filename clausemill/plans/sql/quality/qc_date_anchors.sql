-- uses: loan_exhibits, effective_date, records
WITH undated AS (
    SELECT *, regexp_split_to_array(text[1:5000], '(?i)(january|february|march|april|may|june|july|august|september'
                                    || '|october|november|december){space}+\d\d?,{space}+\d{4}') AS between_dates
    FROM loan_exhibits NATURAL JOIN effective_date
    NATURAL LEFT JOIN (SELECT folder_cik, filing_id, file_name, count(*) AS n FROM records GROUP BY ALL)
    WHERE effective_date.effective_date = ''
)
SELECT array_to_string(regexp_extract_all(lower(between_dates[1]), '\pL+')[-3:], ' ') AS lead_in,
       count(*) AS n_documents, count(DISTINCT folder_cik) AS n_firms, coalesce(sum(n), 0)::BIGINT AS n_records
FROM undated WHERE len(between_dates) > 1 GROUP BY ALL
