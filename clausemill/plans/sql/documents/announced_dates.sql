-- uses: loan_exhibits, normalize_text
WITH readings AS (
    SELECT 'plain' AS reading, folder_cik, filing_id, file_name, text FROM loan_exhibits
    UNION ALL SELECT 'normalized', folder_cik, filing_id, file_name, text FROM normalize_text
    UNION ALL SELECT 'whole', folder_cik, filing_id, file_name, text FROM loan_exhibits
), written AS (
    SELECT *, regexp_extract_all(
               if(reading = 'whole', text, text[1:5000]),
               '(?i){start}(?:effective{space}+date|as{space}+of)[{spaces}:=]+'
               || '((?:(?:january|february|march|april|may|june|july'
               || '|august|september|october|november|december){space}+\d\d?,{space}+\d{4}|\d{4}-\d\d-\d\d)\p{Nd}*)',
               1) AS phrases
    FROM readings
)
SELECT reading, folder_cik, filing_id, file_name,
       list_filter([try_strptime(regexp_replace(phrase, '{space}+', ' ', 'g'), ['%B %d, %Y', '%Y-%m-%d'])::DATE
                    FOR phrase IN phrases
                    IF regexp_matches(phrase, '\D\d{4}$|-\d\d$') AND NOT regexp_matches(phrase, '-\d{4}$')],
                   lambda day: year(day) > 0) AS dates
FROM written
