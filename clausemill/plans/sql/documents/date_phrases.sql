-- uses: loan_exhibits
SELECT folder_cik, filing_id, file_name, period,
       [regexp_extract(part, '(?i)(?:effective{space}+(?:as{space}+of|date){space}*[:={spaces}]?|dated{space}+as{space}+of)'
                             || '{space}*([{word}{spaces},]+\p{Nd}{4})', 1)
        FOR part IN [text[1:5000], text]] AS phrases,
       phrases[1] AS in_header, phrases[2] AS anywhere
FROM loan_exhibits
