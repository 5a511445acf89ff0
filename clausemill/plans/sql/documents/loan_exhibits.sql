-- uses: exhibit_texts
SELECT *, coalesce(filing_year::VARCHAR, 'unknown') AS period,
       list_intersect(regexp_extract_all(lower(text), '[{word}]+'),
                      ['loan', 'credit', 'facility', 'agreement', 'indenture']) AS found
FROM exhibit_texts
WHERE len(found) > 0
