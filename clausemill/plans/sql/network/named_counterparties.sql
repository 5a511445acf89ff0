-- uses: record_sides, clean_firm_map
WITH names AS (
    SELECT cik, words[1] AS word, ' ' || array_to_string(words, ' ') || ' ' AS name
    FROM (SELECT cik, regexp_extract_all(lower(company_name), '[\pL\pN]+') AS words FROM clean_firm_map)
    WHERE len(words) >= 2
), sentences AS (
    SELECT *, unnest(list_distinct(words)) AS word, ' ' || array_to_string(words, ' ') || ' ' AS wording
    FROM (SELECT *, regexp_extract_all(lower(sentence), '[\pL\pN]+') AS words FROM record_sides)
)
SELECT ltrim(folder_cik, '0') AS firm_id, cik AS counterparty_id,
       CASE WHEN is_upstream = is_downstream THEN 'unclear'
            WHEN is_upstream THEN 'supplier' ELSE 'customer' END AS role,
       count(DISTINCT sentence) AS n_sentences, min(filing_year) AS first_year
FROM sentences JOIN names USING (word)
WHERE contains(wording, name) AND cik <> ltrim(folder_cik, '0')
GROUP BY ALL
