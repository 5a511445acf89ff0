-- uses: loan_exhibits
WITH pieces AS (
    SELECT *, list_filter([replace(regexp_replace(piece, '{edges}', '', 'g'), chr(10), ' ')
                           FOR piece IN string_split(text, '. ')],
                          lambda piece: piece <> '') AS cut
    FROM loan_exhibits
)
SELECT *, length(sentence)::INT AS n_chars
FROM (SELECT folder_cik, filing_id, file_name, generate_subscripts(cut, 1)::INT AS sentence_no, unnest(cut) AS sentence
      FROM pieces)
