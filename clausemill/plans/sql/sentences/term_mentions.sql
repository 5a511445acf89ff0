-- uses: loan_sentences, listed_terms
WITH bracketed AS (
    SELECT *, regexp_replace(translate(lower(sentence), '<>', '##'), '([{word}]+)', '<\1>', 'g') AS words
    FROM loan_sentences
)
SELECT folder_cik, filing_id, file_name, sentence_no, kind, grouped_as, term,
       len(regexp_extract_all(words, regex))::INT AS n_mentions
FROM bracketed JOIN listed_terms ON contains(words, '<' || term[1:3]) AND contains(words, right(term, 6))
WHERE n_mentions > 0
