-- uses: term_mentions
SELECT folder_cik, filing_id, file_name, sentence_no, term, grouped_as AS side, n_mentions
FROM term_mentions WHERE kind = 'party'
