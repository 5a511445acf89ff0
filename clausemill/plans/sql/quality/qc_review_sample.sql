-- uses: firm_contract_sentences
SELECT CASE WHEN effective_date = '' THEN 'undated' ELSE 'dated' END AS stratum,
       row_number() OVER (PARTITION BY effective_date = ''
                          ORDER BY md5(firm_id || '|' || sentence), firm_id, sentence)::INT AS sample_no, *
FROM firm_contract_sentences
QUALIFY sample_no <= 100
