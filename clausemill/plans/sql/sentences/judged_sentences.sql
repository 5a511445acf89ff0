-- uses: extract_text, normalize_text, missed_pages
-- The sentences of each reading of each file, with the verdict of every rule.
WITH readings AS (
    SELECT 'plain' AS reading, folder_cik, filing_id, file_name, text FROM extract_text
    UNION ALL SELECT 'normalized', folder_cik, filing_id, file_name, text FROM normalize_text
    UNION ALL SELECT 'lenient', folder_cik, filing_id, file_name, visible FROM missed_pages
), tokens AS (
    SELECT reading, folder_cik, filing_id, file_name, unnest(cut) AS token, generate_subscripts(cut, 1) AS token_no
    FROM (SELECT *, regexp_extract_all(text, '[^{spaces}]+{space}*') AS cut FROM readings)
), marked AS (
    SELECT *, regexp_matches(token, '[.?!]["''”’)\]]*{space}')
              AND NOT regexp_matches(token, '{start}([A-Za-z]|(?i:inc|corp|co|ltd|no|nos|mr|mrs|ms|dr|jr|sr|st|vs|sec'
                                            || '|jan|feb|mar|apr|jun|jul|aug|sep|sept|oct|nov|dec))\.{space}') AS is_last
    FROM tokens
), numbered AS (
    SELECT *, 1 + sum(is_last::INT) OVER (PARTITION BY reading, folder_cik, filing_id, file_name ORDER BY token_no)
                - is_last::INT AS sentence_no
    FROM marked
), sentences AS (
    SELECT reading, folder_cik, filing_id, file_name, sentence_no::INT AS sentence_no,
           regexp_replace(string_agg(token, '' ORDER BY token_no), '{edges}', '', 'g') AS as_filed,
           replace(as_filed, chr(10), ' ') AS sentence
    FROM numbered GROUP BY reading, folder_cik, filing_id, file_name, sentence_no
), flagged AS (
    SELECT *,
        regexp_matches(sentence, '(?i){start}suppliers?{end}') AS has_supplier,
        regexp_matches(sentence, '(?i){start}customers?{end}') AS has_customer,
        regexp_matches(sentence, '(?i){start}supply[{spaces}-]chains?{end}') AS has_core,
        regexp_matches(sentence, '(?i){start}(supplier|vendor|manufacturer|licensor|sub-?contractor'
            || '|service{space}+provider|customer|client|distributor|reseller|licensee|franchisee)s?{end}') AS has_party,
        regexp_matches(sentence, '(?i){start}(relationships?|relations?|doing{space}+business|goodwill'
            || '|franchise|supply|supplying|supplied|purchase|purchasing|procure|procurement|orders?|fulfill|fulfillment'
            || '|ship|shipping|shipments?|deliver|delivery|deliverables|transport|transportation|provide{space}+services'
            || '|agreements?|contracts?|inventory|stock|materials?|goods|products?|services?|parts?|components?'
            || '|equipment|software){end}') AS has_operational,
        regexp_matches(sentence, '(?i)motions?{space}+(for|relating{space}+to){space}+'
            || '(authority|customers|entry|order|vendors)'
            || '|under{space}+\p{Nd}+{space}+u\.s\.c\.[^{spaces}]*{space}*$') AS is_legal,
        regexp_matches(sentence, '(?i)-{5}|{start}(page{space}+\p{Nd}|vendor{space}+id{end}|ap{space}+aging{end}'
            || '|total{space}+[\p{Nd},])|^{space}*[{word}]+{space}+[\p{Nd},.]+{space}') AS is_table,
        regexp_matches(sentence, '(?is)^{space}*(\(?[a-z0-9]{1,3}\)|[a-z0-9]{1,3}\.)'
            || '{space}+.*[;:a-z0-9]{space}*$') AS is_list,
        contains(sentence, '...') AS is_dots,
        regexp_matches(sentence, '{space}\p{Nd}+{space}*$') AS is_page_number,
        regexp_full_match(sentence, '(\p{Nd}|[^{word}])+') AS is_garbage,
        regexp_matches(sentence, '(?i)^{space}*(["“][^"”]+["”]{space}+'
            || '(,?{space}*as{space}+used{space}+(herein|in{space}+this{space}+[{word}]+),?{space}*)?'
            || '(shall{space}+)?(mean|include)'
            || '|\(?[a-z0-9]+\)?{space}*for{space}+purposes{space}+of{space}+this{space}+'
            || '(agreement|indenture|section))') AS is_definition
    FROM (FROM sentences UNION BY NAME SELECT 'reviewed' AS reading, sentence FROM sentence_reviews)
)
SELECT *, has_supplier OR has_customer OR has_core AS is_basic,
       has_core OR (has_party AND has_operational) AS has_keywords,
       list_where(['legal', 'table', 'list', 'dots', 'page_number', 'garbage', 'definition'],
                  [hit IS TRUE
                   FOR hit IN [is_legal, is_table, is_list, is_dots, is_page_number, is_garbage, is_definition]]) AS noise,
       length(sentence) >= 50 AS is_long,
       is_long AND has_keywords AND len(noise) = 0 AS is_kept
FROM flagged
