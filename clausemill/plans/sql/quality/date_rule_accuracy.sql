-- uses: date_phrases, announced_dates, checked_dates
WITH found AS (
    SELECT folder_cik, filing_id, file_name, unnest(['header', 'whole_text']) AS scope,
           regexp_replace(unnest(phrases), '{edges}', '', 'g') AS phrase
    FROM date_phrases
), answers AS (
    SELECT folder_cik, filing_id, file_name, 'phrase' AS rule_name, scope, phrase <> '' AS is_given,
           if(regexp_full_match(phrase, '(?i)' || monthname(day) || '{space}+\d\d?,{space}+\d{4}'), day, NULL) AS answer
    FROM (SELECT *, try_strptime(regexp_replace(phrase, '{space}+', ' ', 'g'), '%B %d, %Y')::DATE AS day FROM found)
    UNION ALL
    SELECT folder_cik, filing_id, file_name, 'iso', if(reading = 'plain', 'header', 'whole_text'),
           len(dates) > 0, dates[1]
    FROM announced_dates WHERE reading <> 'normalized'
), judged AS (
    SELECT rule_name, scope,
           CASE WHEN checked_on IS NULL THEN if(is_given, 'spurious', 'undated')
                WHEN answer = checked_on THEN 'right' ELSE if(is_given, 'wrong', 'missed') END AS outcome
    FROM answers JOIN checked_dates USING (folder_cik, filing_id, file_name)
    UNION ALL SELECT *, '' FROM unnest(['phrase', 'iso']) AS rules, unnest(['header', 'whole_text']) AS scopes
)
SELECT rule_name, scope, count(*) FILTER (outcome = 'right') AS n_right, count(*) FILTER (outcome = 'wrong') AS n_wrong,
       count(*) FILTER (outcome = 'missed') AS n_missed, count(*) FILTER (outcome = 'spurious') AS n_spurious,
       count(*) FILTER (outcome = 'undated') AS n_undated,
       n_right / nullif(n_right + n_wrong + n_spurious, 0) AS precision,
       n_right / nullif(n_right + n_wrong + n_missed, 0) AS recall
FROM judged GROUP BY rule_name, scope
