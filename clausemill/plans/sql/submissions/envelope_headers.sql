-- uses: header_lines
WITH fields AS (
    SELECT path, max(filer_no) AS n_filers,
           first(value ORDER BY line_no) FILTER (label = 'ACCESSION NUMBER:') AS accession,
           first(value ORDER BY line_no) FILTER (label = 'CONFORMED SUBMISSION TYPE:') AS form_type,
           first(value ORDER BY line_no) FILTER (label = 'PUBLIC DOCUMENT COUNT:') AS declared,
           first(value ORDER BY line_no) FILTER (label = 'FILED AS OF DATE:') AS filed
    FROM header_lines GROUP BY path
)
SELECT path, folder_cik, n_filers IS NOT NULL AS has_header, accession, form_type,
       CASE WHEN regexp_full_match(declared, '\d{1,9}') THEN declared::INT END AS document_count,
       CASE WHEN regexp_full_match(filed, '\d{8}') AND filed > '0001'
            THEN try_strptime(filed, '%Y%m%d')::DATE END AS filed_date,
       coalesce(n_filers, 0) AS n_filers
FROM envelopes LEFT JOIN fields USING (path)
