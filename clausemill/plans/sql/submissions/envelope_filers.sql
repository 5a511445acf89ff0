-- uses: header_lines
WITH fields AS (
    SELECT path, filer_no,
           first(value ORDER BY line_no) FILTER (label = 'CENTRAL INDEX KEY:') AS stated_key,
           first(value ORDER BY line_no) FILTER (label = 'COMPANY CONFORMED NAME:') AS company_name,
           first(value ORDER BY line_no) FILTER (label = 'STANDARD INDUSTRIAL CLASSIFICATION:') AS industry
    FROM header_lines WHERE filer_no > 0 GROUP BY path, filer_no
)
SELECT path, filer_no,
       CASE WHEN regexp_full_match(stated_key, '\d+') THEN nullif(ltrim(stated_key, '0'), '') END AS cik,
       company_name, nullif(regexp_extract(industry, '\[(\d{4})\]', 1), '') AS sic_code
FROM fields
