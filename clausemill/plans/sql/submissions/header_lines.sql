-- The stripped lines of each header, with the number of the filer block that they belong to.
WITH headers AS (
    SELECT path, string_split(regexp_extract(raw, '(?s)<SEC-HEADER>(.*?)</SEC-HEADER>', 1), chr(10)) AS cut
    FROM envelopes WHERE regexp_matches(raw, '(?s)<SEC-HEADER>.*</SEC-HEADER>')
), lines AS (
    SELECT path, generate_subscripts(cut, 1) AS line_no, regexp_replace(unnest(cut), '{edges}', '', 'g') AS line
    FROM headers
)
SELECT path, line_no, regexp_extract(line, '^[^:]*:') AS label,
       nullif(regexp_replace(line, '^[^:]*:{space}*', ''), '') AS value,
       count(*) FILTER (line = 'FILER:') OVER (PARTITION BY path ORDER BY line_no)::INT AS filer_no
FROM lines
