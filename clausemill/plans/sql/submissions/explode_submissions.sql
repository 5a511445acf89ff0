WITH blocks AS (
    SELECT path, generate_subscripts(cut, 1)::INT AS position, folder_cik, unnest(cut) AS block
    FROM (SELECT path, folder_cik, regexp_extract_all(raw, '(?s)<DOCUMENT>(.*?)</DOCUMENT>', 1) AS cut FROM envelopes)
), tagged AS (
    SELECT *, [nullif(regexp_replace(regexp_extract(split_part(block, '<TEXT>', 1), '(?m)^<' || tag || '>(.*)', 1),
                                     '{edges}', '', 'g'), '')
               FOR tag IN ['TYPE', 'SEQUENCE', 'FILENAME', 'DESCRIPTION']] AS tags
    FROM blocks
)
SELECT path, position, folder_cik, tags[1] AS doc_type,
       CASE WHEN regexp_full_match(tags[2], '\d{1,9}') THEN tags[2]::INT END AS sequence,
       tags[3] AS original_name, tags[4] AS description,
       CASE WHEN regexp_matches(block, '(?s)<TEXT>.*</TEXT>')
            THEN regexp_replace(regexp_extract(block, '(?s)<TEXT>(.*)</TEXT>', 1), '^\n|\n$', '', 'g') END AS body
FROM tagged
