SELECT folder_cik, first(path ORDER BY len(segments), path) AS envelope_path
FROM (SELECT folder_cik, path, string_split(path, '/') AS segments FROM envelopes)
WHERE (len(segments) = 2 AND segments[2] LIKE '_%.txt') OR (len(segments) = 3 AND segments[3] = segments[2] || '.txt')
GROUP BY folder_cik
