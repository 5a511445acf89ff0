WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i
    FROM (SELECT doc_id, regexp_extract_all(text, '[^ \t-\r]+') AS words FROM texts)
), windows AS (
    SELECT *, word || ' ' || lead(word, 1) OVER w || ' ' || lead(word, 2) OVER w
                   || ' ' || lead(word, 3) OVER w || ' ' || lead(word, 4) OVER w AS five
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY i)
), word_counts AS (
    SELECT doc_id, count(*) AS n_words, sum(length(word)) AS word_chars, count_if(is_covered) AS n_repeat_words
    FROM (
        SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY i ROWS 4 PRECEDING) AS is_covered
        FROM (SELECT *, count(five) OVER (PARTITION BY doc_id, five) > 1 AS is_repeated FROM windows)
    )
    GROUP BY doc_id
), lines AS (
    SELECT *, regexp_replace(regexp_replace(lower(line), '[[:punct:] \t-\r]', '', 'g'), '\d', '0', 'g') AS bare,
           strlen(bare) - strlen(replace(bare, '0', '')) AS n_digits,
           if(n_digits > 0 AND (NOT regexp_matches(line, '\pL') OR 2 * n_digits > strlen(bare)),
              trim(regexp_replace(lower(line), '[ \t-\r]+', ' ', 'g'), ' '), nullif(bare, '')) AS form
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM texts)
), line_sets AS (
    SELECT min(doc_id) AS doc_id, source, forms
    FROM (SELECT doc_id, source, list_sort(list_distinct(list(form))) AS forms FROM lines GROUP BY doc_id, source)
    GROUP BY source, forms
), uses AS (
    SELECT *, count(*) OVER (PARTITION BY source, form) > 10 AS is_common,
           count(DISTINCT doc_id) OVER (PARTITION BY source, strlen(form) > 32, left(hex(form), 64)) > 10
           OR count(DISTINCT doc_id) OVER (PARTITION BY source, strlen(form) > 32, right(hex(form), 64)) > 10
               AS is_borrowed
    FROM (SELECT doc_id, source, unnest(forms) AS form FROM line_sets)
), borrowers AS (
    SELECT doc_id, source, sum(strlen(form)) FILTER (is_borrowed) AS borrowed, sum(strlen(form)) AS total,
           100 * borrowed >= 80 * (2 * total - borrowed) AS is_copy,
           last(form ORDER BY strlen(form), form) FILTER (is_common) AS family
    FROM uses GROUP BY doc_id, source
), origins AS (
    SELECT doc_id, if(is_copy OR 2 * borrowed >= total AND avg(is_copy::INT) OVER (PARTITION BY source, family) > 0.5,
                      'copy of ' || family, doc_id::TEXT) AS origin
    FROM borrowers
), frequent AS (
    SELECT source, form FROM uses JOIN origins USING (doc_id) GROUP BY source, form HAVING count(DISTINCT origin) > 10
), line_counts AS (
    SELECT doc_id, count(frequent.form) AS n_removed_lines,
           count(line) FILTER (regexp_matches(line, '[^ \t-\r]'))
               - count(DISTINCT line) FILTER (regexp_matches(line, '[^ \t-\r]')) AS n_dup_lines,
           coalesce(sum(length(line) + 1) FILTER (frequent.form IS NULL) - 1, 0) AS n_remaining
    FROM lines LEFT JOIN frequent ON lines.source IS NOT DISTINCT FROM frequent.source AND lines.form = frequent.form
    GROUP BY doc_id
)
SELECT doc_id, coalesce(w.n_words, 0) AS n_words, coalesce(w.word_chars, 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
       coalesce(w.n_repeat_words, 0)::BIGINT AS n_repeat_words,
       coalesce(w.n_words < 10 OR 100 * w.n_repeat_words > 20 * w.n_words, true) AS base_failed,
       NOT base_failed AND 100 * n_remaining >= 25 * length(text) AS kept, n_removed_lines
FROM texts JOIN line_counts USING (doc_id) LEFT JOIN word_counts AS w USING (doc_id)
