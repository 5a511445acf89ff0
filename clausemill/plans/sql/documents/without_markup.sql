-- uses: load_documents, load_mixed_encoding
-- Each decoded text with what is left of it as markup. Only the common named references are known here.
WITH texts AS (
    SELECT row_number() OVER (ORDER BY decoded) AS text_no, decoded
    FROM (SELECT decoded FROM load_documents UNION SELECT decoded FROM load_mixed_encoding)
), pieces AS (
    SELECT text_no, unnest(cut) AS piece, generate_subscripts(cut, 1) AS piece_no
    FROM (SELECT text_no, regexp_split_to_array(
              decoded, '(?s)<!--.*?-->|(?i:<script\b.*?</script\s*>|<style\b.*?</style\s*>)|<[A-Za-z/!?][^>]*>') AS cut
          FROM texts)
), tokens AS (
    SELECT text_no, piece_no, unnest(cut) AS token, generate_subscripts(cut, 1) AS token_no
    FROM (SELECT text_no, piece_no, regexp_extract_all(piece, '&#?\w+;|[^&]+|&') AS cut FROM pieces)
), characters AS (
    SELECT *, try_cast(regexp_replace(lower(regexp_extract(token, '^&#([0-9]+|[xX][0-9a-fA-F]+);$', 1)),
                                      '^x', '0x') AS INT) AS code,
           CASE WHEN code BETWEEN 128 AND 159
                THEN coalesce(nullif('€ ‚ƒ„…†‡ˆ‰Š‹Œ Ž  ‘’“”•–—˜™š›œ žŸ'[code - 127], ' '), chr(code))
                WHEN code IS NOT NULL THEN chr(code)
                ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"',
                                   '&nbsp;': chr(160), '&ldquo;': '“', '&rdquo;': '”', '&lsquo;': '‘',
                                   '&rsquo;': '’', '&mdash;': '—', '&ndash;': '–', '&sect;': '§',
                                   '&reg;': '®', '&eacute;': 'é', '&uuml;': 'ü'}[token], token) END AS shown
    FROM tokens
), stripped AS (
    SELECT text_no, piece_no, regexp_replace(string_agg(shown, '' ORDER BY token_no), '{edges}', '', 'g') AS piece
    FROM characters GROUP BY text_no, piece_no
), joined AS (
    SELECT text_no, string_agg(piece, ' ' ORDER BY piece_no) AS visible FROM stripped WHERE piece <> '' GROUP BY text_no
)
SELECT decoded, coalesce(visible, '') AS visible FROM texts LEFT JOIN joined USING (text_no)
