-- uses: scan_firms, folder_filers, envelope_headers
SELECT firms.folder_cik, envelope_path,
       CASE WHEN envelope_path IS NULL THEN 'no_envelope'
            WHEN raw IS NULL THEN 'unreadable'
            WHEN NOT has_header THEN 'no_header'
            WHEN n_filers = 0 THEN 'no_filer'
            WHEN header_cik IS NULL THEN 'no_key'
            WHEN header_name IS NULL THEN 'no_name'
            WHEN header_cik != ltrim(firms.folder_cik, '0') THEN 'other_firm'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'unreadable' THEN 'No content was stored' END AS error
FROM scan_firms AS firms LEFT JOIN folder_filers USING (folder_cik)
LEFT JOIN envelopes ON envelopes.path = envelope_path
LEFT JOIN envelope_headers ON envelope_headers.path = envelope_path
