-- uses: merged_archive
SELECT folder_cik, filing_id, file_name, merged.fetched_at, md5(merged.content) AS content_md5,
       CASE WHEN original.fetched_at IS NULL THEN 'inserted'
            WHEN original.content IS DISTINCT FROM merged.content THEN 'updated' ELSE 'unchanged' END AS action
FROM merged_archive AS merged LEFT JOIN attachments AS original USING (folder_cik, filing_id, file_name)
