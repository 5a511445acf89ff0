SELECT folder_cik, filing_id, file_name, effective_on AS checked_on, true AS is_checked
FROM date_reviews
QUALIFY row_number() OVER (PARTITION BY folder_cik, filing_id, file_name ORDER BY reviewed_at DESC, review_id DESC) = 1
