-- uses: loan_exhibits, index_entries
SELECT folder_cik, filing_id, file_name,
       (SELECT min(date_filed) FROM index_entries AS entry
        WHERE cik = folder_cik AND entry.filing_id = replace(loan_exhibits.filing_id, '-', '')) AS date_filed
FROM loan_exhibits
