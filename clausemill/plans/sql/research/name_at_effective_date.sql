-- uses: dated_contracts
SELECT folder_cik, filing_id, file_name, effective_on, coalesce(company_name, 'unknown') AS firm_name,
       date_filed AS name_date
FROM dated_contracts LEFT JOIN filing_index ON cik = folder_cik AND company_name IS NOT NULL AND date_filed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY folder_cik, filing_id, file_name
                           ORDER BY date_filed > effective_on, abs(date_filed - effective_on), company_name) = 1
