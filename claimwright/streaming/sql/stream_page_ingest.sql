SELECT
    pull_id, page_offset, (record_place - 1)::INTEGER AS record_index, request_id, dataset,
    last(text ORDER BY key_place) FILTER (column_name = if(dataset = 'part_a', 'rndrng_prvdr_ccn', 'rndrng_npi'))
        AS provider_id,
    last(text ORDER BY key_place) FILTER (column_name = if(dataset = 'part_a', 'drg_cd', 'hcpcs_cd')) AS service_code,
    last(text ORDER BY key_place) FILTER (column_name = if(dataset = 'part_a', 'tot_dschrgs', 'tot_srvcs')) AS volume,
    last(text ORDER BY key_place) FILTER (column_name = 'avg_mdcr_pymt_amt') AS payment
FROM page_members
JOIN api_pulls USING (pull_id)
WHERE dataset IN ('part_a', 'part_b')
GROUP BY ALL
