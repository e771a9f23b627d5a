-- Needs the table page_records, with the article blocks cut from the pages.
SELECT link, page_id, crawl_time, topic, title,
    nullif(CASE split_part(url, '/', 3)
        WHEN 'estate.example' THEN regexp_extract(time_text, '\d\d/\d\d/\d{4} \d\d:\d\d')
        WHEN 'ledger.example' THEN trim(regexp_replace(time_text, '[^0-9, :/]', '', 'g'))
        ELSE time_text END, '') AS news_time,
    summary, page_position
FROM page_records JOIN news_pages USING (page_id)
WHERE NOT contains(link, 'https://ads.example/')
QUALIFY row_number() OVER (PARTITION BY link ORDER BY crawl_time, page_id, block_no) = 1
