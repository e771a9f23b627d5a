-- Needs the table first_sightings, with the result of the statement of that name.
SELECT link, as_label(title) AS title, as_label(topic) AS topic, as_label(news_time) AS news_time, crawl_time,
    as_label(summary) AS short_description, as_label(page_position) AS page_position
FROM first_sightings s
WHERE NOT EXISTS (FROM news_articles a WHERE a.link = s.link)
    AND NOT EXISTS (FROM news_articles a WHERE match_form(a.title) IS NOT DISTINCT FROM match_form(clean(s.title)))
