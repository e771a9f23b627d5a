SELECT file_id, city, date_key, file_name, feed, count(clean(counted)) AS num_record
FROM sheet_evidence JOIN sheet_verdicts USING (file_id) JOIN listed_files USING (file_id)
WHERE verdict = 'accepted' AND feed <> 'COMMENTARY'
GROUP BY ALL
