-- Macros and intermediate tables that the other files share. DuckDB dialect; the input tables go by their own names.

-- Cells

CREATE MACRO tidy(x) AS nullif(trim(regexp_replace(x, '[\s\x0b\x{85}\p{Z}]+', ' ', 'g'), ' '), '');

CREATE MACRO clean_keeping_zero(x) AS nullif(
    regexp_replace(
        regexp_replace(tidy(x), '^([+-]?[0-9]+)\.0$', '\1'),
        '(?i)^(#N/A|N/A|NA|-|\$-|#DIV/0!|FALSE|NULL|None|NaN)$', ''),
    '');

CREATE MACRO clean(x) AS nullif(clean_keeping_zero(x), '0');

CREATE MACRO folded(x) AS translate(strip_accents(x), 'Đđ‘’“”–', 'Dd''''""-');

CREATE MACRO title_case(x) AS array_to_string(
    list_transform(
        regexp_extract_all(x, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda word: upper(word[1]) || lower(word[2:])),
    '');

CREATE MACRO as_label(x) AS title_case(folded(clean(x)));

CREATE MACRO match_form(x) AS lower(folded(tidy(x)));

CREATE MACRO numeral(x) AS nullif(nullif(
    TRY_CAST(regexp_extract(replace(x, ',', ''), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE),
    'inf'::DOUBLE), '-inf'::DOUBLE);

CREATE MACRO as_number(x) AS numeral(clean(x));

CREATE MACRO as_date_key(x) AS TRY_CAST(regexp_extract(clean(x), '^[0-9]{8}$') AS BIGINT);

CREATE MACRO as_date(x) AS TRY_CAST(regexp_extract(clean(x), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE);

CREATE MACRO real_day(x) AS try_strptime(lpad(CAST(x AS VARCHAR), 8, '0'), '%Y%m%d')::DATE;

CREATE MACRO whole_total(x) AS trunc(sum(CAST(coalesce(x, 0) AS DECIMAL(38, 6))))::BIGINT;

-- Sectors

CREATE MACRO is_main(x) AS x IN ('RETAIL', 'OFFICE', 'HOTEL', 'SERVICED_APARTMENT', 'APARTMENT', 'VLTH');

CREATE MACRO is_graded(x) AS x IN ('OFFICE', 'HOTEL', 'SERVICED_APARTMENT', 'APARTMENT');

CREATE MACRO is_for_sale(x) AS x IN ('APARTMENT', 'VLTH');

CREATE MACRO main_stock(x) AS CASE
    WHEN x.sector IN ('RETAIL', 'OFFICE') THEN x.nla
    WHEN x.sector IN ('HOTEL', 'SERVICED_APARTMENT') THEN x.total_supply
    WHEN x.sector IN ('APARTMENT', 'VLTH') THEN x.total_launched_units END;

CREATE MACRO main_taken(x) AS CASE x.sector
    WHEN 'RETAIL' THEN x.leased_area
    WHEN 'OFFICE' THEN x.leased_area_end_of_q
    WHEN 'HOTEL' THEN x.leased_rooms
    WHEN 'SERVICED_APARTMENT' THEN x.leased_units
    WHEN 'APARTMENT' THEN x.total_sold_units
    WHEN 'VLTH' THEN x.total_sold_units END;

CREATE MACRO main_price(x) AS CASE x.sector
    WHEN 'RETAIL' THEN x.avg_gross_rent
    WHEN 'OFFICE' THEN x.avg_gross_rent
    WHEN 'HOTEL' THEN x.avg_room_price
    WHEN 'SERVICED_APARTMENT' THEN x.avg_rent
    WHEN 'APARTMENT' THEN x.nfa_primary_price
    WHEN 'VLTH' THEN x.la_primary_price END;

-- Files and headers

CREATE MACRO feed_named(x, y) AS CASE
    WHEN upper(x) = 'APT' THEN 'APARTMENT'
    WHEN upper(x) = 'SA' THEN 'SERVICED_APARTMENT'
    WHEN upper(x) = 'IP' AND upper(y) = 'TENANT' THEN 'TENANT'
    ELSE upper(x) END;

CREATE MACRO unaliased(x, y) AS CASE
    WHEN lower(x) = 'date_import' THEN 'input_date'
    WHEN lower(x) = 'rev_par' THEN 'rev_pau'
    WHEN lower(x) = 'project_type' AND y = 'HOTEL' THEN 'sub_project_type'
    ELSE regexp_replace(lower(x), '^industry_lv_([0-9]+)$', 'industry_lv\1') END;

CREATE TABLE listed_files AS
SELECT *,
    feed_named(tokens[1], tokens[2]) AS feed,
    if(feed IN ('PM', 'UPDATE', 'REKEY'), feed_named(tokens[2], tokens[3]), feed) AS sector,
    tokens[-2] AS area,
    TRY_CAST(regexp_extract(tokens[-1], '^[0-9]{8}$') AS BIGINT) AS name_date,
    row_number() OVER (ORDER BY modified_at, file_id) AS file_rank
FROM (SELECT *, split_part(base_name, '.', 1) AS file_name, string_split(file_name, '_') AS tokens FROM source_files);

CREATE TABLE header_places AS
SELECT *, if(column_no = min(column_no) OVER (PARTITION BY file_id, any_name), any_name, NULL) AS column_name
FROM (
    SELECT *,
        replace(tidy(header_cell), ' ', '') AS squeezed,
        if(contains(squeezed, 'Unnamed'), NULL, squeezed) AS written,
        unaliased(written, feed) AS any_name
    FROM (
        SELECT file_id, feed, unnest(header_cells) AS header_cell, generate_subscripts(header_cells, 1)::INT AS column_no
        FROM listed_files));

CREATE TABLE sheet_data AS
SELECT * FROM sheet_rows JOIN listed_files USING (file_id) WHERE list_count(cells) > 0;

CREATE TABLE sheet_cells AS
SELECT file_id, row_no, s.feed, column_no, column_name, cells[column_no] AS cell
FROM sheet_data s JOIN header_places USING (file_id)
WHERE column_name IS NOT NULL;

CREATE TABLE sheet_maps AS
SELECT s.*, m.c
FROM sheet_data s
LEFT JOIN (
    SELECT file_id, row_no, map_from_entries(list((column_name, cell))) AS c FROM sheet_cells GROUP BY ALL
) m USING (file_id, row_no);

CREATE TABLE survey_data AS
SELECT s.* EXCLUDE (sector), f.* EXCLUDE (file_id),
    f.sector = 'APARTMENT'
        AND file_id IN (SELECT file_id FROM header_places WHERE column_name IN ('area_gfa_max', 'area_gfa_min'))
        AS old_template,
    f.sector = 'VLTH' AND file_id IN (SELECT file_id FROM header_places WHERE column_name = 'branded_flag') AS branded
FROM (SELECT * FROM survey_rows WHERE list_count([*COLUMNS(* EXCLUDE (file_id, row_no))]) > 0) s
JOIN listed_files f USING (file_id);

CREATE TABLE patch_data AS
SELECT *
FROM (SELECT * FROM patch_rows WHERE list_count([*COLUMNS(* EXCLUDE (file_id, row_no))]) > 0)
JOIN listed_files USING (file_id);

CREATE TABLE header_differences AS
WITH actual AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY column_no) AS column_no, written AS actual_name
    FROM header_places WHERE written IS NOT NULL
), expected AS (
    SELECT file_id, column_no, header_name AS expected_name FROM listed_files JOIN template_columns USING (feed)
)
SELECT file_id, column_no::INT AS column_no, feed, actual_name, expected_name
FROM actual FULL JOIN expected USING (file_id, column_no) JOIN listed_files USING (file_id)
WHERE header_cells IS NOT NULL
    AND feed IN (SELECT feed FROM template_columns)
    AND actual_name IS DISTINCT FROM expected_name;

CREATE TABLE overlong_columns AS
WITH all_cells AS (
    SELECT file_id, feed, column_name, cell FROM sheet_cells
    UNION ALL
    SELECT file_id, feed, column_name, cell
    FROM (UNPIVOT survey_rows ON COLUMNS(* EXCLUDE (file_id, row_no)) INTO NAME column_name VALUE cell)
    JOIN listed_files USING (file_id)
), limits AS (
    SELECT feed, unaliased(replace(tidy(header_name), ' ', ''), feed) AS column_name, min(max_length) AS max_length
    FROM template_columns GROUP BY ALL
)
SELECT file_id, column_name, max_length, max(length(cell))::INT AS longest, count(*) AS rows_over
FROM all_cells JOIN limits USING (feed, column_name)
WHERE length(cell) > max_length
GROUP BY ALL;

-- Dictionaries and projects

CREATE TABLE winning_entries AS
SELECT domain_name, scope_name, spelling, entry_id, cleaned_value,
    count(*) OVER rivals AS entries,
    count(DISTINCT [cleaned_value]) OVER rivals > 1 AS conflicting
FROM (
    SELECT *, if(domain_name IN ('Type', 'Sub_Type', 'Developer'), sector, NULL) AS scope_name,
        match_form(raw_value) AS spelling
    FROM dictionary_entries)
WHERE spelling IS NOT NULL
WINDOW rivals AS (PARTITION BY domain_name, scope_name, spelling)
QUALIFY entry_id = if(
    domain_name IN ('Project_Name', 'Investor_Nationality', 'Industry_Lv1', 'Investment_Form',
        'Infrastructure_Level_1', 'Infrastructure_Level_2'),
    max(entry_id) OVER rivals, min(entry_id) OVER rivals);

CREATE MACRO looked_up(x, y, z) AS (
    SELECT w.cleaned_value FROM winning_entries w
    WHERE w.domain_name = x AND w.scope_name IS NOT DISTINCT FROM y AND w.spelling = match_form(z));

CREATE MACRO key_of(v, w, x, y, z) AS [match_form(v), match_form(w), match_form(x), match_form(y), match_form(z)];

CREATE TABLE keyed_projects AS
SELECT *,
    key_of(sector, sub_project_name, project_city_name, project_district_name, CASE
        WHEN match_form(sector) IN ('retail', 'vlth') THEN project_type
        WHEN match_form(sector) = 'ip' THEN project_sub_type
        ELSE project_grade END) AS member_key
FROM projects;

CREATE MACRO named_member(x) AS (SELECT max(k.project_key) FROM keyed_projects k WHERE k.member_key = x);

-- Main sectors

CREATE TABLE main_typed AS
SELECT s.*,
    as_date_key(date_key) AS row_date,
    as_number(main_stock(s)) AS stock,
    as_number(main_taken(s)) AS taken,
    as_number(if(old_template, cfa_primary_price, main_price(s))) AS price
FROM survey_data s
WHERE is_main(feed);

CREATE TABLE main_rows AS
WITH standard AS (
    SELECT *,
        looked_up('City', NULL, clean(project_city_name)) AS city,
        looked_up('District', NULL, clean(project_district_name)) AS district,
        looked_up('Status', NULL, clean(project_status)) AS status,
        looked_up('Developer', 'Main Sector', coalesce(clean(developer), 'No Information')) AS standard_developer,
        if(is_graded(sector), coalesce(looked_up('Grade', NULL, clean(grade)), 'Unrated'), NULL) AS standard_grade,
        if(sector IN ('RETAIL', 'VLTH', 'APARTMENT'), looked_up('Type', sector, clean(sub_project_type)), NULL)
            AS project_type
    FROM main_typed
), classed AS (
    SELECT *, if(is_graded(sector), standard_grade, project_type) AS project_class,
        key_of(sector, clean(sub_project_name), city, district, project_class) AS row_key
    FROM standard
)
SELECT *,
    if(branded,
        (SELECT max(k.project_key) FROM keyed_projects k WHERE k.member_key = row_key AND k.branded_flag = 1),
        named_member(row_key)) AS known_key,
    max(row_no) OVER (PARTITION BY file_id, date_key, project_city_name, project_district_name, sub_project_name)
        AS last_repeat
FROM classed;

CREATE TABLE main_verdicts AS
SELECT file_id, file_name, sector, area, file_rank,
    count(*) AS row_count,
    count(*) FILTER (row_no < last_repeat) AS duplicate_rows,
    count(*) FILTER (city || district || status || standard_developer IS NULL) AS miss_rows,
    CASE WHEN duplicate_rows > 0 THEN 'duplicates' WHEN miss_rows > 0 THEN 'misses' ELSE 'accepted' END AS verdict
FROM main_rows
GROUP BY file_id, file_name, sector, area, file_rank;

CREATE TABLE main_accepted AS
SELECT * FROM main_rows WHERE file_id IN (SELECT file_id FROM main_verdicts WHERE verdict = 'accepted');

CREATE TABLE main_new_projects AS
SELECT *, (SELECT max(project_key) FROM projects) + row_number() OVER (ORDER BY file_rank, row_no) AS new_key
FROM (
    SELECT * FROM main_accepted WHERE known_key IS NULL
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY file_rank, row_no) = 1);

CREATE TABLE main_misses AS
SELECT file_id, file_name, sector, domain_name, match_form(cell) AS missing_value, blocking, count(*) AS row_count
FROM (
    SELECT *, 'City' AS domain_name, clean(project_city_name) AS cell, true AS blocking
    FROM main_rows WHERE city IS NULL
    UNION ALL SELECT *, 'District', clean(project_district_name), true FROM main_rows WHERE district IS NULL
    UNION ALL SELECT *, 'Status', clean(project_status), true FROM main_rows WHERE status IS NULL
    UNION ALL SELECT *, 'Developer', coalesce(clean(developer), 'No Information'), true
    FROM main_rows WHERE standard_developer IS NULL
    UNION ALL SELECT *, 'Grade', clean(grade), false
    FROM main_rows WHERE is_graded(sector) AND looked_up('Grade', NULL, clean(grade)) IS NULL
    UNION ALL SELECT *, 'Type', clean(sub_project_type), false
    FROM main_rows WHERE sector IN ('RETAIL', 'VLTH', 'APARTMENT') AND project_type IS NULL)
WHERE blocking OR cell IS NOT NULL
GROUP BY ALL;

CREATE TABLE main_suggestions AS
SELECT m.domain_name, m.missing_value, w.spelling, w.cleaned_value,
    levenshtein(m.missing_value, w.spelling)::INT AS distance
FROM (SELECT DISTINCT domain_name, missing_value FROM main_misses WHERE blocking AND missing_value IS NOT NULL) m
LEFT JOIN winning_entries w
    ON w.domain_name = m.domain_name AND coalesce(w.scope_name, '') = if(m.domain_name = 'Developer', 'Main Sector', '')
    AND w.cleaned_value IS NOT NULL AND levenshtein(m.missing_value, w.spelling) <= 2
QUALIFY row_number() OVER (PARTITION BY m.domain_name, m.missing_value ORDER BY distance, w.entry_id) = 1;

CREATE TABLE main_totals AS
SELECT file_id, city, row_date AS date_key, file_name, sector,
    count(*) AS num_record,
    whole_total(stock) AS stock,
    whole_total(taken) AS taken,
    if(is_for_sale(sector), NULL, whole_total(as_number(new_supply))) AS new_supply,
    if(is_for_sale(sector), whole_total(as_number(available_units)), NULL) AS available_units,
    if(is_for_sale(sector), whole_total(as_number(quarterly_sales)), NULL) AS quarterly_sales
FROM main_accepted
GROUP BY file_id, city, row_date, file_name, sector;

CREATE TABLE file_summaries AS
SELECT *, looked_up('City', NULL, clean(regexp_replace(area, '[0-9]+$', ''))) AS city
FROM (
    SELECT file_id, file_rank, sector, area, modified_at, modified_by,
        arg_min_null(row_date, row_no) AS date_key,
        count(*) AS record_count,
        sum(stock) AS stock, sum(taken) AS taken, sum(price) AS price,
        sum(as_number(total_supply)) AS total_supply,
        sum(as_number(available_units)) AS available_units,
        sum(as_number(quarterly_sales)) AS quarterly_sales,
        sum(as_number(unit_primary_price)) AS unit_primary_price,
        sum(as_number(occupancy)) AS occupancy
    FROM main_typed WHERE form IS NOT NULL GROUP BY ALL);

CREATE TABLE latest_summaries AS
SELECT *, count(*) OVER (PARTITION BY sector, area, cal_year, cal_quarter) AS submissions
FROM file_summaries JOIN calendar_days USING (date_key)
WHERE city IS NOT NULL
QUALIFY file_rank = max(file_rank) OVER (PARTITION BY sector, area, cal_year, cal_quarter);

-- The other feeds

CREATE TABLE park_rows AS
SELECT *, named_member(row_key) AS known_key,
    row_no < max(row_no) OVER (PARTITION BY file_id, c['date_key'], c['sub_project_name']) AS repeated,
    city || district || status || project_sub_type || developer IS NULL AS missed
FROM (
    SELECT *, key_of('IP', clean(c['sub_project_name']), city, district, project_sub_type) AS row_key
    FROM (
        SELECT *, as_date_key(c['date_key']) AS date_key,
            looked_up('City', NULL, clean(c['city'])) AS city,
            looked_up('District', NULL, clean(c['district'])) AS district,
            looked_up('Status', NULL, clean(c['status'])) AS status,
            looked_up('Sub_Type', 'IP', clean(coalesce(c['project_sub_type'], c['project_type']))) AS project_sub_type,
            looked_up('Developer', 'Ip', coalesce(clean(c['developer_name']), 'No Information')) AS developer
        FROM sheet_maps WHERE feed = 'IP'));

CREATE TABLE tenant_rows AS
SELECT *, city || district IS NULL AS missed,
    count(*) OVER (PARTITION BY file_id, c['date_key'], c['sub_project_name'], c['tenant_name_vn']) > 1 AS repeated
FROM (
    SELECT *, as_date_key(c['date_key']) AS date_key,
        looked_up('City', NULL, clean(c['city'])) AS city,
        looked_up('District', NULL, clean(c['district'])) AS district,
        looked_up('Country', NULL, clean(c['nationality'])) AS nationality,
        as_label(coalesce(c['project_sub_type'], c['project_type'])) AS project_sub_type
    FROM sheet_maps WHERE feed = 'TENANT');

CREATE TABLE product_rows AS
SELECT *, city || district IS NULL AS missed,
    if(sector = 'VLTH',
        (SELECT if(count(DISTINCT k.member_key) = 1, max(k.project_key), NULL)
            FROM keyed_projects k WHERE k.member_key[:4] = row_key[:4]),
        named_member(row_key)) AS project_key,
    count(*) OVER (
        PARTITION BY file_id, c['date_key'], c['project_city_name'], c['project_district_name'], c['product_code']
    ) > 1 AS repeated
FROM (
    SELECT *, key_of(sector, clean(c['sub_project_name']), city, district, grade) AS row_key
    FROM (
        SELECT *, as_date_key(c['date_key']) AS date_key,
            looked_up('City', NULL, clean(c['project_city_name'])) AS city,
            looked_up('District', NULL, clean(c['project_district_name'])) AS district,
            if(is_graded(sector), coalesce(looked_up('Grade', NULL, clean(c['grade'])), 'Unrated'), NULL) AS grade
        FROM sheet_maps WHERE feed = 'PM'));

CREATE TABLE indicator_rows AS
SELECT *, city || indicator IS NULL AS missed
FROM (
    SELECT *, as_date_key(c['date_key']) AS date_key,
        looked_up('City', NULL, clean(c['city'])) AS city,
        looked_up('Indicator', NULL, clean(c['indicator'])) AS indicator,
        as_label(c['district']) AS district,
        as_label(c['attribute_lv1']) AS attribute_lv1,
        as_label(c['indicator_unit']) AS indicator_unit,
        as_number(c['value']) AS indicator_value
    FROM sheet_maps WHERE feed = 'MACRO');

CREATE TABLE commentary_rows AS
SELECT *, looked_up('City', NULL, clean(c['city'])) AS city FROM sheet_maps WHERE feed = 'COMMENTARY';

CREATE TABLE investment_rows AS
SELECT *, city || district || project_name_eng || investor_nationality || industry_lv1 IS NULL AS missed
FROM (
    SELECT *,
        looked_up('City', NULL, clean(c['city'])) AS city,
        looked_up('District', NULL, coalesce(clean(c['district']), 'No Information')) AS district,
        looked_up('Project_Name', NULL, clean(c['project_name'])) AS project_name_eng,
        looked_up('Investor_Nationality', NULL, clean(c['investor_nationality'])) AS investor_nationality,
        looked_up('Industry_Lv1', NULL, clean(c['industry_lv1'])) AS industry_lv1
    FROM sheet_maps WHERE feed = 'FDI');

CREATE TABLE work_rows AS
SELECT *, city || district || infrastructure_level_1 || infrastructure_level_2 IS NULL AS missed
FROM (
    SELECT *,
        looked_up('City', NULL, clean(c['city'])) AS city,
        looked_up('District', NULL, clean(c['district'])) AS district,
        looked_up('Infrastructure_Level_1', NULL, clean(c['infrastructure_level_1'])) AS infrastructure_level_1,
        looked_up('Infrastructure_Level_2', NULL, clean(c['infrastructure_level_2'])) AS infrastructure_level_2
    FROM sheet_maps WHERE feed = 'INFRA');

CREATE TABLE sheet_evidence AS
SELECT file_id, repeated, missed, false AS unmatched, city, date_key, c['sub_project_name'] AS counted FROM park_rows
UNION ALL SELECT file_id, repeated, missed, false, city, date_key, c['sub_project_name'] FROM tenant_rows
UNION ALL SELECT file_id, repeated, missed, project_key IS NULL, city, date_key, c['sub_project_name'] FROM product_rows
UNION ALL SELECT file_id, false, missed, false, city, date_key, c['indicator'] FROM indicator_rows
UNION ALL SELECT file_id, false, city IS NULL, false, city, name_date, NULL FROM commentary_rows
UNION ALL SELECT file_id, false, missed, false, NULL, name_date, c['project_name'] FROM investment_rows
UNION ALL SELECT file_id, false, missed, false, city, name_date, c['infratructure_project'] FROM work_rows;

CREATE TABLE sheet_verdicts AS
SELECT file_id, count(*) AS row_count, CASE
    WHEN feed IN ('COMMENTARY', 'FDI', 'INFRA') AND name_date IS NULL THEN 'bad_name'
    WHEN feed = 'PM' AND NOT coalesce(is_for_sale(sector), false) THEN 'bad_name'
    WHEN bool_or(repeated) THEN 'duplicates'
    WHEN bool_or(missed) THEN 'misses'
    WHEN bool_or(unmatched) THEN 'unknown_key'
    ELSE 'accepted' END AS verdict
FROM sheet_evidence JOIN listed_files USING (file_id)
GROUP BY file_id, feed, sector, name_date;

-- Stored facts

CREATE TABLE all_facts AS
SELECT f.*,
    if(sector = 'IP', land_leaseable_land_area, main_stock(f)) AS stock,
    if(sector = 'IP', land_leased_land_area, main_taken(f)) AS taken,
    if(sector = 'IP', land_avg_rent_actual, main_price(f)) AS price,
    dense_rank() OVER (PARTITION BY file_name ORDER BY import_date DESC) AS version_age
FROM market_facts f;

CREATE TABLE current_facts AS SELECT * FROM all_facts WHERE version_age = 1;

CREATE TABLE fact_totals AS
SELECT file_name, sector, project_city_name AS city, date_key,
    count(*) AS num_record,
    if(is_main(sector), whole_total(stock), NULL) AS stock,
    if(is_main(sector), whole_total(taken), NULL) AS taken,
    if(is_main(sector) AND NOT is_for_sale(sector), whole_total(new_supply), NULL) AS new_supply,
    if(is_for_sale(sector), whole_total(available_units), NULL) AS available_units,
    if(is_for_sale(sector), whole_total(quarterly_sales), NULL) AS quarterly_sales
FROM current_facts JOIN calendar_days USING (date_key)
GROUP BY file_name, sector, project_city_name, date_key;

CREATE TABLE main_audit AS
WITH newest AS (
    SELECT file_name, arg_max(file_id, file_rank) AS file_id FROM main_verdicts WHERE verdict = 'accepted' GROUP BY ALL
), both_sides AS (
    SELECT * EXCLUDE (file_id), 'file' AS side FROM main_totals WHERE file_id IN (SELECT file_id FROM newest)
    UNION ALL BY NAME
    SELECT *, 'stored' AS side FROM fact_totals WHERE file_name IN (SELECT file_name FROM newest)
)
SELECT file_name, sector, city, date_key, metric,
    max(figure) FILTER (side = 'file') AS file_value,
    max(figure) FILTER (side = 'stored') AS stored_value,
    CASE WHEN stored_value IS NULL THEN 'file_only' WHEN file_value IS NULL THEN 'stored_only'
        WHEN file_value = stored_value THEN 'equal' ELSE 'different' END AS outcome
FROM both_sides
    UNPIVOT (figure FOR metric IN (num_record, stock, taken, new_supply, available_units, quarterly_sales))
GROUP BY file_name, sector, city, date_key, metric;

CREATE TABLE market_sums AS
SELECT f.sector, p.project_city_name AS city, cal_year, cal_quarter, count(*) AS record_count,
    sum(stock) AS stock, sum(taken) AS taken, sum(price) AS price, sum(total_supply) AS total_supply,
    sum(available_units) AS available_units, sum(quarterly_sales) AS quarterly_sales,
    sum(unit_primary_price) AS unit_primary_price, sum(occupancy) AS occupancy
FROM current_facts f JOIN calendar_days USING (date_key) JOIN projects p USING (project_key)
WHERE is_main(f.sector)
GROUP BY ALL;

-- Corrections

CREATE TABLE update_rows AS
WITH standard AS (
    SELECT *, as_date_key(date_key) AS row_date,
        looked_up('City', NULL, clean_keeping_zero(project_city_name)) AS city,
        looked_up('District', NULL, clean_keeping_zero(project_district_name)) AS district,
        CASE WHEN is_graded(sector) THEN looked_up('Grade', NULL, clean_keeping_zero(grade))
            WHEN is_main(sector) THEN looked_up('Type', sector, clean_keeping_zero(sub_project_type))
            WHEN sector = 'IP' THEN looked_up('Sub_Type', 'IP', clean_keeping_zero(sub_project_type)) END AS found_class
    FROM patch_data WHERE feed = 'UPDATE'
), classed AS (
    SELECT *, key_of(sector, clean_keeping_zero(sub_project_name), city, district,
        coalesce(found_class, if(is_graded(sector), 'Unrated', NULL))) AS row_key
    FROM standard
)
SELECT *,
    city || district IS NULL OR coalesce((is_graded(sector) OR sector = 'IP') AND found_class IS NULL, false) AS missed,
    named_key IS NOT NULL
        AND NOT EXISTS (FROM current_facts f WHERE f.project_key = named_key AND f.date_key = row_date) AS orphan
FROM (SELECT *, named_member(row_key) AS named_key FROM classed);

CREATE TABLE update_verdicts AS
SELECT file_id, sector, count(*) AS row_count, count(*) FILTER (orphan) AS orphan_rows, CASE
    WHEN bool_or(missed) THEN 'misses'
    WHEN bool_or(named_key IS NULL) THEN 'unknown_key'
    WHEN count(DISTINCT [named_key, row_date]) < count(*) THEN 'repeated_key'
    WHEN bool_or(orphan) THEN 'orphans'
    ELSE 'accepted' END AS verdict
FROM update_rows
GROUP BY file_id, sector;

CREATE MACRO patch_number(x, y) AS if(y, numeral(clean_keeping_zero(x)), NULL);

CREATE TABLE accepted_patches AS
SELECT file_id, row_no, file_name, modified_at, file_rank, sector, named_key AS project_key, row_date AS date_key,
    title_case(replace(clean_keeping_zero(form), ',', '')) AS form,
    title_case(replace(clean_keeping_zero(project_status), ',', '')) AS project_status,
    patch_number(nla, sector IN ('RETAIL', 'OFFICE')) AS nla,
    patch_number(leased_area, sector = 'RETAIL') AS leased_area,
    patch_number(vacant_area, sector IN ('RETAIL', 'OFFICE')) AS vacant_area,
    patch_number(avg_gross_rent, sector IN ('RETAIL', 'OFFICE')) AS avg_gross_rent,
    patch_number(new_supply, is_main(sector) AND NOT is_for_sale(sector)) AS new_supply,
    patch_number(leased_area_end_of_q, sector = 'OFFICE') AS leased_area_end_of_q,
    patch_number(total_supply, sector IN ('HOTEL', 'SERVICED_APARTMENT', 'APARTMENT', 'VLTH')) AS total_supply,
    patch_number(leased_rooms, sector = 'HOTEL') AS leased_rooms,
    patch_number(occupancy, sector = 'HOTEL') AS occupancy,
    patch_number(avg_room_price, sector = 'HOTEL') AS avg_room_price,
    patch_number(leased_units, sector = 'SERVICED_APARTMENT') AS leased_units,
    patch_number(avg_rent, sector = 'SERVICED_APARTMENT') AS avg_rent,
    patch_number(total_launched_units, is_for_sale(sector)) AS total_launched_units,
    patch_number(total_sold_units, is_for_sale(sector)) AS total_sold_units,
    patch_number(available_units, is_for_sale(sector)) AS available_units,
    patch_number(quarterly_sales, is_for_sale(sector)) AS quarterly_sales,
    patch_number(nsa_primary_price, sector = 'APARTMENT') AS nsa_primary_price,
    patch_number(nfa_primary_price, sector = 'APARTMENT') AS nfa_primary_price,
    patch_number(la_primary_price, sector = 'VLTH') AS la_primary_price,
    patch_number(unit_primary_price, sector = 'VLTH') AS unit_primary_price,
    patch_number(land_leaseable_land_area, sector = 'IP') AS land_leaseable_land_area,
    patch_number(land_leased_land_area, sector = 'IP') AS land_leased_land_area,
    patch_number(land_avg_rent_actual, sector = 'IP') AS land_avg_rent_actual
FROM update_rows
WHERE file_id IN (SELECT file_id FROM update_verdicts WHERE verdict = 'accepted');

-- A stored fact is the first layer and its patches are the later ones. Park and main-sector patches are separate runs.
CREATE TABLE patched_facts AS
WITH hits AS (
    SELECT f.surrogate_id, f.file_name, p.sector = 'IP' AS parks, p.* EXCLUDE (file_name, sector)
    FROM current_facts f JOIN accepted_patches p USING (project_key, date_key)
    WHERE is_main(p.sector) OR p.sector = 'IP'
), layers AS (
    SELECT *, 0 AS file_rank FROM current_facts JOIN (SELECT DISTINCT file_name, parks FROM hits) USING (file_name)
    UNION ALL BY NAME
    SELECT * FROM hits
)
SELECT surrogate_id AS source_id, parks, count(*) > 1 AS patched,
    arg_max(COLUMNS(* EXCLUDE (surrogate_id, parks)), [file_rank, coalesce(row_no, 0)])
FROM layers
GROUP BY surrogate_id, parks;

CREATE TABLE key_pairs AS
WITH sides AS (
    SELECT file_id, row_no, file_rank, sector, is_new,
        coalesce(clean_keeping_zero(if(is_new, new_sub_project_name, NULL)), clean_keeping_zero(sub_project_name)) AS n,
        coalesce(clean_keeping_zero(if(is_new, new_project_city_name, NULL)), clean_keeping_zero(project_city_name)) AS c,
        coalesce(
            clean_keeping_zero(if(is_new, new_project_district_name, NULL)), clean_keeping_zero(project_district_name)
        ) AS d,
        coalesce(clean_keeping_zero(if(is_new, new_grade, NULL)), clean_keeping_zero(grade)) AS g,
        coalesce(clean_keeping_zero(if(is_new, new_sub_project_type, NULL)), clean_keeping_zero(sub_project_type)) AS t
    FROM (SELECT *, unnest([false, true]) AS is_new FROM patch_data WHERE feed = 'REKEY')
), standard AS (
    SELECT *, looked_up('City', NULL, c) AS city, looked_up('District', NULL, d) AS district,
        CASE WHEN sector IN ('RETAIL', 'VLTH') THEN looked_up('Type', sector, t)
            WHEN sector = 'IP' THEN looked_up('Sub_Type', 'IP', t)
            WHEN is_graded(sector) THEN looked_up('Grade', NULL, g) END AS found_class
    FROM sides
), named AS (
    SELECT *, if(city || district || if(is_main(sector) OR sector = 'IP', found_class, '') IS NULL,
        NULL, named_member(row_key)) AS named_key
    FROM (SELECT *, key_of(sector, n, city, district, found_class) AS row_key FROM standard)
)
SELECT file_id, row_no, file_rank, sector,
    max(named_key) FILTER (NOT is_new) AS project_key, max(named_key) FILTER (is_new) AS new_project_key
FROM named
WHERE file_id NOT IN (SELECT file_id FROM named WHERE named_key IS NULL)
GROUP BY ALL;

CREATE TABLE key_chains AS
WITH RECURSIVE successors AS (
    SELECT project_key, arg_max(new_project_key, [file_rank, row_no]) AS successor
    FROM key_pairs GROUP BY project_key HAVING successor <> project_key
), ending AS (
    SELECT project_key, successor AS final_key, 1 AS hops
    FROM successors WHERE successor NOT IN (SELECT project_key FROM successors)
    UNION ALL
    SELECT s.project_key, e.final_key, e.hops + 1 FROM successors s JOIN ending e ON e.project_key = s.successor
)
SELECT * FROM successors LEFT JOIN ending USING (project_key);
