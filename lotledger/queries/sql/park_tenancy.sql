WITH newest AS (
    SELECT *, key_of('IP', clean(c['sub_project_name']), city, district, project_sub_type) AS row_key
    FROM (SELECT * FROM tenant_rows QUALIFY NOT bool_or(repeated OR missed) OVER (PARTITION BY file_id))
    QUALIFY file_rank = max(file_rank) OVER (PARTITION BY file_name)
), held AS (
    SELECT project_key, date_key, count(*) AS tenant_rows, count(DISTINCT nationality) AS nationalities,
        sum(as_number(c['acquired_area'])) AS acquired_area
    FROM (SELECT *, named_member(row_key) AS project_key FROM newest)
    GROUP BY project_key, date_key
)
SELECT *, (
    SELECT arg_max_null(land_leased_land_area, (import_date, surrogate_id)) FROM current_facts f
    WHERE f.project_key = held.project_key AND f.date_key = held.date_key) AS leased_land
FROM held
