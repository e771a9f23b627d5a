SELECT file_id, row_no, file_name, modified_at AS file_date, sector, project_key, date_key, form, project_status,
    if(sector = 'IP', land_leaseable_land_area, main_stock(p)) AS stock,
    if(sector = 'IP', land_leased_land_area, main_taken(p)) AS taken,
    if(sector = 'IP', land_avg_rent_actual, main_price(p)) AS price,
    (list_count([form, project_status]) + list_count([*COLUMNS(* EXCLUDE (
        file_id, row_no, file_name, modified_at, file_rank, sector, project_key, date_key, form, project_status
    ))]))::INT AS values_set
FROM accepted_patches p
