SELECT source_id, file_name, project_key, date_key, form, project_status, land_leaseable_land_area,
    land_leased_land_area, land_avg_rent_actual, patched
FROM patched_facts
WHERE parks
