SELECT source_id, file_name, sector, project_key, date_key, form, project_status, nla, leased_area, vacant_area,
    avg_gross_rent, new_supply, leased_area_end_of_q, total_supply, leased_rooms, occupancy, avg_room_price,
    leased_units, avg_rent, total_launched_units, total_sold_units, available_units, quarterly_sales,
    nsa_primary_price, nfa_primary_price, la_primary_price, unit_primary_price, patched
FROM patched_facts
WHERE NOT parks
