SELECT file_id, row_no, if(tokens[4] = 'RetailerInput', 'retailer_input', 'street_retail') AS target_table, file_name,
    title_case(clean(c['shop_name'])) AS shop_name,
    title_case(clean(c['street'])) AS street,
    as_number(c['asking_rent']) AS asking_rent,
    if(target_table = 'street_retail', as_label(c['contact_number']), title_case(clean(c['contact_number'])))
        AS contact_number,
    if(target_table = 'street_retail', as_label(c['note']), title_case(clean(c['note']))) AS note
FROM sheet_maps
WHERE feed = 'SHOPS'
