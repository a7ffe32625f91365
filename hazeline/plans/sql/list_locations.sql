SELECT *, if(state_name = '', city_name, city_name || ', ' || state_name) AS display_label
FROM locations
