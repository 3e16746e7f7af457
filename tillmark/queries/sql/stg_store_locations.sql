SELECT locationid AS location_id, address, city, managername AS manager_name
FROM raw_locations
