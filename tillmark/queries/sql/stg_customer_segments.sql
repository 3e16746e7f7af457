SELECT code::BIGINT AS segment_id, segment_name
FROM (VALUES (1, 'New'), (2, 'Casual'), (3, 'Loyal'), (4, 'At Risk')) AS codes(code, segment_name)
