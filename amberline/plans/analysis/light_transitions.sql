SELECT kri_id, previous_light AS from_light, traffic_light AS to_light, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY kri_id, previous_light) AS share
FROM {light_moves}
GROUP BY kri_id, previous_light, traffic_light
