SELECT kri_id, greenmax, ambermax, weight FROM kri_thresholds
WHERE weight IS NOT NULL AND NOT isnan(greenmax) AND NOT isnan(ambermax)
