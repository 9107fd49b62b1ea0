-- The exceptions on each `day` of a relation `days`, which the user of this definition supplies.
SELECT day, events.*, CAST(day - event_date AS INT) AS age_days,
       ifnull(day - event_date > sla_days, false) AS over_sla,
       ifnull(severity IN ('High', 'Critical'), false) AS high_severity,
       ifnull(event_type = 'Overdue Task' AND due_date < day, false) AS overdue_task,
       ifnull(mandatory_fields_missing_count > 0, false) AS missing_fields,
       ifnull(amount_chf > 250000, false) AS high_amount
FROM {events_clean} AS events
JOIN days ON day BETWEEN event_date AND ifnull(close_date - 1, DATE 'infinity')
WHERE over_sla OR high_severity OR overdue_task OR missing_fields OR high_amount
