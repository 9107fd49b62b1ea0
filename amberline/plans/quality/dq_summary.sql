SELECT issue, count(event_id) AS cnt
FROM unnest(['Missing BookingLocation', 'Missing Product', 'Future EventDate', 'Negative Amount',
             'Missing Mandatory Fields']) AS rules(issue)
LEFT JOIN {dq_issues_long} USING (issue)
GROUP BY issue
ORDER BY cnt DESC, issue
