SELECT raw.*, if(h.complete, match_fault(h), 'missing_field') AS reason
FROM match_history raw JOIN history_lines h USING (line_id)
WHERE reason IS NOT NULL
