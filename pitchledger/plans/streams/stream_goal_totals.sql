SELECT 'live' AS sink, * EXCLUDE (closed) FROM home_windows
UNION ALL
SELECT 'file', * EXCLUDE (closed) FROM home_windows WHERE closed
