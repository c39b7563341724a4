-- A real day or time in one of the three accepted layouts.
CASE WHEN contains($column, '0000') THEN NULL
     WHEN regexp_full_match($column,
         ' *(\d{4}-\d\d-\d\d( [0-2]\d:[0-5]\d:[0-5]\d)?|\d\d\.\d\d\.\d{4}) *')
     THEN try_strptime(trim($column, ' '), ['%Y-%m-%d', '%d.%m.%Y', '%Y-%m-%d %H:%M:%S'])
END
