SELECT id, min("date") AS first_date, max("date") AS last_date FROM (
    SELECT id, "date" FROM activity UNION ALL SELECT id, "date" FROM nights UNION ALL SELECT id, "date" FROM weigh_ins
) GROUP BY id
