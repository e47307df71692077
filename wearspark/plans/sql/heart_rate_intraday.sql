SELECT z.id, z."time", z.value, z.zone FROM zoned z
JOIN (SELECT id, max("date") AS d FROM zoned GROUP BY id) l ON z.id = l.id AND z."date" = l.d
ORDER BY z.id, z."time", z.value
