SELECT * FROM activity WHERE "date" BETWEEN DATE '2025-03-10' AND DATE '2025-04-06'
