SELECT id, "date", 'Very Active' AS activity_type, very_active_minutes AS minutes FROM activity
UNION ALL SELECT id, "date", 'Fairly Active', fairly_active_minutes FROM activity
UNION ALL SELECT id, "date", 'Lightly Active', lightly_active_minutes FROM activity
UNION ALL SELECT id, "date", 'Sedentary', sedentary_minutes FROM activity
