SELECT * FROM hr_daily
