SELECT * FROM nights
