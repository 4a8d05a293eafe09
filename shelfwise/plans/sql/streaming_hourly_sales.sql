-- requires: hourly_sales
SELECT * FROM hourly_sales WHERE billnumber > 0
