-- requires: store_day_net_sales
SELECT * FROM store_day_net_sales
