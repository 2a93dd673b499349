SELECT * EXCLUDE (micros) FROM delivered_customers
