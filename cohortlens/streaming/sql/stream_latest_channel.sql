FROM ({{customer_touches}})
