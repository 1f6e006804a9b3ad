"""Reports on sales, products, customers, support and data quality.

Reports take conformed tables, so they can run on a stored warehouse or directly on the sources.
A stored mart can be passed wherever a report expects `orders` with `order_total` or `ticket_count`.
"""
