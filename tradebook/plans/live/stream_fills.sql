-- However the orders are batched, the stream ends with the trades of the batch job.
{{fill_orders}}
