-- However the orders are batched, the stream ends with the P&L of the daily run.
{{end_of_day}}
