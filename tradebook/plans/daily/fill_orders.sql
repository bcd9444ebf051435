WITH priced AS ({{orders_at_open}})
{{executions}}
