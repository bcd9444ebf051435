WITH pnl AS (
    SELECT book_id, run_no, folder_name,
           try_cast(cells[list_position(names, 'cash')] AS DOUBLE) AS cash,
           try_cast(cells[list_position(names, 'unreal_pnl')] AS DOUBLE) AS unreal_pnl,
           try_cast(cells[list_position(names, 'realised_pnl')] AS DOUBLE) AS realised_pnl,
           try_cast(cells[list_position(names, 'total_pnl')] AS DOUBLE) AS total_pnl,
           try_cast(regexp_extract(cells[list_position(names, 'num_positions')], '^[+-]?\d+$') AS DOUBLE) AS num_positions
    FROM ({{csv_lines}})
    WHERE file_name = 'pnl.csv'
), folders AS (
    SELECT *
    FROM (SELECT book_id, run_no, folder_name FROM day_files
          WHERE file_name IN ('trades.jsonl', 'positions.csv', 'pnl.csv')
          GROUP BY ALL HAVING count(*) = 3)
    NATURAL LEFT JOIN (
        SELECT book_id, run_no, folder_name, sum(cash + unreal_pnl + realised_pnl) AS own_total,
               [sum(cash), sum(realised_pnl), sum(num_positions), sum(total_pnl)] AS figures
        FROM pnl GROUP BY ALL)
    NATURAL LEFT JOIN (
        SELECT book_id, run_no, folder_name, sum(if(side = 'BUY', -qty_exec, qty_exec) * px_exec - fee) AS cash
        FROM ({{trade_lines}}) GROUP BY ALL)
    NATURAL LEFT JOIN (
        SELECT book_id, run_no, folder_name, sum(realised_pnl) AS realised_pnl, count(*) AS num_positions
        FROM ({{position_lines}}) GROUP BY ALL)
)
SELECT * REPLACE (coalesce(implied, 0) AS implied)
FROM (SELECT book_id, run_no, folder_name, unnest(['cash', 'realised_pnl', 'num_positions', 'total_pnl']) AS figure,
             unnest(figures) AS stated, unnest([cash, realised_pnl, num_positions, own_total]) AS implied
      FROM folders)
WHERE stated IS NULL OR abs(stated - coalesce(implied, 0)) > 0.001
