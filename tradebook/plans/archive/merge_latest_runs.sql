WITH finished AS (
    SELECT book_id, trade_date, run_no
    FROM ({{dated_files}})
    WHERE trade_date IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(file_name = 'pnl.csv')
       AND bool_or(file_name = 'meta.json' AND json_valid(file_text) AND regexp_matches(file_text, '^\s*\{'))
), desks AS (
    SELECT book_id, trade_date, cells[list_position(names, 'desk_id')] AS desk_id, run_no, line_no,
           try_cast(cells[list_position(names, 'cash')] AS DOUBLE) AS cash,
           try_cast(cells[list_position(names, 'unreal_pnl')] AS DOUBLE) AS unreal_pnl,
           try_cast(cells[list_position(names, 'realised_pnl')] AS DOUBLE) AS realised_pnl,
           try_cast(cells[list_position(names, 'total_pnl')] AS DOUBLE) AS total_pnl,
           try_cast(cells[list_position(names, 'gross_exposure')] AS DOUBLE) AS gross_exposure,
           try_cast(regexp_extract(cells[list_position(names, 'num_positions')], '^[+-]?\d+$') AS BIGINT) AS num_positions
    FROM ({{csv_lines}})
    JOIN (SELECT book_id, trade_date, max(run_no) AS run_no FROM finished GROUP BY ALL) USING (book_id, trade_date, run_no)
    WHERE file_name = 'pnl.csv'
)
SELECT * EXCLUDE (line_no) FROM desks
WHERE desk_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY book_id, trade_date, desk_id)
