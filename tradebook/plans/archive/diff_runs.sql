WITH runs AS (
    SELECT DISTINCT book_id, folder_name, run_no, min(run_no) OVER (PARTITION BY book_id, folder_name) AS first_run
    FROM day_files
)
SELECT r.book_id, r.folder_name, r.run_no, file_name, line_text,
       count(*) FILTER (l.run_no = first_run) AS n_first,
       count(*) FILTER (l.run_no = r.run_no) AS n_rerun
FROM runs r JOIN ({{file_lines}}) l USING (book_id, folder_name)
WHERE r.run_no > first_run AND file_name IN ('orders.jsonl', 'trades.jsonl', 'positions.csv', 'pnl.csv')
GROUP BY ALL
HAVING n_first <> n_rerun
