SELECT *, digest = first(digest) OVER (PARTITION BY book_id, folder_name ORDER BY run_no) AS same_as_first
FROM (SELECT book_id, run_no, folder_name, count(content) AS n_files,
             sha256(coalesce(string_agg(content, '' ORDER BY file_name), '')) AS digest
      FROM (SELECT *, CASE WHEN file_name <> 'meta.json' THEN file_name || file_text END AS content FROM day_files)
      GROUP BY ALL)
