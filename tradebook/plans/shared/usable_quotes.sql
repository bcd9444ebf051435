SELECT * FROM mid_quotes WHERE isfinite(mid) AND mid > 0
