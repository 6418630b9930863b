SELECT
    export_kind,
    CAST(make_timestamp(epoch_us(exported_at)) AS DATE) AS export_day,
    count(DISTINCT file_name) AS n_files,
    count(DISTINCT (file_name, line_no)) FILTER (line_no > 1) AS n_lines,
    count(DISTINCT (file_name, line_no)) FILTER (line_no > 1 AND line_text = '') AS n_empty,
    count(*) - count(DISTINCT (file_name, line_no)) AS n_resent
FROM export_lines
GROUP BY ALL
