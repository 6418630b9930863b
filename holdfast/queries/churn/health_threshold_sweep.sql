WITH decided AS (
    SELECT * FROM scored_months WHERE calendar_month <= (SELECT calendar_end - INTERVAL 3 MONTH FROM reporting_period)
)
SELECT
    CAST(cut AS INT) AS threshold,
    count(is_hit) AS n_flagged,
    count(*) FILTER (is_hit) AS n_flagged_hits,
    n_flagged_hits / nullif(n_flagged, 0) AS precision_rate,
    n_flagged_hits / (SELECT nullif(count(*), 0) FROM decided WHERE is_hit) AS recall_rate,
    (n_flagged - n_flagged_hits) / (SELECT nullif(count(*), 0) FROM decided WHERE NOT is_hit) AS false_alarm_rate
FROM range(1, 101) AS cuts(cut) LEFT JOIN decided ON health_score < cut
GROUP BY cut
