SELECT reject_stage, reject_reason, count(*) AS rows FROM quarantined_trips GROUP BY reject_stage, reject_reason
