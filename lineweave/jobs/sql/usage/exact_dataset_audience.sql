SELECT type_name, qualified_name, count(DISTINCT make_timestamp(epoch_us(ended_at))::DATE) AS n_days,
    count(DISTINCT exec_user) AS n_users, count(DISTINCT app_id) AS n_apps
FROM ({{dated_reads}}) GROUP BY 1, 2
