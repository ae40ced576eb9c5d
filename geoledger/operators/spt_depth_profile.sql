-- SPT tests per project and 5 m depth band.
SELECT clnt_id, proj_id, CAST(floor(top / 5) * 5 AS INTEGER) AS band_top, count(*) AS tests,
       count(*) FILTER (WHERE n_value IS NULL) AS refusals, avg(n_value) AS mean_n, max(n_value) AS max_n
FROM spt_tests GROUP BY ALL
