-- Length-weighted core recovery and rock quality per point.
SELECT clnt_id, proj_id, point_id, count(*) AS runs,
       COALESCE(sum(base - top) FILTER (WHERE base > top), 0) AS cored_m,
       sum(tcr * (base - top)) FILTER (WHERE base > top AND tcr IS NOT NULL) / sum(base - top) FILTER (WHERE base > top AND tcr IS NOT NULL) AS w_tcr,
       sum(scr * (base - top)) FILTER (WHERE base > top AND scr IS NOT NULL) / sum(base - top) FILTER (WHERE base > top AND scr IS NOT NULL) AS w_scr,
       sum(rqd * (base - top)) FILTER (WHERE base > top AND rqd IS NOT NULL) / sum(base - top) FILTER (WHERE base > top AND rqd IS NOT NULL) AS w_rqd
FROM core_runs GROUP BY ALL
