-- Core runs whose recoveries break TCR >= SCR >= RQD or exceed 100 %.
WITH c AS (
    SELECT clnt_id, proj_id, point_id, top, base, tcr, scr, rqd,
           concat_ws(',', CASE WHEN scr > tcr THEN 'scr_above_tcr' END,
                          CASE WHEN rqd > scr THEN 'rqd_above_scr' END,
                          CASE WHEN tcr > 100 OR scr > 100 OR rqd > 100 THEN 'above_100' END) AS problems
    FROM core_runs
)
SELECT * FROM c WHERE problems <> ''
