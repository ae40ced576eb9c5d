-- SPT tests whose N-value differs from blows 3 to 6.
SELECT clnt_id, proj_id, point_id, top, n_value, blow3 + blow4 + blow5 + blow6 AS drive_blows,
       n_value - (blow3 + blow4 + blow5 + blow6) AS difference
FROM spt_tests
WHERE n_value IS NOT NULL AND blow3 + blow4 + blow5 + blow6 IS NOT NULL
  AND blow3 + blow4 + blow5 + blow6 <> n_value
