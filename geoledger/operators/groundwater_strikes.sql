WITH water AS (SELECT DISTINCT ON (record_id) * FROM job_records WHERE record_type = 'water'),
strikes AS (
    SELECT record_id, trim(proj_id) AS proj_id, trim(point_id) AS point_id,
           round(try_cast(trim(payload ->> '$.strike_depth') AS DOUBLE), 2) AS strike_m,
           round(try_cast(trim(payload ->> '$.rose_to') AS DOUBLE), 2) AS rose_to_m,
           try_cast(trim(payload ->> '$.minutes') AS DOUBLE) AS minutes
    FROM water),
struck AS (
    SELECT record_id, legend, description, row_number() OVER (PARTITION BY record_id ORDER BY top DESC, base) AS n
    FROM strikes s JOIN geology_intervals g USING (proj_id, point_id)
    WHERE clnt_id = 'TN001' AND top <= strike_m AND strike_m < base)
SELECT record_id, proj_id, point_id, strike_m, rose_to_m, round(strike_m - rose_to_m, 2) AS rise_m, minutes,
       legend, description
FROM strikes LEFT JOIN (SELECT * FROM struck WHERE n = 1) USING (record_id)
