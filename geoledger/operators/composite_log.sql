WITH strata AS (SELECT DISTINCT ON (clnt_id, proj_id, point_id, top, base) * FROM geology_intervals WHERE base > top),
runs AS (SELECT DISTINCT ON (clnt_id, proj_id, point_id, top, base) * FROM core_runs WHERE base > top),
tests AS (SELECT DISTINCT ON (clnt_id, proj_id, point_id, top) * FROM spt_tests),
logged AS (
    SELECT clnt_id, proj_id, point_id, top, base FROM strata
    UNION ALL SELECT clnt_id, proj_id, point_id, top, base FROM runs),
cuts AS (
    SELECT clnt_id, proj_id, point_id, top AS d FROM logged UNION SELECT clnt_id, proj_id, point_id, base FROM logged),
slices AS (
    SELECT clnt_id, proj_id, point_id, d AS slice_top,
           lead(d) OVER (PARTITION BY clnt_id, proj_id, point_id ORDER BY d) AS slice_base
    FROM cuts),
soil AS (
    SELECT s.clnt_id, s.proj_id, s.point_id, s.slice_top, g.legend, g.description,
           count(*) OVER w AS layers, row_number() OVER (w ORDER BY g.top DESC, g.base) AS n
    FROM slices s JOIN strata g ON s.clnt_id = g.clnt_id AND s.proj_id = g.proj_id AND s.point_id = g.point_id
         AND g.top <= s.slice_top AND g.base >= s.slice_base
    WINDOW w AS (PARTITION BY s.clnt_id, s.proj_id, s.point_id, s.slice_top)),
rock AS (
    SELECT s.clnt_id, s.proj_id, s.point_id, s.slice_top, c.tcr, c.scr, c.rqd,
           row_number() OVER (PARTITION BY s.clnt_id, s.proj_id, s.point_id, s.slice_top
                              ORDER BY c.top DESC, c.base) AS n
    FROM slices s JOIN runs c ON s.clnt_id = c.clnt_id AND s.proj_id = c.proj_id AND s.point_id = c.point_id
         AND c.top <= s.slice_top AND c.base >= s.slice_base),
counted AS (
    SELECT s.clnt_id, s.proj_id, s.point_id, s.slice_top, count(*) AS spt_count, max(t.n_value) AS max_n
    FROM slices s JOIN tests t ON s.clnt_id = t.clnt_id AND s.proj_id = t.proj_id AND s.point_id = t.point_id
         AND t.top >= s.slice_top AND t.top < s.slice_base
    GROUP BY ALL)
SELECT clnt_id, proj_id, point_id, slice_top, slice_base, coalesce(layers, 0) AS layers, legend, description,
       tcr, scr, rqd, coalesce(spt_count, 0) AS spt_count, max_n
FROM slices
LEFT JOIN (SELECT * FROM soil WHERE n = 1) soil USING (clnt_id, proj_id, point_id, slice_top)
LEFT JOIN (SELECT * FROM rock WHERE n = 1) rock USING (clnt_id, proj_id, point_id, slice_top)
LEFT JOIN counted USING (clnt_id, proj_id, point_id, slice_top)
WHERE soil.n = 1 OR rock.n = 1
