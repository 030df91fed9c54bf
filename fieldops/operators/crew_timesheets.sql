-- Hours per user and calendar day: time covered by any punch, and all punches added up.
WITH live AS (
  SELECT user_id, "in" AS began, "out" AS ended, coalesce("in" <= "out", false) AS whole
  FROM timeclock WHERE deleted_at IS NULL AND user_id IS NOT NULL),
pieces AS (
  SELECT user_id, day::DATE AS day, greatest(began, day) AS a, least(ended, day + INTERVAL 1 DAY) AS b
  FROM (SELECT *, unnest(generate_series(date_trunc('day', began)::TIMESTAMP, ended, INTERVAL 1 DAY)) AS day
        FROM live WHERE whole)),
reached AS (
  SELECT *, max(b) OVER (PARTITION BY user_id, day ORDER BY a, b
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM pieces WHERE a < b),
hours AS (
  SELECT user_id, day, sum(greatest(date_diff('microsecond', greatest(a, coalesce(reach, a)), b), 0)) / 3.6e9 AS worked,
         sum(date_diff('microsecond', a, b)) / 3.6e9 AS punched, min(a) AS first_in, max(b) AS last_out
  FROM reached GROUP BY ALL),
bad AS (
  SELECT user_id, coalesce(began, ended)::DATE AS day, count(*) AS n FROM live WHERE NOT whole GROUP BY ALL)
SELECT coalesce(h.user_id, f.user_id) AS user_id, coalesce(h.day, f.day) AS day,
       coalesce(worked, 0)::DOUBLE AS worked_hours, coalesce(punched, 0)::DOUBLE AS punched_hours,
       first_in, last_out, coalesce(n, 0)::BIGINT AS faulty
FROM hours h FULL JOIN bad f ON h.user_id = f.user_id AND h.day = f.day
