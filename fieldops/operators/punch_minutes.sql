-- Minute boundaries crossed and rounded hours of every punch row.
SELECT id, task_id, m AS minutes,
       coalesce(sign(m) * ((abs(m) + 3) // 6), 0) / 10.0 AS hours
FROM (SELECT id, task_id,
             date_diff('minute', date_trunc('minute', "in"), date_trunc('minute', "out"))::BIGINT AS m
      FROM timeclock)
