SELECT exam_id, make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on,
       count(*) AS n_responses, count(*) FILTER (marked) AS n_marked,
       count(response) FILTER (NOT marked) AS n_waiting
FROM (SELECT DISTINCT * FROM reply)
GROUP BY ALL
