SELECT item_id, given AS answer, count(*) AS n,
       (sum(count(*)) OVER (PARTITION BY item_id))::BIGINT AS n_wrong
FROM (
    SELECT item_id, translate(
        trim(response, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS given
    FROM answer
    WHERE points <= 0 AND NOT is_choice
)
WHERE given <> ''
GROUP BY item_id, given
QUALIFY n_wrong >= 20 AND 10 * n >= n_wrong
