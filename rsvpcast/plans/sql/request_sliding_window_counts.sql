-- Requests per [s, s + 5 min) window for every s a multiple of 2 minutes since the epoch.
WITH m AS (SELECT epoch_us(arrived_at) AS us FROM topic_requests),
w AS (SELECT (us // 120000000) * 120000000 - k * 120000000 AS s, us FROM m CROSS JOIN range(0, 3) AS r(k))
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 300000000) AS window_end, count(*) AS requests
FROM w WHERE us >= s AND us < s + 300000000 GROUP BY s
