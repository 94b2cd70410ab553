WITH d AS (SELECT feed, as_of, count(*) AS n, count(*) FILTER (WHERE status = 'ok') AS n_ok,
                  count(*) FILTER (WHERE status IN ('error', 'timeout')) AS n_failed
           FROM pull_log GROUP BY feed, as_of),
span AS (SELECT max(as_of) - min(as_of) + 1 AS days FROM pull_log)
SELECT feed, sum(n)::BIGINT AS attempts, sum(n_ok)::BIGINT AS ok_pulls, sum(n_failed)::BIGINT AS failed_pulls,
       count(*) FILTER (WHERE n_ok > 0 AND n_failed > 0) AS retried_days,
       (any_value(span.days) - count(*) FILTER (WHERE n_ok > 0))::BIGINT AS days_without_ok,
       min(as_of) AS first_as_of, max(as_of) AS last_as_of
FROM d, span GROUP BY feed
