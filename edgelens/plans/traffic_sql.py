"""Reference SQL (DuckDB) for the traffic analyses, independent of the Spark jobs."""

from edgelens.plans.batch_sql import _FIELDS, BYTES_LEVEL, FULL_LEVEL, OWNER_CTE, STRUCTURED_CTE

VISITS_BY_DOMAIN_SQL = f"""WITH {STRUCTURED_CTE},
views AS (
    SELECT domain, client_ip, user_agent, event_time,
           lag(event_time) OVER (PARTITION BY domain, client_ip, user_agent ORDER BY event_time) AS before
    FROM structured WHERE {FULL_LEVEL} AND mime = 'text/html'
),
numbered AS (
    SELECT *, sum(CASE WHEN event_time <= before + INTERVAL 30 MINUTE THEN 0 ELSE 1 END) OVER (
        PARTITION BY domain, client_ip, user_agent ORDER BY event_time) AS visit
    FROM views
),
visits AS (
    SELECT domain, min(event_time) AS begun, max(event_time) AS ended, count(*) AS n
    FROM numbered GROUP BY domain, client_ip, user_agent, visit
)
SELECT domain, strftime(begun + INTERVAL 8 HOUR, '%Y%m%d') AS day, count(*) AS visits,
       CAST(sum(n) AS BIGINT) AS page_views, count(*) FILTER (n = 1) AS single_page_visits,
       avg(epoch_ms(ended) - epoch_ms(begun)) / 1000 AS avg_visit_sec
FROM visits GROUP BY ALL"""

_ARCHIVED_CTE = r"""
archive_split AS (
    SELECT folder_day, CASE WHEN contains(body, ' ') THEN regexp_replace(body, '^[^ ]* +', '') END AS message
    FROM (SELECT day AS folder_day, regexp_replace(value, '^[0-9]{8}\t', '') AS body
          FROM archive_lines WHERE day <> '19700101')
),""" + _FIELDS.format(name="archived", src="archive_split")

CUSTOMER_BANDWIDTH_BILLING_SQL = f"""WITH {STRUCTURED_CTE}, {OWNER_CTE}, {_ARCHIVED_CTE},
used AS (
    SELECT 'archive' AS source, domain, minute, day, bytes FROM archived WHERE {BYTES_LEVEL} AND day = folder_day
    UNION ALL
    SELECT 'stream', domain, minute, day, bytes FROM structured
    WHERE {BYTES_LEVEL} AND day NOT IN (SELECT folder_day FROM archive_split)
),
minutes AS (
    SELECT owner_id, day, source, minute, sum(bytes) AS bytes
    FROM used JOIN owner_dim USING (domain) WHERE owner_id <> 0 GROUP BY ALL
),
days AS (
    SELECT owner_id, day, source, sum(bytes) AS bytes, list_reverse_sort(list(bytes)) AS highest
    FROM minutes GROUP BY ALL
)
SELECT owner_id, day, source, CAST(bytes AS BIGINT) AS bytes,
       CAST(coalesce(highest[73], 0) AS DOUBLE) / 60 AS billed_bytes_per_sec FROM days"""

HOTLINKED_TRAFFIC_SQL = f"""WITH {STRUCTURED_CTE}, {OWNER_CTE},
pulled AS (
    SELECT domain, day, bytes,
           list_filter(string_split(list_filter(string_split(message, '"'), lambda x: x <> ' ')[2], '/'),
                       lambda x: x <> '')[2] AS referer_domain
    FROM structured WHERE {BYTES_LEVEL}
)
SELECT o.owner_id, p.domain, p.referer_domain, p.day, count(*) AS requests, CAST(sum(p.bytes) AS BIGINT) AS bytes
FROM pulled p JOIN owner_dim o ON o.domain = p.domain LEFT JOIN owner_dim r ON r.domain = p.referer_domain
WHERE o.owner_id <> 0 AND p.referer_domain IS NOT NULL AND r.owner_id IS DISTINCT FROM o.owner_id
GROUP BY ALL"""

SERVICE_QUALITY_BY_DOMAIN_SQL = f"""WITH {STRUCTURED_CTE},
split AS (
    SELECT *, list_filter(string_split(message, ' '), lambda x: x <> '') AS tok FROM structured WHERE {BYTES_LEVEL}
),
served AS (
    SELECT domain, substr(minute, 1, 10) AS hour, bytes, contains(string_split(tok[4], '/')[1], 'HIT') AS hit,
           TRY_CAST(regexp_extract(tok[4], '^[^/]*/([0-9]{{3}})$', 1) AS INTEGER) AS status,
           CASE WHEN regexp_full_match(tok[2], '[0-9]+') THEN TRY_CAST(tok[2] AS BIGINT) END AS elapsed
    FROM split
),
grouped AS (
    SELECT domain, hour, count(*) AS requests, count(*) FILTER (hit) AS hits, CAST(sum(bytes) AS BIGINT) AS bytes,
           CAST(coalesce(sum(bytes) FILTER (hit), 0) AS BIGINT) AS hit_bytes,
           count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
           count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
           list_sort(list(elapsed) FILTER (elapsed IS NOT NULL)) AS times
    FROM served GROUP BY ALL
)
SELECT * EXCLUDE (times), times[(len(times) * 95 + 99) // 100] AS p95_elapsed_ms FROM grouped"""

HOT_OBJECTS_BY_DOMAIN_SQL = f"""WITH {STRUCTURED_CTE},
objects AS (
    SELECT domain, day, string_split(url, '?')[1] AS object, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
    FROM structured WHERE {BYTES_LEVEL} GROUP BY ALL
)
SELECT domain, day, CAST(row_number() OVER (
           PARTITION BY domain, day ORDER BY bytes DESC, requests DESC, object) AS INTEGER) AS position,
       object, requests, bytes
FROM objects QUALIFY position <= 10"""


EDGE_LOG_DELIVERY_SQL = f"""WITH {STRUCTURED_CTE},
arrived AS (
    SELECT edge_host, reject_reason, kafka_time, event_time,
           strftime(kafka_time + INTERVAL 8 HOUR, '%Y%m%d%H') AS hour,
           strftime(kafka_time + INTERVAL 8 HOUR, '%M') AS minute,
           CAST(epoch_us(kafka_time) - epoch_us(event_time) AS DOUBLE) / 1000000 AS delay
    FROM structured
)
SELECT h.edge_host, t.hour, count(a.hour) AS records, count(a.reject_reason) AS rejected,
       count(*) FILTER (a.delay > 60) AS late, max(a.delay) AS max_delay_sec,
       CAST(60 - count(DISTINCT a.minute) AS INTEGER) AS silent_minutes
FROM (SELECT DISTINCT edge_host FROM arrived) h CROSS JOIN (SELECT DISTINCT hour FROM arrived) t
LEFT JOIN arrived a ON a.edge_host IS NOT DISTINCT FROM h.edge_host AND a.hour = t.hour
GROUP BY h.edge_host, t.hour"""
