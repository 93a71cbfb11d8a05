"""Reference SQL for the batch jobs, written for DuckDB.

Each constant computes one job's full result from the raw tables,
registered as views under their own names (``log_envelopes``,
``domain_owners``, ``ip_ranges``, ``province_vocab``, ``isp_vocab``,
``archive_lines``).  The SQL shares no code with the Spark jobs: it parses
the JSON with DuckDB's JSON functions, locates clients with an ASOF join
and matches labels with a plain ``contains`` join, so the tests that
compare the two check the Spark design, not just its expressions.

The parameters match those of the jobs: the vendor placeholder
``' IPDB.EXAMPLE'``, the range search text ``'星联'``, the backfill day
``'20250619'`` and the bandwidth index ``'edge-bandwidth'``.
"""

# Access-line fields of a relation ``{src}`` that has a ``message`` column.
_FIELDS = r"""
{name}_tok AS (
    SELECT *, list_filter(string_split(message, ' '), lambda x: x <> '') AS tok FROM {src}
),
{name}_fields AS (
    SELECT *,
        CASE WHEN regexp_full_match(tok[1], '[0-9]{{1,10}}\.[0-9]{{3}}')
             THEN epoch_ms(TRY_CAST(replace(tok[1], '.', '') AS BIGINT)) END AS event_time,
        tok[3] AS client_ip,
        CASE WHEN regexp_full_match(tok[5], '[0-9]+') THEN TRY_CAST(tok[5] AS BIGINT) END AS bytes,
        tok[7] AS url,
        list_filter(string_split(tok[7], '/'), lambda x: x <> '')[2] AS domain,
        tok[10] AS mime,
        list_filter(string_split(message, '"'), lambda x: x <> ' ')[3] AS user_agent
    FROM {name}_tok
),
{name} AS (
    SELECT * EXCLUDE (tok),
        strftime(event_time + INTERVAL 8 HOUR, '%Y%m%d%H%M') AS minute,
        strftime(event_time + INTERVAL 8 HOUR, '%Y%m%d') AS day,
        CASE WHEN message IS NULL THEN 'envelope'
             WHEN event_time IS NULL THEN 'time'
             WHEN domain IS NULL THEN 'domain'
             WHEN bytes IS NULL THEN 'bytes'
             WHEN mime IS NULL THEN 'mime' END AS reject_reason
    FROM {name}_fields
)"""

# One row per record position with its parsed fields.
STRUCTURED_CTE = r"""
records AS (
    SELECT DISTINCT topic, kafka_partition, kafka_offset,
           CAST(kafka_time AS TIMESTAMP) AS kafka_time, value
    FROM log_envelopes
),
envelopes AS (
    SELECT *,
        CASE WHEN try(json_type(value)) = 'OBJECT'
              AND try(json_type(value, '$.message')) = 'VARCHAR'
             THEN json_extract_string(value, '$.message') END AS message
    FROM records
),
unwrapped AS (
    SELECT *,
        CASE WHEN message IS NOT NULL AND try(json_type(value, '$.host')) = 'VARCHAR'
             THEN json_extract_string(value, '$.host') END AS edge_host
    FROM envelopes
),""" + _FIELDS.format(name="structured", src="unwrapped")

COUNT_LEVEL = "(reject_reason IS NULL OR reject_reason IN ('bytes', 'mime'))"
BYTES_LEVEL = "(reject_reason IS NULL OR reject_reason = 'mime')"
FULL_LEVEL = "(reject_reason IS NULL)"

OWNER_CTE = r"""
owner_dim AS (
    SELECT domain, CAST(max(coalesce(owner_id, 0)) AS INTEGER) AS owner_id
    FROM domain_owners GROUP BY domain
)"""


def _ipv4(col: str) -> str:
    parts = [f"TRY_CAST(string_split({col}, '.')[{i}] AS BIGINT)" for i in range(1, 5)]
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}') "
        f"AND greatest({', '.join(parts)}) <= 255 "
        f"THEN {parts[0]} * 16777216 + {parts[1]} * 65536 + {parts[2]} * 256 + {parts[3]} END"
    )


RANGES_CTE = rf"""
ranges AS (
    SELECT DISTINCT ip_start, ip_end, location, carrier FROM (
        SELECT {_ipv4('begin_ip')} AS ip_start, {_ipv4('end_ip')} AS ip_end, location,
               CASE WHEN carrier = ' IPDB.EXAMPLE' THEN '' ELSE carrier END AS carrier
        FROM ip_ranges
    ) WHERE ip_start IS NOT NULL AND ip_end IS NOT NULL AND ip_start <= ip_end
),
winners AS (
    SELECT ip_start, ip_end, location, carrier FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ip_start ORDER BY ip_end DESC, location, carrier) AS rn
        FROM ranges
    ) WHERE rn = 1
)"""

_LABEL_PICK = r"""
{name}_cand AS (
    SELECT t.txt, v.name, v.code, 0 AS kind FROM {texts} t JOIN {vocab} v ON contains(t.txt, v.name)
    UNION ALL
    SELECT t.txt, v.name, v.code, 1 AS kind FROM {texts} t JOIN {vocab} v ON contains(t.txt, v.code)
),
{name} AS (
    SELECT t.txt,
           coalesce(b.name, '未知') AS name,
           coalesce(b.code, 'UNKNOW') AS code
    FROM {texts} t LEFT JOIN (
        SELECT txt, name, code FROM (
            SELECT *, row_number() OVER (
                PARTITION BY txt ORDER BY kind, length(name) DESC, name) AS rn
            FROM {name}_cand
        ) WHERE rn = 1
    ) b ON t.txt = b.txt
)"""

LABELS_CTE = (
    r"""
label_pairs AS (
    SELECT DISTINCT location, carrier FROM ranges
    UNION SELECT '未知国家', '未知地区'
),
loc_texts AS (SELECT DISTINCT location AS txt FROM label_pairs),
car_texts AS (SELECT DISTINCT carrier AS txt FROM label_pairs),"""
    + _LABEL_PICK.format(name="loc_pick", texts="loc_texts", vocab="province_vocab")
    + ","
    + _LABEL_PICK.format(name="car_pick", texts="car_texts", vocab="isp_vocab")
    + r""",
labels AS (
    SELECT p.location, p.carrier, l.name AS province, l.code AS province_code,
           c.name AS isp, c.code AS isp_code
    FROM label_pairs p
    JOIN loc_pick l ON p.location = l.txt
    JOIN car_pick c ON p.carrier = c.txt
)"""
)

CLIENT_CTE = r"""
agents AS (SELECT DISTINCT user_agent FROM structured WHERE reject_reason IS NULL),
agent_parts AS (
    SELECT user_agent, u, op, cp,
        CASE WHEN cp > op + 1
             THEN string_split(regexp_replace(substring(u, op + 1, cp - op - 2), ';+$', ''), ';') END AS parts,
        string_split(regexp_replace(u, ' +$', ''), ' ') AS words,
        CASE WHEN contains(u, 'MSIE') THEN 1
             WHEN contains(u, 'FIREFOX') AND NOT contains(u, 'NAVIGATOR') THEN 2
             WHEN contains(u, 'OPERA') THEN 3
             WHEN contains(u, 'SAFARI') AND NOT contains(u, 'CHROME') THEN 4
             WHEN contains(u, 'CHROME') THEN 5
             WHEN contains(u, 'NAVIGATOR') THEN 6
             ELSE 7 END AS rule
    FROM (SELECT user_agent, upper(user_agent) AS u, instr(upper(user_agent), '(') AS op,
                 instr(upper(user_agent), ')') AS cp FROM agents)
),
agent_picks AS (
    SELECT *,
        CASE rule WHEN 1 THEN parts[2]
                  WHEN 2 THEN words[len(words)]
                  WHEN 3 THEN words[1]
                  WHEN 4 THEN words[len(words)]
                  WHEN 5 THEN CASE WHEN len(words) >= 2 THEN words[len(words) - 1] END
                  WHEN 6 THEN words[len(words)] END AS b,
        CASE WHEN rule = 3 THEN parts[1] WHEN rule <> 7 THEN parts[3] END AS o
    FROM agent_parts
),
clients AS (
    SELECT user_agent,
        CASE WHEN user_agent IS NOT NULL AND cp > op + 1 AND b IS NOT NULL AND o IS NOT NULL
             THEN trim(b) ELSE 'Other' END AS browser,
        CASE WHEN user_agent IS NOT NULL AND cp > op + 1 AND b IS NOT NULL AND o IS NOT NULL
             THEN trim(o) ELSE 'Other' END AS os
    FROM agent_picks
)"""

GEO_CTE = rf"""
located AS (
    SELECT s.*, q.ip_number,
        CASE WHEN w.ip_end >= q.ip_number THEN w.location ELSE '未知国家' END AS location,
        CASE WHEN w.ip_end >= q.ip_number THEN w.carrier ELSE '未知地区' END AS carrier
    FROM (SELECT topic, kafka_partition, kafka_offset, {_ipv4('client_ip')} AS ip_number
          FROM structured WHERE reject_reason IS NULL) q
    ASOF LEFT JOIN winners w ON q.ip_number >= w.ip_start
    JOIN structured s USING (topic, kafka_partition, kafka_offset)
)"""

ENRICHED_CTE = r"""
enriched AS (
    SELECT g.topic, g.kafka_partition, g.kafka_offset, g.domain, g.minute, g.day, g.client_ip,
           g.bytes, g.mime, c.browser, c.os, o.owner_id, l.province, l.isp
    FROM located g
    JOIN clients c ON g.user_agent IS NOT DISTINCT FROM c.user_agent
    LEFT JOIN owner_dim o ON g.domain = o.domain
    JOIN labels l ON g.location = l.location AND g.carrier = l.carrier
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


UNWRAP_ENVELOPES_SQL = _with(STRUCTURED_CTE) + r"""
SELECT topic, kafka_partition, kafka_offset, kafka_time, message, edge_host FROM unwrapped"""

STRUCTURED_REQUESTS_SQL = _with(STRUCTURED_CTE) + r"""
SELECT topic, kafka_partition, kafka_offset, edge_host, event_time, minute, day, client_ip,
       bytes, url, domain, mime, user_agent, reject_reason
FROM structured"""

REJECTED_LINES_SQL = _with(STRUCTURED_CTE) + r"""
SELECT topic, kafka_partition, kafka_offset, kafka_time, value, reject_reason
FROM structured WHERE reject_reason IS NOT NULL"""

REJECT_REASON_COUNTS_SQL = _with(STRUCTURED_CTE) + r"""
SELECT strftime(kafka_time + INTERVAL 8 HOUR, '%Y%m%d') AS receive_day,
       coalesce(reject_reason, 'valid') AS outcome, CAST(count(*) AS BIGINT) AS records
FROM structured GROUP BY ALL"""

CLIENT_LABELS_SQL = _with(STRUCTURED_CTE, CLIENT_CTE) + "SELECT user_agent, browser, os FROM clients"

OWNER_DIMENSION_SQL = _with(OWNER_CTE) + "SELECT domain, owner_id FROM owner_dim"

OWNER_CONFLICTS_SQL = r"""
SELECT domain,
       list_sort(list(DISTINCT CAST(coalesce(owner_id, 0) AS INTEGER))) AS owner_ids,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(max(coalesce(owner_id, 0)) AS INTEGER) AS kept_owner
FROM domain_owners GROUP BY domain
HAVING count(DISTINCT coalesce(owner_id, 0)) >= 2"""

IP_RANGE_DIMENSION_SQL = _with(RANGES_CTE) + r"""
SELECT r.ip_start, r.ip_end, r.location, r.carrier,
       EXISTS (SELECT 1 FROM ranges o
               WHERE o.ip_start <= r.ip_end AND r.ip_start <= o.ip_end
                 AND (o.ip_start, o.ip_end, o.location, o.carrier)
                     IS DISTINCT FROM (r.ip_start, r.ip_end, r.location, r.carrier)) AS overlaps
FROM ranges r"""

IP_RANGE_OVERLAPS_SQL = _with(RANGES_CTE) + r"""
SELECT a.ip_start AS a_start, a.ip_end AS a_end, a.location AS a_location, a.carrier AS a_carrier,
       b.ip_start AS b_start, b.ip_end AS b_end, b.location AS b_location, b.carrier AS b_carrier
FROM ranges a JOIN ranges b
  ON a.ip_start <= b.ip_end AND b.ip_start <= a.ip_end
 AND (a.ip_start, a.ip_end, a.location, a.carrier) < (b.ip_start, b.ip_end, b.location, b.carrier)"""

LOCATION_LABELS_SQL = _with(RANGES_CTE, LABELS_CTE) + r"""
SELECT location, carrier, province, province_code, isp, isp_code FROM labels"""

IP_RANGE_SEARCH_SQL = _with(RANGES_CTE) + r"""
SELECT concat_ws('.', ip_start // 16777216, (ip_start // 65536) % 256, (ip_start // 256) % 256, ip_start % 256) AS begin_ip,
       concat_ws('.', ip_end // 16777216, (ip_end // 65536) % 256, (ip_end // 256) % 256, ip_end % 256) AS end_ip,
       location, carrier
FROM ranges WHERE contains(location, '星联') OR contains(carrier, '星联')"""

REQUESTS_WITH_OWNER_SQL = _with(STRUCTURED_CTE, OWNER_CTE) + rf"""
SELECT s.topic, s.kafka_partition, s.kafka_offset, s.domain, s.minute, o.owner_id
FROM structured s LEFT JOIN owner_dim o ON s.domain = o.domain WHERE {FULL_LEVEL}"""

GEOLOCATED_REQUESTS_SQL = _with(STRUCTURED_CTE, RANGES_CTE, GEO_CTE) + r"""
SELECT topic, kafka_partition, kafka_offset, client_ip, ip_number, location, carrier FROM located"""

_ENRICHED_BASE = _with(STRUCTURED_CTE, OWNER_CTE, RANGES_CTE, LABELS_CTE, CLIENT_CTE, GEO_CTE, ENRICHED_CTE)

ENRICHED_REQUESTS_SQL = _ENRICHED_BASE + "SELECT * FROM enriched"

REQUESTS_BY_DOMAIN_SQL = _with(STRUCTURED_CTE) + rf"""
SELECT domain, minute, substr(minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS requests
FROM structured WHERE {COUNT_LEVEL} GROUP BY domain, minute"""

FILE_TYPES_BY_DOMAIN_SQL = _with(STRUCTURED_CTE) + rf"""
SELECT domain, mime, minute, substr(minute, 1, 8) AS day,
       CAST(count(*) AS BIGINT) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM structured WHERE {FULL_LEVEL} GROUP BY domain, mime, minute"""

PAGE_VIEWS_BY_DOMAIN_SQL = _with(STRUCTURED_CTE) + rf"""
SELECT domain, minute, substr(minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS page_views
FROM structured WHERE {FULL_LEVEL} AND mime = 'text/html' GROUP BY domain, minute"""

BROWSERS_BY_DOMAIN_SQL = _ENRICHED_BASE + r"""
SELECT domain, browser, minute, substr(minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS requests
FROM enriched GROUP BY domain, browser, minute"""

OS_BY_DOMAIN_SQL = _ENRICHED_BASE + r"""
SELECT domain, owner_id, os, minute, substr(minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS requests
FROM enriched GROUP BY domain, owner_id, os, minute"""

GEO_BY_DOMAIN_SQL = _ENRICHED_BASE + r"""
SELECT domain, province, isp, minute, substr(minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS requests
FROM enriched GROUP BY domain, province, isp, minute"""

BANDWIDTH_BY_DOMAIN_SQL = _with(STRUCTURED_CTE) + rf"""
SELECT domain, minute, CAST(sum(bytes) AS BIGINT) AS bytes, CAST(sum(bytes) AS DOUBLE) / 60 AS bytes_per_sec
FROM structured WHERE {BYTES_LEVEL} AND bytes <> 0 GROUP BY domain, minute"""

DISTINCT_CLIENTS_BY_DOMAIN_SQL = _with(STRUCTURED_CTE) + rf"""
SELECT domain, minute, substr(minute, 1, 8) AS day,
       CAST(count(DISTINCT client_ip) AS BIGINT) AS clients, CAST(count(*) AS BIGINT) AS requests
FROM structured WHERE {COUNT_LEVEL} GROUP BY domain, minute"""

DAILY_TRAFFIC_BY_DOMAIN_SQL = _with(STRUCTURED_CTE) + rf"""
SELECT domain, day, CAST(count(*) AS BIGINT) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE mime = 'text/html') AS BIGINT) AS page_views
FROM structured WHERE {FULL_LEVEL} GROUP BY domain, day"""

_FULL_WITH_OWNER = _with(STRUCTURED_CTE, OWNER_CTE) + rf""", full_owned AS (
    SELECT s.*, o.owner_id FROM structured s LEFT JOIN owner_dim o ON s.domain = o.domain
    WHERE {FULL_LEVEL}
)
"""

REQUESTS_BY_OWNER_SQL = _FULL_WITH_OWNER + r"""
SELECT owner_id, minute, substr(minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS requests
FROM full_owned GROUP BY owner_id, minute"""

FILE_TYPES_BY_OWNER_SQL = _FULL_WITH_OWNER + r"""
SELECT owner_id, mime, minute, substr(minute, 1, 8) AS day,
       CAST(count(*) AS BIGINT) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM full_owned GROUP BY owner_id, mime, minute"""

PAGE_VIEWS_BY_OWNER_SQL = _FULL_WITH_OWNER + r"""
SELECT owner_id, minute, substr(minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS page_views
FROM full_owned WHERE mime = 'text/html' GROUP BY owner_id, minute"""

BROWSERS_BY_OWNER_SQL = _ENRICHED_BASE + r"""
SELECT owner_id, browser, minute, substr(minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS requests
FROM enriched GROUP BY owner_id, browser, minute"""

OS_BY_OWNER_SQL = _ENRICHED_BASE + r"""
SELECT owner_id, os, minute, substr(minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS requests
FROM enriched GROUP BY owner_id, os, minute"""

GEO_BY_OWNER_SQL = _ENRICHED_BASE + r"""
SELECT owner_id, province, isp, minute, substr(minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS requests
FROM enriched GROUP BY owner_id, province, isp, minute"""

OWNED_DOMAIN_REQUESTS_SQL = _with(STRUCTURED_CTE, OWNER_CTE) + rf""", counts AS (
    SELECT domain, minute, substr(minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS requests
    FROM structured WHERE {COUNT_LEVEL} GROUP BY domain, minute
)
SELECT c.domain, o.owner_id, c.minute, c.day, c.requests
FROM counts c JOIN owner_dim o ON c.domain = o.domain WHERE o.owner_id <> 0"""

REQUESTS_BY_KNOWN_OWNER_SQL = _with(STRUCTURED_CTE, OWNER_CTE) + rf"""
SELECT o.owner_id, s.minute, substr(s.minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS requests
FROM structured s JOIN owner_dim o ON s.domain = o.domain
WHERE {COUNT_LEVEL} AND o.owner_id <> 0 GROUP BY o.owner_id, s.minute"""

BANDWIDTH_BY_OWNER_SQL = _with(STRUCTURED_CTE, OWNER_CTE) + rf"""
SELECT o.owner_id, s.minute, CAST(sum(s.bytes) AS BIGINT) AS bytes,
       CAST(sum(s.bytes) AS DOUBLE) / 60 AS bytes_per_sec
FROM structured s LEFT JOIN owner_dim o ON s.domain = o.domain
WHERE {BYTES_LEVEL} AND s.bytes <> 0 GROUP BY o.owner_id, s.minute"""

DAILY_TRAFFIC_BY_OWNER_SQL = _FULL_WITH_OWNER + r"""
SELECT owner_id, day, CAST(count(*) AS BIGINT) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE mime = 'text/html') AS BIGINT) AS page_views
FROM full_owned GROUP BY owner_id, day"""

UNOWNED_DOMAIN_TRAFFIC_SQL = _with(STRUCTURED_CTE, OWNER_CTE) + rf"""
SELECT s.domain, s.day, o.owner_id, CAST(count(*) AS BIGINT) AS requests
FROM structured s LEFT JOIN owner_dim o ON s.domain = o.domain
WHERE {COUNT_LEVEL} AND (o.owner_id IS NULL OR o.owner_id = 0)
GROUP BY s.domain, s.day, o.owner_id"""

DOMAIN_REQUEST_DOCUMENTS_SQL = _with(STRUCTURED_CTE) + rf"""
SELECT 'spark-portal-' || substr(minute, 1, 8) AS index_name,
       'logstashIndexDF_ip_totalcount' AS doc_type, domain AS uriHost,
       CAST(count(*) AS BIGINT) AS totalIPCount, minute AS add_time, substr(minute, 1, 8) AS media_index
FROM structured WHERE {COUNT_LEVEL} GROUP BY domain, minute"""

OWNER_REQUEST_DOCUMENTS_SQL = _with(STRUCTURED_CTE, OWNER_CTE) + rf"""
SELECT 'spark-portal-' || substr(s.minute, 1, 8) AS index_name,
       'logstashIndexDF_ip_totalcount_sum' AS doc_type, o.owner_id AS userId,
       CAST(count(*) AS BIGINT) AS totalIPCountSum, s.minute AS add_time,
       substr(s.minute, 1, 8) AS media_index
FROM structured s JOIN owner_dim o ON s.domain = o.domain
WHERE {COUNT_LEVEL} AND o.owner_id <> 0 GROUP BY o.owner_id, s.minute"""

GEO_DOCUMENTS_SQL = _ENRICHED_BASE + r"""
SELECT 'spark-portal-area-' || substr(minute, 1, 8) AS index_name,
       'logstashIndexDF_area_count' AS doc_type, domain AS uriHost, province AS countryCN,
       isp AS areaCN, CAST(count(*) AS BIGINT) AS mimeIPCount, minute AS add_time,
       substr(minute, 1, 8) AS media_index
FROM enriched GROUP BY domain, province, isp, minute"""

BANDWIDTH_DOCUMENTS_SQL = _with(STRUCTURED_CTE) + rf"""
SELECT 'edge-bandwidth' AS index_name, 'bandwidth' AS doc_type, domain AS uriHost,
       minute AS timestamp, CAST(sum(bytes) AS DOUBLE) / 60 AS reqSize
FROM structured WHERE {BYTES_LEVEL} AND bytes <> 0 GROUP BY domain, minute"""

# ---------------------------------------------------------------- archive

_ARCHIVE_DAY_CTE = r"""
archive_day AS (SELECT value, day FROM archive_lines WHERE day = '20250619'),
archive_split AS (
    SELECT value, body, instr(body, ' ') AS sp,
        CASE WHEN instr(body, ' ') > 0 THEN regexp_replace(body, '^[^ ]* +', '') END AS message,
        CASE WHEN instr(body, ' ') > 0 AND substring(body, 1, instr(body, ' ') - 1) NOT IN ('null', '-')
             THEN substring(body, 1, instr(body, ' ') - 1) END AS edge_host
    FROM (SELECT value, regexp_replace(value, '^[0-9]{8}\t', '') AS body FROM archive_day)
),""" + _FIELDS.format(name="archived", src="archive_split")

ARCHIVE_DAY_LINES_SQL = r"""
SELECT value, day FROM archive_lines WHERE day = '20250619'"""

STRUCTURED_ARCHIVE_REQUESTS_SQL = _with(_ARCHIVE_DAY_CTE) + r"""
SELECT value, edge_host, event_time, minute, day, client_ip, bytes, domain, mime, user_agent, reject_reason
FROM archived"""

BACKFILL_DOMAIN_REQUESTS_SQL = _with(_ARCHIVE_DAY_CTE) + rf"""
SELECT domain, minute, substr(minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS requests
FROM archived WHERE {COUNT_LEVEL} GROUP BY domain, minute"""

BACKFILL_OWNER_REQUESTS_SQL = _with(_ARCHIVE_DAY_CTE, OWNER_CTE) + rf"""
SELECT o.owner_id, a.minute, substr(a.minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS requests
FROM archived a JOIN owner_dim o ON a.domain = o.domain
WHERE {COUNT_LEVEL} AND o.owner_id <> 0 GROUP BY o.owner_id, a.minute"""

BACKFILL_DOMAIN_BANDWIDTH_SQL = _with(_ARCHIVE_DAY_CTE) + rf"""
SELECT domain, minute, CAST(sum(bytes) AS BIGINT) AS bytes, CAST(sum(bytes) AS DOUBLE) / 60 AS bytes_per_sec
FROM archived WHERE {BYTES_LEVEL} AND bytes <> 0 GROUP BY domain, minute"""

ARCHIVE_RECORDS_SQL = _with(STRUCTURED_CTE) + r"""
SELECT CASE WHEN message IS NOT NULL AND event_time IS NOT NULL
            THEN coalesce(edge_host, '-') || ' ' || message ELSE coalesce(value, '') END AS value,
       CASE WHEN message IS NOT NULL AND event_time IS NOT NULL THEN day ELSE '19700101' END AS day
FROM structured"""

LIVE_REQUEST_REPORTS_SQL = _FULL_WITH_OWNER + r"""
SELECT 'ip_totalcount' AS report, domain, CAST(NULL AS INTEGER) AS owner_id, minute,
       substr(minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS requests
FROM full_owned GROUP BY domain, minute
UNION ALL
SELECT 'ip_totalcount_sum' AS report, CAST(NULL AS VARCHAR) AS domain, owner_id, minute,
       substr(minute, 1, 8) AS day, CAST(count(*) AS BIGINT) AS requests
FROM full_owned GROUP BY owner_id, minute"""


def _report_select(report: str, keys: list[str], measure: str, where: str = "", with_bytes: bool = False) -> str:
    cols = []
    types = {"owner_id": "INTEGER"}
    for c in ["domain", "owner_id", "mime", "browser", "os", "province", "isp"]:
        cols.append(c if c in keys else f"CAST(NULL AS {types.get(c, 'VARCHAR')}) AS {c}")
    size = "CAST(sum(bytes) AS BIGINT)" if with_bytes else "CAST(NULL AS BIGINT)"
    group = ", ".join(keys + ["minute"])
    return (
        f"SELECT '{report}' AS report, {', '.join(cols)}, minute, substr(minute, 1, 8) AS day, "
        f"CAST({measure} AS BIGINT) AS requests, {size} AS bytes FROM enriched {where} GROUP BY {group}"
    )


ALL_MINUTE_REPORTS_SQL = _ENRICHED_BASE + "\nUNION ALL\n".join(
    [
        _report_select("requests_by_domain", ["domain"], "count(*)"),
        _report_select("requests_by_owner", ["owner_id"], "count(*)"),
        _report_select("page_views_by_domain", ["domain"], "count(*)", "WHERE mime = 'text/html'"),
        _report_select("page_views_by_owner", ["owner_id"], "count(*)", "WHERE mime = 'text/html'"),
        _report_select("file_types_by_domain", ["domain", "mime"], "count(*)", with_bytes=True),
        _report_select("file_types_by_owner", ["owner_id", "mime"], "count(*)", with_bytes=True),
        _report_select("browsers_by_domain", ["domain", "browser"], "count(*)"),
        _report_select("browsers_by_owner", ["owner_id", "browser"], "count(*)"),
        _report_select("os_by_domain", ["domain", "owner_id", "os"], "count(*)"),
        _report_select("os_by_owner", ["owner_id", "os"], "count(*)"),
        _report_select("geo_by_domain", ["domain", "province", "isp"], "count(*)"),
        _report_select("geo_by_owner", ["owner_id", "province", "isp"], "count(*)"),
    ]
)
