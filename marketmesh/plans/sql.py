"""DuckDB SQL fragments shared across queries."""

EVENTS = """ev AS (
    SELECT * REPLACE (
        make_timestamp(epoch_us(event_time)) AS event_time,
        make_timestamp(epoch_us(landed_at)) AS landed_at)
    FROM interactions
)"""

LANDED_EVENTS = r"""lines AS (
    SELECT file_name, make_timestamp(epoch_us(landed_at)) AS landed_at,
           unnest(string_split(body, chr(10))) AS line,
           generate_subscripts(string_split(body, chr(10)), 1)::INT AS line_no
    FROM landing_files
), objects AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
    FROM lines WHERE regexp_matches(line, '[^ \t\r]')
), ev AS (
    SELECT file_name, line_no, landed_at, object IS NOT NULL AS is_object,
           make_timestamp(epoch_us(try_cast(object ->> 'timestamp' AS TIMESTAMPTZ))) AS event_time,
           object ->> 'user_id' AS user_id, object ->> 'user_city' AS user_city,
           object ->> 'product_id' AS product_id, object ->> 'product_cat' AS product_cat,
           object ->> 'seller_id' AS seller_id, object ->> 'action_type' AS action_type,
           CASE WHEN json_type(object, 'price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(object ->> 'price' AS DOUBLE) END AS price
    FROM objects
)"""

GRAPH = """vertex_mentions AS (
    SELECT * FROM (
        SELECT user_id AS id, 'user' AS type, event_time, landed_at FROM ev
        UNION ALL SELECT product_id, 'product', event_time, landed_at FROM ev
        UNION ALL SELECT seller_id, 'seller', event_time, landed_at FROM ev)
    WHERE id IS NOT NULL
), edge_mentions AS (
    SELECT * FROM (
        SELECT user_id AS src, product_id AS dst, action_type AS action, event_time, landed_at
        FROM ev
        UNION ALL SELECT seller_id, product_id, 'PROPOSE', event_time, landed_at FROM ev)
    WHERE src IS NOT NULL AND dst IS NOT NULL AND action IS NOT NULL
), vertices AS (SELECT DISTINCT id, id AS label, type FROM vertex_mentions
), edges AS (SELECT DISTINCT src, dst, action FROM edge_mentions)"""

DEGREES = """degrees AS (
    SELECT id, count(*) FILTER (is_target) AS in_degree,
           count(*) FILTER (NOT is_target) AS out_degree, count(*) AS degree
    FROM (SELECT src AS id, false AS is_target FROM edges UNION ALL SELECT dst, true FROM edges)
    GROUP BY id
), nodes AS (
    SELECT vertices.*, coalesce(degree, 0) AS degree FROM vertices LEFT JOIN degrees USING (id)
)"""

ARCHIVE_GRAPH = f"{EVENTS}, {GRAPH}, {DEGREES}"

STORE = """commits AS (
    SELECT batch_id, make_timestamp(epoch_us(committed_at)) AS committed_at
    FROM graph_commits WHERE committed_at IS NOT NULL
), kept_vertices AS (
    SELECT vertex_id AS id, vertex_label AS label, vertex_type AS type,
           min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(*) AS copies,
           min(committed_at) AS first_commit
    FROM stored_vertices JOIN commits USING (batch_id)
    WHERE vertex_id IS NOT NULL AND vertex_label IS NOT NULL AND vertex_type IS NOT NULL
    GROUP BY ALL
), kept_edges AS (
    SELECT src, dst, edge_action AS action,
           min(batch_id) AS first_batch, max(batch_id) AS last_batch, count(*) AS copies,
           min(committed_at) AS first_commit
    FROM stored_edges JOIN commits USING (batch_id)
    WHERE src IS NOT NULL AND dst IS NOT NULL AND edge_action IS NOT NULL
    GROUP BY ALL
), store AS (
    SELECT 'vertex' AS kind, * FROM kept_vertices
    UNION ALL BY NAME SELECT 'edge' AS kind, * FROM kept_edges
)"""

WINDOW_START = "time_bucket(INTERVAL 10 SECOND, event_time)"

USABLE_PRICE = "(isfinite(price) AND price > 0)"

# Events with a non-null event time, plus their batch date and the watermark from earlier batches.
DELIVERED = """delivered AS (
    SELECT ev.*, delivery_date, coalesce(watermark, TIMESTAMP '-infinity') AS watermark
    FROM ev JOIN (
        SELECT landed_at::DATE AS delivery_date,
               max(max(event_time)) OVER (
                   ORDER BY landed_at::DATE ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) - INTERVAL 30 SECOND AS watermark
        FROM ev GROUP BY 1
    ) ON landed_at::DATE = delivery_date
    WHERE event_time IS NOT NULL
)"""

# The window ``documents`` rendered as one JSON file (name and body) per window.
FILES = """files AS (
    SELECT window_key || '.json' AS file_name,
           concat_ws(chr(10), '{',
               '  "window_start": "' || window_start || '",',
               '  "window_end": "' || window_end || '",',
               '  "actions": {',
               string_agg('    ' || to_json(action) || ': ' || n, ',' || chr(10) ORDER BY action),
               '  },',
               '  "total_actions": ' || total_actions, '}') AS body
    FROM documents JOIN entries USING (window_start, window_end)
    GROUP BY window_key, window_start, window_end, total_actions
)"""


def documents(events: str = "ev", window_seconds: int = 10) -> str:
    """Build the ``entries`` and ``documents`` CTEs that aggregate events into window documents."""
    start = f"time_bucket(INTERVAL {window_seconds} SECOND, event_time)"
    return f"""entries AS (
    SELECT strftime({start}, '%Y-%m-%dT%H:%M:%S') AS window_start,
           strftime({start} + INTERVAL {window_seconds} SECOND, '%Y-%m-%dT%H:%M:%S') AS window_end,
           coalesce(action_type, 'null') AS action, count(*) AS n
    FROM {events} WHERE event_time IS NOT NULL GROUP BY ALL
), documents AS (
    SELECT replace('window_' || window_start || '__' || window_end, ':', '-') AS window_key,
           window_start, window_end,
           '{{' || string_agg(to_json(action) || ':' || n, ',' ORDER BY action) || '}}' AS actions,
           sum(n)::BIGINT AS total_actions
    FROM entries GROUP BY window_start, window_end
)"""


def elements(nodes: str = "nodes", edges: str = "edges") -> str:
    """Build a query that unions the node and edge relations into flat viewer elements."""
    return f"""
SELECT 'node' AS kind, id, type AS classes, label || ' (Deg: ' || degree || ')' AS label,
       45 + 3 * degree AS size
FROM {nodes}
UNION ALL BY NAME
SELECT 'edge' AS kind, src AS source, dst AS target, action FROM {edges}"""


def leading_sellers(limit: int) -> str:
    """Build the ``leaders`` CTE, which selects the ids of the top sellers by degree."""
    return f"""leaders AS (
    SELECT id FROM nodes WHERE type = 'seller' ORDER BY degree DESC, id LIMIT {limit}
)"""
