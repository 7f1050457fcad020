"""SQL statements of what the queries return, used to cross-check them.

Each statement is plain SQL for DuckDB over the input tables registered as
views under their table names (``incident_reports``, ``export_lines``,
``report_feed``). They restate the rules directly — regular expressions,
row_number per key, plain GROUP BY — so a test that compares them with the
Spark jobs checks the jobs against an independent formulation.
"""

from __future__ import annotations

# Wall-clock text M/d/yyyy h:mm:ss AM|PM read as a zone-less timestamp;
# NULL for impossible dates and hours outside 1..12.
_CLOCK_RE = r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):([0-5]\d):([0-5]\d) ([AaPp][Mm])"
_DECIMAL_RE = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"


def _clock(col: str) -> str:
    g = [f"regexp_extract({col}, '^{_CLOCK_RE}$', {i})" for i in range(8)]
    hour12 = f"TRY_CAST({g[4]} AS INTEGER)"
    hour24 = (f"((CASE WHEN {hour12} = 12 THEN 0 ELSE {hour12} END) + "
              f"(CASE WHEN upper({g[7]}) = 'PM' THEN 12 ELSE 0 END))")
    text = (f"{g[3]} || '-' || lpad({g[1]}, 2, '0') || '-' || lpad({g[2]}, 2, '0') || ' ' || "
            f"lpad(CAST({hour24} AS VARCHAR), 2, '0') || ':' || {g[5]} || ':' || {g[6]}")
    return (f"(CASE WHEN regexp_full_match(coalesce({col}, ''), '{_CLOCK_RE}') AND {hour12} BETWEEN 1 AND 12 "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END)")


def _decimal(col: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({col}, '{_DECIMAL_RE}', 1), '') AS DOUBLE)"


def _finite_pair(lat: str, lon: str) -> tuple[str, str]:
    ok = f"(isfinite({lat}) AND isfinite({lon}))"
    return (f"(CASE WHEN coalesce({ok}, false) THEN {lat} + 0.0 END)",
            f"(CASE WHEN coalesce({ok}, false) THEN {lon} + 0.0 END)")


_LAT, _LON = _finite_pair(_decimal("latitude"), _decimal("longitude"))

PARSED_SNAPSHOT = f"""
SELECT id AS incident_id,
       {_clock('date_text')} AS occurred_at,
       nullif(primary_type, '') AS category,
       CASE WHEN arrest = 'true' THEN true WHEN arrest = 'false' THEN false END AS solved,
       {_LAT} AS lat,
       {_LON} AS lon,
       {_clock('updated_on')} AS updated_at
FROM incident_reports
"""

CURRENT_INCIDENTS = f"""
SELECT incident_id, occurred_at, category, solved, lat, lon, updated_at
FROM ({PARSED_SNAPSHOT}) p
QUALIFY row_number() OVER (
  PARTITION BY incident_id
  ORDER BY updated_at DESC NULLS LAST, occurred_at DESC NULLS LAST, category DESC NULLS LAST,
           solved DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) = 1
"""


def _over_current(body: str) -> str:
    return f"WITH cur AS ({CURRENT_INCIDENTS})\n{body}"


_BAND = ("CASE WHEN h < 4 THEN '0-4' WHEN h < 8 THEN '4-8' WHEN h < 12 THEN '8-12' "
         "WHEN h < 16 THEN '12-16' WHEN h < 20 THEN '16-20' ELSE '20-00' END")
_MONTHS = ("['January','February','March','April','May','June','July','August',"
           "'September','October','November','December']")

CATEGORY_RANKING = _over_current(
    "SELECT category, count(*) AS n FROM cur WHERE category IS NOT NULL GROUP BY category ORDER BY n DESC, category"
)

TIME_BAND_COUNTS = _over_current(f"""
SELECT CAST(floor(h / 4) * 4 AS INTEGER) AS band_start, {_BAND} AS band, count(*) AS n
FROM (SELECT hour(occurred_at) AS h FROM cur WHERE occurred_at IS NOT NULL)
GROUP BY 1, 2 ORDER BY 1
""")

HOURLY_COUNTS = _over_current(
    "SELECT CAST(hour(occurred_at) AS INTEGER) AS hour, count(*) AS n FROM cur "
    "WHERE occurred_at IS NOT NULL GROUP BY 1 ORDER BY 1"
)

OUTCOMES_BY_LOCATION = _over_current(
    "SELECT solved, lat, lon, count(*) AS n FROM cur "
    "WHERE solved IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3"
)

TOP_MONTHS = _over_current(f"""
SELECT month, {_MONTHS}[month] AS month_name, n FROM (
  SELECT CAST(month(occurred_at) AS INTEGER) AS month, count(*) AS n FROM cur
  WHERE occurred_at IS NOT NULL GROUP BY 1)
ORDER BY n DESC, month LIMIT 3
""")

MONTHLY_COUNTS = _over_current(
    "SELECT CAST(year(occurred_at) AS INTEGER) AS year, CAST(month(occurred_at) AS INTEGER) AS month, "
    "count(*) AS n FROM cur WHERE occurred_at IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"
)

DAILY_COUNTS = _over_current(
    "SELECT CAST(occurred_at AS DATE) AS day, count(*) AS n FROM cur "
    "WHERE occurred_at IS NOT NULL GROUP BY 1 ORDER BY 1"
)

WEEKDAY_HOUR_COUNTS = _over_current(
    "SELECT CAST(isodow(occurred_at) AS INTEGER) AS weekday, CAST(hour(occurred_at) AS INTEGER) AS hour, "
    "count(*) AS n FROM cur WHERE occurred_at IS NOT NULL GROUP BY 1, 2"
)

TIME_BAND_COUNTS_BY_CATEGORY = _over_current(f"""
SELECT category, CAST(floor(h / 4) * 4 AS INTEGER) AS band_start, {_BAND} AS band, count(*) AS n
FROM (SELECT category, hour(occurred_at) AS h FROM cur WHERE occurred_at IS NOT NULL AND category IS NOT NULL)
GROUP BY 1, 2, 3
""")

_SHARE = ("CASE WHEN solved_n + unsolved_n > 0 THEN solved_n / CAST(solved_n + unsolved_n AS DOUBLE) END "
          "AS solved_share")

SOLVED_SHARE_BY_CATEGORY = _over_current(f"""
SELECT category, n, solved_n, unsolved_n, {_SHARE} FROM (
  SELECT category, count(*) AS n, count(*) FILTER (WHERE solved) AS solved_n,
         count(*) FILTER (WHERE NOT solved) AS unsolved_n
  FROM cur WHERE category IS NOT NULL GROUP BY 1)
ORDER BY n DESC, category
""")

SOLVED_SHARE_BY_TIME_BAND = _over_current(f"""
SELECT band_start, band, n, solved_n, unsolved_n, {_SHARE} FROM (
  SELECT CAST(floor(h / 4) * 4 AS INTEGER) AS band_start, {_BAND} AS band, count(*) AS n,
         count(*) FILTER (WHERE solved) AS solved_n, count(*) FILTER (WHERE NOT solved) AS unsolved_n
  FROM (SELECT hour(occurred_at) AS h, solved FROM cur WHERE occurred_at IS NOT NULL) GROUP BY 1, 2)
ORDER BY band_start
""")

CATEGORY_RANKING_BY_YEAR = _over_current("""
SELECT year, category, n,
       CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, category) AS INTEGER) AS rank
FROM (SELECT CAST(year(occurred_at) AS INTEGER) AS year, category, count(*) AS n FROM cur
      WHERE category IS NOT NULL AND occurred_at IS NOT NULL GROUP BY 1, 2)
""")

TOP_MONTHS_BY_YEAR = _over_current(f"""
SELECT year, rank, month, {_MONTHS}[month] AS month_name, n FROM (
  SELECT year, month, n, CAST(row_number() OVER (PARTITION BY year ORDER BY n DESC, month) AS INTEGER) AS rank
  FROM (SELECT CAST(year(occurred_at) AS INTEGER) AS year, CAST(month(occurred_at) AS INTEGER) AS month,
               count(*) AS n FROM cur WHERE occurred_at IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
""")

LOCATION_HOTSPOTS = _over_current("""
SELECT lat, lon, count(*) AS n, count(*) FILTER (WHERE solved) AS solved_n FROM cur
WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2 ORDER BY n DESC, lat, lon LIMIT 10
""")

GRID_CELL_COUNTS = _over_current("""
SELECT CAST(floor(CAST(round(lat * 1e6) AS BIGINT) / 10000) AS BIGINT) AS cell_row,
       CAST(floor(CAST(round(lon * 1e6) AS BIGINT) / 10000) AS BIGINT) AS cell_col,
       count(*) AS n, count(*) FILTER (WHERE solved) AS solved_n
FROM cur WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
""")

POINT_FEATURES = _over_current("""
SELECT lat, lon, CAST(round(lat * 1e6) AS BIGINT) AS x, CAST(round(lon * 1e6) AS BIGINT) AS y,
       count(*) AS weight
FROM cur WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
""")

BOTTOM_K = _over_current(
    "SELECT category, count(*) AS n FROM cur WHERE category IS NOT NULL GROUP BY category "
    "ORDER BY n ASC, category LIMIT 3"
)

# The current raw row of every record: the one whose parsed fields win.
_CURRENT_RAW = f"""
SELECT r.* FROM (
  SELECT incident_reports.*, {_clock('date_text')} AS _occ, nullif(primary_type, '') AS _cat,
         CASE WHEN arrest = 'true' THEN true WHEN arrest = 'false' THEN false END AS _sol,
         {_LAT} AS _lat, {_LON} AS _lon, {_clock('updated_on')} AS _upd
  FROM incident_reports) r
QUALIFY row_number() OVER (
  PARTITION BY id ORDER BY _upd DESC NULLS LAST, _occ DESC NULLS LAST, _cat DESC NULLS LAST,
  _sol DESC NULLS LAST, _lat DESC NULLS LAST, _lon DESC NULLS LAST, block DESC NULLS LAST,
  district DESC NULLS LAST) = 1
"""

COUNT_BY_DISTRICT = f"SELECT district, count(*) AS n FROM ({_CURRENT_RAW}) GROUP BY district"

SORT_BY_COUNT = f"SELECT block, count(*) AS n FROM ({_CURRENT_RAW}) GROUP BY block ORDER BY n DESC, block"

TOP_K_BLOCKS = f"SELECT block, count(*) AS n FROM ({_CURRENT_RAW}) GROUP BY block ORDER BY n DESC, block LIMIT 3"

KEEP_NON_EMPTY = "SELECT id, updated_on, primary_type FROM incident_reports WHERE primary_type <> ''"

KEEP_VALID_FLAG = (
    "SELECT id, updated_on, arrest = 'true' AS solved FROM incident_reports WHERE arrest IN ('true', 'false')"
)

KEEP_VALID_POINTS = f"""
SELECT id, updated_on, lat, lon FROM (
  SELECT id, updated_on, {_LAT} AS lat, {_LON} AS lon FROM incident_reports) WHERE lat IS NOT NULL
"""

_ALL_COLUMNS = ("id, case_number, date_text, block, iucr, primary_type, description, location_description, "
                "arrest, domestic, beat, district, ward, community_area, fbi_code, x_coordinate, y_coordinate, "
                "incident_year, updated_on, latitude, longitude, location")

EXACT_DUPLICATE_ROWS = (
    f"SELECT id, updated_on, count(*) AS copies FROM incident_reports GROUP BY {_ALL_COLUMNS} HAVING count(*) >= 2"
)

DATA_QUALITY_SUMMARY = f"""
WITH p AS ({PARSED_SNAPSHOT}),
t AS (SELECT count(*) AS total,
             count(*) FILTER (WHERE occurred_at IS NULL) AS bad_time,
             count(*) FILTER (WHERE category IS NULL) AS no_category,
             count(*) FILTER (WHERE solved IS NULL) AS bad_flag,
             count(*) FILTER (WHERE lat IS NULL) AS no_point FROM p),
r AS (SELECT coalesce(sum(c - 1), 0) AS repeated FROM (
        SELECT count(*) AS c FROM incident_reports GROUP BY {_ALL_COLUMNS}))
SELECT check_name, CAST(bad_rows AS BIGINT) AS bad_rows,
       CASE WHEN total > 0 THEN bad_rows / CAST(total AS DOUBLE) END AS share
FROM t, r, LATERAL (VALUES ('rows', total), ('bad_time', bad_time), ('no_category', no_category),
                           ('bad_flag', bad_flag), ('no_point', no_point), ('repeated_row', repeated))
     v(check_name, bad_rows)
"""

WITH_HOUR = f"SELECT incident_id, occurred_at, CAST(hour(occurred_at) AS INTEGER) AS hour FROM ({PARSED_SNAPSHOT})"

WITH_TIME_BAND = f"""
SELECT incident_id, h AS hour, CASE WHEN h IS NULL THEN NULL ELSE {_BAND} END AS band
FROM (SELECT incident_id, CAST(hour(occurred_at) AS INTEGER) AS h FROM ({PARSED_SNAPSHOT}))
"""

WITH_MONTH = f"SELECT incident_id, occurred_at, CAST(month(occurred_at) AS INTEGER) AS month FROM ({PARSED_SNAPSHOT})"

WITH_MONTH_NAME = f"""
SELECT incident_id, m AS month, {_MONTHS}[m] AS month_name
FROM (SELECT incident_id, CAST(month(occurred_at) AS INTEGER) AS m FROM ({PARSED_SNAPSHOT}))
"""

_FEED_LAT, _FEED_LON = _finite_pair("latitude", "longitude")
CANONICAL_FEED = f"""
SELECT id AS incident_id, msg_id, occurred_at, nullif(primary_type, '') AS category, arrest AS solved,
       {_FEED_LAT} AS lat, {_FEED_LON} AS lon, updated_on AS updated_at
FROM report_feed
"""

FEED_CURRENT_RECORDS = f"""
SELECT * FROM ({CANONICAL_FEED})
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_at DESC NULLS LAST, msg_id DESC) = 1
"""

UPSERT_FEED_INTO_INCIDENTS = f"""
WITH cur AS ({CURRENT_INCIDENTS}),
feed AS ({CANONICAL_FEED}),
allv AS (
  SELECT incident_id, occurred_at, category, solved, lat, lon, updated_at, 0 AS src, NULL::BIGINT AS msg_id,
         'snapshot' AS source FROM cur
  UNION ALL
  SELECT incident_id, occurred_at, category, solved, lat, lon, updated_at, 1, msg_id, 'feed' FROM feed)
SELECT incident_id, occurred_at, category, solved, lat, lon, updated_at, source FROM allv
QUALIFY row_number() OVER (PARTITION BY incident_id
                           ORDER BY updated_at DESC NULLS LAST, src DESC, msg_id DESC NULLS LAST) = 1
"""



def _counted(table: str) -> str:
    return f"""
SELECT 'q1' AS result, category AS label, NULL::BOOLEAN AS solved, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon, count(*) AS n
FROM {table} WHERE category IS NOT NULL GROUP BY category
UNION ALL
SELECT 'q2', {_BAND}, NULL, NULL, NULL, count(*)
FROM (SELECT hour(occurred_at) AS h FROM {table} WHERE occurred_at IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'q4', NULL, solved, lat, lon, count(*)
FROM {table} WHERE solved IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY solved, lat, lon
UNION ALL
SELECT 'q5', {_MONTHS}[m], NULL, NULL, NULL, n FROM (
  SELECT month(occurred_at) AS m, count(*) AS n FROM {table} WHERE occurred_at IS NOT NULL GROUP BY 1
  ORDER BY n DESC, m LIMIT 3)
"""


MOVED_COUNTS = f"""
WITH before AS ({CURRENT_INCIDENTS}), after AS ({UPSERT_FEED_INTO_INCIDENTS}),
old AS ({_counted("before")}), new AS ({_counted("after")})
SELECT coalesce(old.result, new.result) AS result, coalesce(old.label, new.label) AS label,
       coalesce(old.solved, new.solved) AS solved, coalesce(old.lat, new.lat) AS lat,
       coalesce(old.lon, new.lon) AS lon, old.n AS old_n, new.n AS new_n
FROM old FULL JOIN new ON old.result = new.result
  AND (old.label, old.solved, old.lat, old.lon) IS NOT DISTINCT FROM (new.label, new.solved, new.lat, new.lon)
WHERE old.n IS DISTINCT FROM new.n
"""

LATE_ARRIVALS_BY_DAY = """
WITH firsts AS (
  SELECT * FROM report_feed
  QUALIFY row_number() OVER (PARTITION BY id, updated_on ORDER BY received_at, msg_id) = 1)
SELECT CAST(received_at AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE received_at > occurred_at + INTERVAL 7 DAY) AS late_n,
       count(*) FILTER (WHERE occurred_at IS NULL) AS no_time_n
FROM firsts GROUP BY 1 ORDER BY 1
"""

_HEADERS = """
WITH h AS (SELECT file_name AS hf, regexp_replace(line, '\\r$', '') AS header FROM export_lines WHERE line_no = 1)
"""

DROP_HEADER_ROWS = _HEADERS + """
SELECT line_id, file_name, line_no, line FROM export_lines LEFT JOIN h ON file_name = hf
WHERE header IS NULL OR regexp_replace(line, '\\r$', '') <> header
"""

FIELDS_FROM_START = _HEADERS + """
SELECT line_id, string_split(line, ',')[3] AS date_token, string_split(line, ',')[6] AS category_token
FROM export_lines LEFT JOIN h ON file_name = hf
WHERE header IS NULL OR regexp_replace(line, '\\r$', '') <> header
"""

FIELDS_FROM_END = _HEADERS + """
SELECT line_id,
       CASE WHEN len(t) >= 15 THEN t[len(t) - 14] END AS flag_token,
       CASE WHEN len(t) >= 4 THEN t[len(t) - 3] END AS lat_token,
       CASE WHEN len(t) >= 3 THEN t[len(t) - 2] END AS lon_token
FROM (SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS t
      FROM export_lines LEFT JOIN h ON file_name = hf
      WHERE header IS NULL OR regexp_replace(line, '\\r$', '') <> header)
"""

def _zone_fit_ctes(source: str, k: int = 9, rounds: int = 20) -> str:
    """CTEs of the repeatable zone fit over ``source`` (canonical rows), rounds unrolled.

    ``c0`` holds the start centres and ``c<r>`` the centres after round r;
    ``a<r+1>`` assigns every distinct point to its nearest centre of ``c<r>``
    (ties to the lower zone id) with the squared distance. A round that
    changes nothing repeats its input, so ``c<rounds>`` equals the centres of
    a fit that stopped early.
    """
    ctes = [
        f"cur AS MATERIALIZED ({source})",
        "pts AS MATERIALIZED (SELECT CAST(round(lat * 1e6) AS BIGINT) AS x, CAST(round(lon * 1e6) AS BIGINT) AS y, "
        "count(*) AS w FROM cur WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2)",
        "c0 AS MATERIALIZED (SELECT zone_id, CAST(x AS DOUBLE) AS cx, CAST(y AS DOUBLE) AS cy FROM ("
        "SELECT x, y, CAST(row_number() OVER (ORDER BY md5(CAST(x AS VARCHAR) || ',' || CAST(y AS VARCHAR)), x, y) "
        f"- 1 AS INTEGER) AS zone_id FROM pts) WHERE zone_id < {k})",
    ]
    for r in range(1, rounds + 2):
        ctes.append(
            f"a{r} AS MATERIALIZED (SELECT p.x, p.y, p.w, c.zone_id, "
            "(p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy) AS d "
            f"FROM pts p, c{r - 1} c QUALIFY row_number() OVER (PARTITION BY p.x, p.y "
            "ORDER BY (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy), c.zone_id) = 1)"
        )
        if r <= rounds:
            ctes.append(
                f"c{r} AS MATERIALIZED (SELECT c.zone_id, "
                "coalesce(CAST(s.sx AS DOUBLE) / CAST(s.sw AS DOUBLE), c.cx) AS cx, "
                "coalesce(CAST(s.sy AS DOUBLE) / CAST(s.sw AS DOUBLE), c.cy) AS cy "
                f"FROM c{r - 1} c LEFT JOIN (SELECT zone_id, sum(w) AS sw, sum(x * w) AS sx, sum(y * w) AS sy "
                f"FROM a{r} GROUP BY zone_id) s USING (zone_id))"
            )
    ctes.append(f"fin AS (SELECT * FROM c{rounds})")
    ctes.append(f"af AS (SELECT * FROM a{rounds + 1})")
    ctes.append(
        "zones AS (SELECT fin.zone_id, fin.cx / 1e6 AS center_lat, fin.cy / 1e6 AS center_lon, "
        "coalesce(sz.n, 0) AS n FROM fin LEFT JOIN (SELECT zone_id, sum(w) AS n FROM af GROUP BY zone_id) sz "
        "USING (zone_id))"
    )
    ctes.append(
        "located AS (SELECT cur.*, af.zone_id FROM cur JOIN af "
        "ON CAST(round(cur.lat * 1e6) AS BIGINT) = af.x AND CAST(round(cur.lon * 1e6) AS BIGINT) = af.y "
        "WHERE cur.lat IS NOT NULL AND cur.lon IS NOT NULL)"
    )
    return "WITH " + ",\n".join(ctes) + "\n"


_ZONES = _zone_fit_ctes(CURRENT_INCIDENTS)

FIT_ZONES = _ZONES + "SELECT CAST(zone_id AS INTEGER) AS zone_id, center_lat, center_lon, n FROM zones"

DENSEST_ZONES = _ZONES + (
    "SELECT CAST(zone_id AS INTEGER) AS zone_id, center_lat, center_lon, n FROM zones WHERE n > 0 "
    "ORDER BY n DESC, zone_id LIMIT 3"
)

SPARSEST_ZONES = _ZONES + (
    "SELECT CAST(zone_id AS INTEGER) AS zone_id, center_lat, center_lon, n FROM zones WHERE n > 0 "
    "ORDER BY n ASC, zone_id LIMIT 3"
)

ZONE_COST = _ZONES + """
SELECT coalesce(sum((l.lat - z.center_lat) * (l.lat - z.center_lat) + (l.lon - z.center_lon) * (l.lon - z.center_lon)),
                0.0) AS cost, count(*) AS points
FROM located l JOIN zones z USING (zone_id)
"""

ASSIGN_ZONES = _ZONES + "SELECT incident_id, CAST(zone_id AS INTEGER) AS zone_id FROM located"

ZONE_SIZES = _ZONES + "SELECT CAST(zone_id AS INTEGER) AS zone_id, count(*) AS n FROM located GROUP BY 1"

ATTACH_CENTERS = _ZONES + (
    "SELECT CAST(z.zone_id AS INTEGER) AS zone_id, z.center_lat, z.center_lon, s.n FROM zones z "
    "JOIN (SELECT zone_id, count(*) AS n FROM located GROUP BY 1) s USING (zone_id)"
)

POINTS_WITH_ZONES = _ZONES + (
    "SELECT l.incident_id, l.lat, l.lon, CAST(l.zone_id AS INTEGER) AS zone_id, z.center_lat, z.center_lon "
    "FROM located l JOIN zones z USING (zone_id)"
)

OUTCOMES_BY_ZONE = _ZONES + f"""
SELECT CAST(zone_id AS INTEGER) AS zone_id, n, solved_n, unsolved_n, {_SHARE} FROM (
  SELECT zone_id, count(*) AS n, count(*) FILTER (WHERE solved) AS solved_n,
         count(*) FILTER (WHERE NOT solved) AS unsolved_n FROM located GROUP BY 1)
"""

ZONE_CATEGORY_MIX = _ZONES + """
SELECT CAST(zone_id AS INTEGER) AS zone_id, category, n, n / CAST(sum(n) OVER (PARTITION BY zone_id) AS DOUBLE) AS share,
       CAST(row_number() OVER (PARTITION BY zone_id ORDER BY n DESC, category) AS INTEGER) AS rank
FROM (SELECT zone_id, category, count(*) AS n FROM located WHERE category IS NOT NULL GROUP BY 1, 2)
"""

ZONE_COUNTS_BY_TIME_BAND = _ZONES + f"""
SELECT CAST(zone_id AS INTEGER) AS zone_id, CAST(floor(h / 4) * 4 AS INTEGER) AS band_start, {_BAND} AS band,
       count(*) AS n
FROM (SELECT zone_id, hour(occurred_at) AS h FROM located WHERE occurred_at IS NOT NULL) GROUP BY 1, 2, 3
"""

ZONE_MARKERS = _ZONES + """
SELECT 'zones' AS layer, CAST(zone_id AS INTEGER) AS zone_id, center_lat AS lat, center_lon AS lon, flag, n FROM (
  (SELECT zone_id, center_lat, center_lon, false AS flag, n FROM zones WHERE n > 0 ORDER BY n DESC, zone_id LIMIT 3)
  UNION ALL
  (SELECT zone_id, center_lat, center_lon, true AS flag, n FROM zones WHERE n > 0 ORDER BY n ASC, zone_id LIMIT 3))
"""


def _history(rounds: int = 20) -> str:
    parts = []
    for r in range(rounds + 1):
        moved = "true" if r == 0 else (
            f"EXISTS (SELECT 1 FROM c{r} n JOIN c{r - 1} o USING (zone_id) WHERE n.cx <> o.cx OR n.cy <> o.cy)"
        )
        parts.append(
            f"SELECT {r} AS round_no, c.zone_id, c.cx, c.cy, (SELECT sum(w * d) FROM a{r + 1}) AS cost, "
            f"{moved} AS moved FROM c{r} c"
        )
    body = " UNION ALL ".join(parts)
    return _ZONES + f"""
, hist AS ({body})
SELECT CAST(round_no AS INTEGER) AS round_no, CAST(zone_id AS INTEGER) AS zone_id, cx / 1e6 AS center_lat,
       cy / 1e6 AS center_lon, cost
FROM hist WHERE round_no <= (SELECT max(round_no) FROM hist WHERE moved)
"""


FIT_ZONES_HISTORY = _history()

REFRESH_ZONE_FIT = _zone_fit_ctes(
    f"SELECT * FROM ({UPSERT_FEED_INTO_INCIDENTS})"
) + "SELECT CAST(zone_id AS INTEGER) AS zone_id, center_lat, center_lon, n FROM zones"

LOCATION_MARKERS = _over_current("""
SELECT 'locations' AS layer, lat, lon, solved AS flag, n FROM (
  SELECT solved, lat, lon, count(*) AS n FROM cur
  WHERE solved IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3)
ORDER BY n DESC, lat, lon, flag LIMIT 1000
""")

CAP_PER_LAYER = _over_current("""
SELECT layer, lat, lon, n FROM (
  SELECT CASE WHEN solved THEN 'solved' ELSE 'unsolved' END AS layer, lat, lon, n,
         row_number() OVER (PARTITION BY solved ORDER BY n DESC, lat, lon) AS r
  FROM (SELECT solved, lat, lon, count(*) AS n FROM cur
        WHERE solved IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3))
WHERE r <= 1000
""")

CHART_SERIES = _over_current(f"""
SELECT 'q1' AS chart, coalesce(list(category ORDER BY n DESC, category), []) AS labels,
       coalesce(list(n ORDER BY n DESC, category), []) AS counts, CAST(count(*) AS INTEGER) AS size
FROM (SELECT category, count(*) AS n FROM cur WHERE category IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'q2', coalesce(list(band ORDER BY band_start), []), coalesce(list(n ORDER BY band_start), []),
       CAST(count(*) AS INTEGER)
FROM (SELECT CAST(floor(h / 4) * 4 AS INTEGER) AS band_start, {_BAND} AS band, count(*) AS n
      FROM (SELECT hour(occurred_at) AS h FROM cur WHERE occurred_at IS NOT NULL) GROUP BY 1, 2)
UNION ALL
SELECT 'q5', coalesce(list(month_name ORDER BY n DESC, month), []), coalesce(list(n ORDER BY n DESC, month), []),
       CAST(count(*) AS INTEGER)
FROM (SELECT month, {_MONTHS}[month] AS month_name, n FROM (
        SELECT CAST(month(occurred_at) AS INTEGER) AS month, count(*) AS n FROM cur
        WHERE occurred_at IS NOT NULL GROUP BY 1) ORDER BY n DESC, month LIMIT 3)
""")


_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'


def _unquote(f: str) -> str:
    return (f"nullif(CASE WHEN starts_with({f}, '\"') THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') "
            f"ELSE {f} END, '')")


def _field(i: int) -> str:
    return _unquote(f"_f[{i + 1}]")


# Export lines classified (blank, header, field_count, bad_id, good), with the
# unquoted fields of well-formed lines. Field numbers follow the 22-column layout.
CLASSIFIED_LINES = f"""
WITH h AS (SELECT file_name AS hf, any_value(regexp_replace(line, '\\r$', '')) AS header
           FROM export_lines WHERE line_no = 1 GROUP BY 1),
t AS (SELECT e.line_id, e.file_name, e.line_no, e.line, regexp_replace(e.line, '\\r$', '') AS text, h.header
      FROM export_lines e LEFT JOIN h ON e.file_name = h.hf),
f AS (SELECT *, regexp_full_match(text, '{_CSV_FIELD}(,{_CSV_FIELD}){{21}}') AS well_formed,
             regexp_extract_all(text, '(^|,)({_CSV_FIELD})', 2) AS _f FROM t)
SELECT line_id, file_name, line_no, line, _f,
       CASE WHEN text = '' THEN 'blank'
            WHEN header IS NOT NULL AND text = header THEN 'header'
            WHEN NOT well_formed THEN 'field_count'
            WHEN regexp_full_match(coalesce({_field(0)}, ''), '[0-9]+') AND TRY_CAST({_field(0)} AS BIGINT) IS NOT NULL
                 THEN 'good'
            ELSE 'bad_id' END AS kind
FROM f
"""

_EXPORT_LAT, _EXPORT_LON = _finite_pair(_decimal(_field(19)), _decimal(_field(20)))

READ_INCIDENTS = f"""
SELECT file_name, line_no, CAST({_field(0)} AS BIGINT) AS incident_id,
       {_clock(_field(2))} AS occurred_at,
       {_field(5)} AS category,
       CASE WHEN {_field(8)} = 'true' THEN true WHEN {_field(8)} = 'false' THEN false END AS solved,
       {_EXPORT_LAT} AS lat, {_EXPORT_LON} AS lon,
       {_clock(_field(18))} AS updated_at
FROM ({CLASSIFIED_LINES}) WHERE kind = 'good'
"""

QUARANTINE_BAD_LINES = f"""
SELECT line_id, file_name, line_no, line, kind AS reason FROM ({CLASSIFIED_LINES})
WHERE kind IN ('field_count', 'bad_id')
"""

INGEST_EXPORT_FILES = f"""
SELECT incident_id, occurred_at, category, solved, lat, lon, updated_at, file_name, line_no
FROM ({READ_INCIDENTS})
QUALIFY row_number() OVER (PARTITION BY incident_id
                           ORDER BY updated_at DESC NULLS LAST, file_name DESC, line_no DESC) = 1
"""


def _feed_current_counts(body: str) -> str:
    return f"WITH cur AS ({FEED_CURRENT_RECORDS})\n{body}"


STREAMING_CATEGORY_COUNTS = _feed_current_counts(
    "SELECT category, count(*) AS n FROM cur WHERE category IS NOT NULL GROUP BY 1 ORDER BY n DESC, category"
)

STREAMING_TIME_BAND_COUNTS = _feed_current_counts(f"""
SELECT CAST(floor(h / 4) * 4 AS INTEGER) AS band_start, {_BAND} AS band, count(*) AS n
FROM (SELECT hour(occurred_at) AS h FROM cur WHERE occurred_at IS NOT NULL) GROUP BY 1, 2 ORDER BY 1
""")

STREAMING_OUTCOMES_BY_LOCATION = _feed_current_counts(
    "SELECT solved, lat, lon, count(*) AS n FROM cur "
    "WHERE solved IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3"
)

STREAMING_FEED_DEDUP = """
SELECT id, updated_on, msg_id, received_at FROM report_feed
QUALIFY row_number() OVER (PARTITION BY id, updated_on ORDER BY received_at, msg_id) = 1
"""

STREAMING_ZONE_ASSIGNMENT = _ZONES + f"""
, msgs AS (SELECT msg_id, incident_id AS id, CAST(round(lat * 1e6) AS BIGINT) AS x, CAST(round(lon * 1e6) AS BIGINT) AS y
           FROM ({CANONICAL_FEED}) WHERE lat IS NOT NULL)
SELECT m.msg_id, m.id, CAST(c.zone_id AS INTEGER) AS zone_id FROM msgs m, fin c
QUALIFY row_number() OVER (PARTITION BY m.msg_id
                           ORDER BY (m.x - c.cx) * (m.x - c.cx) + (m.y - c.cy) * (m.y - c.cy), c.zone_id) = 1
"""

_BATCH_ZONES = _zone_fit_ctes(INGEST_EXPORT_FILES)

INCIDENT_BATCH_RUN = _BATCH_ZONES + f"""
SELECT 'q1' AS result, (SELECT count(DISTINCT category) FROM cur WHERE category IS NOT NULL) AS rows
UNION ALL SELECT 'q2', (SELECT count(DISTINCT CAST(floor(hour(occurred_at) / 4) AS INTEGER)) FROM cur
                       WHERE occurred_at IS NOT NULL)
UNION ALL SELECT 'q3-plus-dangereux', (SELECT least(3, count(*)) FROM zones WHERE n > 0)
UNION ALL SELECT 'q3-moins-dangereux', (SELECT least(3, count(*)) FROM zones WHERE n > 0)
UNION ALL SELECT 'q4', (SELECT count(*) FROM (SELECT DISTINCT solved, lat, lon FROM cur
                       WHERE solved IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL))
UNION ALL SELECT 'q5', (SELECT least(3, count(DISTINCT month(occurred_at))) FROM cur WHERE occurred_at IS NOT NULL)
"""

REPORT_GENERATION_RUN = _ZONES + f"""
SELECT 'chart_q1' AS name, (SELECT count(DISTINCT category) FROM cur WHERE category IS NOT NULL) AS items
UNION ALL SELECT 'chart_q2', (SELECT count(DISTINCT CAST(floor(hour(occurred_at) / 4) AS INTEGER)) FROM cur
                             WHERE occurred_at IS NOT NULL)
UNION ALL SELECT 'chart_q5', (SELECT least(3, count(DISTINCT month(occurred_at))) FROM cur
                             WHERE occurred_at IS NOT NULL)
UNION ALL SELECT 'circles', (SELECT least(1000, count(*)) FROM (SELECT DISTINCT solved, lat, lon FROM cur
                            WHERE solved IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL))
UNION ALL SELECT 'zones', (SELECT 2 * least(3, count(*)) FROM zones WHERE n > 0)
"""


# The six results of the five questions over current incidents, as one row set
# per folder, used by the result-line and read-back statements.
_SIX_RESULTS = _ZONES + f"""
, q1 AS (SELECT category, count(*) AS n FROM cur WHERE category IS NOT NULL GROUP BY 1),
q2 AS (SELECT {_BAND} AS band, count(*) AS n FROM (SELECT hour(occurred_at) AS h FROM cur
       WHERE occurred_at IS NOT NULL) GROUP BY 1),
q5 AS (SELECT {_MONTHS}[month] AS month_name, n FROM (SELECT CAST(month(occurred_at) AS INTEGER) AS month,
       count(*) AS n FROM cur WHERE occurred_at IS NOT NULL GROUP BY 1) ORDER BY n DESC, month LIMIT 3),
q4 AS (SELECT solved, lat, lon, count(*) AS n FROM cur
       WHERE solved IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2, 3),
dense AS (SELECT * FROM zones WHERE n > 0 ORDER BY n DESC, zone_id LIMIT 3),
sparse AS (SELECT * FROM zones WHERE n > 0 ORDER BY n ASC, zone_id LIMIT 3)
"""

WRITE_RESULT = _SIX_RESULTS + """
SELECT 'q1' AS result, '(' || category || ',' || n || ')' AS line FROM q1
UNION ALL SELECT 'q2', '(' || band || ',' || n || ')' FROM q2
UNION ALL SELECT 'q5', '(' || month_name || ',' || n || ')' FROM q5
UNION ALL SELECT 'q4', '((' || CAST(solved AS VARCHAR) || ',' || CAST(lat AS VARCHAR) || ',' || CAST(lon AS VARCHAR)
                 || '),' || n || ')' FROM q4
UNION ALL SELECT 'q3-plus-dangereux', '[' || CAST(center_lat AS VARCHAR) || ',' || CAST(center_lon AS VARCHAR) || ']'
          FROM dense
UNION ALL SELECT 'q3-moins-dangereux', '[' || CAST(center_lat AS VARCHAR) || ',' || CAST(center_lon AS VARCHAR) || ']'
          FROM sparse
"""

READ_RESULT = _SIX_RESULTS + """
SELECT 'q1' AS result, category AS label, NULL::BOOLEAN AS solved, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon,
       n FROM q1
UNION ALL SELECT 'q2', band, NULL, NULL, NULL, n FROM q2
UNION ALL SELECT 'q5', month_name, NULL, NULL, NULL, n FROM q5
UNION ALL SELECT 'q4', NULL, solved, lat, lon, n FROM q4
UNION ALL SELECT 'q3-plus-dangereux', NULL, NULL, center_lat, center_lon, NULL FROM dense
UNION ALL SELECT 'q3-moins-dangereux', NULL, NULL, center_lat, center_lon, NULL FROM sparse
"""

MARKER_DOCUMENT = _SIX_RESULTS + """
, circles AS (SELECT * FROM q4 ORDER BY n DESC, lat, lon, solved LIMIT 1000),
zl AS (SELECT false AS flag, * FROM dense UNION ALL SELECT true, * FROM sparse)
SELECT 'circles' AS name, '{"objects":[' || coalesce(string_agg('{"circle":{"coordinates":[' || CAST(lat AS VARCHAR)
       || ',' || CAST(lon AS VARCHAR) || ',' || CAST(solved AS VARCHAR) || ',' || n || ']}}', ','
       ORDER BY n DESC, lat, lon, solved), '') || ']}' AS document FROM circles
UNION ALL
SELECT 'zones', '{"objects":[' || coalesce(string_agg('{"circle":{"coordinates":[' || CAST(center_lat AS VARCHAR)
       || ',' || CAST(center_lon AS VARCHAR) || ',' || CAST(flag AS VARCHAR) || ']}}', ','
       ORDER BY flag, CASE WHEN flag THEN n ELSE -n END, zone_id), '') || ']}' FROM zl
"""


REPEAT_LOCATIONS = _over_current("""
SELECT lat, lon, CAST(count(*) AS INTEGER) AS years, CAST(sum(n) AS BIGINT) AS n,
       min(year) AS first_year, max(year) AS last_year
FROM (SELECT lat, lon, CAST(year(occurred_at) AS INTEGER) AS year, count(*) AS n FROM cur
      WHERE lat IS NOT NULL AND lon IS NOT NULL AND occurred_at IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY 1, 2 HAVING count(*) >= 3
ORDER BY years DESC, n DESC, lat, lon
""")


ZONE_MONTHLY_TREND = _ZONES + """
, m AS (SELECT zone_id, CAST(year(occurred_at) AS INTEGER) AS year, CAST(month(occurred_at) AS INTEGER) AS month,
               count(*) AS n FROM located WHERE occurred_at IS NOT NULL GROUP BY 1, 2, 3)
SELECT CAST(a.zone_id AS INTEGER) AS zone_id, a.year, a.month, a.n,
       CASE WHEN NOT EXISTS (SELECT 1 FROM m f WHERE f.zone_id = a.zone_id
                             AND f.year * 12 + f.month < a.year * 12 + a.month) THEN NULL
            ELSE a.n - coalesce(p.n, 0) END AS change
FROM m a LEFT JOIN m p ON p.zone_id = a.zone_id AND p.year * 12 + p.month = a.year * 12 + a.month - 1
"""


def _sweep(ks=range(2, 16), rounds: int = 20) -> str:
    """The repeatable fit for every k, each unrolled like :func:`_zone_fit_ctes`, and its cost in degrees."""
    ctes = [
        f"cur AS MATERIALIZED ({CURRENT_INCIDENTS})",
        "pts AS MATERIALIZED (SELECT CAST(round(lat * 1e6) AS BIGINT) AS x, CAST(round(lon * 1e6) AS BIGINT) AS y, "
        "count(*) AS w FROM cur WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2)",
        "ranked AS MATERIALIZED (SELECT x, y, CAST(row_number() OVER (ORDER BY md5(CAST(x AS VARCHAR) || ',' || "
        "CAST(y AS VARCHAR)), x, y) - 1 AS INTEGER) AS zone_id FROM pts)",
    ]
    finals = []
    for k in ks:
        ctes.append(f"k{k}c0 AS MATERIALIZED (SELECT zone_id, CAST(x AS DOUBLE) AS cx, CAST(y AS DOUBLE) AS cy "
                    f"FROM ranked WHERE zone_id < {k})")
        for r in range(1, rounds + 1):
            ctes.append(
                f"k{k}a{r} AS MATERIALIZED (SELECT p.x, p.y, p.w, c.zone_id FROM pts p, k{k}c{r - 1} c "
                "QUALIFY row_number() OVER (PARTITION BY p.x, p.y "
                "ORDER BY (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy), c.zone_id) = 1)"
            )
            ctes.append(
                f"k{k}c{r} AS MATERIALIZED (SELECT c.zone_id, "
                "coalesce(CAST(s.sx AS DOUBLE) / CAST(s.sw AS DOUBLE), c.cx) AS cx, "
                "coalesce(CAST(s.sy AS DOUBLE) / CAST(s.sw AS DOUBLE), c.cy) AS cy "
                f"FROM k{k}c{r - 1} c LEFT JOIN (SELECT zone_id, sum(w) AS sw, sum(x * w) AS sx, sum(y * w) AS sy "
                f"FROM k{k}a{r} GROUP BY zone_id) s USING (zone_id))"
            )
        final = f"k{k}c{rounds}"
        finals.append(
            f"SELECT {k} AS k, (SELECT CAST(count(*) AS INTEGER) FROM {final}) AS zones, "
            "(SELECT coalesce(sum((l.lat - c.cx / 1e6) * (l.lat - c.cx / 1e6) "
            "+ (l.lon - c.cy / 1e6) * (l.lon - c.cy / 1e6)), 0.0) "
            "FROM (SELECT cur.lat, cur.lon, CAST(round(cur.lat * 1e6) AS BIGINT) AS x, "
            "CAST(round(cur.lon * 1e6) AS BIGINT) AS y FROM cur WHERE cur.lat IS NOT NULL) l, "
            f"LATERAL (SELECT cx, cy FROM {final} c ORDER BY (l.x - c.cx) * (l.x - c.cx) "
            "+ (l.y - c.cy) * (l.y - c.cy), c.zone_id LIMIT 1) c) AS cost"
        )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(finals)


ZONE_FIT_K_SWEEP = _sweep()


SIGNIFICANT_HOT_CELLS = f"""
WITH cells AS ({GRID_CELL_COUNTS}),
whole AS (SELECT count(*) AS size, avg(n) AS m, stddev_pop(n) AS s FROM cells),
near AS (
  SELECT a.cell_row, a.cell_col, a.n, count(*) AS w, CAST(sum(b.n) AS BIGINT) AS total
  FROM cells a JOIN cells b ON abs(a.cell_row - b.cell_row) <= 1 AND abs(a.cell_col - b.cell_col) <= 1 GROUP BY 1, 2, 3),
scored AS (
  SELECT cell_row, cell_col, n, w AS cells, total,
         (total - m * w) / nullif(s * sqrt((size * w - w * w) / nullif(size - 1, 0)), 0) AS z FROM near, whole)
SELECT *, coalesce(z >= 1.96, false) AS hot FROM scored
"""

NEAR_REPEAT_INCIDENTS = _over_current("""
, placed AS (
  SELECT incident_id, category, occurred_at, CAST(round(lat * 1e6) AS BIGINT) AS x, CAST(round(lon * 1e6) AS BIGINT) AS y
  FROM cur WHERE category IS NOT NULL AND occurred_at IS NOT NULL AND lat IS NOT NULL)
SELECT a.incident_id, a.category, count(*) AS forerunners
FROM placed a JOIN placed b ON a.category = b.category AND b.occurred_at < a.occurred_at
  AND b.occurred_at >= a.occurred_at - INTERVAL 14 DAY AND b.x BETWEEN a.x - 2000 AND a.x + 2000
  AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 4000000
GROUP BY 1, 2
""")

CLEARANCE_TIME_BY_CATEGORY = _over_current(f"""
, first_solved AS (SELECT incident_id, min(updated_at) AS t FROM ({PARSED_SNAPSHOT}) WHERE solved GROUP BY 1),
taken AS (
  SELECT category, epoch_us(t) - epoch_us(occurred_at) AS us FROM cur JOIN first_solved USING (incident_id)
  WHERE solved AND category IS NOT NULL AND occurred_at IS NOT NULL AND t IS NOT NULL)
SELECT category, count(*) AS n, quantile_cont(us, 0.5) / 86400e6 AS median_days,
       count(*) FILTER (WHERE us <= 30 * 86400000000) AS fast_n
FROM taken GROUP BY 1
""")

FEED_LATENESS_PERCENTILES = """
WITH firsts AS (
  SELECT CAST(received_at AS DATE) AS day, epoch_us(received_at) - epoch_us(occurred_at) AS us FROM report_feed
  QUALIFY row_number() OVER (PARTITION BY id, updated_on ORDER BY received_at, msg_id) = 1)
SELECT day, count(us) AS n, quantile_cont(us, 0.5) / 1e6 AS p50_seconds, quantile_cont(us, 0.9) / 1e6 AS p90_seconds,
       quantile_cont(us, 0.99) / 1e6 AS p99_seconds
FROM firsts GROUP BY 1 ORDER BY 1
"""

RECORD_VERSION_HISTORY = f"""
WITH allv AS (
  SELECT incident_id, occurred_at, category, solved, lat, lon, updated_at, 0 AS src, NULL::BIGINT AS msg_id FROM ({PARSED_SNAPSHOT})
  UNION ALL
  SELECT incident_id, occurred_at, category, solved, lat, lon, updated_at, 1, msg_id FROM ({CANONICAL_FEED})),
versions AS (
  SELECT * FROM allv WHERE updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY incident_id, updated_at ORDER BY src DESC, msg_id DESC NULLS LAST) = 1)
SELECT incident_id, CAST(row_number() OVER w AS INTEGER) AS version, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, occurred_at, category, solved, lat, lon
FROM versions WINDOW w AS (PARTITION BY incident_id ORDER BY updated_at)
"""

COMPARE_EXPORTS = f"""
WITH old AS ({CURRENT_INCIDENTS}), new AS ({INGEST_EXPORT_FILES}),
listed AS (
  SELECT coalesce(o.incident_id, n.incident_id) AS incident_id,
         CASE WHEN o.incident_id IS NULL THEN 'added' WHEN n.incident_id IS NULL THEN 'missing' ELSE 'changed' END AS change,
         CASE WHEN o.incident_id IS NULL OR n.incident_id IS NULL THEN [] ELSE list_filter([
           CASE WHEN o.occurred_at IS DISTINCT FROM n.occurred_at THEN 'occurred_at' END,
           CASE WHEN o.category IS DISTINCT FROM n.category THEN 'category' END,
           CASE WHEN o.solved IS DISTINCT FROM n.solved THEN 'solved' END,
           CASE WHEN o.lat IS DISTINCT FROM n.lat THEN 'lat' END,
           CASE WHEN o.lon IS DISTINCT FROM n.lon THEN 'lon' END], lambda f: f IS NOT NULL) END AS fields,
         o.updated_at AS old_updated_at, n.updated_at AS new_updated_at
  FROM old o FULL JOIN new n ON o.incident_id = n.incident_id)
SELECT * FROM listed WHERE change <> 'changed' OR len(fields) > 0
"""

WEEKLY_CATEGORY_ALERTS = _over_current("""
, weekly AS (
  SELECT category, CAST(date_trunc('week', occurred_at) AS DATE) AS week, count(*) AS n FROM cur
  WHERE category IS NOT NULL AND occurred_at IS NOT NULL GROUP BY 1, 2),
judged AS (
  SELECT a.category, a.week, a.n,
         coalesce((SELECT sum(b.n) FROM weekly b WHERE b.category = a.category AND b.week < a.week AND b.week >= a.week - 56), 0) / 8.0 AS expected
  FROM weekly a WHERE a.week >= (SELECT min(week) + 56 FROM weekly))
SELECT *, n >= 10 AND n >= 2 * expected AS alert FROM judged
""")

CURRENT_REPORTS = f"""
SELECT c.*, r.block, r.district FROM ({CURRENT_INCIDENTS}) c
JOIN (SELECT id, {_clock('updated_on')} AS u, any_value(block) AS block, any_value(district) AS district
      FROM incident_reports GROUP BY 1, 2) r ON c.incident_id = r.id AND c.updated_at IS NOT DISTINCT FROM r.u
"""

RECOVER_POSITIONS = f"""
WITH cur AS ({CURRENT_REPORTS}),
best AS (
  SELECT block, lat, lon, count(*) AS n FROM cur WHERE lat IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY block ORDER BY n DESC, lat, lon) = 1)
SELECT incident_id, cur.block, best.lat, best.lon, coalesce(n, 0) AS support
FROM cur LEFT JOIN best ON cur.block = best.block WHERE cur.lat IS NULL
"""

PERIOD_COMPARISON_REPORT = f"""
WITH cur AS ({CURRENT_REPORTS}),
dated AS (SELECT district, category, DATE '2024-12-31' - CAST(occurred_at AS DATE) AS ago FROM cur
          WHERE category IS NOT NULL AND occurred_at IS NOT NULL),
levels AS (
  SELECT CASE grouping(district, category) WHEN 0 THEN 'both' WHEN 1 THEN 'district' WHEN 2 THEN 'category' ELSE 'all' END AS level,
         district, category, count(*) FILTER (WHERE ago BETWEEN 0 AND 27) AS n,
         count(*) FILTER (WHERE ago BETWEEN 28 AND 55) AS before_n, count(*) FILTER (WHERE ago BETWEEN 364 AND 391) AS last_year_n
  FROM dated WHERE ago BETWEEN 0 AND 55 OR ago BETWEEN 364 AND 391 GROUP BY CUBE (district, category))
SELECT *, (n - before_n) / nullif(before_n, 0) AS change FROM levels WHERE n + before_n + last_year_n > 0
"""

CATEGORY_SPELLINGS = f"""
WITH rooted AS (
  SELECT category, n, regexp_replace(nfc_normalize(upper(category)), '[^\\p{{L}}\\p{{N}}]', '', 'g') AS root FROM ({CATEGORY_RANKING}))
SELECT category, n, first(category) OVER (PARTITION BY root ORDER BY n DESC, category) AS main_category,
       CAST(sum(n) OVER (PARTITION BY root) AS BIGINT) AS main_n
FROM rooted
"""

ORACLE_SQL: dict[str, str] = {
    "parse_report_snapshot": PARSED_SNAPSHOT,
    "current_incidents": CURRENT_INCIDENTS,
    "category_ranking": CATEGORY_RANKING,
    "time_band_counts": TIME_BAND_COUNTS,
    "hourly_counts": HOURLY_COUNTS,
    "outcomes_by_location": OUTCOMES_BY_LOCATION,
    "top_months": TOP_MONTHS,
    "monthly_counts": MONTHLY_COUNTS,
    "daily_counts": DAILY_COUNTS,
    "weekday_hour_counts": WEEKDAY_HOUR_COUNTS,
    "time_band_counts_by_category": TIME_BAND_COUNTS_BY_CATEGORY,
    "solved_share_by_category": SOLVED_SHARE_BY_CATEGORY,
    "solved_share_by_time_band": SOLVED_SHARE_BY_TIME_BAND,
    "category_ranking_by_year": CATEGORY_RANKING_BY_YEAR,
    "top_months_by_year": TOP_MONTHS_BY_YEAR,
    "location_hotspots": LOCATION_HOTSPOTS,
    "grid_cell_counts": GRID_CELL_COUNTS,
    "point_features": POINT_FEATURES,
    "bottom_k": BOTTOM_K,
    "count_by": COUNT_BY_DISTRICT,
    "sort_by_count": SORT_BY_COUNT,
    "top_k": TOP_K_BLOCKS,
    "keep_non_empty": KEEP_NON_EMPTY,
    "keep_valid_flag": KEEP_VALID_FLAG,
    "keep_valid_points": KEEP_VALID_POINTS,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS,
    "data_quality_summary": DATA_QUALITY_SUMMARY,
    "with_hour": WITH_HOUR,
    "with_time_band": WITH_TIME_BAND,
    "with_month": WITH_MONTH,
    "with_month_name": WITH_MONTH_NAME,
    "feed_current_records": FEED_CURRENT_RECORDS,
    "upsert_feed_into_incidents": UPSERT_FEED_INTO_INCIDENTS,
    "late_arrivals_by_day": LATE_ARRIVALS_BY_DAY,
    "drop_header_rows": DROP_HEADER_ROWS,
    "fields_from_start": FIELDS_FROM_START,
    "fields_from_end": FIELDS_FROM_END,
    "fit_zones": FIT_ZONES,
    "densest_zones": DENSEST_ZONES,
    "sparsest_zones": SPARSEST_ZONES,
    "zone_cost": ZONE_COST,
    "assign_zones": ASSIGN_ZONES,
    "zone_sizes": ZONE_SIZES,
    "attach_centers": ATTACH_CENTERS,
    "points_with_zones": POINTS_WITH_ZONES,
    "outcomes_by_zone": OUTCOMES_BY_ZONE,
    "zone_category_mix": ZONE_CATEGORY_MIX,
    "zone_counts_by_time_band": ZONE_COUNTS_BY_TIME_BAND,
    "zone_markers": ZONE_MARKERS,
    "fit_zones_history": FIT_ZONES_HISTORY,
    "refresh_zone_fit": REFRESH_ZONE_FIT,
    "location_markers": LOCATION_MARKERS,
    "cap_per_layer": CAP_PER_LAYER,
    "chart_series": CHART_SERIES,
    "read_incidents": READ_INCIDENTS,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES,
    "ingest_export_files": INGEST_EXPORT_FILES,
    "incremental_export_ingest": INGEST_EXPORT_FILES,
    "streaming_current_incidents": FEED_CURRENT_RECORDS,
    "streaming_restart_recovery": FEED_CURRENT_RECORDS,
    "streaming_category_counts": STREAMING_CATEGORY_COUNTS,
    "streaming_time_band_counts": STREAMING_TIME_BAND_COUNTS,
    "streaming_outcomes_by_location": STREAMING_OUTCOMES_BY_LOCATION,
    "streaming_feed_dedup": STREAMING_FEED_DEDUP,
    "streaming_zone_assignment": STREAMING_ZONE_ASSIGNMENT,
    "incident_batch_run": INCIDENT_BATCH_RUN,
    "report_generation_run": REPORT_GENERATION_RUN,
    "write_result": WRITE_RESULT,
    "read_result": READ_RESULT,
    "marker_document": MARKER_DOCUMENT,
    "repeat_locations": REPEAT_LOCATIONS,
    "zone_fit_k_sweep": ZONE_FIT_K_SWEEP,
    "zone_monthly_trend": ZONE_MONTHLY_TREND,
    "significant_hot_cells": SIGNIFICANT_HOT_CELLS,
    "near_repeat_incidents": NEAR_REPEAT_INCIDENTS,
    "clearance_time_by_category": CLEARANCE_TIME_BY_CATEGORY,
    "feed_lateness_percentiles": FEED_LATENESS_PERCENTILES,
    "record_version_history": RECORD_VERSION_HISTORY,
    "compare_exports": COMPARE_EXPORTS,
    "recover_positions": RECOVER_POSITIONS,
    "period_comparison_report": PERIOD_COMPARISON_REPORT,
    "category_spellings": CATEGORY_SPELLINGS,
    "weekly_category_alerts": WEEKLY_CATEGORY_ALERTS,
    "update_results_run": MOVED_COUNTS,
}
