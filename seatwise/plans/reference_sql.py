"""DuckDB SQL stating what each report query returns.

These statements are an independent second implementation used by the test
suite: each one runs in DuckDB over the same Parquet tables, registered as
views named ``screenings``, ``film_releases``, ``excluded_halls`` and
``events``, and its rows must equal the Spark job's.  They cover the default
range 2025-06-02 to 2025-06-29.
"""

from __future__ import annotations

from seatwise.functions.titles import FORMAT_TAGS

START = "2025-06-02"
END = "2025-06-29"

# White space of the title rule, in RE2 syntax (same set as the Spark rule).
_WS = r"[\p{Z}\t-\r\x1c-\x1f\x85]"
TITLE_RE = "|".join(FORMAT_TAGS) + "|" + _WS + "+"


def R(expr: str, digits: int) -> str:
    """rint-style rounding: ties to even on the scaled double."""
    return f"(round_even(({expr}) * 1e{digits}, 0) / 1e{digits})"


def DIV(num: str, den: str) -> str:
    return f"(({num})::DOUBLE / nullif(({den})::DOUBLE, 0))"


def SUM8(expr: str) -> str:
    return f"(coalesce(sum(round_even(({expr}) * 1e8, 0)::BIGINT), 0)::DOUBLE / 1e8)"


def norm(expr: str) -> str:
    return f"regexp_replace({expr}, '{TITLE_RE}', '', 'g')"


def typed_cte(source: str = "screenings") -> str:
    return f"""
typed AS (
  SELECT cinema, hall, film,
         strptime(start_time, '%Y-%m-%d %H:%M:%S') AS start_ts,
         status, revenue, admissions, seats, occupancy_text, session_code, file_name, landed_at,
         try_strptime(regexp_extract(file_name, 'SessionRevenue_(\\d{{8}})', 1), '%Y%m%d')::DATE AS file_date,
         start_time
  FROM {source}),
latest AS (SELECT file_name, max(landed_at) AS landed_at FROM {source} GROUP BY file_name)"""


def current_cte(start: str = START, end: str = END) -> str:
    return f"""
current_rows AS (
  SELECT t.* FROM typed t JOIN latest l ON t.file_name = l.file_name AND t.landed_at = l.landed_at
  WHERE t.file_date BETWEEN DATE '{start}' AND DATE '{end}')"""


CLEAN_CTE = f"""
clean AS (
  SELECT cinema, hall, {norm('film')} AS film, start_ts, status, revenue, admissions, seats,
         occupancy_text, session_code, file_name, landed_at, file_date, start_ts::DATE AS session_date,
         film AS film_raw
  FROM current_rows
  WHERE start_ts >= file_date + INTERVAL 6 HOUR AND start_ts < file_date + INTERVAL 30 HOUR
    AND status = '开启')"""


def pair_totals(src: str, occ_digits: int, scope: str = "") -> str:
    """Shares of a pair table ``src`` with (cinema, film, session_count, seats, admissions, revenue)."""
    return f"""
  SELECT *, {R(DIV('revenue_share', 'seat_share'), 6)} AS benefit_index FROM (
    SELECT *, {R(DIV('seats', 'cinema_seats'), 6)} AS seat_share,
              {R(DIV('admissions', 'cinema_admissions'), 6)} AS admission_share,
              {R(DIV('revenue', 'cinema_revenue'), 6)} AS revenue_share,
              {R(DIV('admissions', 'seats'), occ_digits)} AS occupancy
    FROM (
      SELECT *, sum(session_count) OVER w AS cinema_sessions, sum(seats) OVER w AS cinema_seats,
             sum(admissions) OVER w AS cinema_admissions, sum(revenue) OVER w AS cinema_revenue
      FROM {src} WINDOW w AS (PARTITION BY {scope}cinema)))"""


PROFILE_CTE = f"""
pair_first AS (
  SELECT cinema, film, count(*) AS session_count, sum(seats) AS seats, sum(admissions) AS admissions,
         coalesce(sum(revenue), 0) AS revenue
  FROM clean WHERE cinema IS NOT NULL GROUP BY cinema, film),
profile AS ({pair_totals('pair_first', 4)})"""

RETAINED_CTE = f"""
retained AS (
  SELECT c.*, {R(DIV('admissions', 'seats'), 4)} AS session_occupancy FROM clean c
  WHERE NOT (seats = 0 AND admissions = 0)
    AND NOT EXISTS (SELECT 1 FROM profile p WHERE p.session_count <= 2 AND p.cinema = c.cinema AND p.film = c.film))"""


def metrics_cte(name: str, rows: str, scope: str = "") -> str:
    return f"""
{name}_pairs AS (
  SELECT {scope}cinema, film, count(*) AS session_count, sum(seats) AS seats, sum(admissions) AS admissions,
         coalesce(sum(revenue), 0) AS revenue
  FROM {rows} WHERE cinema IS NOT NULL GROUP BY {scope}cinema, film),
{name}_m1 AS ({pair_totals(name + '_pairs', 6, scope)}),
{name}_m2 AS (SELECT *, {R(DIV('admission_share', 'seat_share'), 6)} AS efficiency_index FROM {name}_m1),
{name}_m3 AS (SELECT *, {R('(benefit_index - 1) * (benefit_index - 1)', 6)} AS benefit_sq_error,
                        {R('(efficiency_index - 1) * (efficiency_index - 1)', 6)} AS efficiency_sq_error
              FROM {name}_m2),
{name} AS (SELECT {scope}cinema, film, session_count, seats, admissions, revenue, cinema_sessions, cinema_seats,
                  cinema_admissions, cinema_revenue, occupancy, seat_share, admission_share, revenue_share,
                  benefit_index, benefit_sq_error, {R('benefit_sq_error * seat_share', 8)} AS benefit_weighted_error,
                  efficiency_index, efficiency_sq_error,
                  {R('efficiency_sq_error * seat_share', 8)} AS efficiency_weighted_error
           FROM {name}_m3)"""


def rank_score(value: str, scope: str = "") -> tuple[str, str]:
    """SQL of the rank (1 + strictly smaller) and the 0-to-10 score of ``value``."""
    part = f"PARTITION BY {scope.rstrip(', ')}" if scope else ""
    lo, hi = f"min({value}) OVER ({part})", f"max({value}) OVER ({part})"
    rank = f"(rank() OVER ({part} ORDER BY {value}))::BIGINT"
    score = R(f"abs(({value} - {lo}) / nullif({hi} - {lo}, 0) * 10 - 10)", 3)
    return rank, score


def ranking_cte(name: str, metrics: str, scope: str = "") -> str:
    rank, score = rank_score("efficiency_loss", scope)
    return f"""
{name}_losses AS (
  SELECT {scope}cinema, {SUM8('efficiency_weighted_error')} AS efficiency_loss,
         {SUM8('benefit_weighted_error')} AS benefit_loss
  FROM {metrics} GROUP BY {scope}cinema),
{name} AS (
  SELECT {scope}cinema, efficiency_loss, benefit_loss, {rank} AS efficiency_rank, {score} AS score
  FROM {name}_losses)"""


def scoped_chain_cte(name: str, rows: str, scope: str) -> str:
    """Profile, retained rows, metrics and ranking computed per scope value."""
    return f"""
{name}_first AS (
  SELECT {scope}cinema, film, count(*) AS session_count FROM {rows} WHERE cinema IS NOT NULL
  GROUP BY {scope}cinema, film),
{name}_retained AS (
  SELECT c.* FROM {rows} c
  WHERE NOT (seats = 0 AND admissions = 0)
    AND NOT EXISTS (SELECT 1 FROM {name}_first p WHERE p.session_count <= 2 AND p.cinema = c.cinema
                    AND p.film = c.film {''.join(f"AND p.{k.strip()} = c.{k.strip()} " for k in scope.split(',') if k.strip())})),
{metrics_cte(name + '_metrics', name + '_retained', scope)},
{ranking_cte(name, name + '_metrics', scope)}"""


def chain(start: str = START, end: str = END) -> str:
    """CTEs from landed rows to the ranking for a range."""
    return ("WITH" + typed_cte() + "," + current_cte(start, end) + "," + CLEAN_CTE + "," + PROFILE_CTE + ","
            + RETAINED_CTE + "," + metrics_cte("metrics", "retained") + "," + ranking_cte("ranking", "metrics"))


CHAIN = chain()

SESSION_COLS = ("cinema, hall, film, start_ts, status, revenue, admissions, seats, occupancy_text, "
                "session_code, file_name, landed_at, file_date")
CLEAN_COLS = SESSION_COLS + ", session_date"
RETAINED_COLS = CLEAN_COLS + ", session_occupancy"

INGEST_DAILY_FILES = CHAIN + f"\nSELECT {SESSION_COLS} FROM current_rows"
CLEAN_SCREENINGS = CHAIN + f"\nSELECT {CLEAN_COLS} FROM clean"
PAIR_PROFILE = CHAIN + """
SELECT cinema, film, session_count, seats, admissions, revenue, cinema_sessions, cinema_seats, cinema_admissions,
       cinema_revenue, seat_share, admission_share, revenue_share, occupancy, benefit_index FROM profile"""
SPARSE_PAIRS = CHAIN + "\nSELECT cinema, film, session_count FROM profile WHERE session_count <= 2"
COLD_PAIRS = CHAIN + """
SELECT cinema, film, session_count, occupancy, seat_share, revenue_share, benefit_index FROM profile
WHERE coalesce(occupancy >= 0.25 OR (seats = 0 AND admissions > 0), false)
  AND coalesce(seat_share <= 0.08, false)
  AND coalesce(benefit_index >= 2.3 OR (seat_share = 0 AND revenue_share > 0), false)"""
RETAINED_SCREENINGS = CHAIN + f"\nSELECT {RETAINED_COLS} FROM retained"
FILM_METRICS = CHAIN + "\nSELECT * FROM metrics"
CINEMA_RANKING = CHAIN + "\nSELECT * FROM ranking"
LOSS_BOUNDS = CHAIN + """
SELECT min(efficiency_loss) AS min_loss, max(efficiency_loss) AS max_loss, count(*)::BIGINT AS cinemas FROM ranking"""

BAND = """CASE WHEN session_occupancy >= 0.7 THEN 'high' WHEN session_occupancy < 0.7 THEN 'low'
  WHEN seats = 0 AND admissions > 0 THEN 'high' WHEN seats = 0 AND admissions < 0 THEN 'low' END"""
COLD_WHERE = """coalesce(occupancy >= 0.25 OR (seats = 0 AND admissions > 0), false)
  AND coalesce(seat_share <= 0.08, false)
  AND coalesce(benefit_index >= 2.3 OR (seat_share = 0 AND revenue_share > 0), false)"""
MIDNIGHT_MATCH = ("f.film = r.film AND f.release_date = r.session_date "
                  "AND r.start_ts < r.session_date + INTERVAL 6 HOUR")
EXCL_CTES = f""",
cold AS (SELECT cinema, film FROM profile WHERE {COLD_WHERE}),
banded AS (SELECT *, {BAND} AS occupancy_band FROM retained),
no_halls AS (SELECT * FROM retained r WHERE NOT EXISTS
  (SELECT 1 FROM excluded_halls h WHERE h.cinema = r.cinema AND h.hall = r.hall)),
no_midnight AS (SELECT * FROM retained r WHERE NOT EXISTS (SELECT 1 FROM film_releases f WHERE {MIDNIGHT_MATCH})),
no_private AS (SELECT * FROM banded r WHERE NOT (occupancy_band = 'high' AND EXISTS
  (SELECT 1 FROM cold c WHERE c.cinema = r.cinema AND c.film = r.film))),
all_excluded AS (SELECT * FROM banded r WHERE
  NOT EXISTS (SELECT 1 FROM excluded_halls h WHERE h.cinema = r.cinema AND h.hall = r.hall)
  AND NOT EXISTS (SELECT 1 FROM film_releases f WHERE {MIDNIGHT_MATCH})
  AND NOT (occupancy_band = 'high' AND EXISTS (SELECT 1 FROM cold c WHERE c.cinema = r.cinema AND c.film = r.film)))"""
EXCL = CHAIN + EXCL_CTES

EXCLUDE_HALLS = EXCL + f"\nSELECT {RETAINED_COLS} FROM no_halls"
EXCLUDE_MIDNIGHT_PREMIERES = EXCL + f"\nSELECT {RETAINED_COLS} FROM no_midnight"
EXCLUDE_PRIVATE_BOOKINGS = EXCL + f"\nSELECT {RETAINED_COLS}, occupancy_band FROM no_private"
SEAT_MATCH_REPORT = CINEMA_RANKING
SEAT_MATCH_REPORT_WITH_EXCLUSIONS = (EXCL + "," + metrics_cte("x_metrics", "all_excluded") + ","
                                     + ranking_cte("x_ranking", "x_metrics") + "\nSELECT * FROM x_ranking")
WRITE_REPORT_TABLES = CHAIN + """
SELECT 'film_metrics' AS "table", count(*)::BIGINT AS rows FROM metrics
UNION ALL SELECT 'cinema_ranking', count(*)::BIGINT FROM ranking
UNION ALL SELECT 'retained_sessions', count(*)::BIGINT FROM retained"""

STAGE_COUNTS = CHAIN + """,
counts AS (
  SELECT 1 AS step, 'landed' AS stage, (SELECT count(*) FROM screenings) AS rows
  UNION ALL SELECT 2, 'current', (SELECT count(*) FROM current_rows)
  UNION ALL SELECT 3, 'in_business_day', (SELECT count(*) FROM current_rows
      WHERE start_ts >= file_date + INTERVAL 6 HOUR AND start_ts < file_date + INTERVAL 30 HOUR)
  UNION ALL SELECT 4, 'cleaned', (SELECT count(*) FROM clean)
  UNION ALL SELECT 5, 'non_empty', (SELECT count(*) FROM clean WHERE NOT (seats = 0 AND admissions = 0))
  UNION ALL SELECT 6, 'retained', (SELECT count(*) FROM retained))
SELECT step::BIGINT AS step, stage, rows::BIGINT AS rows,
       (lag(rows) OVER (ORDER BY step) - rows)::BIGINT AS removed FROM counts"""

EXCLUSION_AUDIT = EXCL + f""",
base AS (SELECT *, {R(DIV('admissions', 'seats'), 4)} AS session_occupancy FROM clean
         WHERE NOT (seats = 0 AND admissions = 0)),
base_banded AS (SELECT *, {BAND} AS occupancy_band FROM base)
SELECT 'sparse' AS exclusion, b.cinema, b.film, NULL::VARCHAR AS hall, NULL::DATE AS release_date,
       count(*)::BIGINT AS removed_rows
FROM base b JOIN profile p ON p.cinema = b.cinema AND p.film = b.film AND p.session_count <= 2
GROUP BY b.cinema, b.film
UNION ALL
SELECT 'hall', b.cinema, NULL, b.hall, NULL, count(*)::BIGINT
FROM base b JOIN (SELECT DISTINCT cinema, hall FROM excluded_halls) h ON h.cinema = b.cinema AND h.hall = b.hall
GROUP BY b.cinema, b.hall
UNION ALL
SELECT 'midnight', NULL, r.film, NULL, f.release_date, count(*)::BIGINT
FROM base r JOIN (SELECT DISTINCT film, release_date FROM film_releases) f ON {MIDNIGHT_MATCH}
GROUP BY r.film, f.release_date
UNION ALL
SELECT 'private', b.cinema, b.film, NULL, NULL, count(*)::BIGINT
FROM base_banded b JOIN cold c ON c.cinema = b.cinema AND c.film = b.film
WHERE b.occupancy_band = 'high' GROUP BY b.cinema, b.film"""

_OUTSIDE = "NOT (start_ts >= file_date + INTERVAL 6 HOUR AND start_ts < file_date + INTERVAL 30 HOUR)"
_RULES = (
    ("null_cinema", "cinema IS NULL"),
    ("null_film", "film IS NULL"),
    ("null_status", "status IS NULL"),
    ("null_revenue", "revenue IS NULL"),
    ("negative_revenue", "coalesce(revenue < 0, false)"),
    ("zero_seats", "seats = 0"),
    ("over_capacity", "admissions > seats AND seats > 0"),
    ("outside_business_day", _OUTSIDE),
    ("unpadded_start_time", "NOT regexp_full_match(start_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')"),
)
VALIDATE_SCREENINGS = CHAIN + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {cond})::BIGINT AS rows, "
    f"count(*) FILTER (WHERE {cond})::DOUBLE / nullif(count(*), 0) AS share FROM current_rows"
    for name, cond in _RULES)
_Q = [r for r in _RULES if r[0] in ("null_cinema", "null_revenue", "negative_revenue", "over_capacity",
                                    "outside_business_day")]
QUARANTINE_BAD_ROWS = CHAIN + f"""
SELECT * FROM (SELECT {SESSION_COLS},
  list_sort(list_filter([{', '.join(f"CASE WHEN {c} THEN '{n}' END" for n, c in _Q)}], lambda x: x IS NOT NULL))
  AS reasons FROM current_rows) WHERE len(reasons) > 0"""
DUPLICATE_SCREENING_ROWS = CHAIN + f"""
SELECT {SESSION_COLS}, count(*)::BIGINT AS copies FROM current_rows GROUP BY ALL HAVING count(*) > 1"""
BUSINESS_DAY_REJECTS = CHAIN + """
SELECT file_name, file_date,
  count(*) FILTER (WHERE start_ts < file_date + INTERVAL 6 HOUR)::BIGINT AS early_rows,
  count(*) FILTER (WHERE start_ts >= file_date + INTERVAL 30 HOUR)::BIGINT AS late_rows,
  count(*) FILTER (WHERE start_ts >= file_date + INTERVAL 6 HOUR AND start_ts < file_date + INTERVAL 30 HOUR)::BIGINT
    AS kept_rows
FROM current_rows GROUP BY file_name, file_date
HAVING count(*) FILTER (WHERE NOT (start_ts >= file_date + INTERVAL 6 HOUR
                                   AND start_ts < file_date + INTERVAL 30 HOUR)) > 0"""
_FILE_DATE = "try_strptime(regexp_extract(file_name, 'SessionRevenue_(\\d{8})', 1), '%Y%m%d')::DATE"
DELIVERY_MANIFEST = f"""
WITH d AS (SELECT file_name, landed_at, count(*)::BIGINT AS rows, coalesce(sum(revenue), 0) AS revenue,
                  {_FILE_DATE} AS file_date
           FROM screenings GROUP BY file_name, landed_at)
SELECT file_name, landed_at, file_date,
       (row_number() OVER (PARTITION BY file_name ORDER BY landed_at))::BIGINT AS delivery_no, rows, revenue,
       date_diff('second', file_date + INTERVAL 30 HOUR, landed_at) / 3600.0 AS hours_late,
       landed_at < max(landed_at) OVER (PARTITION BY file_name) AS superseded
FROM d"""
REDELIVERY_DIFF = """
WITH d AS (SELECT DISTINCT file_name, landed_at FROM screenings),
o AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC) AS age,
             count(*) OVER (PARTITION BY file_name) AS n FROM d),
pl AS (SELECT file_name, max(landed_at) FILTER (WHERE age = 2) AS p_at, max(landed_at) FILTER (WHERE age = 1) AS l_at
       FROM o WHERE n >= 2 GROUP BY file_name),
p AS (SELECT s.* FROM screenings s JOIN pl ON s.file_name = pl.file_name AND s.landed_at = pl.p_at),
l AS (SELECT s.* FROM screenings s JOIN pl ON s.file_name = pl.file_name AND s.landed_at = pl.l_at),
pc AS (SELECT DISTINCT file_name, session_code, admissions, revenue FROM p WHERE session_code IS NOT NULL),
lc AS (SELECT DISTINCT file_name, session_code, admissions, revenue FROM l WHERE session_code IS NOT NULL),
pk AS (SELECT DISTINCT file_name, session_code FROM pc),
lk AS (SELECT DISTINCT file_name, session_code FROM lc)
SELECT pl.file_name, p_at AS previous_landed_at, l_at AS latest_landed_at,
  (SELECT count(*) FROM p WHERE p.file_name = pl.file_name)::BIGINT AS rows_previous,
  (SELECT count(*) FROM l WHERE l.file_name = pl.file_name)::BIGINT AS rows_latest,
  (SELECT count(*) FROM pk WHERE pk.file_name = pl.file_name AND NOT EXISTS
     (SELECT 1 FROM lk WHERE lk.file_name = pk.file_name AND lk.session_code = pk.session_code))::BIGINT AS codes_dropped,
  (SELECT count(*) FROM lk WHERE lk.file_name = pl.file_name AND NOT EXISTS
     (SELECT 1 FROM pk WHERE pk.file_name = lk.file_name AND pk.session_code = lk.session_code))::BIGINT AS codes_added,
  (SELECT count(*) FROM pk JOIN lk USING (file_name, session_code) WHERE pk.file_name = pl.file_name AND NOT EXISTS
     (SELECT 1 FROM pc JOIN lc USING (file_name, session_code)
      WHERE pc.file_name = pk.file_name AND pc.session_code = pk.session_code
        AND pc.admissions IS NOT DISTINCT FROM lc.admissions
        AND pc.revenue IS NOT DISTINCT FROM lc.revenue))::BIGINT AS codes_changed
FROM pl"""
MISSING_FILE_DAYS = f"""
WITH f AS (SELECT DISTINCT split_part(file_name, '/', 1) AS feed, {_FILE_DATE} AS file_date FROM screenings),
fr AS (SELECT * FROM f WHERE file_date BETWEEN DATE '{START}' AND DATE '{END}'),
feeds AS (SELECT DISTINCT feed FROM fr),
days AS (SELECT d::DATE AS file_date FROM generate_series(DATE '{START}', DATE '{END}', INTERVAL 1 DAY) t(d))
SELECT feed, file_date FROM feeds, days
WHERE NOT EXISTS (SELECT 1 FROM fr WHERE fr.feed = feeds.feed AND fr.file_date = days.file_date)"""
CINEMA_NAME_VARIANTS = CHAIN + f""",
names AS (SELECT cinema, count(*)::BIGINT AS rows, regexp_replace(cinema, '^{_WS}+|{_WS}+$', '', 'g') AS trimmed
          FROM current_rows WHERE cinema IS NOT NULL GROUP BY cinema)
SELECT cinema, trimmed, rows, variants FROM
  (SELECT *, (count(*) OVER (PARTITION BY trimmed))::BIGINT AS variants FROM names) WHERE variants >= 2"""
HALL_CAPACITY_CHANGES = CHAIN + """,
caps AS (SELECT cinema, hall, seats, count(*) AS n FROM clean
         WHERE cinema IS NOT NULL AND hall IS NOT NULL AND seats > 0 GROUP BY cinema, hall, seats)
SELECT cinema, hall, sum(n)::BIGINT AS sessions, count(*)::BIGINT AS capacities, min(seats) AS min_seats,
       max(seats) AS max_seats, first(seats ORDER BY n DESC, seats DESC) AS modal_seats
FROM caps GROUP BY cinema, hall HAVING count(*) >= 2"""
OCCUPANCY_TEXT_MISMATCH = CHAIN + """,
o AS (SELECT *, CASE WHEN regexp_full_match(occupancy_text, '\\d+(\\.\\d+)?%')
                     THEN rtrim(occupancy_text, '%')::DOUBLE / 100.0 END AS printed,
             admissions::DOUBLE / nullif(seats, 0)::DOUBLE AS computed FROM current_rows)
SELECT file_name, session_code, cinema, occupancy_text, admissions, seats, printed, computed FROM o
WHERE abs(printed - computed) > 0.0005"""
NORMALIZE_FILM_TITLES = CHAIN + f"""
SELECT film AS film_raw, {norm('film')} AS film, count(*)::BIGINT AS rows FROM current_rows
WHERE film IS NOT NULL GROUP BY film"""

_MEASURES = ("count(*)::BIGINT AS sessions, sum(seats)::BIGINT AS seats, sum(admissions)::BIGINT AS admissions, "
             "coalesce(sum(revenue), 0) AS revenue")
HOURLY_OCCUPANCY_PROFILE = CHAIN + f"""
SELECT hour(start_ts)::INT AS start_hour, {_MEASURES}, {R(DIV('sum(admissions)', 'sum(seats)'), 4)} AS occupancy
FROM clean GROUP BY hour(start_ts)"""
CINEMA_DAILY_BOX_OFFICE = CHAIN + f"""
SELECT cinema, session_date, {_MEASURES} FROM clean WHERE cinema IS NOT NULL GROUP BY cinema, session_date"""
HALL_OCCUPANCY = CHAIN + f"""
SELECT cinema, hall, count(*)::BIGINT AS sessions, sum(seats)::BIGINT AS seats, sum(admissions)::BIGINT AS admissions,
       {R(DIV('sum(admissions)', 'sum(seats)'), 4)} AS occupancy,
       EXISTS (SELECT 1 FROM excluded_halls h WHERE h.cinema = c.cinema AND h.hall = c.hall) AS listed
FROM clean c WHERE cinema IS NOT NULL AND hall IS NOT NULL GROUP BY cinema, hall"""
FILM_DAILY_TREND = CHAIN + f"""
SELECT *, {R(DIV('seats', 'sum(seats) OVER (PARTITION BY session_date)'), 6)} AS seat_share FROM
  (SELECT film, session_date, {_MEASURES} FROM clean GROUP BY film, session_date)"""
NEW_RELEASE_FIRST_WEEK = CHAIN + f""",
rel AS (SELECT DISTINCT film, release_date FROM film_releases
        WHERE release_date BETWEEN DATE '{START}' AND DATE '{END}')
SELECT r.film, r.release_date, count(c.film)::BIGINT AS sessions, count(DISTINCT c.cinema)::BIGINT AS cinemas,
       coalesce(sum(c.admissions), 0)::BIGINT AS admissions, coalesce(sum(c.revenue), 0) AS revenue
FROM rel r LEFT JOIN clean c ON c.film = r.film AND c.session_date BETWEEN r.release_date AND r.release_date + 6
GROUP BY r.film, r.release_date"""
_TAGS = ", ".join(f"('{t}', {len(t)})" for t in FORMAT_TAGS)
FORMAT_TAG_MIX = CHAIN + f""",
c AS (SELECT *, row_number() OVER () AS rid FROM clean),
hits AS (SELECT c.rid, t.tag, instr(c.film_raw, t.tag) AS pos, t.len FROM c, (VALUES {_TAGS}) t(tag, len)
         WHERE instr(c.film_raw, t.tag) > 0),
best AS (SELECT rid, first(tag ORDER BY pos, len DESC) AS format_tag FROM hits GROUP BY rid)
SELECT film, coalesce(format_tag, 'none') AS format_tag, count(*)::BIGINT AS sessions,
       sum(admissions)::BIGINT AS admissions, {R(DIV('sum(admissions)', 'sum(seats)'), 4)} AS occupancy
FROM c LEFT JOIN best USING (rid) GROUP BY film, coalesce(format_tag, 'none')"""
CINEMA_DAY_COVERAGE = CHAIN + f""",
cin AS (SELECT DISTINCT cinema FROM clean WHERE cinema IS NOT NULL),
days AS (SELECT d::DATE AS day FROM generate_series(DATE '{START}', DATE '{END}', INTERVAL 1 DAY) t(d)),
per AS (SELECT cinema, file_date AS day, {_MEASURES} FROM clean WHERE cinema IS NOT NULL GROUP BY cinema, file_date)
SELECT cin.cinema, days.day, coalesce(sessions, 0)::BIGINT AS sessions, coalesce(seats, 0)::BIGINT AS seats,
       coalesce(admissions, 0)::BIGINT AS admissions, coalesce(revenue, 0) AS revenue
FROM cin CROSS JOIN days LEFT JOIN per ON per.cinema = cin.cinema AND per.day = days.day"""
ZERO_CAPACITY_SESSIONS = CHAIN + """
SELECT cinema, hall, film, start_ts, file_name, admissions, revenue,
       CASE WHEN admissions = 0 THEN 'dropped' WHEN admissions > 0 THEN 'high_band' ELSE 'low_band' END AS outcome
FROM clean WHERE seats = 0"""
OCCUPANCY_BAND_COUNTS = CHAIN + f""",
b AS (SELECT cinema, {BAND.replace('session_occupancy', R(DIV('admissions', 'seats'), 4))} AS band
      FROM clean WHERE cinema IS NOT NULL)
SELECT cinema, count(*) FILTER (WHERE band = 'low')::BIGINT AS low_rows,
       count(*) FILTER (WHERE band = 'high')::BIGINT AS high_rows,
       count(*) FILTER (WHERE band IS NULL)::BIGINT AS no_band_rows FROM b GROUP BY cinema"""
RELEASE_LIST_CHECK = CHAIN + """,
l AS (SELECT film, release_date, count(*)::BIGINT AS listed_rows FROM film_releases GROUP BY film, release_date)
SELECT film, release_date, listed_rows,
       (count(release_date) OVER (PARTITION BY film))::BIGINT AS dates_for_film,
       EXISTS (SELECT 1 FROM clean c WHERE c.film = l.film) AS screened,
       (SELECT count(*) FROM clean c WHERE c.film = l.film AND c.session_date = l.release_date
          AND c.start_ts < c.session_date + INTERVAL 6 HOUR)::BIGINT AS midnight_rows
FROM l"""
HALL_LIST_CHECK = CHAIN + """
SELECT cinema, hall, count(*)::BIGINT AS listed_rows,
  (SELECT count(*) FROM retained r WHERE r.cinema = h.cinema AND r.hall = h.hall)::BIGINT AS retained_rows,
  (SELECT count(*) FROM retained r WHERE r.cinema = h.cinema AND r.hall = h.hall) > 0 AS matched
FROM excluded_halls h GROUP BY cinema, hall"""
SESSION_SHARE = CHAIN + f"""
SELECT cinema, film, session_count, cinema_sessions, {R(DIV('session_count', 'cinema_sessions'), 6)} AS session_share,
       seat_share FROM metrics"""
CINEMA_TOTALS = CHAIN + f"""
SELECT cinema, count(*)::BIGINT AS sessions, count(DISTINCT film)::BIGINT AS films, sum(seats)::BIGINT AS seats,
       sum(admissions)::BIGINT AS admissions, coalesce(sum(revenue), 0) AS revenue,
       {R(DIV('sum(admissions)', 'sum(seats)'), 6)} AS occupancy
FROM retained WHERE cinema IS NOT NULL GROUP BY cinema"""
AVERAGE_TICKET_PRICE = CHAIN + f"""
SELECT cinema, film, admissions, {DIV('revenue', 'admissions')} AS avg_price,
       {DIV('cinema_revenue', 'cinema_admissions')} AS cinema_avg_price,
       {DIV(DIV('revenue', 'admissions'), DIV('cinema_revenue', 'cinema_admissions'))} AS price_index
FROM metrics"""
TOP_REVENUE_PAIRS = CHAIN + """
SELECT cinema, film, revenue, admissions, seat_share, revenue_rank FROM
  (SELECT *, (rank() OVER (ORDER BY revenue DESC))::BIGINT AS revenue_rank FROM metrics) WHERE revenue_rank <= 100"""
WORST_FILM_PER_CINEMA = CHAIN + """
SELECT cinema, film, efficiency_index, seat_share, admission_share, efficiency_weighted_error,
       CASE WHEN efficiency_index < 1 THEN 'over_seated' ELSE 'under_seated' END AS direction
FROM (SELECT *, max(efficiency_weighted_error) OVER (PARTITION BY cinema) AS worst FROM metrics)
WHERE efficiency_weighted_error = worst AND worst > 0"""
FILM_RANK_WITHIN_CINEMA = CHAIN + """
SELECT cinema, film, efficiency_index, seat_share, admission_share,
       (rank() OVER (PARTITION BY cinema ORDER BY efficiency_index DESC))::BIGINT AS film_rank,
       (count(*) OVER (PARTITION BY cinema))::BIGINT AS films_in_cinema,
       CASE WHEN efficiency_index > 1 THEN 'give_seats' WHEN efficiency_index < 1 THEN 'take_seats'
            ELSE 'balanced' END AS direction
FROM metrics WHERE efficiency_index IS NOT NULL"""
PROPORTIONAL_SEAT_TARGETS = CHAIN + """
SELECT cinema, film, seats, cinema_seats::DOUBLE * admission_share AS target_seats,
       cinema_seats::DOUBLE * admission_share - seats AS seat_gap
FROM metrics WHERE admission_share IS NOT NULL"""
MARKET_FILM_EFFICIENCY = CHAIN + f""",
pf AS (SELECT film, count(*)::BIGINT AS sessions, count(DISTINCT cinema)::BIGINT AS cinemas, sum(seats)::BIGINT AS seats,
              sum(admissions)::BIGINT AS admissions, coalesce(sum(revenue), 0) AS revenue
       FROM retained WHERE cinema IS NOT NULL GROUP BY film),
sh AS (SELECT *, {R(DIV('seats', 'sum(seats) OVER ()'), 6)} AS seat_share,
              {R(DIV('admissions', 'sum(admissions) OVER ()'), 6)} AS admission_share FROM pf)
SELECT *, {R(DIV('admission_share', 'seat_share'), 6)} AS efficiency_index FROM sh"""
PAIR_SESSION_HISTOGRAM = CHAIN + """,
h AS (SELECT session_count, count(*)::BIGINT AS pairs FROM profile GROUP BY session_count)
SELECT session_count, pairs, (session_count * pairs)::BIGINT AS sessions,
       (sum(pairs) OVER (ORDER BY session_count))::BIGINT AS cumulative_pairs,
       (sum(pairs) OVER (ORDER BY session_count))::DOUBLE / (sum(pairs) OVER ())::DOUBLE AS cumulative_share
FROM h"""
DROPPED_CINEMAS = CHAIN + """
SELECT cinema, sum(session_count)::BIGINT AS clean_rows, count(*)::BIGINT AS pairs,
       CASE WHEN count(*) FILTER (WHERE session_count > 2) = 0 THEN 'all_sparse' ELSE 'all_empty' END AS reason
FROM profile WHERE cinema NOT IN (SELECT cinema FROM ranking) GROUP BY cinema"""
_BR, _BS = rank_score("benefit_loss")
BENEFIT_RANKING = CHAIN + f"\nSELECT cinema, benefit_loss, {_BR} AS benefit_rank, {_BS} AS benefit_score FROM ranking"
LOSS_BOUNDS = LOSS_BOUNDS

_CLEAN_BY = CHAIN + ",\n"
DAILY_CINEMA_RANKING = (_CLEAN_BY + "cs AS (SELECT * FROM clean)," + scoped_chain_cte("daily", "cs", "file_date, ")
                        + "\nSELECT * FROM daily")
WEEKLY_CINEMA_RANKING = (_CLEAN_BY + "cs AS (SELECT *, date_trunc('week', file_date)::DATE AS week_start FROM clean),"
                         + scoped_chain_cte("weekly", "cs", "week_start, ") + "\nSELECT * FROM weekly")
WEEKPART_CINEMA_RANKING = (_CLEAN_BY + "cs AS (SELECT *, CASE WHEN isodow(file_date) IN (6, 7) THEN 'weekend' "
                           "ELSE 'weekday' END AS week_part FROM clean),"
                           + scoped_chain_cte("parts", "cs", "week_part, ") + "\nSELECT * FROM parts")
ROLLING_SEVEN_DAY_RANKING = (_CLEAN_BY + f"""ends AS (SELECT d::DATE AS window_end FROM
  generate_series(DATE '2025-06-08', DATE '{END}', INTERVAL 1 DAY) t(d)),
cs AS (SELECT c.*, e.window_end FROM clean c JOIN ends e ON c.file_date BETWEEN e.window_end - 6 AND e.window_end),"""
                             + scoped_chain_cte("rolling", "cs", "window_end, ") + "\nSELECT * FROM rolling")
RANKING_CHANGE = (_CLEAN_BY + "cs AS (SELECT *, CASE WHEN file_date <= DATE '2025-06-15' THEN 'first' "
                  "ELSE 'second' END AS half FROM clean)," + scoped_chain_cte("halves", "cs", "half, ") + """
SELECT cinema, max(efficiency_rank) FILTER (WHERE half = 'first') AS rank_first,
       max(efficiency_rank) FILTER (WHERE half = 'second') AS rank_second,
       max(score) FILTER (WHERE half = 'first') AS score_first,
       max(score) FILTER (WHERE half = 'second') AS score_second,
       max(efficiency_rank) FILTER (WHERE half = 'first') - max(efficiency_rank) FILTER (WHERE half = 'second')
         AS rank_change
FROM halves GROUP BY cinema""")


def _threshold_cte() -> str:
    return f""",
th AS (SELECT t::BIGINT AS threshold FROM range(0, 6) r(t)),
ts AS (SELECT th.threshold, c.* FROM clean c CROSS JOIN th
       WHERE NOT (c.seats = 0 AND c.admissions = 0)
         AND NOT EXISTS (SELECT 1 FROM profile p WHERE p.session_count <= th.threshold
                         AND p.cinema = c.cinema AND p.film = c.film)),
{metrics_cte('sweep_metrics', 'ts', 'threshold, ')},
{ranking_cte('sweep', 'sweep_metrics', 'threshold, ')}"""


SPARSE_THRESHOLD_SWEEP = CHAIN + _threshold_cte() + """
SELECT s.*, (SELECT count(*) FROM sweep_metrics m WHERE m.threshold = s.threshold AND m.cinema = s.cinema)::BIGINT
       AS pairs_kept FROM sweep s"""
EXCLUSION_SENSITIVITY = (EXCL + ",\n"
                         + ",\n".join(metrics_cte(f"{n}_m", src) + "," + ranking_cte(f"{n}_r", f"{n}_m")
                                      for n, src in (("d", "retained"), ("h", "no_halls"), ("n", "no_midnight"),
                                                     ("p", "no_private"))) + """,
cin AS (SELECT cinema FROM d_r UNION SELECT cinema FROM h_r UNION SELECT cinema FROM n_r UNION SELECT cinema FROM p_r),
j AS (SELECT cin.cinema, d_r.efficiency_rank AS rank_default, h_r.efficiency_rank AS rank_halls,
             n_r.efficiency_rank AS rank_midnight, p_r.efficiency_rank AS rank_private
      FROM cin LEFT JOIN d_r USING (cinema) LEFT JOIN h_r USING (cinema) LEFT JOIN n_r USING (cinema)
      LEFT JOIN p_r USING (cinema))
SELECT *, greatest(abs(rank_default - rank_halls), abs(rank_default - rank_midnight),
                   abs(rank_default - rank_private))::BIGINT AS max_shift FROM j""")

STREAM_LATE_DELIVERY_ALERTS = ("SELECT file_name, landed_at, file_date, hours_late, rows, delivery_no > 1 AS redelivery "
                               "FROM (" + DELIVERY_MANIFEST + ") WHERE hours_late > 24")
DAILY_CSV_ROUND_TRIP = CHAIN + """
SELECT cinema, hall, film, start_ts, status, revenue, admissions, seats, occupancy_text, session_code, file_name,
       file_date FROM current_rows"""
