"""DuckDB SQL stating what the comparison queries return, for the tests.

Like ``reference_sql``, it recomputes each ranking from the landed rows.
"""

from __future__ import annotations

from seatwise.functions.titles import FORMAT_TAGS
from seatwise.plans.reference_sql import (BAND, CHAIN, CLEAN_CTE, DIV, END, MIDNIGHT_MATCH, PROFILE_CTE, START, SUM8, TITLE_RE, R, metrics_cte,
                                          rank_score, ranking_cte, scoped_chain_cte, typed_cte)

RANKING_STABILITY = CHAIN + """,
days AS (SELECT DISTINCT file_date AS left_out FROM current_rows),
others AS (SELECT left_out, c.* FROM clean c, days WHERE file_date <> left_out),""" + scoped_chain_cte("reduced", "others", "left_out, ") + """
SELECT cinema, any_value(r.efficiency_rank) AS efficiency_rank, count(d.cinema)::BIGINT AS times_ranked,
       min(d.efficiency_rank)::BIGINT AS best_rank, max(d.efficiency_rank)::BIGINT AS worst_rank
FROM ranking r LEFT JOIN reduced d USING (cinema) GROUP BY cinema"""

MISSED_HALL_SWAPS = CHAIN + """,
numbered AS (SELECT *, row_number() OVER () AS n FROM clean WHERE cinema IS NOT NULL)
SELECT any_value(a.cinema) AS cinema, any_value(a.hall) AS hall, any_value(a.film) AS film, any_value(a.start_ts) AS start_ts,
       any_value(a.seats) AS seats, any_value(a.admissions) AS admissions, max(b.seats) AS best_seats, max(b.seats) - any_value(a.seats) AS extra_seats
FROM numbered a JOIN numbered b ON a.cinema = b.cinema AND date_trunc('hour', a.start_ts) = date_trunc('hour', b.start_ts)
 AND b.seats > a.seats AND b.admissions <= a.seats
WHERE a.seats > 0 AND a.admissions >= a.seats GROUP BY a.n"""

_MORE_TAGS = TITLE_RE.replace("|".join(FORMAT_TAGS), "|".join([*FORMAT_TAGS, "（4D）", "（杜比视界）", "（CINITY）"]))
_WIDE = """coalesce(occupancy >= 0.2 OR (seats = 0 AND admissions > 0), false) AND coalesce(seat_share <= 0.1, false)
  AND coalesce(benefit_index >= 1.8 OR (seat_share = 0 AND revenue_share > 0), false)"""
REPORT_SETTINGS_COMPARISON = CHAIN + f""",
f_clean AS ({CLEAN_CTE.split('AS (', 1)[1].replace(TITLE_RE, _MORE_TAGS)},""" + scoped_chain_cte("formats", "f_clean", "") + f""",
kept AS (SELECT * FROM retained r WHERE NOT EXISTS (SELECT 1 FROM excluded_halls h WHERE h.cinema = r.cinema AND h.hall = r.hall)
         AND NOT EXISTS (SELECT 1 FROM film_releases f WHERE {MIDNIGHT_MATCH})),
{metrics_cte('l_metrics', 'kept')}, {ranking_cte('listed', 'l_metrics')},
wide_cold AS (SELECT cinema, film FROM profile WHERE {_WIDE}),
public AS (SELECT * FROM retained r WHERE NOT (coalesce({BAND.replace('0.7', '0.6')}, '') = 'high'
           AND EXISTS (SELECT 1 FROM wide_cold c WHERE c.cinema = r.cinema AND c.film = r.film))),
{metrics_cte('w_metrics', 'public')}, {ranking_cte('wide', 'w_metrics')},
every AS (SELECT 'formats' AS setting, * FROM formats UNION ALL SELECT 'listed', * FROM listed UNION ALL SELECT 'wide_private', * FROM wide)
SELECT e.*, r.efficiency_rank - e.efficiency_rank AS rank_gain FROM every e LEFT JOIN ranking r USING (cinema)"""

_LOSS = lambda p: SUM8(R(f"{R(f'pow({R(DIV('a', p), 6)} - 1, 2)', 6)} * {p}", 8))
PREVIOUS_WEEK_RULE_BACKTEST = CHAIN + """,
cs AS (SELECT *, date_trunc('week', file_date)::DATE AS week_start FROM clean),""" + scoped_chain_cte("weekly", "cs", "week_start, ") + f""",
again AS (SELECT t.week_start, t.cinema, t.admissions, t.seats, l.admissions AS last FROM weekly_metrics t JOIN weekly_metrics l
         ON l.cinema = t.cinema AND l.film = t.film AND l.week_start + INTERVAL 7 DAY = t.week_start WHERE l.admissions > 0),
shares AS (SELECT *, {R(DIV('admissions', 'sum(admissions) OVER w'), 6)} AS a, {R(DIV('seats', 'sum(seats) OVER w'), 6)} AS p,
           {R(DIV('last', 'sum(last) OVER w'), 6)} AS q FROM again WINDOW w AS (PARTITION BY week_start, cinema)),
losses AS (SELECT week_start, cinema, count(*)::BIGINT AS films, {_LOSS('p')} AS actual_loss, {_LOSS('q')} AS rule_loss, sum(admissions) AS sold
           FROM shares GROUP BY week_start, cinema)
SELECT week_start, cinema, films, actual_loss, rule_loss, rule_loss < actual_loss AS rule_better FROM losses WHERE films >= 2 AND sold > 0"""

RANKING_AS_LANDED = "WITH" + typed_cte() + f""",
evenings AS (SELECT DISTINCT landed_at::DATE AS landed_on FROM screenings),
standing AS (SELECT landed_on, file_name, max(landed_at) AS landed_at FROM latest_of, evenings WHERE landed_at::DATE <= landed_on GROUP BY ALL),
current_rows AS (SELECT s.landed_on, t.* FROM typed t JOIN standing s ON t.file_name = s.file_name AND t.landed_at = s.landed_at
                 WHERE file_date BETWEEN DATE '{START}' AND DATE '{END}'),
{CLEAN_CTE.replace('SELECT cinema', 'SELECT landed_on, cinema')},""".replace(
    "evenings AS", "latest_of AS (SELECT DISTINCT file_name, landed_at FROM screenings),\nevenings AS", 1) + scoped_chain_cte(
    "evening", "clean", "landed_on, ") + """,
numbered AS (SELECT landed_on, lag(landed_on) OVER (ORDER BY landed_on) AS before FROM evenings)
SELECT e.landed_on, e.cinema, e.efficiency_loss, e.benefit_loss, e.efficiency_rank, e.score, p.efficiency_rank - e.efficiency_rank AS rank_gain
FROM evening e JOIN numbered n ON n.landed_on = e.landed_on LEFT JOIN evening p ON p.landed_on = n.before AND p.cinema = e.cinema"""

_RANK, _SCORE = rank_score("efficiency_loss")
_WEIGHTED = lambda loss: R(f"CASE WHEN sum(seats) = 0 THEN 0 ELSE sum(round({loss} * 1e8)::HUGEINT * seats)::DOUBLE / sum(seats) / 1e8 END", 8)
CHAIN_RANKING = CHAIN + f""",
members AS (SELECT DISTINCT chain, cinema FROM cinemas WHERE chain IS NOT NULL),
sizes AS (SELECT cinema, max(cinema_seats) AS seats FROM metrics GROUP BY cinema),
chains AS (SELECT chain, count(*)::BIGINT AS ranked_cinemas, sum(seats)::BIGINT AS seats, {_WEIGHTED('efficiency_loss')} AS efficiency_loss,
           {_WEIGHTED('benefit_loss')} AS benefit_loss FROM ranking JOIN sizes USING (cinema) JOIN members USING (cinema) GROUP BY chain)
SELECT *, {_RANK} AS efficiency_rank, {_SCORE} AS score FROM chains"""

CITY_MARKET_SHARE = CHAIN + f""",
members AS (SELECT DISTINCT city, cinema FROM cinemas WHERE city IS NOT NULL),
totals AS (SELECT city, cinema, sum(seats)::BIGINT AS seats, sum(admissions)::BIGINT AS admissions, coalesce(sum(revenue), 0) AS revenue
           FROM retained JOIN members USING (cinema) GROUP BY city, cinema),
shares AS (SELECT *, {R(DIV('seats', 'sum(seats) OVER w'), 6)} AS seat_share, {R(DIV('admissions', 'sum(admissions) OVER w'), 6)} AS admission_share,
           {R(DIV('revenue', 'sum(revenue) OVER w'), 6)} AS revenue_share, (rank() OVER (PARTITION BY city ORDER BY revenue DESC))::BIGINT AS revenue_rank
           FROM totals WINDOW w AS (PARTITION BY city))
SELECT city, cinema, seats, admissions, revenue, seat_share, admission_share, revenue_share, {R(DIV('admission_share', 'seat_share'), 6)} AS draw_index,
       revenue_rank FROM shares"""

UNLISTED_FORMAT_TAGS = CHAIN + """,
titles AS (SELECT DISTINCT film, regexp_extract(film, '(（[^（）()]+）|\\([^（）()]+\\))$', 1) AS tag FROM clean),
split AS (SELECT t.film, t.tag, m.film AS main FROM titles t JOIN titles m ON t.film = m.film || t.tag WHERE t.tag <> ''),
counted AS (SELECT s.*, c.cinema, p.session_count IS NOT NULL AS sparse,
       (SELECT count(*) FROM clean o WHERE o.cinema = c.cinema AND o.film IN (s.film, s.main)) AS together
  FROM clean c JOIN split s ON s.film = c.film
  LEFT JOIN profile p ON p.cinema = c.cinema AND p.film = c.film AND p.session_count <= 2)
SELECT tag, count(DISTINCT film) AS films, count(*) AS sessions, count(*) FILTER (sparse) AS sparse_sessions,
       count(*) FILTER (sparse AND together > 2) AS lost_sessions
FROM counted GROUP BY tag"""
