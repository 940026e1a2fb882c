"""SQL statements (DuckDB dialect) of what each job returns.

The queries read the tables as views named ``game_logs``, ``prop_board`` and
``line_moves``. They restate the jobs' definitions in plain SQL with
single-task window functions and direct sums, and serve as independent
checks of the Spark plans. Shared steps are common table expressions.
"""

from __future__ import annotations

_PARSED_DATE = """CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(game_date, '%Y-%m-%d') AS DATE) END"""

# The latest delivery of each player-game.
_CLEAN_SOURCE = """(SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY ingested_at DESC, log_id DESC) AS r
    FROM game_logs) WHERE r = 1)"""

# Parsed dates and game order within each player.
_LOGS = """
logs_parsed AS (
  SELECT * REPLACE (""" + _PARSED_DATE + """ AS game_date)
  FROM game_logs),
logs_ordered AS (
  SELECT *, row_number() OVER (PARTITION BY player_id
                               ORDER BY game_date ASC NULLS FIRST, game_id, log_id) AS seq,
         count(*) OVER (PARTITION BY player_id) AS n_games
  FROM logs_parsed)"""

_FEATURES = _LOGS + """,
features AS (
  SELECT *, seq - 1 AS games_played_entering,
    lag(minutes) OVER w AS minutes_prev,
    lag(points) OVER w AS points_prev,
    CASE WHEN lag(minutes) OVER w IS NOT NULL THEN
      avg(minutes) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS minutes_player_avg,
    CASE WHEN lag(points) OVER w IS NOT NULL THEN
      avg(points) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS points_player_avg,
    avg(points) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS points_roll3,
    avg(minutes) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS minutes_roll3,
    avg(points) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS points_roll5,
    avg(minutes) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS minutes_roll5,
    avg(points) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS points_roll10,
    avg(minutes) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS minutes_roll10
  FROM logs_ordered
  WINDOW w AS (PARTITION BY player_id ORDER BY seq))"""

_FORM = _LOGS + """,
latest AS (SELECT * FROM logs_ordered WHERE seq = n_games),
agg AS (
  SELECT player_id, count(*) AS games_played_entering,
    avg(minutes) AS minutes_player_avg, avg(points) AS points_player_avg,
    avg(CASE WHEN n_games - seq < 3 THEN points END) AS points_roll3,
    avg(CASE WHEN n_games - seq < 3 THEN minutes END) AS minutes_roll3,
    avg(CASE WHEN n_games - seq < 5 THEN points END) AS points_roll5,
    avg(CASE WHEN n_games - seq < 5 THEN minutes END) AS minutes_roll5,
    avg(CASE WHEN n_games - seq < 10 THEN points END) AS points_roll10,
    avg(CASE WHEN n_games - seq < 10 THEN minutes END) AS minutes_roll10,
    count(CASE WHEN seq > 3 THEN 1 END) AS train_games,
    sum(CASE WHEN seq > 3 THEN points END) AS train_sum,
    count(CASE WHEN seq > 3 THEN points END) AS train_values
  FROM logs_ordered GROUP BY player_id),
form AS (
  SELECT a.player_id, l.player_name, l.team, l.opponent AS opponent_prev, l.game_date AS last_game_date,
    a.games_played_entering, l.minutes AS minutes_prev, l.points AS points_prev,
    a.minutes_player_avg, a.points_player_avg, a.points_roll3, a.minutes_roll3,
    a.points_roll5, a.minutes_roll5, a.points_roll10, a.minutes_roll10,
    a.train_games, a.train_sum, a.train_values
  FROM agg a JOIN latest l USING (player_id)),
league AS (
  SELECT CAST(sum(train_sum) AS DOUBLE) / sum(train_values) AS mu,
         sum(train_games) AS training_rows, sum(train_values) AS points_rows
  FROM agg),
rates AS (
  SELECT player_id, train_games AS games, coalesce(train_sum, 0) AS points_sum,
    (coalesce(train_sum, 0) + 6 * mu) / (train_games + 6) AS poisson_mean, mu AS league_mean
  FROM agg, league WHERE train_games > 0)"""


def _cdf(n: str, lam: str) -> str:
    """P(X <= n) for X ~ Poisson(lam), summed term by term with lgamma."""
    return (
        f"(CASE WHEN {n} < 0 THEN 0.0 WHEN {lam} <= 0 THEN 1.0 ELSE least(1.0, greatest(0.0, "
        f"list_sum(list_transform(range(0, {n} + 1), "
        f"lambda i: exp(i * ln({lam}) - {lam} - lgamma(i + 1)))))) END)"
    )


def _implied(o: str) -> str:
    return (f"(CASE WHEN {o} IS NULL THEN NULL WHEN {o} > 0 THEN 100.0 / ({o} + 100.0) "
            f"ELSE abs({o}) / (abs({o}) + 100.0) END)")


def _profit(o: str) -> str:
    return f"(CASE WHEN {o} IS NULL THEN NULL WHEN {o} > 0 THEN {o} / 100.0 ELSE 100.0 / abs({o}) END)"


_FEATURE_COLS = """f.player_name AS player_name_hist, f.team AS team_hist, f.opponent_prev,
    f.last_game_date, f.games_played_entering, f.minutes_prev, f.points_prev,
    f.minutes_player_avg, f.points_player_avg, f.points_roll3, f.minutes_roll3,
    f.points_roll5, f.minutes_roll5, f.points_roll10, f.minutes_roll10"""


def _priced(market: str, logs_source: str = "game_logs") -> str:
    form = _FORM.replace("FROM game_logs)", f"FROM {logs_source})", 1)
    return form + f""",
board_market AS (SELECT * FROM prop_board WHERE market = '{market}'),
projected AS (
  SELECT b.*, {_FEATURE_COLS},
    coalesce(r.poisson_mean, (SELECT mu FROM league)) AS projected_mean,
    CAST(floor(b.line) AS BIGINT) AS f
  FROM board_market b LEFT JOIN form f ON b.player_id = f.player_id
  LEFT JOIN rates r ON b.player_id = r.player_id),
cdfs AS (
  SELECT *, {_cdf('f', 'projected_mean')} AS cdf_f, {_cdf('f - 1', 'projected_mean')} AS cdf_f1
  FROM projected),
probs AS (
  SELECT * EXCLUDE (f, cdf_f, cdf_f1),
    greatest(0.0, CASE WHEN line = f THEN cdf_f1 ELSE cdf_f END) AS prob_under,
    greatest(0.0, CASE WHEN line = f THEN cdf_f - cdf_f1 ELSE 0.0 END) AS prob_push,
    greatest(0.0, 1.0 - cdf_f) AS prob_over,
    projected_mean - line AS edge_to_line
  FROM cdfs),
scored AS (
  SELECT *,
    {_implied('CAST(over_odds AS DOUBLE)')} AS implied_prob_over,
    prob_over * {_profit('CAST(over_odds AS DOUBLE)')} - prob_under AS ev_over,
    {_implied('CAST(under_odds AS DOUBLE)')} AS implied_prob_under,
    prob_under * {_profit('CAST(under_odds AS DOUBLE)')} - prob_over AS ev_under,
    row_number() OVER (ORDER BY edge_to_line DESC, prop_id) AS edge_rank
  FROM probs)"""


SCORED_POINTS_BOARD_SQL = "WITH" + _priced("points") + "\nSELECT * FROM scored"
SCORED_PLAYER_POINTS_LABEL_SQL = "WITH" + _priced("player_points") + "\nSELECT * FROM scored"

CHRONOLOGICAL_ORDER_SQL = "WITH" + _LOGS + """
SELECT player_id, seq, log_id, game_id, game_date FROM logs_ordered"""

PARSED_GAME_DATES_SQL = """
SELECT log_id, game_date AS game_date_text,
  CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
       THEN CAST(try_strptime(game_date, '%Y-%m-%d') AS DATE) END AS game_date
FROM game_logs"""

GAMES_PLAYED_ENTERING_SQL = "WITH" + _FEATURES + """
SELECT player_id, seq, log_id, games_played_entering FROM features"""

PREVIOUS_GAME_SQL = "WITH" + _FEATURES + """
SELECT player_id, seq, log_id, minutes_prev, points_prev FROM features"""

EXPANDING_MEAN_SQL = "WITH" + _FEATURES + """
SELECT player_id, seq, log_id, minutes_player_avg, points_player_avg FROM features"""

ROLLING_MEAN_SQL = "WITH" + _FEATURES + """
SELECT player_id, seq, log_id, points_roll3, minutes_roll3, points_roll5, minutes_roll5,
       points_roll10, minutes_roll10 FROM features"""

MIN_HISTORY_ROWS_SQL = "WITH" + _FEATURES + """
SELECT player_id, seq, log_id, games_played_entering FROM features WHERE games_played_entering >= 3"""

TRAINING_FEATURES_SQL = "WITH" + _FEATURES + """
SELECT player_id, seq, log_id, game_id, game_date, season, player_name, team, opponent, home, starter,
  minutes, points, rebounds, assists, threes_made, steals, blocks, turnovers, fouls, ingested_at,
  games_played_entering, minutes_prev, points_prev, minutes_player_avg, points_player_avg,
  points_roll3, minutes_roll3, points_roll5, minutes_roll5, points_roll10, minutes_roll10
FROM features"""

LATEST_GAME_SQL = "WITH" + _FORM + """
SELECT player_id, player_name, team, opponent_prev, last_game_date, minutes_prev, points_prev FROM form"""

CAREER_SUMMARY_SQL = "WITH" + _FORM + """
SELECT player_id, games_played_entering, minutes_player_avg, points_player_avg FROM form"""

TRAILING_MEAN_SQL = "WITH" + _FORM + """
SELECT player_id, points_roll3, minutes_roll3, points_roll5, minutes_roll5, points_roll10, minutes_roll10
FROM form"""

NEXT_GAME_FEATURES_SQL = "WITH" + _FORM + """
SELECT player_id, player_name, team, opponent_prev, last_game_date, games_played_entering,
  minutes_prev, points_prev, minutes_player_avg, points_player_avg, points_roll3, minutes_roll3,
  points_roll5, minutes_roll5, points_roll10, minutes_roll10 FROM form"""

ZERO_IMPUTED_FEATURES_SQL = "WITH" + _FORM + """
SELECT player_id, CAST(games_played_entering AS DOUBLE) AS games_played_entering,
  coalesce(CAST(minutes_prev AS DOUBLE), 0) AS minutes_prev, coalesce(CAST(points_prev AS DOUBLE), 0) AS points_prev,
  coalesce(minutes_player_avg, 0) AS minutes_player_avg, coalesce(points_player_avg, 0) AS points_player_avg,
  coalesce(points_roll3, 0) AS points_roll3, coalesce(minutes_roll3, 0) AS minutes_roll3,
  coalesce(points_roll5, 0) AS points_roll5, coalesce(minutes_roll5, 0) AS minutes_roll5,
  coalesce(points_roll10, 0) AS points_roll10, coalesce(minutes_roll10, 0) AS minutes_roll10
FROM form"""

COMPLETE_CASES_SQL = "WITH" + _FEATURES + """
SELECT player_id, seq, log_id, points FROM features
WHERE games_played_entering >= 3 AND points IS NOT NULL AND minutes_prev IS NOT NULL
  AND points_prev IS NOT NULL AND minutes_player_avg IS NOT NULL AND points_player_avg IS NOT NULL
  AND points_roll3 IS NOT NULL AND minutes_roll3 IS NOT NULL AND points_roll5 IS NOT NULL
  AND minutes_roll5 IS NOT NULL AND points_roll10 IS NOT NULL AND minutes_roll10 IS NOT NULL"""

PAST_GAME_CDF_SQL = "WITH" + _FEATURES + f"""
SELECT player_id, seq, log_id, points, points_player_avg, {_cdf('points', 'points_player_avg')} AS cdf
FROM features WHERE points IS NOT NULL AND points_player_avg IS NOT NULL"""

POISSON_RATES_SQL = "WITH" + _FORM + """
SELECT player_id, games, points_sum, poisson_mean, league_mean FROM rates"""

LEAGUE_MEAN_SQL = "WITH" + _FORM + """
SELECT training_rows, points_rows, mu AS league_mean FROM league"""

POINTS_LINES_SQL = "SELECT * FROM prop_board WHERE market = 'points'"

ATTACHED_FEATURES_SQL = "WITH" + _priced("points") + f"""
SELECT * EXCLUDE (projected_mean, prob_under, prob_push, prob_over, edge_to_line, implied_prob_over,
  ev_over, implied_prob_under, ev_under, edge_rank) FROM scored"""

PROJECTED_MEANS_SQL = "WITH" + _priced("points") + "\nSELECT prop_id, player_id, projected_mean FROM scored"

OUTCOME_PROBABILITIES_SQL = "WITH" + _priced("points") + """
SELECT prop_id, line, projected_mean, prob_under, prob_push, prob_over FROM scored"""

EDGES_SQL = "WITH" + _priced("points") + "\nSELECT prop_id, line, projected_mean, edge_to_line FROM scored"

EXPECTED_VALUES_SQL = "WITH" + _priced("points") + "\nSELECT prop_id, prob_under, prob_over, ev_over, ev_under FROM scored"

EDGE_RANKS_SQL = "WITH" + _priced("points") + "\nSELECT edge_rank, prop_id, edge_to_line FROM scored"

TOP_EDGES_PER_SLATE_SQL = "WITH" + _priced("points") + """,
once AS (SELECT DISTINCT ON (prop_id) * FROM scored),
ranked AS (SELECT *, row_number() OVER (PARTITION BY slate_date ORDER BY edge_to_line DESC, prop_id) AS slate_rank FROM once)
SELECT slate_date, CAST(slate_rank AS INTEGER) AS slate_rank, prop_id, player_id, sportsbook, line, edge_to_line, prob_over
FROM ranked WHERE slate_rank <= 20"""

BEST_EV_PER_PLAYER_SQL = "WITH" + _priced("points") + """,
once AS (SELECT DISTINCT ON (prop_id) * FROM scored),
offers AS (
  SELECT slate_date, player_id, prop_id, 'over' AS side, ev_over AS ev, over_odds AS odds, 0 AS pref FROM once WHERE ev_over IS NOT NULL
  UNION ALL
  SELECT slate_date, player_id, prop_id, 'under', ev_under, under_odds, 1 FROM once WHERE ev_under IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY slate_date, player_id ORDER BY ev DESC, prop_id, pref) AS r FROM offers)
SELECT slate_date, player_id, prop_id, side, ev, odds FROM ranked WHERE r = 1"""

CLEAN_GAME_LOGS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY ingested_at DESC, log_id DESC) AS r,
         count(*) OVER (PARTITION BY player_id, game_id) AS deliveries
  FROM game_logs)
SELECT log_id, game_id,
  CASE WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
       THEN CAST(try_strptime(game_date, '%Y-%m-%d') AS DATE) END AS game_date,
  season, player_id, player_name, team, opponent, home, starter, minutes, points, rebounds, assists,
  threes_made, steals, blocks, turnovers, fouls, ingested_at, deliveries
FROM ranked WHERE r = 1"""

UPSERTED_GAME_LOGS_SQL = "SELECT * EXCLUDE (deliveries) FROM (" + CLEAN_GAME_LOGS_SQL + ")"

CLEAN_PROP_BOARD_SQL = """
SELECT DISTINCT ON (prop_id) *, count(*) OVER (PARTITION BY prop_id) AS deliveries FROM prop_board"""

BOARD_PROBLEMS_SQL = """
WITH per_prop AS (
  SELECT prop_id, count(*) AS rows,
    bool_or(line IS NULL OR isnan(line) OR isinf(line)) AS not_finite,
    bool_or(coalesce(line < 0, false)) AS negative,
    bool_or(coalesce(over_odds = 0, false) OR coalesce(under_odds = 0, false)) AS zero
  FROM prop_board GROUP BY prop_id)
SELECT prop_id, 'line_not_finite' AS problem, rows FROM per_prop WHERE not_finite
UNION ALL SELECT prop_id, 'negative_line', rows FROM per_prop WHERE negative
UNION ALL SELECT prop_id, 'zero_odds', rows FROM per_prop WHERE zero
UNION ALL SELECT prop_id, 'repeated_prop_id', rows FROM per_prop WHERE rows > 1"""

_LATEST_MOVES = """
moves AS (SELECT DISTINCT ON (move_id) * FROM line_moves),
last_move AS (
  SELECT DISTINCT ON (prop_id) prop_id, line, over_odds, under_odds, status, moved_at
  FROM moves ORDER BY prop_id, moved_at DESC, move_id DESC),
move_counts AS (
  SELECT prop_id, count(*) AS moves, count(*) FILTER (WHERE status = 'suspended') AS suspensions,
    max(line) AS max_line, min(line) AS min_line
  FROM moves GROUP BY prop_id),
last_line AS (
  SELECT DISTINCT ON (prop_id) prop_id, line FROM moves WHERE line IS NOT NULL
  ORDER BY prop_id, moved_at DESC, move_id DESC),
last_over AS (
  SELECT DISTINCT ON (prop_id) prop_id, over_odds FROM moves WHERE over_odds IS NOT NULL
  ORDER BY prop_id, moved_at DESC, move_id DESC),
props AS (SELECT DISTINCT ON (prop_id) * FROM prop_board)"""

CURRENT_PRICES_SQL = "WITH" + _LATEST_MOVES + """
SELECT p.prop_id,
  CASE WHEN m.prop_id IS NOT NULL THEN m.line ELSE p.line END AS line,
  CASE WHEN m.prop_id IS NOT NULL THEN m.over_odds ELSE p.over_odds END AS over_odds,
  CASE WHEN m.prop_id IS NOT NULL THEN m.under_odds ELSE p.under_odds END AS under_odds,
  coalesce(m.status, 'open') AS status, m.moved_at AS last_moved_at, coalesce(c.moves, 0) AS moves
FROM props p LEFT JOIN last_move m USING (prop_id) LEFT JOIN move_counts c USING (prop_id)"""

LINE_MOVEMENT_SQL = "WITH" + _LATEST_MOVES + """
SELECT p.prop_id, p.line AS opening_line, l.line AS closing_line, c.moves, c.suspensions,
  greatest(coalesce(c.max_line, p.line), p.line) - least(coalesce(c.min_line, p.line), p.line) AS line_range
FROM props p JOIN move_counts c USING (prop_id) LEFT JOIN last_line l USING (prop_id)"""

CLOSING_LINE_VALUE_SQL = "WITH" + _LATEST_MOVES + f""",
v AS (
  SELECT p.prop_id, {_implied('CAST(p.over_odds AS DOUBLE)')} AS open_implied_over,
    {_implied('CAST(o.over_odds AS DOUBLE)')} AS close_implied_over
  FROM props p JOIN move_counts c USING (prop_id) LEFT JOIN last_over o USING (prop_id)
  WHERE p.market = 'points')
SELECT prop_id, open_implied_over, close_implied_over, close_implied_over - open_implied_over AS clv_over FROM v"""

ODDS_PROFITS_SQL = f"""
SELECT prop_id, {_profit('CAST(over_odds AS DOUBLE)')} AS over_profit,
  {_profit('CAST(under_odds AS DOUBLE)')} AS under_profit FROM prop_board"""

IMPLIED_PROBABILITIES_SQL = f"""
SELECT prop_id, {_implied('CAST(over_odds AS DOUBLE)')} AS implied_prob_over,
  {_implied('CAST(under_odds AS DOUBLE)')} AS implied_prob_under FROM prop_board"""

BOOK_MARGINS_SQL = f"""
WITH props AS (SELECT DISTINCT ON (prop_id) * FROM prop_board
               WHERE over_odds IS NOT NULL AND under_odds IS NOT NULL),
m AS (SELECT *, {_implied('CAST(over_odds AS DOUBLE)')} + {_implied('CAST(under_odds AS DOUBLE)')} - 1 AS o FROM props)
SELECT sportsbook, market, is_alternate, count(*) AS lines, avg(o) AS mean_overround, max(o) AS max_overround
FROM m GROUP BY ALL"""

BEST_PRICES_SQL = """
SELECT game_id, player_id, market, line, count(DISTINCT sportsbook) AS books,
  max(over_odds) AS best_over_odds,
  arg_min(sportsbook, (-over_odds, sportsbook)) FILTER (WHERE over_odds IS NOT NULL) AS best_over_book,
  max(under_odds) AS best_under_odds,
  arg_min(sportsbook, (-under_odds, sportsbook)) FILTER (WHERE under_odds IS NOT NULL) AS best_under_book
FROM prop_board GROUP BY ALL"""

BOARD_HISTORY_COVERAGE_SQL = """
WITH games AS (SELECT player_id, count(*) AS n FROM game_logs GROUP BY player_id),
lines AS (SELECT DISTINCT prop_id, slate_date, player_id FROM prop_board WHERE market = 'points')
SELECT slate_date, count(*) AS lines, count(*) FILTER (WHERE g.n IS NULL) AS no_history,
  count(*) FILTER (WHERE g.n <= 3) AS short_history
FROM lines LEFT JOIN games g USING (player_id) GROUP BY slate_date"""

TEAM_MISMATCHES_SQL = "WITH" + _FORM + """,
props AS (SELECT DISTINCT ON (prop_id) * FROM prop_board WHERE team IS NOT NULL)
SELECT p.prop_id, p.player_id, p.team AS board_team, f.team AS latest_team
FROM props p JOIN form f USING (player_id)
WHERE upper(trim(p.team)) <> upper(trim(f.team))"""

FEED_LATENESS_SQL = "WITH" + _LOGS + """,
d AS (SELECT season, epoch(ingested_at) - epoch(CAST(game_date AS TIMESTAMP)) AS delay
      FROM logs_parsed WHERE game_date IS NOT NULL)
SELECT season, count(*) AS rows, count(*) FILTER (WHERE delay > 172800) AS late_rows,
  max(delay) / 3600.0 AS max_delay_hours FROM d GROUP BY season"""

_CLEAN = """
clean AS (
  SELECT DISTINCT ON (player_id, game_id) * FROM game_logs
  ORDER BY player_id, game_id, ingested_at DESC, log_id DESC)"""

SETTLEMENTS_SQL = "WITH" + _CLEAN + f""",
j AS (
  SELECT b.prop_id, b.market, b.player_id, b.game_id, b.line, b.over_odds, b.under_odds,
    CAST(CASE b.market WHEN 'points' THEN c.points WHEN 'rebounds' THEN c.rebounds
      WHEN 'assists' THEN c.assists WHEN 'threes_made' THEN c.threes_made WHEN 'steals' THEN c.steals
      WHEN 'pts_reb_ast' THEN c.points + c.rebounds + c.assists END AS BIGINT) AS actual
  FROM prop_board b JOIN clean c ON b.player_id = c.player_id AND b.game_id = c.game_id
  WHERE b.market IN ('points', 'rebounds', 'assists', 'threes_made', 'steals', 'pts_reb_ast')),
r AS (SELECT *, CASE WHEN actual IS NULL THEN NULL WHEN actual > line THEN 'over'
                     WHEN actual < line THEN 'under' ELSE 'push' END AS result FROM j)
SELECT prop_id, market, player_id, game_id, line, actual, result,
  CASE WHEN result IS NULL OR over_odds IS NULL THEN NULL WHEN result = 'over' THEN {_profit('CAST(over_odds AS DOUBLE)')}
       WHEN result = 'push' THEN 0.0 ELSE -1.0 END AS profit_over,
  CASE WHEN result IS NULL OR under_odds IS NULL THEN NULL WHEN result = 'under' THEN {_profit('CAST(under_odds AS DOUBLE)')}
       WHEN result = 'push' THEN 0.0 ELSE -1.0 END AS profit_under
FROM r"""

SCORED_CLEAN_POINTS_BOARD_SQL = "WITH" + _priced("points", _CLEAN_SOURCE) + "\nSELECT * FROM scored"


def _market_scores(stats: dict[str, str]) -> str:
    """Per-stat Poisson pricing of every board line of the given markets."""
    long = "\n  UNION ALL ".join(
        f"SELECT player_id, seq, '{m}' AS market, CAST({e} AS BIGINT) AS value FROM logs_ordered"
        for m, e in stats.items())
    markets = ", ".join(f"'{m}'" for m in stats)
    return "WITH" + _LOGS + f""",
long AS ({long}),
agg AS (
  SELECT player_id, market, count(*) FILTER (WHERE seq > 3) AS games,
    coalesce(sum(value) FILTER (WHERE seq > 3), 0) AS total,
    count(value) FILTER (WHERE seq > 3) AS n_values
  FROM long GROUP BY ALL),
league AS (SELECT market, CAST(sum(total) AS DOUBLE) / sum(n_values) AS mu FROM agg GROUP BY market),
lines AS (
  SELECT b.prop_id, b.market, b.player_id, b.line, b.over_odds, b.under_odds,
    CASE WHEN a.games > 0 THEN (a.total + 6 * l.mu) / (a.games + 6) ELSE l.mu END AS projected_mean,
    CAST(floor(b.line) AS BIGINT) AS f
  FROM prop_board b JOIN league l USING (market)
  LEFT JOIN agg a ON a.player_id = b.player_id AND a.market = b.market
  WHERE b.market IN ({markets})),
cdfs AS (SELECT *, {_cdf('f', 'projected_mean')} AS cdf_f, {_cdf('f - 1', 'projected_mean')} AS cdf_f1 FROM lines),
probs AS (
  SELECT *, greatest(0.0, CASE WHEN line = f THEN cdf_f1 ELSE cdf_f END) AS prob_under,
    greatest(0.0, CASE WHEN line = f THEN cdf_f - cdf_f1 ELSE 0.0 END) AS prob_push,
    greatest(0.0, 1.0 - cdf_f) AS prob_over, projected_mean - line AS edge_to_line
  FROM cdfs)
SELECT prop_id, market, player_id, line, projected_mean, prob_under, prob_push, prob_over, edge_to_line,
  prob_over * {_profit('CAST(over_odds AS DOUBLE)')} - prob_under AS ev_over,
  prob_under * {_profit('CAST(under_odds AS DOUBLE)')} - prob_over AS ev_under,
  row_number() OVER (PARTITION BY market ORDER BY edge_to_line DESC, prop_id) AS market_rank
FROM probs"""


ALL_MARKET_SCORES_SQL = _market_scores(
    {m: m for m in ("points", "rebounds", "assists", "threes_made", "steals")})
COMBINED_STAT_SCORES_SQL = _market_scores({"pts_reb_ast": "points + rebounds + assists"})

def _slate_sheets(first_slate: str) -> str:
    """Open lines of the coming slates, each priced by its market's model on clean logs."""
    stats = {m: m for m in ("points", "rebounds", "assists", "threes_made", "steals")} | {"pts_reb_ast": "points + rebounds + assists"}
    scores = _market_scores(stats).replace("FROM game_logs)", f"FROM {_CLEAN_SOURCE} s)").replace("FROM prop_board b", "FROM live b")
    live = _LATEST_MOVES + f""",
live AS (
  SELECT * FROM (
    SELECT p.prop_id, p.slate_date, p.market, p.player_id, p.sportsbook,
      CASE WHEN m.prop_id IS NOT NULL THEN m.line ELSE p.line END AS line,
      CASE WHEN m.prop_id IS NOT NULL THEN m.over_odds ELSE p.over_odds END AS over_odds,
      CASE WHEN m.prop_id IS NOT NULL THEN m.under_odds ELSE p.under_odds END AS under_odds
    FROM props p LEFT JOIN last_move m USING (prop_id)
    WHERE p.slate_date >= DATE '{first_slate}' AND coalesce(m.status, 'open') = 'open')
  WHERE isfinite(line) AND coalesce(over_odds, 1) <> 0 AND coalesce(under_odds, 1) <> 0)"""
    return "WITH" + live + ",\nscored AS (" + scores + """)
SELECT slate_date, market, row_number() OVER (PARTITION BY slate_date, market ORDER BY edge_to_line DESC, prop_id) AS sheet_rank,
  prop_id, l.player_id, sportsbook, l.line, over_odds, under_odds, projected_mean, prob_under, prob_push, prob_over,
  edge_to_line, ev_over, ev_under
FROM scored s JOIN live l USING (prop_id, market)"""


SLATE_SHEETS_SQL = _slate_sheets("2025-09-16")

# Every over with every under of the same player and market, in whole numbers.
SURE_PROFITS_SQL = "WITH" + _LATEST_MOVES + f""",
live AS (
  SELECT p.prop_id, p.game_id, p.player_id, p.market,
    CASE WHEN m.prop_id IS NOT NULL THEN m.line ELSE p.line END AS line,
    nullif(CASE WHEN m.prop_id IS NOT NULL THEN m.over_odds ELSE p.over_odds END, 0) AS o,
    nullif(CASE WHEN m.prop_id IS NOT NULL THEN m.under_odds ELSE p.under_odds END, 0) AS u
  FROM props p LEFT JOIN last_move m USING (prop_id) WHERE coalesce(m.status, 'open') = 'open'),
pairs AS (
  SELECT a.game_id, a.player_id, a.market, {_implied('CAST(a.o AS DOUBLE)')} + {_implied('CAST(b.u AS DOUBLE)')} AS cost,
    CASE WHEN a.o > 0 THEN 100 ELSE -a.o END AS n1, abs(a.o) + 100 AS d1,
    CASE WHEN b.u > 0 THEN 100 ELSE -b.u END AS n2, abs(b.u) + 100 AS d2
  FROM live a JOIN live b ON a.game_id = b.game_id AND a.player_id = b.player_id AND a.market = b.market AND b.line >= a.line
  WHERE isfinite(a.line) AND isfinite(b.line) AND a.o IS NOT NULL AND b.u IS NOT NULL)
SELECT game_id, player_id, market, min(cost) AS cost, 1 / min(cost) - 1 AS sure_profit
FROM pairs WHERE n1 * d2 + n2 * d1 < d1 * d2 GROUP BY ALL"""

# Walk-forward, by brute force: for every slate, the logs dated before it are
# re-ordered and re-fitted on their own.
_WALK_FORWARD = _CLEAN.replace("WITH", "") + f""",
settled AS (
  SELECT b.prop_id, b.slate_date, b.player_id, b.line, b.over_odds, c.points AS actual,
    CASE WHEN c.points IS NULL THEN NULL WHEN c.points > b.line THEN 'over'
         WHEN c.points < b.line THEN 'under' ELSE 'push' END AS result
  FROM prop_board b JOIN clean c ON b.player_id = c.player_id AND b.game_id = c.game_id
  WHERE b.market = 'points'),
dated AS (
  SELECT player_id, game_id, log_id, points, {_PARSED_DATE} AS game_date FROM game_logs),
slates AS (SELECT DISTINCT slate_date FROM settled),
seen AS (
  SELECT s.slate_date, d.*, row_number() OVER (PARTITION BY s.slate_date, d.player_id
                                               ORDER BY d.game_date, d.game_id, d.log_id) AS seq
  FROM slates s JOIN dated d ON d.game_date < s.slate_date),
league AS (
  SELECT slate_date, CAST(sum(points) FILTER (WHERE seq > 3) AS DOUBLE)
                     / count(points) FILTER (WHERE seq > 3) AS mu
  FROM seen GROUP BY slate_date),
rates AS (
  SELECT slate_date, player_id, count(*) FILTER (WHERE seq > 3) AS games,
    coalesce(sum(points) FILTER (WHERE seq > 3), 0) AS total
  FROM seen GROUP BY ALL),
projected AS (
  SELECT t.*, CASE WHEN r.games > 0 THEN (r.total + 6 * l.mu) / (r.games + 6) ELSE l.mu END AS projected_mean,
    CAST(floor(t.line) AS BIGINT) AS f
  FROM settled t JOIN league l USING (slate_date)
  LEFT JOIN rates r ON r.slate_date = t.slate_date AND r.player_id = t.player_id),
cdfs AS (SELECT *, {_cdf('f', 'projected_mean')} AS cdf_f, {_cdf('f - 1', 'projected_mean')} AS cdf_f1 FROM projected),
backtest AS (
  SELECT prop_id, slate_date, player_id, line, projected_mean,
    greatest(0.0, CASE WHEN line = f THEN cdf_f1 ELSE cdf_f END) AS prob_under,
    greatest(0.0, CASE WHEN line = f THEN cdf_f - cdf_f1 ELSE 0.0 END) AS prob_push,
    greatest(0.0, 1.0 - cdf_f) AS prob_over, projected_mean - line AS edge_to_line,
    CAST(actual AS BIGINT) AS actual, result,
    CASE WHEN result IS NULL OR over_odds IS NULL THEN NULL
         WHEN result = 'over' THEN {_profit('CAST(over_odds AS DOUBLE)')}
         WHEN result = 'push' THEN 0.0 ELSE -1.0 END AS profit_over
  FROM cdfs)"""

WALK_FORWARD_BACKTEST_SQL = "WITH" + _WALK_FORWARD + "\nSELECT * FROM backtest"

BANKROLL_SQL = "WITH" + _WALK_FORWARD + f""",
odds AS (SELECT DISTINCT ON (prop_id) prop_id, over_odds AS o, under_odds AS u FROM prop_board),
valued AS (
  SELECT *, prob_over * {_profit('CAST(o AS DOUBLE)')} - prob_under AS ev_over,
    prob_under * {_profit('CAST(u AS DOUBLE)')} - prob_over AS ev_under
  FROM (SELECT DISTINCT ON (prop_id) * FROM backtest WHERE result IS NOT NULL) JOIN odds USING (prop_id)),
bets AS (
  SELECT slate_date, CASE WHEN result = 'push' THEN 0.0
    WHEN ev_over >= coalesce(ev_under, ev_over) THEN CASE WHEN result = 'over' THEN {_profit('CAST(o AS DOUBLE)')} ELSE -1.0 END
    WHEN result = 'under' THEN {_profit('CAST(u AS DOUBLE)')} ELSE -1.0 END AS profit
  FROM valued WHERE greatest(ev_over, ev_under) > 0),
daily AS (SELECT slate_date, count(*) AS bets, sum(profit) AS profit FROM bets GROUP BY 1),
running AS (SELECT *, sum(profit) OVER (ORDER BY slate_date) AS bankroll FROM daily)
SELECT *, greatest(max(bankroll) OVER (ORDER BY slate_date), 0.0) - bankroll AS drawdown FROM running"""

CALIBRATION_BANDS_SQL = "WITH" + _WALK_FORWARD + """
SELECT CAST(least(floor(prob_over * 10), 9) AS INTEGER) AS bucket, count(*) AS rows,
  avg(prob_over) AS mean_prob_over, avg(CASE WHEN result = 'over' THEN 1.0 ELSE 0.0 END) AS over_rate,
  avg(CASE WHEN result = 'push' THEN 1.0 ELSE 0.0 END) AS push_rate
FROM backtest WHERE result IS NOT NULL GROUP BY 1"""

EDGE_BUCKET_OUTCOMES_SQL = "WITH" + _WALK_FORWARD + """
SELECT CAST(greatest(least(floor(edge_to_line), 5), -5) AS INTEGER) AS edge_bucket, count(*) AS rows,
  avg(CASE WHEN result = 'over' THEN 1.0 ELSE 0.0 END) AS over_rate,
  count(profit_over) AS bets, avg(profit_over) AS mean_profit_over
FROM backtest WHERE result IS NOT NULL GROUP BY 1"""

SHRINKAGE_GRID_SQL = f"""
WITH parsed AS (SELECT *, {_PARSED_DATE} AS gd FROM game_logs),
fit AS (
  SELECT player_id, points, row_number() OVER (PARTITION BY player_id ORDER BY gd, game_id, log_id) AS seq
  FROM parsed WHERE gd < DATE '2025-05-01'),
rates AS (
  SELECT player_id, count(*) FILTER (WHERE seq > 3) AS games,
    coalesce(sum(points) FILTER (WHERE seq > 3), 0) AS total
  FROM fit GROUP BY player_id HAVING count(*) FILTER (WHERE seq > 3) > 0),
league AS (
  SELECT CAST(sum(points) FILTER (WHERE seq > 3) AS DOUBLE) / count(points) FILTER (WHERE seq > 3) AS mu FROM fit),
grid AS (SELECT * FROM (VALUES (1.0), (2.0), (4.0), (6.0), (8.0), (12.0), (24.0)) g(k)),
test AS (SELECT player_id, points FROM game_logs WHERE season = 2025 AND points IS NOT NULL),
lam AS (
  SELECT g.k, t.points,
    CASE WHEN r.games IS NOT NULL THEN (r.total + g.k * l.mu) / (r.games + g.k) ELSE l.mu END AS lam
  FROM test t CROSS JOIN grid g CROSS JOIN league l LEFT JOIN rates r USING (player_id))
SELECT CAST(k AS DOUBLE) AS k, count(*) AS rows,
  avg(points * ln(lam) - lam - lgamma(points + 1)) AS mean_log_lik
FROM lam GROUP BY k"""

CURRENT_BOARD_SCORES_SQL = "WITH" + _FORM + "," + _LATEST_MOVES + f""",
live AS (
  SELECT p.prop_id, p.player_id, p.sportsbook,
    CASE WHEN m.prop_id IS NOT NULL THEN m.line ELSE p.line END AS line,
    CASE WHEN m.prop_id IS NOT NULL THEN m.over_odds ELSE p.over_odds END AS over_odds,
    CASE WHEN m.prop_id IS NOT NULL THEN m.under_odds ELSE p.under_odds END AS under_odds
  FROM props p LEFT JOIN last_move m USING (prop_id)
  WHERE p.market = 'points' AND coalesce(m.status, 'open') = 'open'),
projected AS (
  SELECT v.*, coalesce(r.poisson_mean, (SELECT mu FROM league)) AS projected_mean,
    CAST(floor(v.line) AS BIGINT) AS f
  FROM live v LEFT JOIN rates r USING (player_id)),
cdfs AS (SELECT *, {_cdf('f', 'projected_mean')} AS cdf_f, {_cdf('f - 1', 'projected_mean')} AS cdf_f1 FROM projected),
probs AS (
  SELECT * EXCLUDE (f, cdf_f, cdf_f1),
    greatest(0.0, CASE WHEN line = f THEN cdf_f1 ELSE cdf_f END) AS prob_under,
    greatest(0.0, CASE WHEN line = f THEN cdf_f - cdf_f1 ELSE 0.0 END) AS prob_push,
    greatest(0.0, 1.0 - cdf_f) AS prob_over, projected_mean - line AS edge_to_line
  FROM cdfs)
SELECT *,
  {_implied('CAST(over_odds AS DOUBLE)')} AS implied_prob_over,
  prob_over * {_profit('CAST(over_odds AS DOUBLE)')} - prob_under AS ev_over,
  {_implied('CAST(under_odds AS DOUBLE)')} AS implied_prob_under,
  prob_under * {_profit('CAST(under_odds AS DOUBLE)')} - prob_over AS ev_under,
  row_number() OVER (ORDER BY edge_to_line DESC, prop_id) AS edge_rank
FROM probs"""

AS_OF_SLATE_SCORES_SQL = f"""
WITH lines AS (
  SELECT prop_id, slate_date, player_id, sportsbook, line, over_odds, under_odds
  FROM prop_board WHERE market = 'points'),
dated AS (
  SELECT player_id, game_id, log_id, points, {_PARSED_DATE} AS game_date FROM game_logs),
slates AS (SELECT DISTINCT slate_date FROM lines),
seen AS (
  SELECT s.slate_date, d.*, row_number() OVER (PARTITION BY s.slate_date, d.player_id
                                               ORDER BY d.game_date, d.game_id, d.log_id) AS seq
  FROM slates s JOIN dated d ON d.game_date < s.slate_date),
league AS (
  SELECT slate_date, CAST(sum(points) FILTER (WHERE seq > 3) AS DOUBLE)
                     / count(points) FILTER (WHERE seq > 3) AS mu
  FROM seen GROUP BY slate_date),
rates AS (
  SELECT slate_date, player_id, count(*) FILTER (WHERE seq > 3) AS games,
    coalesce(sum(points) FILTER (WHERE seq > 3), 0) AS total
  FROM seen GROUP BY ALL),
projected AS (
  SELECT t.*, CASE WHEN r.games > 0 THEN (r.total + 6 * l.mu) / (r.games + 6) ELSE l.mu END AS projected_mean,
    CAST(floor(t.line) AS BIGINT) AS f
  FROM lines t JOIN league l USING (slate_date)
  LEFT JOIN rates r ON r.slate_date = t.slate_date AND r.player_id = t.player_id),
cdfs AS (SELECT *, {_cdf('f', 'projected_mean')} AS cdf_f, {_cdf('f - 1', 'projected_mean')} AS cdf_f1 FROM projected),
probs AS (
  SELECT * EXCLUDE (f, cdf_f, cdf_f1),
    greatest(0.0, CASE WHEN line = f THEN cdf_f1 ELSE cdf_f END) AS prob_under,
    greatest(0.0, CASE WHEN line = f THEN cdf_f - cdf_f1 ELSE 0.0 END) AS prob_push,
    greatest(0.0, 1.0 - cdf_f) AS prob_over, projected_mean - line AS edge_to_line
  FROM cdfs)
SELECT *,
  {_implied('CAST(over_odds AS DOUBLE)')} AS implied_prob_over,
  prob_over * {_profit('CAST(over_odds AS DOUBLE)')} - prob_under AS ev_over,
  {_implied('CAST(under_odds AS DOUBLE)')} AS implied_prob_under,
  prob_under * {_profit('CAST(under_odds AS DOUBLE)')} - prob_over AS ev_under
FROM probs"""

MARKET_CALIBRATION_SQL = "WITH" + _CLEAN.replace("WITH", "") + f""",
settled AS (
  SELECT b.prop_id, b.market, b.slate_date, b.player_id, b.line,
    CAST(CASE b.market WHEN 'points' THEN c.points WHEN 'rebounds' THEN c.rebounds
      WHEN 'assists' THEN c.assists WHEN 'threes_made' THEN c.threes_made WHEN 'steals' THEN c.steals
      WHEN 'pts_reb_ast' THEN c.points + c.rebounds + c.assists END AS BIGINT) AS actual
  FROM prop_board b JOIN clean c ON b.player_id = c.player_id AND b.game_id = c.game_id
  WHERE b.market IN ('points', 'rebounds', 'assists', 'threes_made', 'steals', 'pts_reb_ast')),
dated AS (
  SELECT player_id, game_id, log_id, {_PARSED_DATE} AS game_date,
    points, rebounds, assists, threes_made, steals, points + rebounds + assists AS pts_reb_ast
  FROM game_logs),
slates AS (SELECT DISTINCT slate_date FROM settled),
seen AS (
  SELECT s.slate_date, d.*, row_number() OVER (PARTITION BY s.slate_date, d.player_id
                                               ORDER BY d.game_date, d.game_id, d.log_id) AS seq
  FROM slates s JOIN dated d ON d.game_date < s.slate_date),
long AS (
  UNPIVOT (SELECT slate_date, player_id, seq, points, rebounds, assists, threes_made, steals, pts_reb_ast FROM seen)
  ON points, rebounds, assists, threes_made, steals, pts_reb_ast INTO NAME market VALUE value),
league AS (
  SELECT slate_date, market, CAST(sum(value) FILTER (WHERE seq > 3) AS DOUBLE)
                     / count(value) FILTER (WHERE seq > 3) AS mu
  FROM long GROUP BY ALL),
games AS (
  SELECT slate_date, player_id, count(*) FILTER (WHERE seq > 3) AS games FROM seen GROUP BY ALL),
totals AS (
  SELECT slate_date, player_id, market, coalesce(sum(value) FILTER (WHERE seq > 3), 0) AS total
  FROM long GROUP BY ALL),
projected AS (
  SELECT t.*, CASE WHEN g.games > 0 THEN (tt.total + 6 * l.mu) / (g.games + 6) ELSE l.mu END AS projected_mean,
    CAST(floor(t.line) AS BIGINT) AS f
  FROM settled t JOIN league l ON l.slate_date = t.slate_date AND l.market = t.market
  LEFT JOIN games g ON g.slate_date = t.slate_date AND g.player_id = t.player_id
  LEFT JOIN totals tt ON tt.slate_date = t.slate_date AND tt.player_id = t.player_id AND tt.market = t.market),
cdfs AS (SELECT *, {_cdf('f', 'projected_mean')} AS cdf_f FROM projected),
scored AS (
  SELECT market, greatest(0.0, 1.0 - cdf_f) AS prob_over,
    CASE WHEN actual IS NULL THEN NULL WHEN actual > line THEN 'over'
         WHEN actual < line THEN 'under' ELSE 'push' END AS result
  FROM cdfs)
SELECT market, CAST(least(floor(prob_over * 10), 9) AS INTEGER) AS bucket, count(*) AS rows,
  avg(prob_over) AS mean_prob_over, avg(CASE WHEN result = 'over' THEN 1.0 ELSE 0.0 END) AS over_rate,
  avg(CASE WHEN result = 'push' THEN 1.0 ELSE 0.0 END) AS push_rate
FROM scored WHERE result IS NOT NULL GROUP BY 1, 2"""

_AS_OF_MOVED = _LATEST_MOVES.replace("\nmoves AS", "\nmoves AS", 1) + f""",
last_under AS (
  SELECT DISTINCT ON (prop_id) prop_id, under_odds FROM moves WHERE under_odds IS NOT NULL
  ORDER BY prop_id, moved_at DESC, move_id DESC),
lines AS (
  SELECT p.prop_id, p.slate_date, p.player_id, p.line, p.over_odds AS open_over, p.under_odds AS open_under,
    o.over_odds AS close_over, u.under_odds AS close_under
  FROM props p JOIN move_counts c USING (prop_id) LEFT JOIN last_over o USING (prop_id)
  LEFT JOIN last_under u USING (prop_id) WHERE p.market = 'points'),
dated AS (
  SELECT player_id, game_id, log_id, points, {_PARSED_DATE} AS game_date FROM game_logs),
slates AS (SELECT DISTINCT slate_date FROM lines),
seen AS (
  SELECT s.slate_date, d.*, row_number() OVER (PARTITION BY s.slate_date, d.player_id
                                               ORDER BY d.game_date, d.game_id, d.log_id) AS seq
  FROM slates s JOIN dated d ON d.game_date < s.slate_date),
league AS (
  SELECT slate_date, CAST(sum(points) FILTER (WHERE seq > 3) AS DOUBLE)
                     / count(points) FILTER (WHERE seq > 3) AS mu
  FROM seen GROUP BY slate_date),
rates AS (
  SELECT slate_date, player_id, count(*) FILTER (WHERE seq > 3) AS games,
    coalesce(sum(points) FILTER (WHERE seq > 3), 0) AS total
  FROM seen GROUP BY ALL),
projected AS (
  SELECT t.*, CASE WHEN r.games > 0 THEN (r.total + 6 * l.mu) / (r.games + 6) ELSE l.mu END AS projected_mean
  FROM lines t JOIN league l USING (slate_date)
  LEFT JOIN rates r ON r.slate_date = t.slate_date AND r.player_id = t.player_id),
picked AS (
  SELECT *, CASE WHEN projected_mean - line > 0 THEN 'over' WHEN projected_mean - line < 0 THEN 'under'
                 ELSE 'none' END AS pick FROM projected),
valued AS (
  SELECT pick, CASE WHEN pick = 'under'
      THEN {_implied('CAST(close_under AS DOUBLE)')} - {_implied('CAST(open_under AS DOUBLE)')}
      ELSE {_implied('CAST(close_over AS DOUBLE)')} - {_implied('CAST(open_over AS DOUBLE)')} END AS clv
  FROM picked)"""

PICK_CLOSING_VALUE_SQL = "WITH" + _AS_OF_MOVED + """
SELECT pick, count(*) AS lines, avg(clv) AS mean_clv, avg(CASE WHEN clv > 0 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM valued WHERE clv IS NOT NULL GROUP BY pick"""

# Query name -> SQL of its expected result.
PRICE_HISTORY_SQL = "WITH" + _LATEST_MOVES + """,
prices AS (
  SELECT prop_id, posted_at AS valid_from, NULL AS moved_at, NULL AS move_id, line, over_odds, under_odds, 'open' AS status FROM props
  UNION ALL SELECT prop_id, greatest(m.moved_at, p.posted_at), m.moved_at, m.move_id, m.line, m.over_odds, m.under_odds, m.status
  FROM moves m JOIN props p USING (prop_id)),
spans AS (SELECT *, lead(valid_from) OVER (PARTITION BY prop_id ORDER BY moved_at NULLS FIRST, move_id NULLS FIRST) AS valid_to FROM prices)
SELECT prop_id, valid_from, valid_to, line, over_odds, under_odds, status
FROM spans WHERE valid_to IS NULL OR valid_to > valid_from"""

CONSENSUS_VALUES_SQL = "WITH" + _LATEST_MOVES + f""",
live AS (
  SELECT p.prop_id, p.game_id, p.player_id, p.market, p.sportsbook,
    CASE WHEN m.prop_id IS NOT NULL THEN m.line ELSE p.line END AS line,
    CASE WHEN m.prop_id IS NOT NULL THEN m.over_odds ELSE p.over_odds END AS o,
    CASE WHEN m.prop_id IS NOT NULL THEN m.under_odds ELSE p.under_odds END AS u
  FROM props p LEFT JOIN last_move m USING (prop_id) WHERE coalesce(m.status, 'open') = 'open'),
fair AS (
  SELECT *, {_implied('CAST(o AS DOUBLE)')} / ({_implied('CAST(o AS DOUBLE)')} + {_implied('CAST(u AS DOUBLE)')}) AS fair
  FROM live WHERE isfinite(line) AND o <> 0 AND u <> 0),
others AS (
  SELECT a.prop_id, b.sportsbook, avg(b.fair) AS fair
  FROM fair a JOIN fair b ON a.game_id = b.game_id AND a.player_id = b.player_id AND a.market = b.market
    AND a.line = b.line AND a.sportsbook <> b.sportsbook
  GROUP BY ALL),
judged AS (SELECT prop_id, count(*) AS books, avg(fair) AS c FROM others GROUP BY 1)
SELECT prop_id, sportsbook, line, o AS over_odds, u AS under_odds, books, c AS consensus_over,
  c * {_profit('CAST(o AS DOUBLE)')} - (1 - c) AS ev_over, (1 - c) * {_profit('CAST(u AS DOUBLE)')} - c AS ev_under
FROM judged JOIN fair USING (prop_id)"""


def _settled_profit(side: str, result: str) -> str:
    odds = f"{side}_odds"
    return (f"(CASE WHEN {odds} IS NULL THEN NULL WHEN {result} = '{side}' THEN {_profit(f'CAST({odds} AS DOUBLE)')} "
            f"WHEN {result} = 'push' THEN 0.0 ELSE -1.0 END)")


REGRADED_LINES_SQL = f"""
WITH stats AS (
  FROM (SELECT player_id, game_id, ingested_at, log_id, points, rebounds, assists, threes_made, steals,
          points + rebounds + assists AS pts_reb_ast FROM game_logs)
  UNPIVOT INCLUDE NULLS (stat FOR market IN (points, rebounds, assists, threes_made, steals, pts_reb_ast))),
latest AS (
  SELECT DISTINCT ON (player_id, game_id, market) player_id, game_id, market, stat AS actual, ingested_at AS corrected_at
  FROM stats ORDER BY player_id, game_id, market, ingested_at DESC, log_id DESC),
first AS (
  SELECT DISTINCT ON (player_id, game_id, market) player_id, game_id, market, stat AS first_actual
  FROM stats WHERE stat IS NOT NULL ORDER BY player_id, game_id, market, ingested_at, log_id),
graded AS (SELECT * FROM latest JOIN first USING (player_id, game_id, market)),
lines AS (
  SELECT p.*, first_actual, actual, corrected_at,
    CASE WHEN first_actual > line THEN 'over' WHEN first_actual < line THEN 'under' ELSE 'push' END AS first_result,
    CASE WHEN actual > line THEN 'over' WHEN actual < line THEN 'under' ELSE 'push' END AS result
  FROM (SELECT DISTINCT ON (prop_id) * FROM prop_board) p JOIN graded USING (player_id, game_id, market)
  WHERE isfinite(line) AND first_actual <> actual)
SELECT prop_id, market, player_id, game_id, line, CAST(first_actual AS BIGINT) AS first_actual, CAST(actual AS BIGINT) AS actual,
  first_result, result,
  {_settled_profit('over', 'result')} - {_settled_profit('over', 'first_result')} AS profit_over_change,
  {_settled_profit('under', 'result')} - {_settled_profit('under', 'first_result')} AS profit_under_change, corrected_at
FROM lines"""

UNSETTLED_LINES_SQL = "WITH" + _CLEAN + """,
judged AS (
  SELECT p.*, CASE
    WHEN market IS NULL OR market NOT IN ('points', 'rebounds', 'assists', 'threes_made', 'steals', 'pts_reb_ast') THEN 'unknown_market'
    WHEN game_id NOT IN (SELECT game_id FROM game_logs) THEN 'no_box_score'
    WHEN c.log_id IS NULL THEN 'player_absent'
    WHEN CASE market WHEN 'points' THEN c.points WHEN 'rebounds' THEN c.rebounds WHEN 'assists' THEN c.assists
      WHEN 'threes_made' THEN c.threes_made WHEN 'steals' THEN c.steals ELSE c.points + c.rebounds + c.assists END IS NULL
      THEN 'stat_missing' END AS reason
  FROM (SELECT DISTINCT ON (prop_id) * FROM prop_board WHERE slate_date < DATE '2025-09-16') p
  LEFT JOIN (SELECT player_id, game_id, log_id, points, rebounds, assists, threes_made, steals FROM clean) c USING (player_id, game_id))
SELECT prop_id, slate_date, sportsbook, market, player_id, game_id, reason FROM judged WHERE reason IS NOT NULL"""

MATCHUP_SCORES_SQL = "WITH" + _FORM.replace("FROM game_logs)", f"FROM {_CLEAN_SOURCE})", 1) + f""",
met AS (
  SELECT upper(trim(l.opponent)) AS team, sum(l.points) AS scored, sum(r.poisson_mean) AS expected
  FROM logs_ordered l JOIN rates r USING (player_id) WHERE l.seq > 3 AND l.points IS NOT NULL GROUP BY 1),
projected AS (
  SELECT b.*, CASE WHEN mu = 0 THEN 1.0 ELSE coalesce((scored + 6 * mu) / (expected + 6 * mu), 1.0) END AS opponent_factor,
    coalesce(r.poisson_mean, mu) * CASE WHEN mu = 0 THEN 1.0 ELSE coalesce((scored + 6 * mu) / (expected + 6 * mu), 1.0) END AS projected_mean,
    CAST(floor(b.line) AS BIGINT) AS f
  FROM (SELECT DISTINCT ON (prop_id) * FROM prop_board WHERE market = 'points') b CROSS JOIN league
  LEFT JOIN rates r ON b.player_id = r.player_id LEFT JOIN met ON met.team = upper(trim(b.opponent))),
cdfs AS (SELECT *, {_cdf('f', 'projected_mean')} AS cdf_f, {_cdf('f - 1', 'projected_mean')} AS cdf_f1 FROM projected),
probs AS (
  SELECT *, greatest(0.0, CASE WHEN line = f THEN cdf_f1 ELSE cdf_f END) AS prob_under,
    greatest(0.0, CASE WHEN line = f THEN cdf_f - cdf_f1 ELSE 0.0 END) AS prob_push,
    greatest(0.0, 1.0 - cdf_f) AS prob_over, projected_mean - line AS edge_to_line
  FROM cdfs)
SELECT prop_id, player_id, opponent, line, opponent_factor, projected_mean, prob_under, prob_push, prob_over, edge_to_line,
  prob_over * {_profit('CAST(over_odds AS DOUBLE)')} - prob_under AS ev_over,
  prob_under * {_profit('CAST(under_odds AS DOUBLE)')} - prob_over AS ev_under,
  row_number() OVER (ORDER BY edge_to_line DESC, prop_id) AS edge_rank
FROM probs"""

# By brute force: for every slate, the deliveries known at its noon are cleaned,
# ordered and fitted on their own.
POINT_IN_TIME_SQL = "WITH" + _CLEAN + f""",
props AS (
  SELECT DISTINCT ON (prop_id) *, CAST(slate_date AS TIMESTAMP) + INTERVAL 12 HOUR AS noon FROM prop_board WHERE market = 'points'),
posted AS (SELECT * FROM props WHERE CAST(posted_at AS TIMESTAMP) <= noon),
seen_moves AS (
  SELECT DISTINCT ON (prop_id) prop_id, m.line, m.over_odds, m.under_odds, m.status
  FROM line_moves m JOIN posted p USING (prop_id)
  WHERE CAST(m.moved_at AS TIMESTAMP) <= noon AND CAST(m.received_at AS TIMESTAMP) <= noon
  ORDER BY prop_id, m.moved_at DESC, m.move_id DESC),
lines AS (
  SELECT p.prop_id, p.slate_date, p.player_id, CAST(c.points AS BIGINT) AS actual,
    CASE WHEN m.prop_id IS NOT NULL THEN m.line ELSE p.line END AS line,
    CASE WHEN m.prop_id IS NOT NULL THEN m.over_odds ELSE p.over_odds END AS over_odds,
    CASE WHEN m.prop_id IS NOT NULL THEN m.under_odds ELSE p.under_odds END AS under_odds
  FROM posted p JOIN clean c ON p.player_id = c.player_id AND p.game_id = c.game_id LEFT JOIN seen_moves m USING (prop_id)
  WHERE c.points IS NOT NULL AND coalesce(m.status, 'open') = 'open'),
known AS (
  SELECT DISTINCT ON (s.slate_date, player_id, game_id) s.slate_date, player_id, game_id, log_id, points, {_PARSED_DATE} AS game_date
  FROM (SELECT DISTINCT slate_date FROM lines) s
  JOIN game_logs g ON CAST(g.ingested_at AS TIMESTAMP) <= CAST(s.slate_date AS TIMESTAMP) + INTERVAL 12 HOUR
  ORDER BY s.slate_date, player_id, game_id, ingested_at DESC, log_id DESC),
seen AS (
  SELECT *, row_number() OVER (PARTITION BY slate_date, player_id ORDER BY game_date NULLS FIRST, game_id, log_id) AS seq FROM known),
league AS (SELECT slate_date, CAST(sum(points) AS DOUBLE) / count(points) AS mu FROM seen WHERE seq > 3 GROUP BY 1),
rates AS (SELECT slate_date, player_id, count(*) AS games, coalesce(sum(points), 0) AS total FROM seen WHERE seq > 3 GROUP BY ALL),
projected AS (
  SELECT t.*, coalesce((r.total + 6 * l.mu) / (r.games + 6), l.mu) AS projected_mean, CAST(floor(t.line) AS BIGINT) AS f,
    CASE WHEN actual > line THEN 'over' WHEN actual < line THEN 'under' ELSE 'push' END AS result
  FROM lines t JOIN league l USING (slate_date) LEFT JOIN rates r ON r.slate_date = t.slate_date AND r.player_id = t.player_id
  WHERE l.mu IS NOT NULL AND isfinite(t.line)),
cdfs AS (SELECT *, {_cdf('f', 'projected_mean')} AS cdf_f, {_cdf('f - 1', 'projected_mean')} AS cdf_f1 FROM projected)
SELECT prop_id, slate_date, player_id, line, over_odds, under_odds, projected_mean,
  greatest(0.0, CASE WHEN line = f THEN cdf_f1 ELSE cdf_f END) AS prob_under,
  greatest(0.0, CASE WHEN line = f THEN cdf_f - cdf_f1 ELSE 0.0 END) AS prob_push,
  greatest(0.0, 1.0 - cdf_f) AS prob_over, actual, result,
  CASE WHEN over_odds <> 0 THEN {_settled_profit('over', 'result')} END AS profit_over,
  CASE WHEN under_odds <> 0 THEN {_settled_profit('under', 'result')} END AS profit_under
FROM cdfs"""

ORACLE_SQL = {
    "price_history": PRICE_HISTORY_SQL,
    "consensus_value": CONSENSUS_VALUES_SQL,
    "regrade_corrected_lines": REGRADED_LINES_SQL,
    "unsettled_lines": UNSETTLED_LINES_SQL,
    "score_props_matchup": MATCHUP_SCORES_SQL,
    "backtest_point_in_time": POINT_IN_TIME_SQL,
    "score_props_poisson": SCORED_POINTS_BOARD_SQL,
    "score_player_points_label": SCORED_PLAYER_POINTS_LABEL_SQL,
    "parse_game_date": PARSED_GAME_DATES_SQL,
    "chronological_order": CHRONOLOGICAL_ORDER_SQL,
    "games_played_entering": GAMES_PLAYED_ENTERING_SQL,
    "previous_game": PREVIOUS_GAME_SQL,
    "expanding_mean": EXPANDING_MEAN_SQL,
    "rolling_mean": ROLLING_MEAN_SQL,
    "min_history_filter": MIN_HISTORY_ROWS_SQL,
    "training_features": TRAINING_FEATURES_SQL,
    "latest_game": LATEST_GAME_SQL,
    "career_summary": CAREER_SUMMARY_SQL,
    "trailing_mean": TRAILING_MEAN_SQL,
    "next_game_features": NEXT_GAME_FEATURES_SQL,
    "zero_impute": ZERO_IMPUTED_FEATURES_SQL,
    "complete_cases": COMPLETE_CASES_SQL,
    "poisson_cdf": PAST_GAME_CDF_SQL,
    "fit_poisson_model": POISSON_RATES_SQL,
    "league_mean": LEAGUE_MEAN_SQL,
    "market_filter": POINTS_LINES_SQL,
    "attach_features": ATTACHED_FEATURES_SQL,
    "poisson_projection": PROJECTED_MEANS_SQL,
    "outcome_probabilities": OUTCOME_PROBABILITIES_SQL,
    "edge_to_line": EDGES_SQL,
    "expected_value": EXPECTED_VALUES_SQL,
    "rank_by_edge": EDGE_RANKS_SQL,
    "score_board_from_saved_model": SCORED_POINTS_BOARD_SQL,
    "top_edges_per_slate": TOP_EDGES_PER_SLATE_SQL,
    "best_ev_per_player": BEST_EV_PER_PLAYER_SQL,
    "clean_game_logs": CLEAN_GAME_LOGS_SQL,
    "upsert_game_logs": UPSERTED_GAME_LOGS_SQL,
    "clean_prop_board": CLEAN_PROP_BOARD_SQL,
    "validate_prop_board": BOARD_PROBLEMS_SQL,
    "current_board_prices": CURRENT_PRICES_SQL,
    "line_movement_summary": LINE_MOVEMENT_SQL,
    "closing_line_value": CLOSING_LINE_VALUE_SQL,
    "odds_profit": ODDS_PROFITS_SQL,
    "implied_probability": IMPLIED_PROBABILITIES_SQL,
    "book_margin_by_sportsbook": BOOK_MARGINS_SQL,
    "best_price_per_line": BEST_PRICES_SQL,
    "board_history_coverage": BOARD_HISTORY_COVERAGE_SQL,
    "board_team_mismatch": TEAM_MISMATCHES_SQL,
    "feed_lateness_report": FEED_LATENESS_SQL,
    "settle_props": SETTLEMENTS_SQL,
    "score_props_clean_poisson": SCORED_CLEAN_POINTS_BOARD_SQL,
    "score_all_markets": ALL_MARKET_SCORES_SQL,
    "score_combined_stat": COMBINED_STAT_SCORES_SQL,
    "backtest_walk_forward": WALK_FORWARD_BACKTEST_SQL,
    "bankroll_replay": BANKROLL_SQL,
    "nightly_slate_run": SLATE_SHEETS_SQL,
    "calibration_by_decile": CALIBRATION_BANDS_SQL,
    "edge_bucket_results": EDGE_BUCKET_OUTCOMES_SQL,
    "shrinkage_grid_holdout": SHRINKAGE_GRID_SQL,
    "score_current_board": CURRENT_BOARD_SCORES_SQL,
    "score_board_as_of_slate": AS_OF_SLATE_SCORES_SQL,
    "calibration_by_market": MARKET_CALIBRATION_SQL,
    "closing_line_value_of_picks": PICK_CLOSING_VALUE_SQL,
}
