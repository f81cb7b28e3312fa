"""Reference SQL for the move-log reports, written independently of the
DataFrame code as a second statement of what each report returns.

The statements use only portable SQL (they run on DuckDB over the staged
tables registered as views under their table names) and are used by the
test suite to check the Spark jobs. Each is a complete query; the shared
validation steps are spelled out once in `VALIDATED_MOVES` and prefixed.
"""

# Staged rows with their group verdict; groups are (load, game); rows with a
# NULL game_id are rejected. A number is valid when it is a non-empty ASCII
# digit string that fits in a 32-bit integer.
VALIDATED_MOVES = """
WITH flagged AS (
  SELECT *,
    coalesce(move_number IS NOT NULL AND NOT (move_number <> '' AND NOT regexp_matches(move_number, '[^0-9]')
             AND TRY_CAST(move_number AS INTEGER) IS NOT NULL), false) AS bad_move,
    coalesce(column_no IS NOT NULL AND NOT (column_no <> '' AND NOT regexp_matches(column_no, '[^0-9]')
             AND TRY_CAST(column_no AS INTEGER) IS NOT NULL), false) AS bad_column,
    coalesce(column_no <> '' AND NOT regexp_matches(column_no, '[^0-9]')
             AND TRY_CAST(column_no AS INTEGER) > 4, false) AS column_high,
    coalesce(result IS NOT NULL AND result NOT IN ('', 'win', 'draw'), false) AS bad_result
  FROM game_moves
),
verdicts AS (
  SELECT create_timestamp, game_id,
         NOT (bool_or(bad_move) OR bool_or(bad_column) OR bool_or(column_high) OR bool_or(bad_result)
              OR count(DISTINCT player_id) <> 2) AS passed
  FROM flagged WHERE game_id IS NOT NULL
  GROUP BY create_timestamp, game_id
),
marked AS (
  SELECT f.*, coalesce(v.passed, false) AS passed
  FROM flagged f LEFT JOIN verdicts v
    ON f.game_id = v.game_id AND f.create_timestamp = v.create_timestamp
),
accepted AS (
  SELECT game_id, player_id, CAST(move_number AS INTEGER) AS move_number,
         CAST(column_no AS INTEGER) AS column_no, result, create_timestamp
  FROM marked WHERE passed
),
player_game AS (SELECT DISTINCT game_id, player_id FROM accepted),
roster AS (
  SELECT game_id, count(*) AS players FROM player_game WHERE player_id IS NOT NULL GROUP BY game_id
),
game_summary AS (
  SELECT o.game_id, c.move_number AS total_moves, o.player_id AS initial_player,
         c.player_id AS concluding_player, o.column_no AS initial_column, c.column_no AS concluding_column,
         c.result,
         CASE WHEN c.result = 'win' THEN c.player_id END AS winner,
         CASE WHEN c.result = 'win' THEN
           (SELECT min(pg.player_id) FROM player_game pg
             WHERE pg.game_id = c.game_id AND pg.player_id <> c.player_id) END AS loser
  FROM accepted o JOIN accepted c ON o.game_id = c.game_id
  WHERE o.move_number = 1 AND c.result IS NOT NULL AND c.result <> ''
),
decided AS (
  SELECT game_id, any_value(total_moves) AS total_moves, any_value(initial_player) AS initial_player,
         any_value(concluding_player) AS concluding_player, any_value(initial_column) AS initial_column,
         any_value(result) AS result, any_value(winner) AS winner, any_value(loser) AS loser
  FROM (SELECT DISTINCT * FROM game_summary) GROUP BY game_id HAVING count(*) = 1
),
player_outcomes AS (
  SELECT pg.player_id, pg.game_id,
         CASE WHEN pg.player_id = d.winner THEN 'won'
              WHEN d.result = 'win' THEN 'lost'
              WHEN d.result = 'draw' THEN 'drew' END AS outcome
  FROM player_game pg JOIN decided d ON pg.game_id = d.game_id
  WHERE pg.player_id IS NOT NULL
)
"""

LOAD_GAMES_SQL = VALIDATED_MOVES + "SELECT * FROM accepted"

QUARANTINE_MOVES_SQL = VALIDATED_MOVES + """
SELECT game_id, player_id, move_number, column_no, result, create_timestamp FROM marked WHERE NOT passed
"""

PLAYER_GAME_SQL = VALIDATED_MOVES + "SELECT * FROM player_game"

GAME_SUMMARY_SQL = VALIDATED_MOVES + "SELECT * FROM game_summary"

WINNING_INITIAL_COLUMN_SQL = VALIDATED_MOVES + """
, wins AS (
  SELECT initial_column, count(*) AS n FROM game_summary
  WHERE result = 'win' AND concluding_player = initial_player GROUP BY initial_column
)
SELECT initial_column, n AS initial_column_game_count,
       CAST(sum(n) OVER () AS BIGINT) AS total_game_count,
       CAST(((n * 20000 + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0 AS DECIMAL(5,2)) AS percent_of_total
FROM wins
"""

PLAYER_OUTCOMES_SQL = VALIDATED_MOVES + "SELECT * FROM player_outcomes"

PLAYER_RECORDS_SQL = VALIDATED_MOVES + """
SELECT pg.player_id, count(*) AS games,
       CAST(coalesce(sum(CASE WHEN o.outcome = 'won' THEN 1 ELSE 0 END), 0) AS BIGINT) AS wins,
       CAST(coalesce(sum(CASE WHEN o.outcome = 'lost' THEN 1 ELSE 0 END), 0) AS BIGINT) AS losses,
       CAST(coalesce(sum(CASE WHEN o.outcome = 'drew' THEN 1 ELSE 0 END), 0) AS BIGINT) AS draws
FROM player_game pg LEFT JOIN player_outcomes o ON pg.player_id = o.player_id AND pg.game_id = o.game_id
WHERE pg.player_id IS NOT NULL
GROUP BY pg.player_id
"""

FIRST_PLAYER_ADVANTAGE_SQL = VALIDATED_MOVES + """
SELECT count(*) AS games,
       CAST(count(*) FILTER (WHERE result = 'win' AND winner = initial_player) AS BIGINT) AS first_player_wins,
       CAST(count(*) FILTER (WHERE result = 'win' AND winner IS DISTINCT FROM initial_player) AS BIGINT)
         AS second_player_wins,
       CAST(count(*) FILTER (WHERE result = 'draw') AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE result = 'win' AND winner = initial_player) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE result = 'win'), 0) AS first_player_win_share
FROM decided
"""

OPENING_WIN_RATE_SQL = VALIDATED_MOVES + """
SELECT initial_column, count(*) AS games,
       CAST(count(*) FILTER (WHERE result = 'win' AND winner = initial_player) AS BIGINT) AS first_player_wins,
       CAST(count(*) FILTER (WHERE result = 'win' AND winner IS DISTINCT FROM initial_player) AS BIGINT)
         AS second_player_wins,
       CAST(count(*) FILTER (WHERE result = 'draw') AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE result = 'win' AND winner = initial_player) AS DOUBLE) / count(*)
         AS first_player_win_rate
FROM decided GROUP BY initial_column
"""

HEAD_TO_HEAD_SQL = VALIDATED_MOVES + """
, pairs AS (
  SELECT game_id, min(player_id) AS player_a, max(player_id) AS player_b
  FROM player_game WHERE player_id IS NOT NULL GROUP BY game_id HAVING count(*) = 2
)
SELECT p.player_a, p.player_b, count(*) AS games,
       CAST(count(*) FILTER (WHERE d.winner = p.player_a) AS BIGINT) AS a_wins,
       CAST(count(*) FILTER (WHERE d.winner = p.player_b) AS BIGINT) AS b_wins,
       CAST(count(*) FILTER (WHERE d.result = 'draw') AS BIGINT) AS draws
FROM pairs p JOIN decided d ON p.game_id = d.game_id
GROUP BY p.player_a, p.player_b
"""

DEDUP_MOVES_SQL = VALIDATED_MOVES + """
SELECT game_id, player_id, move_number, column_no, result, min(create_timestamp) AS create_timestamp
FROM accepted GROUP BY ALL
"""

LOAD_ACTIVITY_SQL = VALIDATED_MOVES + """
SELECT create_timestamp, count(*) AS staged_rows,
       CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS accepted_rows,
       CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT) AS rejected_rows,
       count(DISTINCT game_id) AS games,
       count(DISTINCT game_id) FILTER (WHERE passed) AS accepted_games,
       count(DISTINCT player_id) FILTER (WHERE passed) AS active_players
FROM marked GROUP BY create_timestamp
"""

UNFINISHED_GAMES_SQL = VALIDATED_MOVES + """
SELECT game_id, count(DISTINCT move_number) AS moves, max(move_number) AS last_move,
       count(DISTINCT player_id) AS players, max(create_timestamp) AS last_load
FROM accepted
WHERE game_id NOT IN (SELECT game_id FROM game_summary)
GROUP BY game_id
"""

MOVE_REPORTS_SQL = {
    "load_games": LOAD_GAMES_SQL,
    "quarantine_moves": QUARANTINE_MOVES_SQL,
    "player_game": PLAYER_GAME_SQL,
    "game_summary": GAME_SUMMARY_SQL,
    "winning_initial_column": WINNING_INITIAL_COLUMN_SQL,
    "player_outcomes": PLAYER_OUTCOMES_SQL,
    "player_records": PLAYER_RECORDS_SQL,
    "first_player_advantage": FIRST_PLAYER_ADVANTAGE_SQL,
    "opening_win_rate": OPENING_WIN_RATE_SQL,
    "head_to_head": HEAD_TO_HEAD_SQL,
    "dedup_moves": DEDUP_MOVES_SQL,
    "load_activity": LOAD_ACTIVITY_SQL,
    "unfinished_games": UNFINISHED_GAMES_SQL,
}
