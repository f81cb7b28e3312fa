"""SQL of the published reporting views, over the prepared tables.

These are the warehouse's ad-hoc query surface: analysts query
`reporting.<name>` with any SQL client of the session. They compute the
same rows as the DataFrame functions in `operators.reports`.
"""

PLAYER_GAME = "SELECT DISTINCT game_id, player_id FROM prepared.game_data"

# The loser of a won game is the game's one other player, found from the
# per-game player count and extremes; several other players fail the query.
GAME_SUMMARY = """
WITH roster AS (
  SELECT game_id, count(player_id) AS players, min(player_id) AS min_player, max(player_id) AS max_player
  FROM (SELECT DISTINCT game_id, player_id FROM prepared.game_data WHERE player_id IS NOT NULL)
  GROUP BY game_id
)
SELECT o.game_id, c.move_number AS total_moves, o.player_id AS initial_player,
       c.player_id AS concluding_player, o.column_no AS initial_column, c.column_no AS concluding_column,
       c.result,
       CASE WHEN c.result = 'win' THEN c.player_id END AS winner,
       CASE WHEN c.result = 'win' THEN
         CASE WHEN c.player_id IS NULL OR coalesce(r.players, 0) <= 1 THEN CAST(NULL AS STRING)
              WHEN r.players = 2 THEN CASE WHEN c.player_id = r.min_player THEN r.max_player ELSE r.min_player END
              ELSE CAST(raise_error(concat('several opponents in game ', o.game_id)) AS STRING) END
       END AS loser
FROM prepared.game_data o
JOIN prepared.game_data c ON o.game_id = c.game_id
LEFT JOIN roster r ON r.game_id = o.game_id
WHERE o.move_number = 1 AND c.result IS NOT NULL AND c.result <> ''
"""

PLAYER_DETAILS = """
SELECT player_id,
       try_variant_get(parse_json(details), '$.nat', 'string') AS nationality,
       try_variant_get(parse_json(details), '$.email', 'string') AS email_address,
       details
FROM prepared.player_info
"""

WINNING_INITIAL_COLUMN = """
WITH wins AS (
  SELECT initial_column, count(*) AS n FROM reporting.game_summary
  WHERE result = 'win' AND concluding_player = initial_player
  GROUP BY initial_column
), total AS (SELECT sum(n) AS t FROM wins)
SELECT initial_column, n AS initial_column_game_count, CAST(t AS BIGINT) AS total_game_count,
       CAST(CAST((n * 20000 + t) div (2 * t) AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2)) AS percent_of_total
FROM wins CROSS JOIN total
ORDER BY initial_column_game_count DESC, initial_column ASC NULLS LAST
"""

NATIONALITY_PARTICIPATION = """
SELECT d.nationality, count(DISTINCT pg.game_id) AS game_count
FROM reporting.player_game pg JOIN reporting.player_details d ON pg.player_id = d.player_id
GROUP BY d.nationality
ORDER BY d.nationality ASC NULLS LAST
"""

SINGLE_GAME_PLAYER = """
WITH once AS (
  SELECT player_id FROM reporting.player_game WHERE player_id IS NOT NULL
  GROUP BY player_id HAVING count(*) = 1
)
SELECT pg.player_id, pg.game_id, d.email_address, d.nationality,
       CASE WHEN pg.player_id = gs.winner THEN 'won'
            WHEN pg.player_id = gs.loser THEN 'lost'
            ELSE 'drew' END AS player_outcome
FROM reporting.player_game pg
JOIN once ON once.player_id = pg.player_id
JOIN reporting.game_summary gs ON gs.game_id = pg.game_id
JOIN reporting.player_details d ON d.player_id = pg.player_id
WHERE d.email_address IS NOT NULL
"""

# In dependency order: later views read earlier ones.
VIEWS = {
    "player_game": PLAYER_GAME,
    "game_summary": GAME_SUMMARY,
    "player_details": PLAYER_DETAILS,
    "winning_initial_column": WINNING_INITIAL_COLUMN,
    "nationality_participation": NATIONALITY_PARTICIPATION,
    "single_game_player": SINGLE_GAME_PLAYER,
}
