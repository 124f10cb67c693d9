"""Reference SQL for DuckDB over the raw tables, used to check the jobs.

Each constant states, in plain SQL over ``game_catalogue``, ``play_log``,
``catalogue_lines`` and ``log_lines``, what one job returns.  The common
steps (deduplication, cleaning, join, split) are shared CTEs, written the
straightforward way (windows over whole strata, cross joins with the grid),
which is fine for a single-machine check and is exactly what the Spark jobs
avoid.
"""

from __future__ import annotations

DEDUP = """
dedup AS (
  SELECT userid, event_id, name, purchase_play, hours, dummy, file_name, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY loaded_at) AS _rn
        FROM play_log)
  WHERE _rn = 1
)"""

CLEAN_INTERACTIONS = DEDUP + """,
clean_interactions AS (
  SELECT userid, name,
         CAST(sum(CAST(round(v * 1000000) AS BIGINT)) AS DOUBLE) / 1000000.0 AS hours_played
  FROM (SELECT userid, name,
               CASE WHEN suffix(purchase_play, 'play') THEN hours
                    WHEN suffix(purchase_play, 'purchase') THEN 0.0 END AS v
        FROM dedup)
  WHERE v IS NOT NULL AND name IS NOT NULL
  GROUP BY userid, name
)"""

CLEAN_CATALOGUE_CTE = """
clean_catalogue AS (
  SELECT appid, name, developer, publisher, genres, price,
         CAST(ceil(CAST(positive_ratings AS DOUBLE) * 100.0
                   / NULLIF(CAST(positive_ratings AS DOUBLE) + CAST(negative_ratings AS DOUBLE), 0))
              AS BIGINT) AS user_ratings,
         CAST(year(release_date) AS INTEGER) AS year
  FROM game_catalogue
)"""

COMBINED = CLEAN_INTERACTIONS + "," + CLEAN_CATALOGUE_CTE + """,
combined AS (
  SELECT i.userid, c.appid, i.name, i.hours_played, c.developer, c.publisher, c.genres,
         c.price, c.user_ratings, c.year
  FROM clean_interactions i JOIN clean_catalogue c ON i.name = c.name
)"""


def _holdout(source: str, salt: str, out: str) -> str:
    return f""",
{out}_breaks AS (
  SELECT min(hours_played) AS lo, quantile_cont(hours_played, 0.25) AS q1,
         quantile_cont(hours_played, 0.5) AS q2, quantile_cont(hours_played, 0.75) AS q3
  FROM {source}
),
{out}_strata AS (
  SELECT s.*,
         CAST((CASE WHEN hours_played > q1 AND q1 > lo THEN 1 ELSE 0 END)
            + (CASE WHEN hours_played > q2 AND q2 > q1 THEN 1 ELSE 0 END)
            + (CASE WHEN hours_played > q3 AND q3 > q2 THEN 1 ELSE 0 END) AS INTEGER) AS stratum,
         md5('1|{salt}|' || CAST(userid AS VARCHAR) || '|' || CAST(appid AS VARCHAR)) AS _h
  FROM {source} s, {out}_breaks
),
{out} AS (
  SELECT * EXCLUDE (_h, _rn, _n), _rn <= ceil(_n * 0.1) AS held_out
  FROM (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY _h, userid, appid) AS _rn,
               count(*) OVER (PARTITION BY stratum) AS _n
        FROM {out}_strata)
)"""


SPLIT = COMBINED + _holdout("combined", "validation", "hold1") + """,
rest AS (SELECT * EXCLUDE (stratum, held_out) FROM hold1 WHERE NOT held_out)""" + \
    _holdout("rest", "test", "hold2") + """,
train_rows AS (SELECT * EXCLUDE (stratum, held_out) FROM hold2 WHERE NOT held_out),
test_all AS (SELECT * EXCLUDE (stratum, held_out) FROM hold2 WHERE held_out),
labelled AS (
  SELECT * EXCLUDE (stratum, held_out), 'validation' AS split FROM hold1 WHERE held_out
  UNION ALL SELECT *, 'train' FROM train_rows
  UNION ALL
  SELECT t.*, CASE WHEN t.name IN (SELECT name FROM train_rows)
                    AND t.userid IN (SELECT userid FROM train_rows)
                   THEN 'test' ELSE 'test_cold' END
  FROM test_all t
),
train AS (SELECT * FROM labelled WHERE split = 'train'),
test AS (SELECT * FROM labelled WHERE split = 'test'),
validation AS (SELECT * FROM labelled WHERE split = 'validation'),
model_rows AS (SELECT * FROM labelled WHERE split <> 'validation'),
mu AS (SELECT avg(hours_played) AS mu FROM train)"""


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip().lstrip(",") + "\n" + body


CLEAN_CATALOGUE = _with(CLEAN_CATALOGUE_CTE, "SELECT * FROM clean_catalogue")
CLEAN_INTERACTIONS_TOTALS = _with(CLEAN_INTERACTIONS, "SELECT * FROM clean_interactions")
COMBINE = _with(COMBINED, "SELECT * FROM combined")
DEDUPE_PLAY_LOG = _with(DEDUP, "SELECT * FROM dedup")
TRAIN_TEST_VALIDATION_SPLIT = _with(SPLIT, "SELECT userid, appid, split FROM labelled")
STRATIFIED_HOLDOUT = _with(COMBINED + _holdout("combined", "validation", "hold1"),
                           "SELECT userid, appid, stratum, held_out FROM hold1")
WARM_START_FILTER = _with(SPLIT, """
SELECT t.userid, t.appid, t.hours_played FROM labelled t
WHERE t.split IN ('test', 'test_cold')
  AND t.name IN (SELECT name FROM train) AND t.userid IN (SELECT userid FROM train)""")
GLOBAL_MEAN = _with(SPLIT, "SELECT avg(hours_played) AS mu, count(*) AS rows FROM train")


def _model_sql(keys: list[str], method: str) -> str:
    """Sequential effects in key order, scored on test with null for unseen levels."""
    ctes = SPLIT
    prev = "0.0"
    joins_train = ""
    for j, k in enumerate(keys):
        ctes += f""",
e{j} AS (
  SELECT t.{k} AS k, avg(t.hours_played - mu.mu - ({prev})) AS b
  FROM train t CROSS JOIN mu {joins_train}
  GROUP BY t.{k}
)"""
        joins_train += f" LEFT JOIN e{j} ON t.{k} IS NOT DISTINCT FROM e{j}.k"
        prev = " + ".join(f"e{i}.b" for i in range(j + 1))
    joins_test = " ".join(f"LEFT JOIN e{j} ON t.{k} IS NOT DISTINCT FROM e{j}.k"
                          for j, k in enumerate(keys))
    pred = "mu.mu + " + " + ".join(f"e{j}.b" for j in range(len(keys)))
    body = f"""
SELECT '{method}' AS method,
       CASE WHEN count(*) FILTER (WHERE p IS NULL) > 0 THEN NULL
            ELSE sqrt(avg((hours_played - p) * (hours_played - p))) END AS rmse
FROM (SELECT t.hours_played, {pred} AS p FROM test t CROSS JOIN mu {joins_test})"""
    return _with(ctes, body)


MODEL_MEAN = _with(SPLIT, """
SELECT 'Model 0 - Just the average' AS method,
       sqrt(avg((hours_played - mu.mu) * (hours_played - mu.mu))) AS rmse
FROM test CROSS JOIN mu""")
MODEL_ITEM = _model_sql(["name"], "Model 1 - added Name bias")
MODEL_ITEM_USER = _model_sql(["name", "userid"], "Model 2 - added User bias")
MODEL_GENRE = _model_sql(["name", "userid", "genres"], "Model 3 - added Genre bias")
MODEL_RATING = _model_sql(["name", "userid", "genres", "user_ratings"],
                          "Model 4 - added User Rating bias")
MODEL_PRICE = _model_sql(["name", "userid", "genres", "price"],
                         "Model 5 - added Price bias to Model 3")
MODEL_USER = _model_sql(["userid"], "Model 6a - Reverse Bias - added User bias")
MODEL_USER_ITEM = _model_sql(["userid", "name"], "Model 6b - Reverse Bias - added Name bias")


def _sweep_ctes(fit: str, scored: str, prefix: str, mu_expr: str | None = None) -> str:
    mu_sql = mu_expr or f"(SELECT avg(hours_played) FROM {fit})"
    return f""",
{prefix}_grid AS (SELECT CAST(range AS INTEGER) AS "lambda" FROM range(0, 71)),
{prefix}_mu AS (SELECT {mu_sql} AS mu),
{prefix}_bi AS (
  SELECT g."lambda", f.name, sum(f.hours_played - m.mu) / (count(*) + g."lambda") AS b_i
  FROM {fit} f CROSS JOIN {prefix}_grid g CROSS JOIN {prefix}_mu m GROUP BY g."lambda", f.name
),
{prefix}_bu AS (
  SELECT g."lambda", f.userid,
         sum(f.hours_played - m.mu - bi.b_i) / (count(*) + g."lambda") AS b_u
  FROM {fit} f CROSS JOIN {prefix}_grid g CROSS JOIN {prefix}_mu m
  JOIN {prefix}_bi bi ON bi."lambda" = g."lambda" AND bi.name = f.name
  GROUP BY g."lambda", f.userid
),
{prefix}_curve AS (
  SELECT g."lambda",
         sqrt(avg(power(s.hours_played - (m.mu + coalesce(bi.b_i, 0) + coalesce(bu.b_u, 0)), 2)))
           AS rmse
  FROM {scored} s CROSS JOIN {prefix}_grid g CROSS JOIN {prefix}_mu m
  LEFT JOIN {prefix}_bi bi ON bi."lambda" = g."lambda" AND bi.name = s.name
  LEFT JOIN {prefix}_bu bu ON bu."lambda" = g."lambda" AND bu.userid = s.userid
  GROUP BY g."lambda"
),
{prefix}_best AS (SELECT "lambda", rmse FROM {prefix}_curve ORDER BY rmse, "lambda" LIMIT 1)"""


TEST_SWEEP = SPLIT + _sweep_ctes("train", "test", "ts")
VALIDATION_SWEEP = TEST_SWEEP + _sweep_ctes("model_rows", "validation", "vs")

LAMBDA_SWEEP = _with(TEST_SWEEP, 'SELECT "lambda", rmse FROM ts_curve')
BEST_LAMBDA = _with(TEST_SWEEP, 'SELECT "lambda", rmse FROM ts_best')
MODEL_REGULARISED = _with(TEST_SWEEP, """
SELECT 'Model 7 - Regularised model' AS method, "lambda", rmse FROM ts_best""")
LAMBDA_CURVES = _with(VALIDATION_SWEEP, """
SELECT 'test' AS curve, "lambda", rmse FROM ts_curve
UNION ALL SELECT 'validation', "lambda", rmse FROM vs_curve""")

_FINAL = VALIDATION_SWEEP + """,
fin_bi AS (
  SELECT f.name, sum(f.hours_played - mu.mu) / (count(*) + (SELECT "lambda" FROM vs_best)) AS b_i
  FROM model_rows f CROSS JOIN mu GROUP BY f.name
),
fin_bu AS (
  SELECT f.userid,
         sum(f.hours_played - mu.mu - bi.b_i) / (count(*) + (SELECT "lambda" FROM vs_best)) AS b_u
  FROM model_rows f CROSS JOIN mu JOIN fin_bi bi ON bi.name = f.name GROUP BY f.userid
)"""
FINAL_VALIDATION = _with(_FINAL, """
SELECT 'Final Model - Regularised Model on Validation Set' AS method,
       (SELECT "lambda" FROM vs_best) AS "lambda",
       sqrt(avg(power(v.hours_played - (mu.mu + coalesce(bi.b_i, 0) + coalesce(bu.b_u, 0)), 2)))
         AS rmse
FROM validation v CROSS JOIN mu
LEFT JOIN fin_bi bi ON bi.name = v.name LEFT JOIN fin_bu bu ON bu.userid = v.userid""")

_REGULARISED_FIT = TEST_SWEEP + """,
reg_bi AS (
  SELECT f.name, count(*) AS rows,
         sum(f.hours_played - mu.mu) / (count(*) + (SELECT "lambda" FROM ts_best)) AS b_i
  FROM train f CROSS JOIN mu GROUP BY f.name
),
reg_bu AS (
  SELECT f.userid, count(*) AS rows,
         sum(f.hours_played - mu.mu - bi.b_i) / (count(*) + (SELECT "lambda" FROM ts_best)) AS b_u
  FROM train f CROSS JOIN mu JOIN reg_bi bi ON bi.name = f.name GROUP BY f.userid
)"""
PREDICT_HOURS = _with(_REGULARISED_FIT, """
SELECT v.userid, v.appid, v.hours_played,
       mu.mu + coalesce(bi.b_i, 0) + coalesce(bu.b_u, 0) AS prediction
FROM validation v CROSS JOIN mu
LEFT JOIN reg_bi bi ON bi.name = v.name LEFT JOIN reg_bu bu ON bu.userid = v.userid""")
REGULARISED_EFFECTS = _with(_REGULARISED_FIT, """
SELECT 'item' AS kind, name AS level, rows, b_i AS effect FROM reg_bi
UNION ALL SELECT 'user', CAST(userid AS VARCHAR), rows, b_u FROM reg_bu""")
COLD_START_SCORING = _with(_REGULARISED_FIT, """
SELECT count(*) AS rows,
       sqrt(avg(power(c.hours_played - (mu.mu + coalesce(bi.b_i, 0) + coalesce(bu.b_u, 0)), 2)))
         AS rmse
FROM labelled c CROSS JOIN mu
LEFT JOIN reg_bi bi ON bi.name = c.name LEFT JOIN reg_bu bu ON bu.userid = c.userid
WHERE c.split = 'test_cold'""")
ITEM_EFFECTS = _with(SPLIT, """
SELECT name, count(*) AS rows, avg(hours_played - mu.mu) AS effect
FROM train CROSS JOIN mu GROUP BY name""")

SPLIT_SUMMARY = _with(SPLIT, """
SELECT l.split, count(*) AS rows,
       CAST(sum(CAST(round(l.hours_played * 1000000) AS BIGINT)) AS DOUBLE) / 1000000.0 AS hours,
       count(DISTINCT l.userid) AS users, count(DISTINCT l.name) AS items,
       count(*) FILTER (WHERE l.userid NOT IN (
           SELECT userid FROM labelled r
           WHERE (l.split = 'validation' AND r.split <> 'validation')
              OR (l.split <> 'validation' AND r.split = 'train'))) AS cold_user_rows,
       count(*) FILTER (WHERE l.name NOT IN (
           SELECT name FROM labelled r
           WHERE (l.split = 'validation' AND r.split <> 'validation')
              OR (l.split <> 'validation' AND r.split = 'train'))) AS cold_item_rows
FROM labelled l GROUP BY l.split""")

# Exploration over the combined table -----------------------------------

ITEM_TOTALS = _with(COMBINED, """
SELECT name, CAST(sum(CAST(round(hours_played * 1000000) AS BIGINT)) AS DOUBLE) / 1000000.0 AS total_hours_played
FROM combined GROUP BY name""")
TOP_ITEMS = _with(COMBINED, """
SELECT * FROM (
  SELECT name, total_hours_played,
         CAST(rank() OVER (ORDER BY total_hours_played DESC) AS INTEGER) AS rank
  FROM (SELECT name, CAST(sum(CAST(round(hours_played * 1000000) AS BIGINT)) AS DOUBLE) / 1000000.0 AS total_hours_played
        FROM combined GROUP BY name))
WHERE rank <= 10""")
USER_ACTIVITY = _with(COMBINED, "SELECT userid, count(*) AS rows FROM combined GROUP BY userid")
TOP_USERS = _with(COMBINED, """
SELECT * FROM (
  SELECT userid, rows, CAST(rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank
  FROM (SELECT userid, count(*) AS rows FROM combined GROUP BY userid))
WHERE rank <= 20""")
VALUE_SHARES = _with(COMBINED, """
SELECT hours_played, count(*) AS rows,
       100.0 * count(*) / (SELECT count(*) FROM combined) AS pct_of_total
FROM combined GROUP BY hours_played""")
TOP_VALUES = _with(COMBINED, """
SELECT * FROM (
  SELECT hours_played, rows, pct_of_total,
         CAST(rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank
  FROM (SELECT hours_played, count(*) AS rows,
               100.0 * count(*) / (SELECT count(*) FROM combined) AS pct_of_total
        FROM combined GROUP BY hours_played))
WHERE rank <= 20""")
TAIL_DISTRIBUTION = _with(COMBINED, """
SELECT hours_played, count(*) AS rows,
       100.0 * count(*) / (SELECT count(*) FROM combined) AS pct_of_total
FROM combined GROUP BY hours_played HAVING hours_played >= 34.9""")
TAIL_SHARE = _with(COMBINED, """
SELECT 100.0 * count(*) FILTER (WHERE hours_played >= 34.9) / count(*) AS pct FROM combined""")
GROUP_SIZE = _with(COMBINED, """
SELECT userid, appid, genres, count(*) OVER (PARTITION BY genres) AS genre_rows FROM combined""")
GENRE_COUNTS = _with(COMBINED, "SELECT genres, count(*) AS rows FROM combined GROUP BY genres")
ITEM_VALUE_DENSITY = _with(COMBINED, """
SELECT name, CAST(floor(hours_played / 10.0) AS BIGINT) AS band, count(*) AS rows,
       max(hours_played) AS max_hours
FROM combined GROUP BY name, band""")
RATING_VALUE_DENSITY = _with(COMBINED, """
SELECT user_ratings, CAST(floor(hours_played / 10.0) AS BIGINT) AS band, count(*) AS rows,
       max(hours_played) AS max_hours
FROM combined GROUP BY user_ratings, band""")
ACTIVITY_HISTOGRAM = _with(COMBINED + """,
act AS (SELECT userid, count(*) AS x FROM combined GROUP BY userid),
w AS (SELECT (max(x) - min(x)) / 29.0 AS w FROM act)""", """
SELECT bin, bin * w AS center, count(*) AS users, log10(count(*)) AS log10_users
FROM (SELECT CASE WHEN w = 0 THEN 0 ELSE CAST(ceil(x / w - 0.5) AS BIGINT) END AS bin, w
      FROM act, w)
GROUP BY bin, w""")
DATASET_PROFILE = _with(COMBINED, """
SELECT count(DISTINCT userid) + max(CASE WHEN userid IS NULL THEN 1 ELSE 0 END) AS users,
       count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS items,
       count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS genre_strings,
       count(DISTINCT publisher) + max(CASE WHEN publisher IS NULL THEN 1 ELSE 0 END) AS publishers,
       count(DISTINCT developer) + max(CASE WHEN developer IS NULL THEN 1 ELSE 0 END) AS developers,
       min(hours_played) AS min_hours, max(hours_played) AS max_hours,
       min(year) AS min_year, max(year) AS max_year,
       min(price) AS min_price, max(price) AS max_price
FROM combined""")
TABLE_SHAPE = _with(COMBINED, """
SELECT 'game_catalogue' AS table_name, (SELECT count(*) FROM game_catalogue) AS rows,
       18 AS columns
UNION ALL SELECT 'play_log', (SELECT count(*) FROM play_log), 8
UNION ALL SELECT 'combined', (SELECT count(*) FROM combined), 10""")
TARGET_SUMMARY = _with(COMBINED, """
SELECT min(hours_played) AS min, quantile_cont(hours_played, 0.25) AS q1,
       quantile_cont(hours_played, 0.5) AS median, avg(hours_played) AS mean,
       quantile_cont(hours_played, 0.75) AS q3, max(hours_played) AS max
FROM combined""")

# Profiles of the raw tables --------------------------------------------

BEHAVIOUR_COUNTS = _with(DEDUP, """
SELECT count(*) FILTER (WHERE purchase_play = 'play') AS play_rows,
       count(*) FILTER (WHERE purchase_play = 'purchase') AS purchase_rows,
       count(*) FILTER (WHERE hours = 1.0) AS hours_one_rows,
       count(*) FILTER (WHERE purchase_play IS NULL
                        OR purchase_play NOT IN ('play', 'purchase')) AS other_rows
FROM dedup""")
KEY_FREQUENCIES = """
SELECT name, count(*) AS rows FROM game_catalogue WHERE name IS NOT NULL GROUP BY name"""
DUPLICATE_KEYS = """
SELECT name, count(*) AS rows FROM game_catalogue WHERE name IS NOT NULL
GROUP BY name HAVING count(*) > 1"""
DUPLICATE_KEY_OVERLAP = """
WITH d AS (SELECT name FROM game_catalogue WHERE name IS NOT NULL
           GROUP BY name HAVING count(*) > 1)
SELECT count(*) AS duplicated_names,
       count(*) FILTER (WHERE name IN (SELECT name FROM play_log WHERE name IS NOT NULL))
         AS in_log
FROM d"""
GENRE_TOKENS = """
SELECT appid, CAST(generate_subscripts(string_split(genres, ';'), 1) AS INTEGER) AS position,
       unnest(string_split(genres, ';')) AS token
FROM game_catalogue WHERE genres IS NOT NULL
UNION ALL
SELECT appid, 1, NULL FROM game_catalogue WHERE genres IS NULL"""
TOKEN_VOCABULARY = """
WITH t AS (
  SELECT appid, unnest(string_split(genres, ';')) AS token
  FROM game_catalogue WHERE genres IS NOT NULL
  UNION ALL SELECT appid, NULL FROM game_catalogue WHERE genres IS NULL)
SELECT token, count(DISTINCT appid) AS catalogue_rows FROM t GROUP BY token"""
CATALOGUE_PREVIEW = "SELECT * FROM game_catalogue ORDER BY appid LIMIT 6"
DISTINCT_COUNTS = _with(CLEAN_INTERACTIONS, """
SELECT 'game_catalogue' AS table_name, column_name, distinct_values FROM (
  SELECT 'appid' AS column_name, count(DISTINCT appid) + max(CASE WHEN appid IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM game_catalogue
  UNION ALL SELECT 'name', count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) FROM game_catalogue
  UNION ALL SELECT 'developer', count(DISTINCT developer) + max(CASE WHEN developer IS NULL THEN 1 ELSE 0 END) FROM game_catalogue
  UNION ALL SELECT 'publisher', count(DISTINCT publisher) + max(CASE WHEN publisher IS NULL THEN 1 ELSE 0 END) FROM game_catalogue
  UNION ALL SELECT 'genres', count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) FROM game_catalogue
  UNION ALL SELECT 'steamspy_tags', count(DISTINCT steamspy_tags) + max(CASE WHEN steamspy_tags IS NULL THEN 1 ELSE 0 END) FROM game_catalogue)
UNION ALL
SELECT 'clean_interactions', 'userid', count(DISTINCT userid) FROM clean_interactions
UNION ALL
SELECT 'clean_interactions', 'name', count(DISTINCT name) FROM clean_interactions""")
HEADLINE_COUNTS = _with(COMBINED, """
SELECT format('{:,}', count(DISTINCT userid)) AS users, format('{:,}', count(DISTINCT name)) AS items,
       format('{:,}', count(*)) AS rows
FROM combined""")

DELIVERY_AUDIT = """
WITH per_load AS (
  SELECT file_name, loaded_at, count(*) AS n, count(DISTINCT event_id) AS e
  FROM play_log GROUP BY file_name, loaded_at),
first_load AS (
  SELECT file_name, arg_min(n - e, loaded_at) AS repeated_rows, count(*) AS loads,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM per_load GROUP BY file_name)
SELECT p.file_name, count(*) AS rows, count(DISTINCT p.event_id) AS events,
       any_value(f.loads) AS loads, any_value(f.repeated_rows) AS repeated_rows,
       any_value(f.first_loaded_at) AS first_loaded_at,
       any_value(f.last_loaded_at) AS last_loaded_at
FROM play_log p JOIN first_load f USING (file_name) GROUP BY p.file_name"""

# Every column of the raw tables, as delivered.
MISSING_VALUES = """
SELECT 'game_catalogue' AS table_name, 'appid' AS column_name, count(*) FILTER (WHERE appid IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'release_date' AS column_name, count(*) FILTER (WHERE release_date IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'english' AS column_name, count(*) FILTER (WHERE english IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'developer' AS column_name, count(*) FILTER (WHERE developer IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'publisher' AS column_name, count(*) FILTER (WHERE publisher IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'platforms' AS column_name, count(*) FILTER (WHERE platforms IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'required_age' AS column_name, count(*) FILTER (WHERE required_age IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'categories' AS column_name, count(*) FILTER (WHERE categories IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'genres' AS column_name, count(*) FILTER (WHERE genres IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'steamspy_tags' AS column_name, count(*) FILTER (WHERE steamspy_tags IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'achievements' AS column_name, count(*) FILTER (WHERE achievements IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'positive_ratings' AS column_name, count(*) FILTER (WHERE positive_ratings IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'negative_ratings' AS column_name, count(*) FILTER (WHERE negative_ratings IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'average_playtime' AS column_name, count(*) FILTER (WHERE average_playtime IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'median_playtime' AS column_name, count(*) FILTER (WHERE median_playtime IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'owners' AS column_name, count(*) FILTER (WHERE owners IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'game_catalogue' AS table_name, 'price' AS column_name, count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS nulls FROM game_catalogue
UNION ALL SELECT 'play_log' AS table_name, 'userid' AS column_name, count(*) FILTER (WHERE userid IS NULL) AS nulls FROM play_log
UNION ALL SELECT 'play_log' AS table_name, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL) AS nulls FROM play_log
UNION ALL SELECT 'play_log' AS table_name, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS nulls FROM play_log
UNION ALL SELECT 'play_log' AS table_name, 'purchase_play' AS column_name, count(*) FILTER (WHERE purchase_play IS NULL) AS nulls FROM play_log
UNION ALL SELECT 'play_log' AS table_name, 'hours' AS column_name, count(*) FILTER (WHERE hours IS NULL OR isnan(hours)) AS nulls FROM play_log
UNION ALL SELECT 'play_log' AS table_name, 'dummy' AS column_name, count(*) FILTER (WHERE dummy IS NULL) AS nulls FROM play_log
UNION ALL SELECT 'play_log' AS table_name, 'file_name' AS column_name, count(*) FILTER (WHERE file_name IS NULL) AS nulls FROM play_log
UNION ALL SELECT 'play_log' AS table_name, 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS nulls FROM play_log"""

# Numeric catalogue columns.
TABLE_SUMMARY = """
SELECT 'appid' AS column_name, CAST(min(appid) AS DOUBLE) AS min, quantile_cont(appid, 0.25) AS q1, quantile_cont(appid, 0.5) AS median, CAST(avg(appid) AS DOUBLE) AS mean, quantile_cont(appid, 0.75) AS q3, CAST(max(appid) AS DOUBLE) AS max, count(*) FILTER (WHERE appid IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'english' AS column_name, CAST(min(english) AS DOUBLE) AS min, quantile_cont(english, 0.25) AS q1, quantile_cont(english, 0.5) AS median, CAST(avg(english) AS DOUBLE) AS mean, quantile_cont(english, 0.75) AS q3, CAST(max(english) AS DOUBLE) AS max, count(*) FILTER (WHERE english IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'required_age' AS column_name, CAST(min(required_age) AS DOUBLE) AS min, quantile_cont(required_age, 0.25) AS q1, quantile_cont(required_age, 0.5) AS median, CAST(avg(required_age) AS DOUBLE) AS mean, quantile_cont(required_age, 0.75) AS q3, CAST(max(required_age) AS DOUBLE) AS max, count(*) FILTER (WHERE required_age IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'achievements' AS column_name, CAST(min(achievements) AS DOUBLE) AS min, quantile_cont(achievements, 0.25) AS q1, quantile_cont(achievements, 0.5) AS median, CAST(avg(achievements) AS DOUBLE) AS mean, quantile_cont(achievements, 0.75) AS q3, CAST(max(achievements) AS DOUBLE) AS max, count(*) FILTER (WHERE achievements IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'positive_ratings' AS column_name, CAST(min(positive_ratings) AS DOUBLE) AS min, quantile_cont(positive_ratings, 0.25) AS q1, quantile_cont(positive_ratings, 0.5) AS median, CAST(avg(positive_ratings) AS DOUBLE) AS mean, quantile_cont(positive_ratings, 0.75) AS q3, CAST(max(positive_ratings) AS DOUBLE) AS max, count(*) FILTER (WHERE positive_ratings IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'negative_ratings' AS column_name, CAST(min(negative_ratings) AS DOUBLE) AS min, quantile_cont(negative_ratings, 0.25) AS q1, quantile_cont(negative_ratings, 0.5) AS median, CAST(avg(negative_ratings) AS DOUBLE) AS mean, quantile_cont(negative_ratings, 0.75) AS q3, CAST(max(negative_ratings) AS DOUBLE) AS max, count(*) FILTER (WHERE negative_ratings IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'average_playtime' AS column_name, CAST(min(average_playtime) AS DOUBLE) AS min, quantile_cont(average_playtime, 0.25) AS q1, quantile_cont(average_playtime, 0.5) AS median, CAST(avg(average_playtime) AS DOUBLE) AS mean, quantile_cont(average_playtime, 0.75) AS q3, CAST(max(average_playtime) AS DOUBLE) AS max, count(*) FILTER (WHERE average_playtime IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'median_playtime' AS column_name, CAST(min(median_playtime) AS DOUBLE) AS min, quantile_cont(median_playtime, 0.25) AS q1, quantile_cont(median_playtime, 0.5) AS median, CAST(avg(median_playtime) AS DOUBLE) AS mean, quantile_cont(median_playtime, 0.75) AS q3, CAST(max(median_playtime) AS DOUBLE) AS max, count(*) FILTER (WHERE median_playtime IS NULL) AS nulls FROM game_catalogue
UNION ALL SELECT 'price' AS column_name, CAST(min(price) AS DOUBLE) AS min, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median, CAST(avg(price) AS DOUBLE) AS mean, quantile_cont(price, 0.75) AS q3, CAST(max(price) AS DOUBLE) AS max, count(*) FILTER (WHERE price IS NULL) AS nulls FROM game_catalogue"""


GENRE_TOKEN_ENGAGEMENT = _with(COMBINED + """,
tok AS (
  SELECT userid, hours_played, unnest(list_distinct(string_split(genres, ';'))) AS token
  FROM combined WHERE genres IS NOT NULL
  UNION ALL SELECT userid, hours_played, NULL FROM combined WHERE genres IS NULL)""", """
SELECT token, count(*) AS rows, count(DISTINCT userid) AS users,
       CAST(sum(CAST(round(hours_played * 1000000) AS BIGINT)) AS DOUBLE) / 1000000.0
         AS total_hours,
       CAST(sum(CAST(round(hours_played * 1000000) AS BIGINT)) AS DOUBLE) / 1000000.0
         / count(*) AS mean_hours
FROM tok GROUP BY token""")

# Query name to the SQL that states its result.
BY_QUERY = {
    "dedupe_play_log": DEDUPE_PLAY_LOG,
    "delivery_audit": DELIVERY_AUDIT,
    "clean_catalogue": CLEAN_CATALOGUE,
    "clean_interactions": CLEAN_INTERACTIONS_TOTALS,
    "combine": COMBINE,
    "train_test_validation_split": TRAIN_TEST_VALIDATION_SPLIT,
    "stratified_holdout": STRATIFIED_HOLDOUT,
    "warm_start_filter": WARM_START_FILTER,
    "split_summary": SPLIT_SUMMARY,
    "global_mean": GLOBAL_MEAN,
    "model_mean": MODEL_MEAN,
    "model_item": MODEL_ITEM,
    "model_item_user": MODEL_ITEM_USER,
    "model_genre": MODEL_GENRE,
    "model_rating": MODEL_RATING,
    "model_price": MODEL_PRICE,
    "model_user": MODEL_USER,
    "model_user_item": MODEL_USER_ITEM,
    "lambda_sweep": LAMBDA_SWEEP,
    "best_lambda": BEST_LAMBDA,
    "model_regularised": MODEL_REGULARISED,
    "final_validation": FINAL_VALIDATION,
    "lambda_curves": LAMBDA_CURVES,
    "predict_hours": PREDICT_HOURS,
    "regularised_effects": REGULARISED_EFFECTS,
    "cold_start_scoring": COLD_START_SCORING,
    "item_effects": ITEM_EFFECTS,
    "item_totals": ITEM_TOTALS,
    "top_items": TOP_ITEMS,
    "user_activity": USER_ACTIVITY,
    "top_users": TOP_USERS,
    "value_shares": VALUE_SHARES,
    "top_values": TOP_VALUES,
    "tail_distribution": TAIL_DISTRIBUTION,
    "tail_share": TAIL_SHARE,
    "group_size": GROUP_SIZE,
    "genre_counts": GENRE_COUNTS,
    "item_value_density": ITEM_VALUE_DENSITY,
    "rating_value_density": RATING_VALUE_DENSITY,
    "activity_histogram": ACTIVITY_HISTOGRAM,
    "dataset_profile": DATASET_PROFILE,
    "table_shape": TABLE_SHAPE,
    "target_summary": TARGET_SUMMARY,
    "behaviour_counts": BEHAVIOUR_COUNTS,
    "key_frequencies": KEY_FREQUENCIES,
    "duplicate_keys": DUPLICATE_KEYS,
    "duplicate_key_overlap": DUPLICATE_KEY_OVERLAP,
    "genre_tokens": GENRE_TOKENS,
    "token_vocabulary": TOKEN_VOCABULARY,
    "catalogue_preview": CATALOGUE_PREVIEW,
    "distinct_counts": DISTINCT_COUNTS,
    "headline_counts": HEADLINE_COUNTS,
    "missing_values": MISSING_VALUES,
    "table_summary": TABLE_SUMMARY,
    "genre_token_engagement": GENRE_TOKEN_ENGAGEMENT,
}
