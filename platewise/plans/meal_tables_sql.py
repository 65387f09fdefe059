"""DuckDB SQL stating what the meal-table jobs return, used as test oracles.

Each constant is a full query over views named like the service's tables
(``meal_lines``, ``food_catalog``, ``food_types``, ``diners``).
"""

from __future__ import annotations


def _catalog_number(x: str) -> str:
    """SQL for reading a catalog nutrient text (see functions.columns.catalog_number)."""
    t = f"trim({x})"
    dots = f"(length({t}) - length(replace({t}, '.', '')))"
    unit = f"left({t}, length({t}) // {dots})"
    repeated = (
        f"({dots} >= 2 AND length({t}) % {dots} = 0 "
        f"AND regexp_full_match({unit}, '[0-9]+\\.[0-9]+') AND repeat({unit}, {dots}::BIGINT) = {t})"
    )
    s = f"replace({t}, ',', '.')"
    first_only = f"(CASE WHEN strpos({s}, '.') > 0 THEN left({s}, strpos({s}, '.')) || replace(substr({s}, strpos({s}, '.') + 1), '.', '') ELSE {s} END)"
    plain = f"(CASE WHEN regexp_full_match({first_only}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({first_only} AS DOUBLE) END)"
    return (
        f"(CASE WHEN {t} IS NULL OR {t} = '' OR {t} = 'N/A' THEN NULL "
        f"WHEN starts_with({t}, '<') THEN 0.0 "
        f"WHEN {repeated} THEN TRY_CAST({unit} AS DOUBLE) "
        f"ELSE {plain} END)"
    )


TYPED_LINES = r"""
typed AS (
  SELECT user_id, meal_id,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN time END AS time,
    food_id, quantity, source_file, landed_at
  FROM meal_lines
)"""

CATALOG = f"""
cat AS (
  SELECT food_id, food_name,
    {_catalog_number('calories')} AS calories,
    {_catalog_number('lipids')} AS lipids,
    {_catalog_number('carbs')} AS carbs,
    {_catalog_number('protein')} AS protein
  FROM food_catalog
)"""

COMBINED = r"""
combined AS (
  SELECT row_number() OVER (ORDER BY t.date ASC NULLS LAST, t.time ASC NULLS LAST, t.user_id ASC NULLS LAST,
           t.meal_id ASC NULLS LAST, t.food_id ASC NULLS LAST, t.quantity ASC NULLS LAST,
           t.source_file ASC NULLS LAST, t.landed_at ASC NULLS LAST) AS meal_record_id,
    t.user_id, t.meal_id, t.date, t.time, t.food_id, t.quantity, c.food_name,
    c.calories, c.lipids, c.carbs, c.protein,
    c.calories * t.quantity AS total_calories, c.lipids * t.quantity AS total_lipids,
    c.carbs * t.quantity AS total_carbs, c.protein * t.quantity AS total_protein
  FROM typed t LEFT JOIN cat c ON t.food_id = c.food_id
),
judged AS (
  SELECT *, CASE
      WHEN food_id IS NULL OR quantity IS NULL OR calories IS NULL OR lipids IS NULL OR carbs IS NULL OR protein IS NULL THEN 'incomplete'
      WHEN calories < 0 THEN 'negative'
      WHEN calories > 5000 OR quantity > 100 THEN 'high' END AS reject_reason
  FROM combined
),
kept AS (
  SELECT * EXCLUDE (reject_reason), 'Normal' AS quantity_status FROM judged WHERE reject_reason IS NULL
),
types AS (
  SELECT food_name, min(food_type) AS food_type FROM food_types GROUP BY food_name
),
kept_typed AS (
  SELECT k.*, ty.food_type FROM kept k LEFT JOIN types ty ON k.food_name = ty.food_name
),
user_daily AS (
  SELECT date, user_id, sum(total_calories) AS total_calories, sum(total_lipids) AS total_lipids,
         sum(total_carbs) AS total_carbs, sum(total_protein) AS total_protein
  FROM kept GROUP BY date, user_id
),
daily AS (
  SELECT date, sum(total_calories) / count(DISTINCT user_id) AS total_calories,
         sum(total_lipids) / count(DISTINCT user_id) AS total_lipids,
         sum(total_carbs) / count(DISTINCT user_id) AS total_carbs,
         sum(total_protein) / count(DISTINCT user_id) AS total_protein,
         count(DISTINCT user_id) AS distinct_user_count
  FROM kept GROUP BY date
),
weekday_roll AS (
  SELECT date, dayname(date) AS weekday, total_calories, total_lipids, total_carbs, total_protein, distinct_user_count,
    CAST(row_number() OVER w AS INTEGER) AS rank,
    avg(total_calories) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_avg_total_calories,
    avg(total_lipids) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_avg_total_lipids,
    avg(total_carbs) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_avg_total_carbs,
    avg(total_protein) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_avg_total_protein
  FROM daily WHERE date IS NOT NULL
  WINDOW w AS (PARTITION BY dayname(date) ORDER BY date)
),
user_roll AS (
  SELECT date, user_id, total_calories, total_lipids, total_carbs, total_protein,
    CAST(row_number() OVER w AS INTEGER) AS rank,
    avg(total_calories) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_avg_total_calories,
    avg(total_lipids) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_avg_total_lipids,
    avg(total_carbs) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_avg_total_carbs,
    avg(total_protein) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_avg_total_protein
  FROM user_daily WHERE date IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY date)
),
user_change AS (
  SELECT *,
    (total_calories - rolling_avg_total_calories) / NULLIF(rolling_avg_total_calories, 0) * 100 AS percentage_change_total_calories,
    (total_lipids - rolling_avg_total_lipids) / NULLIF(rolling_avg_total_lipids, 0) * 100 AS percentage_change_total_lipids,
    (total_carbs - rolling_avg_total_carbs) / NULLIF(rolling_avg_total_carbs, 0) * 100 AS percentage_change_total_carbs,
    (total_protein - rolling_avg_total_protein) / NULLIF(rolling_avg_total_protein, 0) * 100 AS percentage_change_total_protein
  FROM user_roll
)"""

PRELUDE = "WITH" + TYPED_LINES + "," + CATALOG + "," + COMBINED + "\n"

COMBINE_MEALS_SQL = PRELUDE + """
SELECT meal_record_id, user_id, meal_id, date, time, food_id, quantity, food_name, calories, lipids, carbs, protein,
       total_calories, total_lipids, total_carbs, total_protein FROM combined"""

CLEAN_MEALS_SQL = PRELUDE + "SELECT * FROM kept"

VALIDATE_MEALS_SQL = PRELUDE + """
SELECT count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT user_id) AS distinct_users, count(DISTINCT meal_id) AS distinct_meal_ids,
       bool_or(calories IS NULL) AS calories_has_null, bool_or(quantity IS NULL) AS quantity_has_null
FROM combined"""

DAILY_PER_USER_MEAN_SQL = PRELUDE + "SELECT * FROM daily"

USER_DAILY_TOTALS_SQL = PRELUDE + "SELECT * FROM user_daily"

DAILY_FOOD_MEAN_SQL = PRELUDE + """
SELECT date, food_name, avg(total_calories) AS total_calories, avg(total_lipids) AS total_lipids,
       avg(total_carbs) AS total_carbs, avg(total_protein) AS total_protein
FROM kept GROUP BY date, food_name"""

USER_TYPE_TOTALS_SQL = PRELUDE + """
SELECT user_id, food_type, sum(total_calories) AS total_calories, sum(total_lipids) AS total_lipids,
       sum(total_carbs) AS total_carbs, sum(total_protein) AS total_protein, count(food_name) AS food_count,
       sum(total_calories) / NULLIF(count(food_name), 0) AS avg_calories_per_type,
       sum(total_lipids) / NULLIF(count(food_name), 0) AS avg_lipids_per_type,
       sum(total_carbs) / NULLIF(count(food_name), 0) AS avg_carbs_per_type,
       sum(total_protein) / NULLIF(count(food_name), 0) AS avg_protein_per_type
FROM kept_typed GROUP BY user_id, food_type"""

USER_FOOD_TOTALS_SQL = PRELUDE + """
SELECT user_id, food_name, count(*) AS lines, sum(total_calories) AS total_calories, sum(total_lipids) AS total_lipids,
       sum(total_carbs) AS total_carbs, sum(total_protein) AS total_protein
FROM kept GROUP BY user_id, food_name"""

MEAL_SLOT_FEATURES_SQL = PRELUDE + """
SELECT meal_id, avg(total_calories) AS total_calories, avg(total_protein) AS total_protein,
       avg(total_lipids) AS total_lipids, avg(total_carbs) AS total_carbs,
       string_agg(DISTINCT food_name, ', ' ORDER BY food_name) AS foods
FROM kept GROUP BY meal_id"""

BUCKET_FEATURES_SQL = PRELUDE + """
SELECT time_bucket(INTERVAL 5 MINUTE, date + CAST(time AS TIME)) AS bucket,
       count(*) AS lines, count(DISTINCT user_id) AS distinct_users, count(DISTINCT food_id) AS distinct_foods,
       sum(total_calories) AS total_calories, sum(total_calories) / NULLIF(count(DISTINCT user_id), 0) AS calories_per_user
FROM kept WHERE date IS NOT NULL AND time IS NOT NULL GROUP BY 1"""

WEEKDAY_ROLLING_SQL = PRELUDE + "SELECT * FROM weekday_roll"

USER_ROLLING_SQL = PRELUDE + "SELECT * FROM user_roll"

TYPE_SHARE_SQL = PRELUDE + """,
ut AS (
  SELECT user_id, food_type, sum(total_calories) AS total_calories, sum(total_lipids) AS total_lipids,
         sum(total_carbs) AS total_carbs, sum(total_protein) AS total_protein
  FROM kept_typed GROUP BY user_id, food_type
)
SELECT *,
  total_calories / NULLIF(sum(total_calories) OVER (PARTITION BY user_id), 0) AS proportion_total_calories,
  total_lipids / NULLIF(sum(total_lipids) OVER (PARTITION BY user_id), 0) AS proportion_total_lipids,
  total_carbs / NULLIF(sum(total_carbs) OVER (PARTITION BY user_id), 0) AS proportion_total_carbs,
  total_protein / NULLIF(sum(total_protein) OVER (PARTITION BY user_id), 0) AS proportion_total_protein
FROM ut"""

DAILY_PCT_CHANGE_SQL = PRELUDE + """
SELECT *,
  (total_calories - rolling_avg_total_calories) / NULLIF(rolling_avg_total_calories, 0) * 100 AS percentage_change_total_calories,
  (total_lipids - rolling_avg_total_lipids) / NULLIF(rolling_avg_total_lipids, 0) * 100 AS percentage_change_total_lipids,
  (total_carbs - rolling_avg_total_carbs) / NULLIF(rolling_avg_total_carbs, 0) * 100 AS percentage_change_total_carbs,
  (total_protein - rolling_avg_total_protein) / NULLIF(rolling_avg_total_protein, 0) * 100 AS percentage_change_total_protein
FROM weekday_roll"""

USER_PCT_CHANGE_SQL = PRELUDE + "SELECT * FROM user_change"

USER_WEEKDAY_ROLLING_SQL = PRELUDE + """,
r AS (
  SELECT date, user_id, dayname(date) AS weekday, total_calories, total_lipids, total_carbs, total_protein,
    CAST(row_number() OVER w AS INTEGER) AS rank,
    avg(total_calories) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_avg_total_calories,
    avg(total_lipids) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_avg_total_lipids,
    avg(total_carbs) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_avg_total_carbs,
    avg(total_protein) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_avg_total_protein
  FROM user_daily WHERE date IS NOT NULL
  WINDOW w AS (PARTITION BY user_id, dayname(date) ORDER BY date)
)
SELECT *, (total_calories - rolling_avg_total_calories) / NULLIF(rolling_avg_total_calories, 0) * 100
          AS percentage_change_total_calories FROM r"""

DEVIATION_ALERTS_SQL = PRELUDE + """,
long AS (
  SELECT date, user_id, 'calories' AS nutrient, total_calories AS total, rolling_avg_total_calories AS rolling_avg, percentage_change_total_calories AS percentage_change FROM user_change
  UNION ALL SELECT date, user_id, 'lipids', total_lipids, rolling_avg_total_lipids, percentage_change_total_lipids FROM user_change
  UNION ALL SELECT date, user_id, 'carbs', total_carbs, rolling_avg_total_carbs, percentage_change_total_carbs FROM user_change
  UNION ALL SELECT date, user_id, 'protein', total_protein, rolling_avg_total_protein, percentage_change_total_protein FROM user_change
)
SELECT *, CASE WHEN percentage_change > 0 THEN 'up' ELSE 'down' END AS direction
FROM long WHERE percentage_change > 20 OR percentage_change < -20"""

ROLLING_FEATURES_SQL = PRELUDE + """
SELECT date, user_id, total_calories,
  count(total_calories) OVER f AS roll_count, sum(total_calories) OVER f AS roll_sum,
  avg(total_calories) OVER f AS roll_mean, stddev_samp(total_calories) OVER f AS roll_std,
  min(total_calories) OVER f AS roll_min, max(total_calories) OVER f AS roll_max,
  total_calories / NULLIF(lag(total_calories) OVER w, 0) - 1 AS prev_change,
  total_calories - lag(total_calories, 7) OVER w AS momentum
FROM user_daily WHERE date IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY date),
       f AS (PARTITION BY user_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

BASELINE_DEVIATION_SQL = PRELUDE + """
SELECT k.meal_record_id, k.date,
  (k.total_calories - r.rolling_avg_total_calories) / NULLIF(r.rolling_avg_total_calories, 0) AS deviation_calories,
  (k.total_lipids - r.rolling_avg_total_lipids) / NULLIF(r.rolling_avg_total_lipids, 0) AS deviation_lipids,
  (k.total_carbs - r.rolling_avg_total_carbs) / NULLIF(r.rolling_avg_total_carbs, 0) AS deviation_carbs,
  (k.total_protein - r.rolling_avg_total_protein) / NULLIF(r.rolling_avg_total_protein, 0) AS deviation_protein
FROM kept k LEFT JOIN weekday_roll r ON k.date = r.date"""

NULLS_BY_USER_SQL = PRELUDE + """
SELECT user_id, count(*) FILTER (WHERE date IS NULL) AS null_date, count(*) FILTER (WHERE time IS NULL) AS null_time,
  count(*) FILTER (WHERE food_id IS NULL) AS null_food_id, count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
  count(*) FILTER (WHERE calories IS NULL) AS null_calories, count(*) FILTER (WHERE lipids IS NULL) AS null_lipids,
  count(*) FILTER (WHERE carbs IS NULL) AS null_carbs, count(*) FILTER (WHERE protein IS NULL) AS null_protein
FROM combined GROUP BY user_id"""

OUTLIERS_BY_USER_SQL = PRELUDE + """
SELECT user_id, count(*) AS lines, count(*) FILTER (WHERE reject_reason = 'high') AS high_count
FROM judged WHERE reject_reason IS NULL OR reject_reason = 'high' GROUP BY user_id"""

CLEANING_COUNTS_SQL = PRELUDE + """,
o AS (SELECT coalesce(reject_reason, 'kept') AS outcome FROM judged),
names AS (SELECT * FROM (VALUES ('incomplete'), ('negative'), ('high'), ('kept')) v(outcome))
SELECT n.outcome, (SELECT count(*) FROM o WHERE o.outcome = n.outcome) AS rows FROM names n
UNION ALL SELECT 'total', (SELECT count(*) FROM judged)"""

PREVIEW_USERS_SQL = PRELUDE + """
SELECT user_id, count(*) AS lines FROM kept GROUP BY user_id ORDER BY user_id LIMIT 10"""

USERS_WITHOUT_LABEL_SQL = "SELECT user_id, name, sex FROM diners"

DESCRIBE_MEASURES_SQL = PRELUDE + """,
long AS (
  SELECT 'quantity' AS measure, quantity AS v FROM kept
  UNION ALL SELECT 'total_calories', total_calories FROM kept
  UNION ALL SELECT 'total_lipids', total_lipids FROM kept
  UNION ALL SELECT 'total_carbs', total_carbs FROM kept
  UNION ALL SELECT 'total_protein', total_protein FROM kept
)
SELECT measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY measure"""

MEDIAN_IMPUTE_SQL = PRELUDE + """
SELECT meal_record_id,
  coalesce(total_calories, (SELECT quantile_cont(total_calories, 0.5) FROM combined)) AS total_calories,
  coalesce(total_lipids, (SELECT quantile_cont(total_lipids, 0.5) FROM combined)) AS total_lipids,
  coalesce(total_carbs, (SELECT quantile_cont(total_carbs, 0.5) FROM combined)) AS total_carbs,
  coalesce(total_protein, (SELECT quantile_cont(total_protein, 0.5) FROM combined)) AS total_protein
FROM combined"""


def _corr_sql() -> str:
    names = ["total_calories", "total_lipids", "total_carbs", "total_protein"]
    parts = []
    for a in names:
        for b in names:
            if a == b:
                expr = f"CASE WHEN stddev_samp({a}) <> 0 THEN 1.0 END"
            else:
                expr = f"covar_samp({a}, {b}) / NULLIF(stddev_samp({a}) * stddev_samp({b}), 0)"
            parts.append(f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, {expr} AS correlation FROM kept")
    return "\nUNION ALL ".join(parts)


NUTRIENT_DISTRIBUTIONS_SQL = PRELUDE + _corr_sql()

MACRO_ENERGY_SHARES_SQL = PRELUDE + """
SELECT meal_record_id,
  9 * total_lipids / NULLIF(total_calories, 0) AS energy_share_lipids,
  4 * total_carbs / NULLIF(total_calories, 0) AS energy_share_carbs,
  4 * total_protein / NULLIF(total_calories, 0) AS energy_share_protein,
  total_lipids / NULLIF(total_lipids + total_carbs + total_protein, 0) AS mass_share_lipids,
  total_carbs / NULLIF(total_lipids + total_carbs + total_protein, 0) AS mass_share_carbs,
  total_protein / NULLIF(total_lipids + total_carbs + total_protein, 0) AS mass_share_protein
FROM kept"""

MEAL_CALENDAR_PARTS_SQL = PRELUDE + """
SELECT meal_record_id, dayname(date) AS weekday, CAST(isodow(date) - 1 AS INTEGER) AS weekday_index,
       CAST(substr(time, 1, 2) AS INTEGER) AS hour
FROM kept"""

ATTACH_TYPE_BY_NAME_SQL = PRELUDE + "SELECT meal_record_id, food_name, food_type FROM kept_typed"

ATTACH_TYPE_BY_ID_SQL = PRELUDE + """
SELECT k.meal_record_id, k.food_id, c.food_type FROM kept k LEFT JOIN food_catalog c ON k.food_id = c.food_id"""

_REFRESH_COUNTS = [
    ("combine_meals", "combined"), ("clean_meals", "kept"), ("reject_log", "judged WHERE reject_reason IS NOT NULL"),
    ("daily_per_user_mean", "daily"), ("user_daily_totals", "user_daily"),
    ("daily_food_mean", "(SELECT DISTINCT date, food_name FROM kept)"),
    ("user_type_totals", "(SELECT DISTINCT user_id, food_type FROM kept_typed)"),
    ("weekday_rolling", "weekday_roll"), ("user_rolling", "user_roll"),
    ("type_share", "(SELECT DISTINCT user_id, food_type FROM kept_typed)"),
    ("daily_pct_change", "weekday_roll"), ("user_pct_change", "user_roll"),
]

MONTHLY_REFRESH_SQL = PRELUDE + "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {src}) AS row_count" for name, src in _REFRESH_COUNTS
)

PARTITIONED_PUBLISH_SQL = PRELUDE + """
SELECT meal_record_id, user_id, date, 'calories' AS nutrient, total_calories AS value FROM kept
UNION ALL SELECT meal_record_id, user_id, date, 'lipids', total_lipids FROM kept
UNION ALL SELECT meal_record_id, user_id, date, 'carbs', total_carbs FROM kept
UNION ALL SELECT meal_record_id, user_id, date, 'protein', total_protein FROM kept"""

# Kept lines with their arrival time, without record ids.
KEPT_LANDED = "WITH" + TYPED_LINES + "," + CATALOG + """,
arrived AS (
  SELECT t.*, c.calories * t.quantity AS total_calories, c.lipids * t.quantity AS total_lipids,
    c.carbs * t.quantity AS total_carbs, c.protein * t.quantity AS total_protein
  FROM typed t JOIN cat c USING (food_id)
  WHERE t.quantity <= 100 AND c.calories BETWEEN 0 AND 5000 AND c.lipids IS NOT NULL AND c.carbs IS NOT NULL AND c.protein IS NOT NULL
)"""

RESTATED_DAYS_SQL = KEPT_LANDED + """
SELECT date, user_id, count(*) FILTER (late) AS late_lines,
  sum(total_calories) FILTER (NOT late) AS published_total_calories, sum(total_lipids) FILTER (NOT late) AS published_total_lipids,
  sum(total_carbs) FILTER (NOT late) AS published_total_carbs, sum(total_protein) FILTER (NOT late) AS published_total_protein,
  sum(total_calories) AS total_calories, sum(total_lipids) AS total_lipids, sum(total_carbs) AS total_carbs, sum(total_protein) AS total_protein
FROM (SELECT *, landed_at >= '2024-07-05 00:00:00' AS late FROM arrived WHERE date <= DATE '2024-06-30')
GROUP BY date, user_id HAVING count(*) FILTER (late) > 0"""

FOOD_PAIRS_SQL = KEPT_LANDED + """,
eaten AS (SELECT DISTINCT user_id, date, meal_id, food_id FROM arrived WHERE date IS NOT NULL),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT user_id, date, meal_id FROM eaten)),
single AS (SELECT food_id, count(*) AS n FROM eaten GROUP BY food_id),
pair AS (
  SELECT a.food_id AS food_a, b.food_id AS food_b, count(*) AS meals
  FROM eaten a JOIN eaten b USING (user_id, date, meal_id) WHERE a.food_id < b.food_id GROUP BY ALL
)
SELECT food_a, food_b, meals, meals / n.n AS support, meals * n.n / (sa.n * sb.n) AS lift
FROM pair JOIN single sa ON sa.food_id = food_a JOIN single sb ON sb.food_id = food_b CROSS JOIN n"""
