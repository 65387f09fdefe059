"""DuckDB SQL stating what the intake, diary and review jobs return, used as test oracles."""

from __future__ import annotations

from platewise.plans.meal_tables_sql import CATALOG, PRELUDE

INTAKE_STRENGTH_SQL = PRELUDE + """,
days AS (
  SELECT date, user_id, total_calories, row_number() OVER h AS n, total_calories - lag(total_calories) OVER h AS step
  FROM user_daily WHERE date IS NOT NULL WINDOW h AS (PARTITION BY user_id ORDER BY date)
),
pairs AS (
  SELECT a.date, a.user_id, w.w, b.total_calories, CASE WHEN abs(b.step) > 0.001 THEN b.step ELSE 0 END AS step
  FROM days a, (VALUES (5), (10), (20), (50)) w(w), days b
  WHERE a.user_id = b.user_id AND a.n >= w.w AND b.n > a.n - w.w AND b.n <= a.n
),
found AS (
  SELECT date, user_id, CAST(w AS INTEGER) AS "window", quantile_cont(total_calories, 0.25) AS q1, quantile_cont(total_calories, 0.5) AS median,
    quantile_cont(total_calories, 0.75) AS q3, sum(greatest(step, 0)) / w AS gain, sum(greatest(-step, 0)) / w AS loss
  FROM pairs GROUP BY date, user_id, w
)
SELECT *, 100 * gain / nullif(gain + loss, 0) AS strength FROM found"""

PEER_COMPARISON_SQL = PRELUDE + """,
act AS (
  SELECT k.user_id, upper(trim(any_value(d.sex))) AS sex, count(DISTINCT date) AS days, sum(total_calories) AS calories,
    sum(total_lipids) AS lipids, sum(total_carbs) AS carbs, sum(total_protein) AS protein
  FROM kept k JOIN diners d USING (user_id) WHERE date IS NOT NULL GROUP BY k.user_id
),
cut AS (SELECT quantile_cont(days, 0.25) AS a, quantile_cont(days, 0.5) AS b, quantile_cont(days, 0.75) AS c FROM act),
long AS (
  SELECT user_id, sex, CASE WHEN days <= a THEN 1 WHEN days <= b THEN 2 WHEN days <= c THEN 3 ELSE 4 END AS quarter,
    unnest(['calories', 'lipids', 'carbs', 'protein']) AS nutrient, unnest([calories, lipids, carbs, protein]) / days AS daily
  FROM act, cut
),
found AS (
  SELECT x.user_id, x.nutrient, any_value(x.sex) AS sex, any_value(x.quarter) AS quarter, count(y.user_id) AS peers, any_value(x.daily) AS daily,
    avg(y.daily) AS peer_daily
  FROM long x LEFT JOIN long y ON x.user_id <> y.user_id AND x.sex IS NOT DISTINCT FROM y.sex AND x.quarter = y.quarter AND x.nutrient = y.nutrient
  GROUP BY x.user_id, x.nutrient
)
SELECT *, CASE WHEN abs(peer_daily) > 0.001 THEN daily / peer_daily END AS ratio FROM found"""

INTAKE_LEVELS_SQL = PRELUDE + """,
typed_kept AS (SELECT k.*, f.food_type, strftime(date, '%Y-%m') AS month FROM kept k LEFT JOIN food_catalog f ON k.food_id = f.food_id)
SELECT CASE grouping(food_type, month) WHEN 0 THEN 'type_month' WHEN 1 THEN 'type' WHEN 2 THEN 'month' ELSE 'all' END AS level, food_type, month,
  count(*) AS lines, count(DISTINCT user_id) AS diners, sum(total_calories) AS total_calories, sum(total_lipids) AS total_lipids,
  sum(total_carbs) AS total_carbs, sum(total_protein) AS total_protein, quantile_cont(total_calories, 0.25) AS calories_q1,
  quantile_cont(total_calories, 0.5) AS calories_median, quantile_cont(total_calories, 0.75) AS calories_q3
FROM typed_kept GROUP BY CUBE (food_type, month)"""

SORTED_DIARIES_SQL = PRELUDE + """
SELECT row_number() OVER (ORDER BY user_id NULLS LAST, date NULLS LAST, time NULLS LAST, meal_record_id) AS position,
  user_id, date, time, food_name, quantity FROM combined"""

DETECTION_CURVE_SQL = "WITH" + CATALOG + r""",
lines AS (
  SELECT row_number() OVER () AS line, r.*, try_strptime(r.date, '%Y-%m-%d') AS day, c.* EXCLUDE (food_id)
  FROM reviewed_lines r JOIN cat c ON r.food_id = c.food_id
  WHERE regexp_full_match(r.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(r.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND trim(r.verdict) <> '' AND quantity <= 100 AND calories BETWEEN 0 AND 5000 AND lipids IS NOT NULL AND carbs IS NOT NULL AND protein IS NOT NULL
),
m AS (
  SELECT lower(trim(verdict)) <> 'normal' AS bad, unnest([calories * quantity, lipids * quantity, carbs * quantity, protein * quantity,
    CAST(substr(time, 1, 2) AS DOUBLE), isodow(day) - 1.0]) AS x, unnest(range(6)) AS f, line FROM lines WHERE day IS NOT NULL
),
st AS (SELECT f, avg(x) AS mean, stddev_pop(x) AS std FROM m GROUP BY f),
s AS (SELECT line, any_value(bad) AS bad, round(-max(CASE WHEN std > 0 THEN abs(x - mean) / std ELSE 0 END), 6) AS t FROM m JOIN st USING (f) GROUP BY line),
g AS (SELECT t, count(*) AS n, count_if(bad) AS h FROM s GROUP BY t),
c AS (SELECT t, n, h, sum(n) OVER w AS flagged, sum(h) OVER w AS hits, sum(n) OVER () AS lines, sum(h) OVER () AS bad FROM g WINDOW w AS (ORDER BY t)),
r AS (SELECT *, hits / nullif(bad, 0) AS recall, (flagged - hits) / nullif(lines - bad, 0) AS alarm FROM c),
a AS (SELECT *, (alarm - coalesce(lag(alarm) OVER w, 0)) * (recall + coalesce(lag(recall) OVER w, 0)) / 2 AS strip FROM r WINDOW w AS (ORDER BY t))
SELECT t AS threshold, CAST(flagged AS BIGINT) AS flagged, CAST(hits AS BIGINT) AS true_flagged, hits / flagged AS precision, recall,
  2 * hits / (flagged + bad) AS f1, alarm AS false_alarm_rate, sum(strip) OVER (ORDER BY t) AS roc_area FROM a"""


DINER_DAY_VERSIONS_SQL = PRELUDE + """,
arr AS (
  SELECT strftime(t.landed_at, '%Y-%m') AS month, t.date, t.user_id, c.calories * t.quantity AS x FROM typed t JOIN cat c ON t.food_id = c.food_id
  WHERE t.date IS NOT NULL AND quantity <= 100 AND calories BETWEEN 0 AND 5000 AND lipids IS NOT NULL AND carbs IS NOT NULL AND protein IS NOT NULL
),
firsts AS (SELECT date, user_id, min(month) AS month FROM arr GROUP BY date, user_id),
per AS (
  SELECT a.month, count(DISTINCT a.user_id) AS diners_written, count(DISTINCT CASE WHEN f.month = a.month THEN (a.date, a.user_id) END) AS days_added,
    count(DISTINCT CASE WHEN f.month < a.month THEN (a.date, a.user_id) END) AS days_changed, sum(x) AS x
  FROM arr a JOIN firsts f ON a.date = f.date AND a.user_id = f.user_id GROUP BY a.month
)
SELECT month, diners_written, days_added, days_changed, CAST(sum(days_added) OVER w AS BIGINT) AS days, sum(x) OVER w AS total_calories
FROM per WINDOW w AS (ORDER BY month)"""
