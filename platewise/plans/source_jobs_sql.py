"""DuckDB SQL stating what the source jobs return, used as test oracles."""

from __future__ import annotations

from platewise.plans.meal_tables_sql import CATALOG, COMBINED, PRELUDE, _catalog_number

_STRICT_DATE = "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"
_STRICT_TIME = "CASE WHEN regexp_full_match({x}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN {x} END"

PAYLOAD_LINES = """
pk AS (
  SELECT payload_id,
    TRY_CAST(json_extract(body, '$.user_id') AS DOUBLE[]) AS u, TRY_CAST(json_extract(body, '$.meal_id') AS DOUBLE[]) AS m,
    TRY_CAST(json_extract(body, '$.heure_repas') AS VARCHAR[]) AS h, TRY_CAST(json_extract(body, '$.aliment_id') AS DOUBLE[]) AS a,
    TRY_CAST(json_extract(body, '$.quantity') AS DOUBLE[]) AS q
  FROM meal_payloads WHERE json_valid(body)
),
pok AS (
  SELECT * FROM pk WHERE u IS NOT NULL AND m IS NOT NULL AND h IS NOT NULL AND a IS NOT NULL AND q IS NOT NULL
    AND len(u) = len(m) AND len(u) = len(h) AND len(u) = len(a) AND len(u) = len(q)
),
pidx AS (SELECT *, unnest(range(len(u))) AS i FROM pok),
praw AS (
  SELECT payload_id, CAST(i AS INTEGER) AS position, CAST(u[i + 1] AS BIGINT) AS user_id, CAST(m[i + 1] AS BIGINT) AS meal_id,
    CASE WHEN strpos(h[i + 1], ' ') > 0 THEN left(h[i + 1], strpos(h[i + 1], ' ') - 1) ELSE h[i + 1] END AS dtext,
    CASE WHEN strpos(h[i + 1], ' ') > 0 THEN substr(h[i + 1], strpos(h[i + 1], ' ') + 1) END AS ttext,
    CAST(a[i + 1] AS BIGINT) AS food_id, q[i + 1] AS quantity
  FROM pidx
),
plines AS (
  SELECT payload_id, position, user_id, meal_id, """ + _STRICT_DATE.format(x="dtext") + """ AS date,
    """ + _STRICT_TIME.format(x="ttext") + """ AS time, food_id, quantity
  FROM praw
)"""

PAYLOAD_EXTRACT_SQL = "WITH " + PAYLOAD_LINES + "\nSELECT * FROM plines"

ENGINE_RECONCILE_SQL = PRELUDE + "," + PAYLOAD_LINES + """,
pj AS (
  SELECT p.date, p.user_id, p.food_id, p.quantity, c.calories, c.lipids, c.carbs, c.protein,
    c.calories * p.quantity AS total_calories, c.lipids * p.quantity AS total_lipids,
    c.carbs * p.quantity AS total_carbs, c.protein * p.quantity AS total_protein
  FROM plines p LEFT JOIN cat c ON p.food_id = c.food_id
),
pkept AS (
  SELECT * FROM pj WHERE NOT (food_id IS NULL OR quantity IS NULL OR calories IS NULL OR lipids IS NULL OR carbs IS NULL OR protein IS NULL)
    AND NOT calories < 0 AND NOT (calories > 5000 OR quantity > 100)
),
rt AS (
  SELECT date, user_id, sum(total_calories) AS total_calories, sum(total_lipids) AS total_lipids,
    sum(total_carbs) AS total_carbs, sum(total_protein) AS total_protein FROM pkept GROUP BY date, user_id
),
j AS (
  SELECT CASE WHEN l.user_id IS NOT NULL THEN l.date ELSE r.date END AS date,
    coalesce(l.user_id, r.user_id) AS user_id,
    CASE WHEN l.user_id IS NOT NULL AND r.user_id IS NOT NULL THEN 'both' WHEN l.user_id IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS side,
    l.total_calories AS left_total_calories, r.total_calories AS right_total_calories,
    l.total_lipids AS left_total_lipids, r.total_lipids AS right_total_lipids,
    l.total_carbs AS left_total_carbs, r.total_carbs AS right_total_carbs,
    l.total_protein AS left_total_protein, r.total_protein AS right_total_protein
  FROM user_daily l FULL JOIN rt r ON l.date IS NOT DISTINCT FROM r.date AND l.user_id = r.user_id
)
SELECT *,
  CASE WHEN side = 'both' THEN coalesce((left_total_calories IS NULL AND right_total_calories IS NULL) OR abs(left_total_calories - right_total_calories) <= 1e-9 * greatest(abs(left_total_calories), abs(right_total_calories)), false) END AS equal_calories,
  CASE WHEN side = 'both' THEN coalesce((left_total_lipids IS NULL AND right_total_lipids IS NULL) OR abs(left_total_lipids - right_total_lipids) <= 1e-9 * greatest(abs(left_total_lipids), abs(right_total_lipids)), false) END AS equal_lipids,
  CASE WHEN side = 'both' THEN coalesce((left_total_carbs IS NULL AND right_total_carbs IS NULL) OR abs(left_total_carbs - right_total_carbs) <= 1e-9 * greatest(abs(left_total_carbs), abs(right_total_carbs)), false) END AS equal_carbs,
  CASE WHEN side = 'both' THEN coalesce((left_total_protein IS NULL AND right_total_protein IS NULL) OR abs(left_total_protein - right_total_protein) <= 1e-9 * greatest(abs(left_total_protein), abs(right_total_protein)), false) END AS equal_protein
FROM j"""

EXTRACTION_PLAN_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2024-11-01', DATE '2025-01-31', INTERVAL 1 DAY) g(d)),
cand AS (SELECT DISTINCT u.user_id, days.date FROM diners u, days),
loaded AS (SELECT DISTINCT user_id, date AS dtext FROM meal_lines)
SELECT c.user_id, c.date, strftime(c.date, '%Y_%m') AS month FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.user_id = c.user_id AND l.dtext = strftime(c.date, '%Y-%m-%d'))"""

RESUME_POINT_SQL = r"""
WITH f AS (
  SELECT regexp_extract(path, '[^/]*$') AS name FROM landing_files WHERE starts_with(path, 'raw_data_ingestion/')
),
m AS (SELECT max(left(name, 7)) AS latest_month FROM f WHERE regexp_full_match(name, '[0-9]{4}_(0[1-9]|1[0-2])_user_[0-9]+\.csv'))
SELECT latest_month,
  coalesce(CAST(strptime(latest_month || '_01', '%Y_%m_%d') + INTERVAL 1 MONTH AS DATE), CAST(DATE '2025-06-15' - INTERVAL 1 YEAR AS DATE)) AS resume_date
FROM m"""

FILE_INVENTORY_SQL = """
SELECT path, size_bytes FROM landing_files WHERE starts_with(path, 'raw_data_ingestion/') AND NOT ends_with(path, '/')"""

LATEST_ARTIFACT_SQL = """
WITH k AS (SELECT regexp_extract(path, '^models/([^/]+)/', 1) AS model, * FROM landing_files WHERE starts_with(path, 'models/'))
SELECT model, arg_max(path, path) AS latest_path, arg_max(size_bytes, path) AS size_bytes, arg_max(modified_at, path) AS modified_at
FROM k WHERE model <> '' GROUP BY model"""


def _feature_number(x: str) -> str:
    t = f"trim({x})"
    s = f"replace({t}, ',', '.')"
    first_only = f"(CASE WHEN strpos({s}, '.') > 0 THEN left({s}, strpos({s}, '.')) || replace(substr({s}, strpos({s}, '.') + 1), '.', '') ELSE {s} END)"
    return f"coalesce(CASE WHEN regexp_full_match({first_only}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({first_only} AS DOUBLE) END, 0.0)"


FOOD_FEATURES_SQL = "SELECT food_id, food_type, food_name, " + ", ".join(
    f"{_feature_number(n)} AS {n}" for n in ["calories", "lipids", "carbs", "protein", "fiber", "sugar", "sodium"]
) + " FROM food_catalog"

_NUTRIENT_COLS = ["calories", "lipids", "saturated_fat", "carbs", "sugar", "fiber", "protein", "sodium", "water"]

REPAIR_REPEATED_DECIMAL_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT food_id, '{c}' AS nutrient, {c} AS raw_text FROM food_catalog" for c in _NUTRIENT_COLS
) + r"""),
k AS (SELECT *, trim(raw_text) AS t, length(trim(raw_text)) - length(replace(trim(raw_text), '.', '')) AS dots FROM long)
SELECT food_id, nutrient, raw_text, CAST(dots AS INTEGER) AS copies, CAST(left(t, length(t) // dots) AS DOUBLE) AS value
FROM k WHERE dots >= 2 AND length(t) % dots = 0 AND regexp_full_match(left(t, length(t) // dots), '[0-9]+\.[0-9]+')
  AND repeat(left(t, length(t) // dots), dots::BIGINT) = t"""

USER_HABITS_SQL = PRELUDE + """,
d AS (
  SELECT user_id, date, count(*) AS lines, sum(total_calories) AS cal, isodow(date) >= 6 AS weekend
  FROM kept WHERE date IS NOT NULL GROUP BY user_id, date
)
SELECT user_id, count(*) AS active_days, sum(lines) AS lines, sum(lines) / count(*) AS lines_per_active_day,
  sum(CASE WHEN weekend THEN lines ELSE 0 END) / sum(lines) AS weekend_share,
  stddev_samp(cal) / NULLIF(avg(cal), 0) AS calorie_cv,
  avg(cal) FILTER (WHERE weekend) / NULLIF(avg(cal) FILTER (WHERE NOT weekend), 0) AS weekend_ratio
FROM d GROUP BY user_id"""

_SERIES = PRELUDE + """,
s AS (SELECT date, total_calories AS y FROM daily WHERE date IS NOT NULL),
st AS (SELECT *, CAST(date - (SELECT min(date) FROM s) AS DOUBLE) AS t FROM s)"""

FORECAST_SQL = _SERIES + """,
fit AS (SELECT coalesce(covar_pop(t, y) / NULLIF(var_pop(t), 0), 0) AS b, avg(y) AS my, avg(t) AS mt FROM st),
ab AS (SELECT my - b * mt AS a, b FROM fit),
eff AS (SELECT dayname(date) AS wd, avg(y - (a + b * t)) AS e FROM st, ab GROUP BY 1),
fut AS (SELECT CAST((SELECT max(date) FROM s) + INTERVAL (k) DAY AS DATE) AS date FROM range(1, 31) r(k))
SELECT f.date, a + b * CAST(f.date - (SELECT min(date) FROM s) AS DOUBLE) AS trend, coalesce(eff.e, 0) AS weekday_effect,
  a + b * CAST(f.date - (SELECT min(date) FROM s) AS DOUBLE) + coalesce(eff.e, 0) AS forecast
FROM fut f CROSS JOIN ab LEFT JOIN eff ON eff.wd = dayname(f.date)"""

FORECAST_METRICS_SQL = _SERIES + """,
r AS (SELECT *, row_number() OVER (ORDER BY date DESC) AS back FROM st),
tr AS (SELECT * FROM r WHERE back > 28 AND (SELECT count(*) FROM st) >= 29),
te AS (SELECT * FROM r WHERE back <= 28 AND (SELECT count(*) FROM st) >= 29),
fit AS (SELECT coalesce(covar_pop(t, y) / NULLIF(var_pop(t), 0), 0) AS b, avg(y) AS my, avg(t) AS mt FROM tr),
ab AS (SELECT my - b * mt AS a, b FROM fit),
eff AS (SELECT dayname(date) AS wd, avg(y - (a + b * t)) AS e FROM tr, ab GROUP BY 1),
err AS (SELECT dayname(te.date) AS wd, te.y, te.y - (a + b * te.t + coalesce(eff.e, 0)) AS e FROM te CROSS JOIN ab LEFT JOIN eff ON eff.wd = dayname(te.date))
SELECT 'all' AS "group", count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(CASE WHEN y <> 0 THEN abs(e) / abs(y) * 100 END) AS mape FROM err HAVING count(*) > 0
UNION ALL
SELECT wd, count(*), avg(abs(e)), sqrt(avg(e * e)), avg(CASE WHEN y <> 0 THEN abs(e) / abs(y) * 100 END) FROM err GROUP BY wd"""


def _decode(x: str) -> str:
    for entity, char in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "''"), ("&#39;", "''"), ("&nbsp;", " "), ("&amp;", "&")]:
        x = f"replace({x}, '{entity}', '{char}')"
    return x


_LATEST_PAGES = """
latest AS (SELECT url, arg_max(html, (fetched_at, page_id)) AS html FROM food_pages WHERE status = 200 GROUP BY url)"""

HTML_LINKS_SQL = "WITH " + _LATEST_PAGES + """,
tiles AS (
  SELECT unnest(regexp_extract_all(html, '<div class="cat-tile">\\s*<a href="([^"]*)"[^>]*>\\s*<span>(?s:(.*?))</span>', 1)) AS category_url,
         unnest(regexp_extract_all(html, '<div class="cat-tile">\\s*<a href="([^"]*)"[^>]*>\\s*<span>(?s:(.*?))</span>', 2)) AS ctext
  FROM latest),
subs AS (
  SELECT url AS page_url, unnest(regexp_extract_all(html, '<li class="subcat">\\s*<a href="([^"]*)"[^>]*>(?s:(.*?))</a>', 1)) AS subcategory_url,
         unnest(regexp_extract_all(html, '<li class="subcat">\\s*<a href="([^"]*)"[^>]*>(?s:(.*?))</a>', 2)) AS stext
  FROM latest),
foods AS (
  SELECT url AS page_url, unnest(regexp_extract_all(html, '<li class="food-link">\\s*<a href="([^"]*)"[^>]*>(?s:(.*?))</a>', 1)) AS food_url,
         unnest(regexp_extract_all(html, '<li class="food-link">\\s*<a href="([^"]*)"[^>]*>(?s:(.*?))</a>', 2)) AS ftext
  FROM latest)
SELECT trim(""" + _decode("t.ctext") + """) AS category, t.category_url, trim(""" + _decode("s.stext") + """) AS subcategory,
  s.subcategory_url, trim(""" + _decode("f.ftext") + """) AS food_name, f.food_url
FROM tiles t JOIN subs s ON s.page_url = t.category_url JOIN foods f ON f.page_url = s.subcategory_url"""

_LABELS = [("Valeur calorique", "calories"), ("Lipides", "lipids"), ("Graisses saturées", "saturated_fat"), ("Glucides", "carbs"),
           ("Sucre", "sugar"), ("Fibres alimentaires", "fiber"), ("Protéines", "protein"), ("Sodium", "sodium"), ("Eau", "water")]


def _euro(x: str) -> str:
    num = f"regexp_extract({x}, '^[+-]?[0-9][0-9.]*(,[0-9]+)?', 0)"
    return (f"(CASE WHEN starts_with(trim({x}), '<') THEN 0.0 WHEN {num} <> '' "
            f"THEN TRY_CAST(replace(replace({num}, '.', ''), ',', '.') AS DOUBLE) END)")


HTML_NUTRITION_SQL = """
WITH titled AS (SELECT * FROM food_pages WHERE status = 200 AND regexp_matches(html, '<h1 class="food-title">(?s:.*?)</h1>')),
latest AS (SELECT url, arg_max(html, (fetched_at, page_id)) AS html FROM titled GROUP BY url),
parts AS (
  SELECT url, regexp_extract(html, '<h1 class="food-title">(?s:(.*?))</h1>', 1) AS title,
    string_split(html, '<div class="nutrition-row">') AS pieces FROM latest),
rows AS (
  SELECT url, title, unnest(range(2, len(pieces) + 1)) AS k, pieces FROM parts),
cells AS (
  SELECT url, title, k, trim(""" + _decode("regexp_extract(pieces[k], '<div class=\"nutrient-name\">(?s:(.*?))</div>', 1)") + """) AS label,
    CASE WHEN regexp_matches(pieces[k], '<span class="nutrient-value"[^>]*>') THEN
      """ + _euro("trim(" + _decode("regexp_extract(pieces[k], '<span class=\"nutrient-value\"[^>]*>(?s:(.*?))</span>', 1)") + ")") + """ END AS v
  FROM rows),
lastv AS (SELECT url, label, arg_max(v, k) AS v FROM cells GROUP BY url, label)
SELECT p.url, trim(""" + _decode("p.title") + """) AS food_name, """ + ", ".join(
    f"(SELECT v FROM lastv WHERE lastv.url = p.url AND lastv.label = '{lbl.replace(chr(39), chr(39) * 2)}') AS {col}" for lbl, col in _LABELS
) + "\nFROM parts p"

PAYLOAD_STATUS_COUNTS_SQL = """
SELECT CASE WHEN NOT json_valid(body) THEN 'bad_json'
  WHEN TRY_CAST(json_extract(body, '$.user_id') AS DOUBLE[]) IS NULL OR TRY_CAST(json_extract(body, '$.meal_id') AS DOUBLE[]) IS NULL
    OR TRY_CAST(json_extract(body, '$.heure_repas') AS VARCHAR[]) IS NULL OR TRY_CAST(json_extract(body, '$.aliment_id') AS DOUBLE[]) IS NULL
    OR TRY_CAST(json_extract(body, '$.quantity') AS DOUBLE[]) IS NULL THEN 'missing_key'
  WHEN NOT (len(json_extract(body, '$.user_id')::JSON[]) = len(json_extract(body, '$.meal_id')::JSON[])
    AND len(json_extract(body, '$.user_id')::JSON[]) = len(json_extract(body, '$.heure_repas')::JSON[])
    AND len(json_extract(body, '$.user_id')::JSON[]) = len(json_extract(body, '$.aliment_id')::JSON[])
    AND len(json_extract(body, '$.user_id')::JSON[]) = len(json_extract(body, '$.quantity')::JSON[])) THEN 'unequal_arrays'
  ELSE 'ok' END AS status, count(*) AS count
FROM meal_payloads GROUP BY 1"""

LANDING_AUDIT_SQL = """
WITH listed AS (SELECT path, size_bytes FROM landing_files WHERE path LIKE 'raw^_data^_ingestion/%.csv' ESCAPE '^'),
brought AS (SELECT source_file AS path, count(*) AS n FROM meal_lines GROUP BY source_file)
SELECT path, size_bytes, coalesce(n, 0) AS lines,
  CASE WHEN b.path IS NULL THEN 'no_lines' WHEN l.path IS NULL THEN 'not_listed' ELSE 'loaded' END AS status
FROM listed l FULL JOIN brought b USING (path)"""

SITE_CATALOG_SQL = f"""
SELECT l.category, l.category_url, l.subcategory, l.subcategory_url, l.food_url, l.food_name, n.* EXCLUDE (url, food_name)
FROM ({HTML_LINKS_SQL}) l JOIN ({HTML_NUTRITION_SQL}) n ON n.url = l.food_url"""
