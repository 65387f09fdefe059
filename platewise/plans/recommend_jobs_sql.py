"""DuckDB SQL stating what the recommendation jobs return, used as test oracles.

They compare all pairs directly, which is what the blocked Spark kernels must
reproduce exactly.
"""

from __future__ import annotations

from platewise.plans.meal_tables_sql import PRELUDE
from platewise.plans.source_jobs_sql import _feature_number

RATINGS = PRELUDE + """,
qr_sum AS (
  SELECT k.user_id, c.food_type AS item, sum(k.quantity) AS quantity_sum
  FROM kept k LEFT JOIN food_catalog c ON k.food_id = c.food_id WHERE c.food_type IS NOT NULL GROUP BY 1, 2
),
qb AS (SELECT min(quantity_sum) AS lo, max(quantity_sum) AS hi FROM qr_sum),
qr AS (
  SELECT user_id, item, quantity_sum,
    CASE WHEN hi = lo THEN 1.0 ELSE 1 + 4 * (quantity_sum - lo) / (hi - lo) END AS rating FROM qr_sum, qb
),
fr AS (
  SELECT user_id, food_id, count(*) AS lines, 5.0 * count(*) / max(count(*)) OVER () AS rating FROM kept GROUP BY 1, 2
),
users AS (SELECT DISTINCT user_id FROM qr),
items AS (SELECT DISTINCT item FROM qr),
cand AS (
  SELECT u.user_id, i.item FROM users u, items i
  WHERE NOT EXISTS (SELECT 1 FROM qr WHERE qr.user_id = u.user_id AND qr.item = i.item)
),
unorm AS (SELECT user_id, sqrt(sum(rating * rating)) AS n FROM qr GROUP BY 1),
us AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, sum(a.rating * b.rating) / (any_value(na.n) * any_value(nb.n)) AS similarity
  FROM qr a JOIN qr b ON a.item = b.item AND a.user_id < b.user_id
  JOIN unorm na ON na.user_id = a.user_id JOIN unorm nb ON nb.user_id = b.user_id
  GROUP BY a.user_id, b.user_id
),
usym AS (SELECT user_a AS u, user_b AS v, similarity FROM us UNION ALL SELECT user_b, user_a, similarity FROM us),
allsim AS (
  SELECT u.user_id AS u, v.user_id AS v, coalesce(s.similarity, 0) AS sim
  FROM users u JOIN users v ON u.user_id <> v.user_id LEFT JOIN usym s ON s.u = u.user_id AND s.v = v.user_id
),
nb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY u ORDER BY round(sim, 12) DESC, v) AS rn FROM allsim) WHERE rn <= 5),
nn AS (SELECT u, count(*) AS c FROM nb GROUP BY u),
ucf_all AS (
  SELECT c.user_id, c.item, coalesce(sum(nb.sim * r.rating), 0) / any_value(nn.c) AS score
  FROM cand c JOIN nn ON nn.u = c.user_id LEFT JOIN nb ON nb.u = c.user_id LEFT JOIN qr r ON r.user_id = nb.v AND r.item = c.item
  GROUP BY c.user_id, c.item
),
ucf AS (
  SELECT user_id, item, score, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item) AS rank FROM ucf_all) WHERE rank <= 5
),
ipairs AS (SELECT a.item AS item_a, b.item AS item_b FROM items a, items b WHERE a.item < b.item),
idot AS (
  SELECT a.item AS item_a, b.item AS item_b, sum(a.rating * b.rating) AS dot
  FROM qr a JOIN qr b ON a.user_id = b.user_id AND a.item < b.item GROUP BY 1, 2
),
inorm AS (SELECT item, sqrt(sum(rating * rating)) AS n FROM qr GROUP BY 1),
isim AS (
  SELECT p.item_a, p.item_b, coalesce(coalesce(d.dot, 0) / NULLIF(na.n * nb.n, 0), 0) AS similarity
  FROM ipairs p LEFT JOIN idot d ON d.item_a = p.item_a AND d.item_b = p.item_b
  JOIN inorm na ON na.item = p.item_a JOIN inorm nb ON nb.item = p.item_b
),
isym AS (SELECT item_a, item_b, similarity FROM isim UNION ALL SELECT item_b, item_a, similarity FROM isim),
icf_all AS (
  SELECT c.user_id, c.item, coalesce(sum(s.similarity * r.rating), 0)
      / CASE WHEN coalesce(sum(abs(s.similarity)), 0) = 0 THEN 1 ELSE sum(abs(s.similarity)) END AS score
  FROM cand c LEFT JOIN qr r ON r.user_id = c.user_id LEFT JOIN isym s ON s.item_a = c.item AND s.item_b = r.item
  GROUP BY c.user_id, c.item
),
icf AS (
  SELECT user_id, item, score, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item) AS rank FROM icf_all) WHERE rank <= 5
)
"""

QUANTITY_RATINGS_SQL = RATINGS + "SELECT user_id, item, quantity_sum, rating FROM qr"
FREQUENCY_RATINGS_SQL = RATINGS + "SELECT * FROM fr"
BALANCE_RATINGS_SQL = PRELUDE + """,
s AS (
  SELECT user_id, meal_id, count(*) AS n, avg(total_calories) AS c, avg(total_protein) AS p, avg(total_lipids) AS l, avg(total_carbs) AS g
  FROM kept GROUP BY 1, 2
),
b AS (
  SELECT user_id, meal_id, n,
    ((5 - 10 * abs(CASE WHEN c > 0 THEN 4 * p / c ELSE 0 END - 0.25)) + (5 - 10 * abs(CASE WHEN c > 0 THEN 9 * l / c ELSE 0 END - 0.30))
      + (5 - 10 * abs(CASE WHEN c > 0 THEN 4 * g / c ELSE 0 END - 0.45))) / 3 AS balance,
    1 + 4 * n / max(n) OVER () AS frequency
  FROM s
)
SELECT user_id, meal_id, balance, frequency, least(5, greatest(1, 0.7 * balance + 0.3 * frequency)) AS rating FROM b"""
CATALOG_OVERLAP_SQL = RATINGS + """
SELECT (SELECT count(DISTINCT food_id) FROM food_catalog) AS catalog_foods, (SELECT count(DISTINCT food_id) FROM fr) AS rated_foods,
  (SELECT count(*) FROM (SELECT DISTINCT food_id FROM food_catalog INTERSECT SELECT DISTINCT food_id FROM fr)) AS both"""
USER_SIMILARITY_SQL = RATINGS + "SELECT * FROM us"
USER_CF_SQL = RATINGS + "SELECT * FROM ucf"
ITEM_SIMILARITY_SQL = RATINGS + "SELECT * FROM isim"
ITEM_CF_SQL = RATINGS + "SELECT * FROM icf"
HYBRID_CF_SQL = RATINGS + """,
h AS (
  SELECT coalesce(u.user_id, i.user_id) AS user_id, coalesce(u.item, i.item) AS item,
    0.5 * coalesce(u.score, 0) + 0.5 * coalesce(i.score, 0) AS score
  FROM ucf u FULL JOIN icf i ON u.user_id = i.user_id AND u.item = i.item
)
SELECT user_id, item, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item) AS rank FROM h) WHERE rank <= 5"""
CENTERED_CF_SQL = RATINGS + """,
m AS (SELECT user_id, avg(rating) AS m FROM qr GROUP BY 1),
cr AS (SELECT q.user_id, q.item, CASE WHEN abs(q.rating - m.m) < 1e-12 THEN 0.0 ELSE q.rating - m.m END AS c FROM qr q JOIN m USING (user_id)),
cs AS (
  SELECT a.user_id AS u, b.user_id AS v, sum(a.c * b.c) AS num, sqrt(sum(a.c * a.c)) AS ra, sqrt(sum(b.c * b.c)) AS rb
  FROM cr a JOIN cr b ON a.item = b.item AND a.user_id <> b.user_id GROUP BY 1, 2
),
csim AS (SELECT u, v, CASE WHEN ra = 0 OR rb = 0 THEN NULL ELSE num / (ra * rb) END AS sim FROM cs),
pc AS (
  SELECT c.user_id AS u, c.item, s.v, s.sim, r.c AS dev
  FROM cand c JOIN csim s ON s.u = c.user_id JOIN cr r ON r.user_id = s.v AND r.item = c.item WHERE s.sim IS NOT NULL
),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY u, item ORDER BY round(sim, 12) DESC, v) AS rn FROM pc) WHERE rn <= 5)
SELECT u AS user_id, item, any_value(m.m) + sum(sim * dev) / sum(abs(sim)) AS prediction, CAST(count(*) AS INTEGER) AS neighbours
FROM top JOIN m ON m.user_id = top.u GROUP BY u, item HAVING sum(abs(sim)) <> 0"""

_FEATURES = ["calories", "lipids", "carbs", "protein", "fiber", "sugar", "sodium"]

FOOD_VECTORS = """,
ff AS (SELECT food_id, food_type, food_name, """ + ", ".join(f"{_feature_number(n)} AS {n}" for n in _FEATURES) + """ FROM food_catalog),
fst AS (SELECT """ + ", ".join(f"avg({n}) AS m_{n}, stddev_pop({n}) AS s_{n}" for n in _FEATURES) + """ FROM ff),
ftypes AS (SELECT DISTINCT food_type FROM ff WHERE food_type IS NOT NULL),
fv AS (
  SELECT food_id, list_concat([""" + ", ".join(
    f"CASE WHEN coalesce(s_{n}, 0) = 0 THEN 0.0 ELSE ({n} - m_{n}) / s_{n} END" for n in _FEATURES) + """],
    (SELECT list(CASE WHEN ff.food_type = t.food_type THEN 1.0 ELSE 0.0 END ORDER BY t.food_type) FROM ftypes t)) AS vector
  FROM ff, fst
)"""

FOOD_VECTORS_SQL = "WITH dummy AS (SELECT 1)" + FOOD_VECTORS + "\nSELECT * FROM fv"

FOOD_SIMILARITY_SQL = "WITH dummy AS (SELECT 1)" + FOOD_VECTORS + """
SELECT a.food_id AS food_a, b.food_id AS food_b,
  list_dot_product(a.vector, b.vector) / NULLIF(sqrt(list_dot_product(a.vector, a.vector)) * sqrt(list_dot_product(b.vector, b.vector)), 0) AS similarity
FROM fv a JOIN fv b ON a.food_id < b.food_id"""

PROFILES = RATINGS + FOOD_VECTORS + """,
pe AS (SELECT r.user_id, r.rating, unnest(range(1, len(v.vector) + 1)) AS i, v.vector FROM fr r JOIN fv v ON v.food_id = r.food_id),
ps AS (SELECT user_id, i, sum(rating * vector[i]) / sum(rating) AS x FROM pe GROUP BY 1, 2),
prof AS (SELECT user_id, list(x ORDER BY i) AS profile FROM ps GROUP BY 1)
"""

USER_PROFILES_SQL = PROFILES + "SELECT * FROM prof"

CONTENT_RECOMMENDATIONS_SQL = PROFILES + """,
sc AS (
  SELECT p.user_id, v.food_id,
    list_dot_product(p.profile, v.vector) / NULLIF(sqrt(list_dot_product(p.profile, p.profile)) * sqrt(list_dot_product(v.vector, v.vector)), 0) AS similarity
  FROM prof p, fv v
  WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.user_id = p.user_id AND k.food_id = v.food_id)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 12) DESC, food_id) AS rank FROM sc WHERE similarity IS NOT NULL)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.food_id, r.similarity, c.food_name, c.food_type
FROM ranked r JOIN food_catalog c ON c.food_id = r.food_id WHERE r.rank <= 5"""
