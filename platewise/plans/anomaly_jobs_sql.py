"""DuckDB SQL stating what the z-score anomaly jobs return, used as test oracles."""

from __future__ import annotations

from platewise.plans.meal_tables_sql import PRELUDE

_Z = ["calories", "lipids", "carbs", "protein"]

SCORED = PRELUDE + """,
scorable AS (
  SELECT *, CAST(substr(time, 1, 2) AS INTEGER) AS hour, CAST(isodow(date) - 1 AS INTEGER) AS weekday_index
  FROM kept WHERE date IS NOT NULL AND time IS NOT NULL
),
st AS (
  SELECT avg(total_calories) AS m1, stddev_pop(total_calories) AS s1, avg(total_lipids) AS m2, stddev_pop(total_lipids) AS s2,
         avg(total_carbs) AS m3, stddev_pop(total_carbs) AS s3, avg(total_protein) AS m4, stddev_pop(total_protein) AS s4,
         avg(hour) AS m5, stddev_pop(hour) AS s5, avg(weekday_index) AS m6, stddev_pop(weekday_index) AS s6
  FROM scorable
),
z AS (
  SELECT s.*,
    CASE WHEN coalesce(s1, 0) = 0 THEN 0.0 ELSE (total_calories - m1) / s1 END AS z_calories,
    CASE WHEN coalesce(s2, 0) = 0 THEN 0.0 ELSE (total_lipids - m2) / s2 END AS z_lipids,
    CASE WHEN coalesce(s3, 0) = 0 THEN 0.0 ELSE (total_carbs - m3) / s3 END AS z_carbs,
    CASE WHEN coalesce(s4, 0) = 0 THEN 0.0 ELSE (total_protein - m4) / s4 END AS z_protein,
    CASE WHEN coalesce(s5, 0) = 0 THEN 0.0 ELSE (hour - m5) / s5 END AS z_hour,
    CASE WHEN coalesce(s6, 0) = 0 THEN 0.0 ELSE (weekday_index - m6) / s6 END AS z_weekday
  FROM scorable s, st
),
sc AS (
  SELECT *, -greatest(abs(z_calories), abs(z_lipids), abs(z_carbs), abs(z_protein), abs(z_hour), abs(z_weekday)) AS anomaly_score
  FROM z
),
thr AS (SELECT quantile_cont(anomaly_score, 0.1) AS t FROM sc),
scored AS (SELECT sc.*, sc.anomaly_score < thr.t AS is_anomaly FROM sc, thr),
reasoned AS (
  SELECT *, list_filter([
      CASE WHEN total_calories > 3000 THEN 'high_calories' WHEN total_calories < 100 THEN 'low_calories' END,
      CASE WHEN 9 * total_lipids / NULLIF(total_calories, 0) > 0.35 THEN 'high_lipids_share' END,
      CASE WHEN 4 * total_carbs / NULLIF(total_calories, 0) > 0.65 THEN 'high_carbs_share' END,
      CASE WHEN 4 * total_protein / NULLIF(total_calories, 0) > 0.35 THEN 'high_protein_share' END,
      CASE WHEN time IS NOT NULL AND NOT (CAST(substr(time, 1, 2) AS INTEGER) BETWEEN 5 AND 10
           OR CAST(substr(time, 1, 2) AS INTEGER) BETWEEN 11 AND 14 OR CAST(substr(time, 1, 2) AS INTEGER) BETWEEN 18 AND 21)
           THEN 'unusual_hour' END], lambda x: x IS NOT NULL) AS reasons
  FROM scored
)
"""

STANDARDIZE_FEATURES_SQL = SCORED + "SELECT meal_record_id, z_calories, z_lipids, z_carbs, z_protein, z_hour, z_weekday FROM z"

ANOMALY_SUMMARY_SQL = SCORED + """
SELECT count(*) AS total_lines, count(*) FILTER (WHERE is_anomaly) AS flagged, count(*) FILTER (WHERE NOT is_anomaly) AS normal,
  100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS flag_rate_pct,
  avg(anomaly_score) AS mean_score, min(anomaly_score) AS min_score, max(anomaly_score) AS max_score
FROM scored"""

ANOMALY_REASONS_SQL = SCORED.replace("FROM scored\n)", "FROM kept\n)") + "SELECT meal_record_id, reasons FROM reasoned"

ANOMALY_EXPLANATION_SQL = SCORED + """,
ex AS (
  SELECT meal_record_id, is_anomaly, anomaly_score, list_filter([
      CASE WHEN total_lipids / NULLIF(total_lipids + total_carbs + total_protein, 0) > 0.35 THEN 'high_lipids_share' END,
      CASE WHEN total_carbs / NULLIF(total_lipids + total_carbs + total_protein, 0) > 0.65 THEN 'high_carbs_share' END,
      CASE WHEN total_protein / NULLIF(total_lipids + total_carbs + total_protein, 0) > 0.35 THEN 'high_protein_share' END,
      CASE WHEN hour < 6 OR hour > 22 THEN 'unusual_hour' END], lambda x: x IS NOT NULL) AS codes
  FROM scored
)
SELECT meal_record_id, is_anomaly, anomaly_score,
  CASE WHEN NOT is_anomaly THEN '' WHEN len(codes) = 0 THEN 'unusual_combination' ELSE array_to_string(codes, ' | ') END AS explanation
FROM ex"""

ANOMALY_CLASS_STATS_SQL = SCORED + """,
long AS (
  SELECT is_anomaly, 'total_calories' AS nutrient, total_calories AS v FROM scored
  UNION ALL SELECT is_anomaly, 'total_lipids', total_lipids FROM scored
  UNION ALL SELECT is_anomaly, 'total_carbs', total_carbs FROM scored
  UNION ALL SELECT is_anomaly, 'total_protein', total_protein FROM scored
)
SELECT is_anomaly, nutrient, count(*) AS lines, round(avg(v), 2) AS mean, round(stddev_samp(v), 2) AS std,
       round(min(v), 2) AS min, round(max(v), 2) AS max
FROM long GROUP BY is_anomaly, nutrient"""

ANOMALY_BY_HOUR_SQL = SCORED + """
SELECT hour, count(*) AS lines, count(*) FILTER (WHERE is_anomaly) AS flagged,
       100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS flag_rate_pct
FROM scored GROUP BY hour"""

REASON_FREQUENCY_SQL = SCORED + """,
f AS (SELECT * FROM reasoned WHERE is_anomaly),
e AS (SELECT unnest(reasons) AS reason FROM f)
SELECT reason, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM f) AS pct FROM e GROUP BY reason"""

SCORE_HISTOGRAM_SQL = SCORED + """,
b AS (SELECT min(anomaly_score) AS lo, max(anomaly_score) AS hi, (max(anomaly_score) - min(anomaly_score)) / 50 AS w FROM scored),
binned AS (
  SELECT CAST(CASE WHEN w = 0 THEN 1 ELSE least(50, 1 + floor((anomaly_score - lo) / w)) END AS INTEGER) AS bin, is_anomaly, lo, w
  FROM scored, b
)
SELECT bin, is_anomaly, count(*) AS count, any_value(lo) + (bin - 1) * any_value(w) AS bin_start,
       any_value(lo) + (bin - 1) * any_value(w) + any_value(w) AS bin_end
FROM binned GROUP BY bin, is_anomaly"""

ANOMALY_REPORT_SQL = SCORED + """
SELECT meal_record_id, date, time, user_id, total_calories, total_lipids, total_carbs, total_protein, anomaly_score, reasons
FROM reasoned WHERE is_anomaly"""

SCORE_DIAGNOSTICS_SQL = SCORED + """,
p AS (SELECT strftime(date, '%Y-%m') AS period, * FROM scored UNION ALL SELECT 'all' AS period, * FROM scored)
SELECT period, count(*) AS lines, count(*) FILTER (WHERE is_anomaly) / count(*) AS flag_rate,
  avg(anomaly_score) AS mean_score, stddev_samp(anomaly_score) AS std_score,
  avg(anomaly_score) FILTER (WHERE NOT is_anomaly) - avg(anomaly_score) FILTER (WHERE is_anomaly) AS separation
FROM p GROUP BY period"""

TEMPORAL_STABILITY_SQL = SCORED + """,
months AS (SELECT DISTINCT date_trunc('month', date) AS m FROM scored),
a AS (SELECT DISTINCT date_trunc('month', date) AS m, user_id FROM scored WHERE is_anomaly),
pairs AS (
  SELECT cur.m, count(DISTINCT a1.user_id) AS flagged_users,
    (SELECT count(*) FROM a x JOIN a y ON x.user_id = y.user_id AND x.m = cur.m AND y.m = cur.m - INTERVAL 1 MONTH) AS inter,
    (SELECT count(*) FROM (SELECT user_id FROM a WHERE m = cur.m UNION SELECT user_id FROM a WHERE m = cur.m - INTERVAL 1 MONTH)) AS uni
  FROM months cur LEFT JOIN a a1 ON a1.m = cur.m
  WHERE cur.m - INTERVAL 1 MONTH IN (SELECT m FROM months)
  GROUP BY cur.m
)
SELECT strftime(m, '%Y-%m') AS month, flagged_users, inter / NULLIF(uni, 0) AS jaccard FROM pairs"""
