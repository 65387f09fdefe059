"""Index of the DuckDB SQL that states what each job returns.

Every query runs over DuckDB views named after the service's tables. They are
used by the tests to check the Spark jobs on the same input.
"""

from __future__ import annotations
from platewise.plans import intake_jobs_sql as intake
from platewise.plans import meal_tables_sql as meals
from platewise.plans import recommend_jobs_sql as recs
from platewise.plans import source_jobs_sql as sources

ORACLES: dict[str, str] = {
    "combine_meals": meals.COMBINE_MEALS_SQL,
    "validate_meals": meals.VALIDATE_MEALS_SQL,
    "clean_meals": meals.CLEAN_MEALS_SQL,
    "daily_per_user_mean": meals.DAILY_PER_USER_MEAN_SQL,
    "user_daily_totals": meals.USER_DAILY_TOTALS_SQL,
    "daily_food_mean": meals.DAILY_FOOD_MEAN_SQL,
    "user_type_totals": meals.USER_TYPE_TOTALS_SQL,
    "user_food_totals": meals.USER_FOOD_TOTALS_SQL,
    "meal_slot_features": meals.MEAL_SLOT_FEATURES_SQL,
    "bucket_features": meals.BUCKET_FEATURES_SQL,
    "weekday_rolling": meals.WEEKDAY_ROLLING_SQL,
    "user_rolling": meals.USER_ROLLING_SQL,
    "type_share": meals.TYPE_SHARE_SQL,
    "daily_pct_change": meals.DAILY_PCT_CHANGE_SQL,
    "user_pct_change": meals.USER_PCT_CHANGE_SQL,
    "user_weekday_rolling": meals.USER_WEEKDAY_ROLLING_SQL,
    "deviation_alerts": meals.DEVIATION_ALERTS_SQL,
    "rolling_features": meals.ROLLING_FEATURES_SQL,
    "baseline_deviation": meals.BASELINE_DEVIATION_SQL,
    "nulls_by_user": meals.NULLS_BY_USER_SQL,
    "outliers_by_user": meals.OUTLIERS_BY_USER_SQL,
    "cleaning_counts": meals.CLEANING_COUNTS_SQL,
    "preview_users": meals.PREVIEW_USERS_SQL,
    "users_without_label": meals.USERS_WITHOUT_LABEL_SQL,
    "describe_measures": meals.DESCRIBE_MEASURES_SQL,
    "median_impute": meals.MEDIAN_IMPUTE_SQL,
    "nutrient_distributions": meals.NUTRIENT_DISTRIBUTIONS_SQL,
    "macro_energy_shares": meals.MACRO_ENERGY_SHARES_SQL,
    "meal_calendar_parts": meals.MEAL_CALENDAR_PARTS_SQL,
    "attach_type_by_name": meals.ATTACH_TYPE_BY_NAME_SQL,
    "attach_type_by_id": meals.ATTACH_TYPE_BY_ID_SQL,
    "monthly_refresh": meals.MONTHLY_REFRESH_SQL,
    "partitioned_publish": meals.PARTITIONED_PUBLISH_SQL,
    "payload_extract": sources.PAYLOAD_EXTRACT_SQL,
    "payload_status_counts": sources.PAYLOAD_STATUS_COUNTS_SQL,
    "engine_reconcile": sources.ENGINE_RECONCILE_SQL,
    "extraction_plan": sources.EXTRACTION_PLAN_SQL,
    "resume_point": sources.RESUME_POINT_SQL,
    "file_inventory": sources.FILE_INVENTORY_SQL,
    "latest_artifact": sources.LATEST_ARTIFACT_SQL,
    "food_features": sources.FOOD_FEATURES_SQL,
    "repair_repeated_decimal": sources.REPAIR_REPEATED_DECIMAL_SQL,
    "user_habits": sources.USER_HABITS_SQL,
    "forecast": sources.FORECAST_SQL,
    "forecast_metrics": sources.FORECAST_METRICS_SQL,
    "html_links": sources.HTML_LINKS_SQL,
    "html_nutrition": sources.HTML_NUTRITION_SQL,
    "landing_audit": sources.LANDING_AUDIT_SQL,
    "site_catalog": sources.SITE_CATALOG_SQL,
    "restated_days": meals.RESTATED_DAYS_SQL,
    "food_pairs": meals.FOOD_PAIRS_SQL,
    "intake_strength": intake.INTAKE_STRENGTH_SQL,
    "peer_comparison": intake.PEER_COMPARISON_SQL,
    "intake_levels": intake.INTAKE_LEVELS_SQL,
    "diner_day_versions": intake.DINER_DAY_VERSIONS_SQL,
    "sorted_diaries": intake.SORTED_DIARIES_SQL,
    "detection_curve": intake.DETECTION_CURVE_SQL,
    "quantity_ratings": recs.QUANTITY_RATINGS_SQL,
    "frequency_ratings": recs.FREQUENCY_RATINGS_SQL,
    "balance_ratings": recs.BALANCE_RATINGS_SQL,
    "catalog_overlap": recs.CATALOG_OVERLAP_SQL,
    "user_similarity": recs.USER_SIMILARITY_SQL,
    "user_cf": recs.USER_CF_SQL,
    "item_similarity": recs.ITEM_SIMILARITY_SQL,
    "item_cf": recs.ITEM_CF_SQL,
    "hybrid_cf": recs.HYBRID_CF_SQL,
    "centered_cf": recs.CENTERED_CF_SQL,
    "food_vectors": recs.FOOD_VECTORS_SQL,
    "food_similarity": recs.FOOD_SIMILARITY_SQL,
    "user_profiles": recs.USER_PROFILES_SQL,
    "content_recommendations": recs.CONTENT_RECOMMENDATIONS_SQL,
}
