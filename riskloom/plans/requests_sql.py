"""Reference SQL (DuckDB dialect) for the model-card settings job."""

MODEL_BUNDLE_SQL = """
SELECT model_version, model_type, coalesce(optimal_threshold, 0.5) AS threshold,
       CASE WHEN amount_mean IS NOT NULL AND amount_std IS NOT NULL THEN amount_mean
            ELSE 181349.35 END AS amount_mean,
       CASE WHEN amount_mean IS NOT NULL AND amount_std IS NOT NULL THEN amount_std
            ELSE 627939.33 END AS amount_std,
       CAST(len(features) AS INTEGER) AS features_used, features, published_at
FROM model_cards
"""
