"""DuckDB SQL reference queries for the fraud training table, forest scores and classification metrics."""

from ratewright.plans import shared_sql as sql

_NUMERIC_FEATURES = """
    claim_amount, log_claim_amount, claim_report_delay_days, claim_month, claim_weekday, vehicle_age, vehicle_power,
    bonus_malus, inflation_index, claim_to_premium_ratio, suspicious_delay_flag, large_and_fast_flag"""


def _feature_ctes(claims: str) -> str:
    return f"""
{sql.claim_master(claims)},
features AS (
    SELECT *, ln(1 + claim_amount) AS log_claim_amount, month(claim_date)::INT AS claim_month,
           (isodow(claim_date) - 1)::INT AS claim_weekday, delay_flag AS suspicious_delay_flag,
           (claim_amount > 4000 AND claim_report_delay_days <= 3)::INT AS large_and_fast_flag
    FROM claim_master
    WHERE claim_amount > -1 AND claim_date IS NOT NULL AND region IS NOT NULL AND vehicle_type IS NOT NULL
      AND vehicle_power + claim_report_delay_days + vehicle_age + bonus_malus + inflation_index
          + claim_to_premium_ratio IS NOT NULL
)"""


def forest_scores(claims: str, key: str) -> str:
    """Build SQL that traverses every tree to get `key`, claim ID and fraud probability per valid row of `claims`."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {name}::DOUBLE"
        for name in _NUMERIC_FEATURES.replace(",", " ").split()
    )
    return f"""
WITH RECURSIVE {_feature_ctes(claims)},
nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(feature, 1) - 1 AS node, unnest(feature) AS name,
           unnest(threshold) AS threshold, unnest(left_child) AS below, unnest(right_child) AS above,
           unnest(fraud_share) AS share
    FROM fraud_trees
),
walk(id, tree_id, node) AS (
    SELECT {key}, unnest((SELECT list(tree_id) FROM fraud_trees)), 0 FROM features
    UNION ALL
    SELECT id, tree_id,
           IF(CASE name {when_clauses} ELSE (name IN ('region_' || region, 'vehicle_type_' || vehicle_type))::DOUBLE END
              <= threshold, below, above)
    FROM walk JOIN nodes USING (tree_id, node) JOIN features ON {key} = id WHERE below >= 0
)
SELECT id, claim_id, round(avg(share), 13) AS fraud_probability
FROM walk JOIN nodes USING (tree_id, node) JOIN features ON {key} = id WHERE below < 0 GROUP BY id, claim_id"""


FRAUD_DESIGN = f"""
WITH {_feature_ctes(sql.DISTINCT_CLAIMS)}, usable AS (SELECT * FROM features WHERE fraud_label IS NOT NULL)
SELECT claim_id, fraud_label, {_NUMERIC_FEATURES}, {sql.indicators("usable", "region", "vehicle_type")} AS indicators
FROM usable"""

SAVED_FOREST_SCORES = f"""
SELECT claim_id, fraud_probability, fraud_probability >= 0.5 AS flagged
FROM ({forest_scores(sql.DISTINCT_CLAIMS, "claim_id")})"""

_LABELLED_SCORES_CTE = """
judged AS (
    SELECT fraud_label = 1 AS is_fraud, fraud_probability AS score
    FROM scored_portfolio WHERE fraud_label IS NOT NULL AND fraud_probability IS NOT NULL
)"""

FRAUD_SCORE_METRICS = f"""
WITH {_LABELLED_SCORES_CTE},
counts AS (
    SELECT count(*) FILTER (is_fraud AND score >= 0.5) AS tp, count(*) FILTER (NOT is_fraud AND score >= 0.5) AS fp,
           count(*) FILTER (is_fraud AND score < 0.5) AS fn, count(*) FILTER (NOT is_fraud AND score < 0.5) AS tn,
           sum(middle_rank) FILTER (is_fraud) AS rank_sum
    FROM (
        SELECT *, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS middle_rank
        FROM judged
    )
)
SELECT tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
       (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
FROM counts"""

FRAUD_ROC_CURVE = f"""
WITH {_LABELLED_SCORES_CTE}
SELECT DISTINCT score AS threshold,
       count(*) FILTER (is_fraud) OVER (ORDER BY score DESC) AS true_positives,
       count(*) FILTER (NOT is_fraud) OVER (ORDER BY score DESC) AS false_positives,
       true_positives / nullif(count(*) FILTER (is_fraud) OVER (), 0) AS true_positive_rate,
       false_positives / nullif(count(*) FILTER (NOT is_fraud) OVER (), 0) AS false_positive_rate
FROM judged"""
