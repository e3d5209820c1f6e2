"""DuckDB reference SQL for the model lifecycle queries."""

from plumbline.lifecycle.runs import CANDIDATE_METRICS
from plumbline.plans.shared_sql import expand_template, json_decimal, try_parse_json

_DRIFT_SCORES = ["data_drift_score", "prediction_drift_score"]
_DRIFT_FLAGS = ["drift_detected", "retrain_required"]
_METRIC = "list_filter(metrics, lambda entry: entry.metric = '@')[-1].metric_value"
_LATEST_ENTRY = "ORDER BY logged_at DESC, entry_id DESC"

_ALIASES = f"""(
    SELECT model_name, model_alias, model_version FROM registry_log WHERE entry_type = 'alias'
    QUALIFY row_number() OVER (PARTITION BY model_name, model_alias {_LATEST_ENTRY}) = 1
)"""
_VERSIONS = f"""(
    SELECT model_name, model_version, run_id, entry_id FROM registry_log
    WHERE entry_type = 'register'
    QUALIFY row_number() OVER (PARTITION BY model_name, model_version {_LATEST_ENTRY}) = 1
)"""


def _versions_for_alias(alias: str) -> str:
    return f"""(
        SELECT a.model_name, model_version, run_id, metrics FROM {_ALIASES} a
        LEFT JOIN {_VERSIONS} USING (model_name, model_version)
        LEFT JOIN training_runs USING (run_id) WHERE model_alias = '{alias}'
    )"""


LOAD_DRIFT_METRICS = f"""
WITH located AS (
    SELECT *, {try_parse_json("result_json")} AS result,
        CASE WHEN latest_json IS NOT NULL THEN 'latest' WHEN result_json IS NULL THEN 'missing'
             WHEN json_exists(result, '$.latest_metrics') THEN 'nested' ELSE 'legacy' END AS kind,
        CASE WHEN kind = 'latest' THEN {try_parse_json("latest_json")}
             WHEN kind = 'nested' THEN result -> '$.latest_metrics'
             WHEN json_type(result) = 'OBJECT' THEN json_object(
                 'data_drift_score', result -> '$.drift_ratio',
                 {expand_template("'@', result -> '$.retrain_required'", _DRIFT_FLAGS)}
             ) END AS doc,
        coalesce(json_type(doc) = 'OBJECT', false) AS readable
    FROM drift_reports
)
SELECT report_id, model_name, if(readable OR kind = 'missing', kind, 'invalid') AS layout,
    {expand_template(f"if(readable, coalesce({json_decimal('doc', '@')}, 0), NULL) AS @", _DRIFT_SCORES)},
    {expand_template("if(readable, coalesce((doc ->> '$.@') = 'true', false), NULL) AS @", _DRIFT_FLAGS)}
FROM located
"""

RETRAIN_DECISIONS = f"""
SELECT report_id, model_name, checked_at, len(reasons) > 0 AS retrain_decision, reasons FROM (
    SELECT *, CASE WHEN layout NOT IN ('missing', 'invalid') THEN list_filter([
        {expand_template("if(@, '@=true', NULL)", reversed(_DRIFT_FLAGS))},
        {expand_template("if(@ >= 0.3, '@=' || @ || ' >= threshold=0.3', NULL)", _DRIFT_SCORES)}
    ], lambda reason: reason IS NOT NULL) END AS reasons
    FROM ({LOAD_DRIFT_METRICS}) JOIN drift_reports USING (report_id, model_name)
)
"""

_RECENCY_RANK = "row_number() OVER (PARTITION BY model_name ORDER BY checked_at DESC, report_id DESC)"

RETRAIN_HISTORY_TAIL = f"""
SELECT model_name, {_RECENCY_RANK}::INT AS recency_no, report_id, checked_at,
    retrain_decision IS NULL AS is_error, retrain_decision, reasons
FROM ({RETRAIN_DECISIONS}) QUALIFY recency_no <= 5
"""

PUBLISH_DRIFT_STATUS = f"""
WITH newest AS (SELECT *, {try_parse_json("latest_json")} AS doc FROM drift_reports QUALIFY {_RECENCY_RANK} = 1)
SELECT model_name, coalesce(model_version, 'unknown') AS model_version,
    CASE WHEN latest_json IS NULL THEN 'not_found' WHEN json_type(doc) = 'OBJECT' THEN 'refreshed'
         ELSE 'error' END AS status,
    {expand_template(json_decimal("doc", "@") + " AS @", _DRIFT_SCORES)},
    CASE doc ->> '$.drift_detected' WHEN 'true' THEN true WHEN 'false' THEN false END
        AS drift_detected,
    drift_detected::INT AS drift_gauge
FROM model_configs LEFT JOIN newest USING (model_name)
LEFT JOIN {_versions_for_alias("champion")} USING (model_name)
"""

_GATE_CHECKS = """(
    WITH measured AS (
        SELECT *,
            list_filter(metrics, lambda entry: entry.metric = gate.name)[-1].metric_value AS v,
            NOT isnan(v) AND if(gate.sign = '>=', v >= gate.bound, v <= gate.bound) AS passed
        FROM (SELECT *, unnest([
            {'place': 1, 'name': 'test_r2', 'sign': '>=', 'bound': 0.98::DOUBLE},
            {'place': 2, 'name': 'test_mape', 'sign': '<=', 'bound': 6},
            {'place': 3, 'name': 'test_rmse', 'sign': '<=', 'bound': 100000},
            {'place': 4, 'name': 'smoke_predict_seconds', 'sign': '<=', 'bound': 0.1}
        ]) AS gate FROM training_runs)
    )
    SELECT *, CASE WHEN count(v) OVER run < 4 THEN 'error'
        WHEN bool_and(passed) OVER run THEN 'passed' ELSE 'blocked' END AS verdict
    FROM measured WINDOW run AS (PARTITION BY run_id)
)"""

QUALITY_GATE_CHECKS = f"""
SELECT run_id, model_name, gate.name AS metric, v AS metric_value,
    gate.sign || ' ' || gate.bound AS gate_rule, passed, verdict
FROM {_GATE_CHECKS} WHERE parent_run_id IS NULL
"""

PROMOTE_CANDIDATES = f"""
WITH verdicts AS (
    SELECT run_id, verdict,
        coalesce(list(gate.name ORDER BY gate.place) FILTER (NOT passed), []) AS failed_gates
    FROM {_GATE_CHECKS} WHERE verdict <> 'error' GROUP BY run_id, verdict
)
SELECT m.model_name, a.model_version AS candidate_version, a.run_id,
    CASE verdict WHEN 'passed' THEN 'promoted' WHEN 'blocked' THEN 'promotion_blocked'
         ELSE 'error' END AS status,
    failed_gates, b.model_version AS previous_champion,
    if(verdict = 'passed', a.model_version, b.model_version) AS champion_version
FROM model_configs m LEFT JOIN {_versions_for_alias("candidate")} a USING (model_name)
LEFT JOIN {_versions_for_alias("champion")} b USING (model_name) LEFT JOIN verdicts v ON v.run_id = a.run_id
"""


def _test_metrics_for_alias(alias: str) -> str:
    metric_cols = expand_template(
        f"if(isfinite({_METRIC}), {_METRIC}, NULL) AS @", ["test_rmse", "test_r2"]
    )
    return f"(SELECT model_name, model_version, {metric_cols} FROM {_versions_for_alias(alias)})"


CANDIDATE_VERSUS_CHAMPION = f"""
SELECT model_name, a.model_version AS candidate_version, b.model_version AS champion_version,
    {expand_template("a.test_@ AS candidate_@, b.test_@ AS champion_@", ["rmse", "r2"])},
    CASE WHEN candidate_version IS NULL THEN 'no_candidate'
         WHEN champion_version IS NULL THEN 'no_champion'
         WHEN candidate_version = champion_version THEN 'same_version'
         WHEN candidate_rmse IS NULL OR champion_rmse IS NULL THEN 'not_comparable'
         WHEN candidate_rmse < champion_rmse THEN 'candidate_better'
         ELSE 'champion_holds' END AS verdict
FROM (SELECT DISTINCT model_name FROM registry_log)
LEFT JOIN {_test_metrics_for_alias("candidate")} a USING (model_name)
LEFT JOIN {_test_metrics_for_alias("champion")} b USING (model_name)
"""

RESOLVE_MODEL_URIS = f"""
WITH named AS (
    SELECT DISTINCT request_id, if(starts_with(model_uri, 'models:/'), model_uri[9:], NULL) AS rest,
        CASE WHEN contains(rest, '@') THEN 'alias' WHEN len(split(rest, '/')) = 2 THEN 'version'
             ELSE 'other' END AS uri_kind,
        CASE uri_kind WHEN 'alias' THEN split(rest, '@')[1] WHEN 'version' THEN split(rest, '/')[1]
        END AS model_name,
        if(uri_kind = 'alias', rest[strpos(rest, '@') + 1:], NULL) AS model_alias,
        if(uri_kind = 'version', split(rest, '/')[2], NULL) AS given_version
    FROM score_requests
), versioned AS (
    SELECT request_id, uri_kind, model_name, model_alias,
        coalesce(given_version, model_version) AS model_version
    FROM named LEFT JOIN {_ALIASES} USING (model_name, model_alias)
)
SELECT versioned.*, run_id, entry_id IS NOT NULL AS resolved
FROM versioned LEFT JOIN {_VERSIONS} USING (model_name, model_version)
"""

SERVED_VERSION_AUDIT = """
WITH served AS (
    SELECT l.model_name, l.model_alias, l.model_version AS served_version,
        r.model_version AS expected_version, l.logged_at
    FROM prediction_log l LEFT JOIN registry_log r ON entry_type = 'alias'
        AND r.model_name = l.model_name AND r.model_alias = l.model_alias
        AND r.logged_at <= l.logged_at
    WHERE l.model_name <> '' AND l.model_alias <> '' AND l.model_version <> ''
    QUALIFY row_number() OVER (
        PARTITION BY request_id, record_no ORDER BY r.logged_at DESC, entry_id DESC
    ) = 1
)
SELECT * EXCLUDE logged_at, served_version IS DISTINCT FROM expected_version AS mismatch,
    count(*) AS log_rows, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM served GROUP BY ALL
"""

RANK_CANDIDATES = f"""
SELECT parent_run_id, run_id, row_number() OVER (
        PARTITION BY parent_run_id ORDER BY validation_rmse, candidate_no NULLS LAST, run_id
    )::INT AS rank_no,
    estimator, family, {expand_template("@", CANDIDATE_METRICS)}
FROM (SELECT *, {expand_template(f"{_METRIC} AS @", CANDIDATE_METRICS)} FROM training_runs)
WHERE parent_run_id IS NOT NULL AND status = 'finished' AND isfinite(validation_rmse)
"""

BEST_CV_PARAMETERS = """
WITH scores AS (
    SELECT run_id, estimator, unnest(cv_scores, recursive := true),
        generate_subscripts(cv_scores, 1) AS place
    FROM training_runs
), tried AS (
    SELECT run_id, estimator, params, min(place) AS place, count(*)::INT AS folds,
        if(bool_and(isfinite(rmse) IS TRUE), avg(rmse), NULL) AS score
    FROM scores WHERE params IS NOT NULL GROUP BY run_id, estimator, params
)
SELECT run_id, estimator, params AS best_params, score AS cv_best_rmse, folds,
    (count(*) OVER run)::INT AS parameter_sets,
    (count(*) OVER run - count(score) OVER run)::INT AS unusable_sets
FROM tried WINDOW run AS (PARTITION BY run_id)
QUALIFY row_number() OVER (run ORDER BY score NULLS LAST, place) = 1 AND score IS NOT NULL
"""

SELECTION_SUMMARIES = f"""
WITH ranked AS (
    SELECT parent_run_id AS run_id, count(*) AS finished,
        first(estimator ORDER BY rank_no) AS best_estimator,
        min(validation_rmse) AS best_validation_rmse,
        string_agg(estimator, ',' ORDER BY rank_no) AS names
    FROM ({RANK_CANDIDATES}) GROUP BY parent_run_id
), children AS (
    SELECT parent_run_id, count(*) AS candidates, list(
        struct_pack(estimator, error_message := error_message[:500])
        ORDER BY candidate_no NULLS LAST, run_id
    ) FILTER (status = 'failed') AS failed
    FROM training_runs GROUP BY parent_run_id
)
SELECT run_id, model_name, coalesce(candidates, 0)::INT AS candidate_count,
    coalesce(finished, 0)::INT AS successful_candidates, best_estimator, best_validation_rmse,
    coalesce(names, '') AS ranking, {expand_template(f"{_METRIC} AS @", ["test_rmse", "test_r2"])},
    coalesce(failed, []) AS failures
FROM training_runs t LEFT JOIN ranked USING (run_id)
LEFT JOIN children c ON c.parent_run_id = t.run_id WHERE t.parent_run_id IS NULL
"""
