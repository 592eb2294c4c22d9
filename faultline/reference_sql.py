"""DuckDB SQL stating what some queries return, used to check the Spark plans.

Each constant reads the stored tables as views named after them (work_orders,
equipment, rul_scores, model_runs, epoch_history, order_batches) with the
library defaults: start year 2023, scope end 2024-06-30, two orders per
modelled component.
"""

_SCOPE = """
scope AS (
  SELECT * FROM work_orders
  WHERE declared_at IS NOT NULL AND declared_at >= TIMESTAMP '2023-01-01' AND level IN (3, 4)
)"""

_REPAIR = "floor((epoch_us(ended_at) - epoch_us(declared_at)) / 86400000000.0)::INTEGER"

WITH_CALENDAR = f"""
SELECT wo_id, year(declared_at)::INTEGER AS year, month(declared_at)::INTEGER AS month,
       {_REPAIR} AS repair_days
FROM work_orders
"""

FILTER_LEVELS = "SELECT wo_id, component, level FROM work_orders WHERE level IN (3, 4)"

FILTER_PERIOD = "SELECT * FROM work_orders WHERE declared_at >= TIMESTAMP '2023-01-01'"

DOMINANT_YEAR = """
WITH y AS (
  SELECT year(declared_at) AS y, count(*) AS n_all, count(*) FILTER (WHERE level IN (3, 4)) AS n_comp
  FROM work_orders WHERE declared_at IS NOT NULL GROUP BY 1
)
SELECT (CASE WHEN max(n_comp) > 0 THEN arg_min(y, (-n_comp, y)) ELSE arg_min(y, (-n_all, y)) END)::INTEGER AS year
FROM y
"""

READINESS_CHECK = """
WITH yr AS (SELECT * FROM work_orders WHERE year(declared_at) = 2023),
comp AS (SELECT component, count(*) AS n FROM yr WHERE level IN (3, 4) AND component IS NOT NULL GROUP BY 1),
years AS (SELECT list(DISTINCT year(declared_at)::INTEGER ORDER BY year(declared_at)::INTEGER) AS y
          FROM work_orders WHERE declared_at IS NOT NULL)
SELECT (SELECT y FROM years) AS available_years,
       (SELECT count(*) FROM yr) AS orders_in_year,
       (SELECT count(*) FROM yr WHERE level IN (3, 4)) AS component_orders,
       (SELECT count(*) FROM comp WHERE n >= 2) AS eligible_components,
       (SELECT coalesce(max(n), 0) FROM comp) AS max_orders,
       (SELECT count(*) FROM yr) > 0 AND (SELECT count(*) FROM yr WHERE level IN (3, 4)) > 0
         AND (SELECT count(*) FROM comp WHERE n >= 2) > 0 AND (SELECT coalesce(max(n), 0) FROM comp) > 0 AS ready
"""

LOG_OVERVIEW = f"""
WITH {_SCOPE.strip()},
pc AS (SELECT component, count(*) AS n FROM scope WHERE component IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM work_orders) AS n_orders,
       (SELECT min(declared_at) FROM work_orders) AS date_min,
       (SELECT max(declared_at) FROM work_orders) AS date_max,
       (SELECT count(*) FROM work_orders WHERE year(declared_at) = 2023) AS orders_in_year,
       (SELECT count(*) FROM scope) AS orders_in_scope,
       (SELECT count(*) FROM pc) AS components,
       (SELECT count(DISTINCT root) FROM scope) AS roots,
       (SELECT count(*) FROM pc WHERE n >= 2) AS components_min_n
"""

MISSINGNESS = """
WITH c AS (
  SELECT count(*) AS rows_,
         count(*) FILTER (WHERE declared_at IS NULL) AS declared_at,
         count(*) FILTER (WHERE ended_at IS NULL) AS ended_at,
         count(*) FILTER (WHERE component IS NULL) AS component,
         count(*) FILTER (WHERE level IS NULL) AS level,
         count(*) FILTER (WHERE parent IS NULL) AS parent,
         count(*) FILTER (WHERE parent_level IS NULL) AS parent_level,
         count(*) FILTER (WHERE job_class IS NULL) AS job_class,
         count(*) FILTER (WHERE cost IS NULL) AS cost
  FROM work_orders
), u AS (
  UNPIVOT c ON declared_at, ended_at, component, level, parent, parent_level, job_class, cost
  INTO NAME "column" VALUE missing
)
SELECT "column", missing, rows_ - missing AS present, round_even(100.0 * missing / rows_, 1) AS missing_pct FROM u
"""

LEVEL_DISTRIBUTION = """
SELECT level, count(*) AS n_all,
       count(*) FILTER (WHERE declared_at IS NOT NULL AND declared_at >= TIMESTAMP '2023-01-01') AS n_since
FROM work_orders GROUP BY level
"""

MONTHLY_FAILURES = f"""
WITH {_SCOPE.strip()}
SELECT m.month, count(s.wo_id) AS n, count(s.wo_id) FILTER (WHERE s.level = 3) AS n_level3,
       count(s.wo_id) FILTER (WHERE s.level = 4) AS n_level4
FROM (SELECT range::INTEGER AS month FROM range(1, 13)) m LEFT JOIN scope s ON month(s.declared_at) = m.month
GROUP BY m.month
"""

WEEKDAY_FAILURES = f"""
WITH {_SCOPE.strip()}
SELECT d.weekday, count(s.wo_id) AS n
FROM (SELECT range::INTEGER AS weekday FROM range(0, 7)) d
LEFT JOIN scope s ON isodow(s.declared_at) - 1 = d.weekday
GROUP BY d.weekday
"""

CUMULATIVE_FAILURES = f"""
WITH {_SCOPE.strip()},
d AS (SELECT declared_at::DATE AS date, count(*) AS n_day FROM scope GROUP BY 1)
SELECT date, n_day, sum(n_day) OVER (ORDER BY date)::BIGINT AS cumulative FROM d
"""

TOP_COMPONENTS = f"""
WITH {_SCOPE.strip()},
pc AS (SELECT component, count(*) AS n FROM scope WHERE component IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY n DESC, component)::INTEGER AS rank, component, n
FROM pc ORDER BY n DESC, component LIMIT 15
"""

FAILURE_FREQUENCY = f"""
WITH {_SCOPE.strip()},
pc AS (SELECT component, count(*) AS n FROM scope WHERE component IS NOT NULL GROUP BY 1)
SELECT count(*) FILTER (WHERE n = 1) AS class_1, count(*) FILTER (WHERE n = 2) AS class_2,
       count(*) FILTER (WHERE n BETWEEN 3 AND 4) AS class_3_4, count(*) FILTER (WHERE n >= 5) AS class_5_plus,
       count(*) AS components, min(n) AS min_orders, max(n) AS max_orders, avg(n) AS mean_orders,
       quantile_cont(n, 0.5) AS median_orders
FROM pc
"""

JOB_CLASS_MIX = f"""
WITH {_SCOPE.strip()},
pc AS (SELECT job_class, count(*) AS n FROM scope WHERE job_class IS NOT NULL GROUP BY 1)
SELECT job_class, n, 100.0 * n / (SELECT count(*) FROM scope) AS pct,
       job_class = (SELECT arg_min(job_class, (-n, job_class)) FROM pc) AS dominant
FROM pc
"""

COST_STATS = f"""
WITH {_SCOPE.strip()}
SELECT avg(cost) AS mean, quantile_cont(cost, 0.5) AS median, max(cost) AS max, sum(cost) AS total,
       count(cost) AS count
FROM scope
"""

MONTHLY_COST = f"""
WITH {_SCOPE.strip()}
SELECT m.month, coalesce(sum(coalesce(s.cost, 0.0)), 0.0) AS cost
FROM (SELECT range::INTEGER AS month FROM range(1, 13)) m LEFT JOIN scope s ON month(s.declared_at) = m.month
GROUP BY m.month
"""

REPAIR_STATS = f"""
WITH {_SCOPE.strip()},
r AS (SELECT {_REPAIR} AS d FROM scope)
SELECT avg(d) AS mean, quantile_cont(d, 0.5) AS median, max(d) AS max, quantile_cont(d, 0.95) AS p95,
       count(d) AS count, 100.0 * count(*) FILTER (WHERE d = 0) / count(*) AS same_day_pct
FROM r
"""

EXECUTIVE_SUMMARY = f"""
WITH {_SCOPE.strip()},
m AS (SELECT r.range::INTEGER AS month, count(s.wo_id) AS n
      FROM range(1, 13) r LEFT JOIN scope s ON month(s.declared_at) = r.range GROUP BY 1),
pc AS (SELECT component, count(*) AS n FROM scope WHERE component IS NOT NULL GROUP BY 1),
jc AS (SELECT job_class, count(*) AS n FROM scope WHERE job_class IS NOT NULL GROUP BY 1)
SELECT (SELECT arg_min(month, (-n, month)) FROM m) AS busiest_month,
       (SELECT max(n) FROM m) AS busiest_n,
       (SELECT arg_min(month, (n, month)) FROM m) AS quietest_month,
       (SELECT min(n) FROM m) AS quietest_n,
       (SELECT arg_min(component, (-n, component)) FROM pc) AS worst_component,
       (SELECT max(n) FROM pc) AS worst_n,
       (SELECT arg_min(job_class, (-n, job_class)) FROM jc) AS dominant_class,
       (SELECT coalesce(sum(coalesce(cost, 0.0)), 0.0) FROM scope) / 1000000.0 AS total_cost_millions
"""

_USABLE = "usable AS (SELECT * FROM rul_scores WHERE y_pred IS NOT NULL)"

REGRESSION_METRICS = f"""
WITH {_USABLE}
SELECT run_id, count(*) AS n,
       CASE WHEN var_pop(y_true) * count(*) <> 0
            THEN 1 - sum((y_pred - y_true) ^ 2) / (var_pop(y_true) * count(*)) END AS r2,
       avg(abs(y_pred - y_true)) AS mae, sqrt(avg((y_pred - y_true) ^ 2)) AS rmse,
       coalesce(avg(CASE WHEN y_true > 0 THEN 100.0 * abs(y_pred - y_true) / y_true END), 0.0) AS mape
FROM usable GROUP BY run_id
"""

ALERT_METRICS = f"""
WITH {_USABLE},
c AS (
  SELECT run_id, t AS threshold,
         count(*) FILTER (WHERE y_true <= t AND y_pred <= t) AS tp,
         count(*) FILTER (WHERE y_true > t AND y_pred <= t) AS fp,
         count(*) FILTER (WHERE y_true <= t AND y_pred > t) AS fn,
         count(*) FILTER (WHERE y_true > t AND y_pred > t) AS tn
  FROM usable, (VALUES (5), (10)) v(t) GROUP BY run_id, t
)
SELECT run_id, threshold::INTEGER AS threshold, tp, fp, fn, tn,
       coalesce((tp + tn) / nullif((tp + fp + fn + tn)::DOUBLE, 0), 0) AS accuracy,
       coalesce(tp / nullif((tp + fp)::DOUBLE, 0), 0) AS precision,
       coalesce(tp / nullif((tp + fn)::DOUBLE, 0), 0) AS recall,
       coalesce(2 * tp / nullif((2 * tp + fp + fn)::DOUBLE, 0), 0) AS f1,
       coalesce(100.0 * (tp + fn) / nullif((tp + fp + fn + tn)::DOUBLE, 0), 0) AS positive_pct
FROM c
"""

GRADE_PREDICTIONS = f"""
WITH {_USABLE},
g AS (SELECT run_id, abs(y_pred - y_true) AS e FROM usable),
t AS (SELECT run_id, count(*) AS total FROM g GROUP BY 1),
k AS (SELECT * FROM (VALUES ('excellent'), ('ok'), ('poor')) v(grade))
SELECT t.run_id, k.grade,
       count(g.e) FILTER (WHERE (k.grade = 'excellent' AND g.e <= 2) OR (k.grade = 'ok' AND g.e > 2 AND g.e <= 5)
                          OR (k.grade = 'poor' AND g.e > 5)) AS n,
       100.0 * count(g.e) FILTER (WHERE (k.grade = 'excellent' AND g.e <= 2)
                                  OR (k.grade = 'ok' AND g.e > 2 AND g.e <= 5)
                                  OR (k.grade = 'poor' AND g.e > 5)) / t.total AS pct
FROM t CROSS JOIN k JOIN g ON g.run_id = t.run_id
GROUP BY t.run_id, k.grade, t.total
"""

ERROR_DISTRIBUTION = f"""
WITH {_USABLE},
g AS (SELECT run_id, abs(y_pred - y_true) AS e FROM usable)
SELECT run_id, bin, n FROM (
  SELECT run_id,
         count(*) FILTER (WHERE e <= 2) AS "0-2",
         count(*) FILTER (WHERE e > 2 AND e <= 5) AS "2-5",
         count(*) FILTER (WHERE e > 5 AND e <= 10) AS "5-10",
         count(*) FILTER (WHERE e > 10 AND e <= 30) AS "10-30",
         count(*) FILTER (WHERE e > 30) AS ">30"
  FROM g GROUP BY run_id
) UNPIVOT (n FOR bin IN ("0-2", "2-5", "5-10", "10-30", ">30"))
"""

FAILURE_DATE_GAP = f"""
WITH {_USABLE},
g AS (SELECT run_id, component, arg_min(date, (y_true, date)) AS true_date,
             arg_min(date, (y_pred, date)) AS pred_date
      FROM usable GROUP BY 1, 2)
SELECT run_id, component, true_date, pred_date, (pred_date - true_date)::INTEGER AS gap_days,
       CASE WHEN abs(pred_date - true_date) <= 2 THEN 'excellent'
            WHEN abs(pred_date - true_date) <= 5 THEN 'ok' ELSE 'poor' END AS grade
FROM g
"""

ASYMMETRIC_LOSS = f"""
WITH {_USABLE}
SELECT run_id, count(*) AS n,
       avg((y_pred - y_true) ^ 2 * CASE WHEN y_pred > y_true THEN 4.0 ELSE 1.0 END) AS loss
FROM usable GROUP BY run_id
"""

LEADERBOARD = """
SELECT row_number() OVER (ORDER BY r2 DESC NULLS LAST, run_id)::INTEGER AS rank,
       run_id, name, architecture, mode, status, r2, mae
FROM model_runs
"""

BEST_EPOCH = """
WITH v AS (
  SELECT run_id, min(val_loss) AS best_val_loss, arg_min(epoch, (val_loss, epoch)) AS best_epoch
  FROM epoch_history WHERE val_loss IS NOT NULL AND val_loss <> 0 GROUP BY run_id
)
SELECT r.run_id, coalesce(v.best_epoch, TRY_CAST(TRY_CAST(r.params['epochs'] AS DOUBLE) AS INTEGER))::INTEGER
         AS best_epoch,
       v.best_val_loss, v.best_epoch IS NOT NULL AS from_history
FROM model_runs r LEFT JOIN v USING (run_id)
"""

_TREE = """
tree AS (SELECT code, arg_min_null(level, row_id) AS level, arg_min_null(parent, row_id) AS parent,
                arg_min_null(description, row_id) AS description, min(row_id) AS row_id
         FROM equipment WHERE code IS NOT NULL GROUP BY code)"""

_RESOLVED = f"""
{_TREE.strip()},
scoped AS (
  SELECT * FROM work_orders
  WHERE declared_at >= TIMESTAMP '2023-01-01' AND declared_at < TIMESTAMP '2024-07-01'
    AND level IN (3, 4) AND component IS NOT NULL
),
resolved AS (
  SELECT s.*, s.parent AS machine, coalesce(CASE WHEN p.code IS NULL THEN '' ELSE p.description END, NULL)
         AS machine_description
  FROM scoped s LEFT JOIN tree p ON p.code = s.parent
  WHERE s.level = 3 AND s.parent_level = 2 AND s.parent IS NOT NULL
  UNION ALL
  SELECT s.*, g.code AS machine, g.description AS machine_description
  FROM scoped s JOIN tree p ON p.code = s.parent JOIN tree g ON g.code = p.parent
  WHERE s.level = 4 AND g.level = 2
)"""

RESOLVE_MACHINE = f"""
WITH {_RESOLVED.strip()}
SELECT wo_id, component, level, machine, machine_description FROM resolved
"""

ELIGIBLE_ORDERS = f"""
WITH {_RESOLVED.strip()},
ok AS (SELECT component FROM resolved GROUP BY 1 HAVING count(*) >= 2)
SELECT wo_id, component, machine FROM resolved WHERE component IN (SELECT component FROM ok)
"""

COMPONENT_DIM = f"""
WITH {_RESOLVED.strip()},
e AS (SELECT * FROM resolved WHERE component IN (SELECT component FROM resolved GROUP BY 1 HAVING count(*) >= 2))
SELECT component,
       arg_min(machine, wo_id) FILTER (WHERE machine IS NOT NULL) AS machine,
       arg_min(machine_description, wo_id) FILTER (WHERE machine_description IS NOT NULL) AS machine_description,
       arg_min(description, wo_id) FILTER (WHERE description IS NOT NULL) AS description,
       arg_min(level, wo_id) FILTER (WHERE level IS NOT NULL) AS level,
       arg_min(root, wo_id) FILTER (WHERE root IS NOT NULL) AS root
FROM e GROUP BY component
"""

EVENT_DAYS = f"""
WITH {_RESOLVED.strip()},
e AS (SELECT * FROM resolved WHERE component IN (SELECT component FROM resolved GROUP BY 1 HAVING count(*) >= 2)),
ev AS (
  SELECT component, declared_at::DATE AS date, 1 AS f, 0 AS m, job_class, wo_id FROM e
  UNION ALL
  SELECT component, ended_at::DATE, 0, 1, NULL, NULL FROM e WHERE ended_at IS NOT NULL
)
SELECT component, date, max(f)::INTEGER AS failure, max(m)::INTEGER AS maintenance,
       arg_max_null(job_class, wo_id) FILTER (WHERE f = 1) AS job_class
FROM ev GROUP BY component, date
"""

REJECTED_ORDERS = f"""
WITH {_TREE.strip()},
seen AS (
  SELECT w.*, CASE
    WHEN declared_at IS NULL THEN 'no_date'
    WHEN declared_at < TIMESTAMP '2023-01-01' OR declared_at >= TIMESTAMP '2024-07-01' THEN 'period'
    WHEN w.level IS NULL OR w.level NOT IN (3, 4) THEN 'level'
    WHEN component IS NULL THEN 'no_component'
    WHEN w.parent IS NULL OR (w.level = 3 AND w.parent_level IS DISTINCT FROM 2)
      OR (w.level = 4 AND w.parent NOT IN (SELECT code FROM tree)) THEN 'parent'
    WHEN w.level = 4 AND w.parent NOT IN (SELECT p.code FROM tree p JOIN tree g ON g.code = p.parent WHERE g.level = 2) THEN 'machine'
  END AS reason
  FROM work_orders w
),
few AS (SELECT component FROM seen WHERE reason IS NULL GROUP BY 1 HAVING count(*) < 2)
SELECT wo_id, component, level, parent, coalesce(reason, 'few_orders') AS reason FROM seen
WHERE reason IS NOT NULL OR component IN (SELECT component FROM few)
"""

MACHINE_FAILURE_ROLLUP = f"""
WITH {_RESOLVED.strip()}
SELECT machine, date_trunc('month', declared_at)::DATE AS month, count(*) AS failures,
       sum(coalesce({_REPAIR}, 0))::BIGINT AS repair_days, sum(coalesce(cost, 0)) AS cost
FROM resolved WHERE machine IS NOT NULL GROUP BY 1, 2
"""

_CONTEXT = f"""
dim AS ({COMPONENT_DIM}),
facts AS ({EVENT_DAYS}),
last_day AS (SELECT max(date) AS p FROM facts WHERE failure = 1),
days AS (SELECT unnest(generate_series(DATE '2023-01-01', (SELECT p FROM last_day), INTERVAL 1 DAY))::DATE AS date),
panel AS (
  SELECT dim.component, dim.machine, days.date, CASE WHEN failure = 1 THEN days.date END AS fd,
         CASE WHEN maintenance = 1 THEN days.date END AS md
  FROM dim CROSS JOIN days LEFT JOIN facts ON facts.component = dim.component AND facts.date = days.date
),
seen AS (
  SELECT *, max(fd) OVER w AS lf, max(md) OVER w AS lm, count(fd) OVER w AS life,
         min(fd) OVER (PARTITION BY component ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nf
  FROM panel WINDOW w AS (PARTITION BY component ORDER BY date)
),
context AS (SELECT *, lf IS NOT NULL AND (lm IS NULL OR lm < lf) AS in_repair FROM seen)"""

MACHINE_AVAILABILITY = f"""
WITH {_CONTEXT.strip()},
daily AS (SELECT machine, date, bool_or(in_repair) AS down FROM context WHERE machine IS NOT NULL GROUP BY 1, 2)
SELECT machine, date_trunc('month', a.date)::DATE AS month, count(*)::INTEGER AS days,
       count(*) FILTER (WHERE down)::INTEGER AS down_days, 1 - count(*) FILTER (WHERE down) / count(*) AS availability,
       count(*) FILTER (WHERE down AND NOT EXISTS (
         FROM daily b WHERE b.machine = a.machine AND b.date = a.date - 1 AND b.down))::INTEGER AS outages
FROM daily a GROUP BY 1, 2
"""

FAILURE_SURVIVAL = f"""
WITH {_CONTEXT.strip()},
opened AS (SELECT machine, component, life, min(date) AS date, arg_min_null(nf, date) AS nf
           FROM context WHERE life > 0 AND NOT in_repair GROUP BY ALL),
lives AS (SELECT machine, coalesce(nf, (SELECT p FROM last_day)) - date AS days, nf IS NULL AS censored FROM opened),
lengths AS (
  SELECT machine, days::INTEGER AS days, count(*) FILTER (WHERE NOT censored) AS failed, count(*) FILTER (WHERE censored) AS censored,
         (SELECT count(*) FROM lives b WHERE b.machine IS NOT DISTINCT FROM a.machine AND b.days >= a.days) AS at_risk
  FROM lives a GROUP BY machine, days
)
SELECT machine, days, at_risk, failed, censored,
       (SELECT product(1 - b.failed / b.at_risk) FROM lengths b
        WHERE b.machine IS NOT DISTINCT FROM a.machine AND b.days <= a.days) AS survival
FROM lengths a
"""

NORMALIZE_EXPORT = """
SELECT batch_id, line_no, date_declaration AS declared_at, date_fin AS ended_at, date_creation AS created_at,
       equipment_code AS component, equipment_level AS level, parent_code AS parent, parent_level,
       type_travail AS job_class, cout_total AS cost, system_equipment AS root,
       equipment_description AS description, action_entity, source
FROM order_batches
"""

ALL = {
    "with_calendar": WITH_CALENDAR,
    "filter_levels": FILTER_LEVELS,
    "filter_period": FILTER_PERIOD,
    "dominant_year": DOMINANT_YEAR,
    "readiness_check": READINESS_CHECK,
    "log_overview": LOG_OVERVIEW,
    "missingness": MISSINGNESS,
    "level_distribution": LEVEL_DISTRIBUTION,
    "monthly_failures": MONTHLY_FAILURES,
    "weekday_failures": WEEKDAY_FAILURES,
    "cumulative_failures": CUMULATIVE_FAILURES,
    "top_components": TOP_COMPONENTS,
    "failure_frequency": FAILURE_FREQUENCY,
    "job_class_mix": JOB_CLASS_MIX,
    "cost_stats": COST_STATS,
    "monthly_cost": MONTHLY_COST,
    "repair_stats": REPAIR_STATS,
    "executive_summary": EXECUTIVE_SUMMARY,
    "regression_metrics": REGRESSION_METRICS,
    "alert_metrics": ALERT_METRICS,
    "grade_predictions": GRADE_PREDICTIONS,
    "error_distribution": ERROR_DISTRIBUTION,
    "failure_date_gap": FAILURE_DATE_GAP,
    "asymmetric_loss": ASYMMETRIC_LOSS,
    "leaderboard": LEADERBOARD,
    "best_epoch": BEST_EPOCH,
    "resolve_machine": RESOLVE_MACHINE,
    "eligible_orders": ELIGIBLE_ORDERS,
    "component_dim": COMPONENT_DIM,
    "event_days": EVENT_DAYS,
    "rejected_orders": REJECTED_ORDERS,
    "machine_failure_rollup": MACHINE_FAILURE_ROLLUP,
    "machine_availability": MACHINE_AVAILABILITY,
    "failure_survival": FAILURE_SURVIVAL,
    "normalize_export": NORMALIZE_EXPORT,
}
