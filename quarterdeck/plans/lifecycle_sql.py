"""Reference SQL (DuckDB dialect) for the lifecycle jobs, used to test them.

The snapshots of followed opportunities are cleaned by the same rules as open opportunities.
"""

from __future__ import annotations

from quarterdeck.plans.reference_sql import CLEAN_BOOKINGS_CTE, CLEAN_PIPELINE_CTE, _CURRENT, _LATEST, _date

_SNAPSHOTS_CTE = CLEAN_PIPELINE_CTE.replace("open_opportunities", "opp_snapshots").replace("clean_open_opps", "clean_snapshots")
_ENDS = f"""ends AS (SELECT opp_id, lower(trim(result)) AS result, {_date('closed_on')} AS closed_on FROM opp_results
  QUALIFY row_number() OVER (PARTITION BY opp_id ORDER BY loaded_at DESC, row_index DESC) = 1)"""
_WEEKLY = """weekly AS (SELECT * FROM clean_snapshots WHERE week_start IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY opp_id, week_start ORDER BY loaded_at DESC, row_index DESC) = 1)"""

BOOKED_VS_EXPECTED_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {CLEAN_PIPELINE_CTE}
SELECT b.row_index, b.opp_id, o.row_index AS snapshot_row_index, o.net_new_acv_usd AS expected_acv, b.net_new_acv_usd AS booked_acv,
       b.net_new_acv_usd - o.net_new_acv_usd AS acv_change, o.close_date AS expected_close, b.close_date,
       b.close_date - o.close_date AS days_late
FROM clean_bookings b LEFT JOIN clean_open_opps o
  ON o.opp_id = b.opp_id AND o.loaded_at < b.loaded_at AND o.week_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.row_index ORDER BY o.week_start DESC NULLS LAST, o.loaded_at DESC, o.row_index DESC) = 1"""

MANAGER_PEAK_LOAD_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {CLEAN_PIPELINE_CTE}, {_CURRENT}, {_LATEST},
spans AS (
  SELECT reporting_manager AS manager, created_date AS a, close_date AS z, net_new_acv_usd AS acv FROM ldv
  UNION ALL SELECT reporting_manager, created_date, close_date, net_new_acv_usd FROM cur WHERE opp_id NOT IN (SELECT opp_id FROM booked_deals)),
kept AS (SELECT * FROM spans WHERE manager IS NOT NULL AND a <= z),
days AS (SELECT manager, CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS day, acv FROM kept),
load AS (SELECT manager, day, count(*) AS opps, sum(acv) FILTER (acv > 0) AS acv FROM days GROUP BY manager, day)
SELECT manager, (SELECT count(*) FROM kept k WHERE k.manager = load.manager) AS opps, max(opps) AS peak_opps,
       min_by(day, (-opps, day)) AS peak_day, max(acv) AS peak_acv, min_by(day, (-acv, day)) FILTER (acv IS NOT NULL) AS peak_acv_day
FROM load GROUP BY manager"""

WIN_TIME_CURVE_SQL = f"""WITH {_SNAPSHOTS_CTE}, {_CURRENT.replace("clean_open_opps", "clean_snapshots")}, {_ENDS},
watched AS (
  SELECT c.product_flag AS product, e.result, coalesce(e.closed_on, DATE '2025-03-31') - c.created_date AS age
  FROM cur c LEFT JOIN ends e ON c.opp_id = e.opp_id AND e.result IN ('won', 'lost') AND e.closed_on <= DATE '2025-03-31'),
ages AS (
  SELECT product, age, count(*) FILTER (result = 'won') AS won, count(*) FILTER (result = 'lost') AS lost
  FROM watched WHERE age >= 0 GROUP BY product, age HAVING count(result) > 0),
risk AS (
  SELECT *, (SELECT count(*) FROM watched w WHERE w.product IS NOT DISTINCT FROM ages.product AND w.age >= ages.age) AS at_risk FROM ages),
curve AS (
  SELECT *, product(1 - (won + lost) / at_risk) OVER (PARTITION BY product ORDER BY age) AS still_open FROM risk),
steps AS (SELECT *, lag(still_open, 1, 1.0) OVER (PARTITION BY product ORDER BY age) AS before FROM curve)
SELECT product, age AS age_days, at_risk, won, lost, still_open, sum(won / at_risk * before) OVER w AS won_share, sum(lost / at_risk * before) OVER w AS lost_share
FROM steps WINDOW w AS (PARTITION BY product ORDER BY age)"""

SLIPPED_THEN_SHRUNK_SQL = f"""WITH {_SNAPSHOTS_CTE}, {_ENDS}, {_WEEKLY},
slips AS (
  SELECT opp_id, week_start, net_new_acv_usd AS acv, close_date > lag(close_date) OVER (PARTITION BY opp_id ORDER BY week_start) AS slip
  FROM weekly WHERE close_date IS NOT NULL AND net_new_acv_usd > 0),
nth AS (SELECT *, row_number() OVER (PARTITION BY opp_id ORDER BY week_start) AS n FROM slips WHERE slip)
SELECT a.opp_id, a.week_start AS first_slip, b.week_start AS second_slip, s.week_start AS shrunk, b.acv AS acv_before, s.acv AS acv_after,
       coalesce(e.result, 'open') AS result
FROM nth a JOIN nth b ON a.opp_id = b.opp_id AND a.n = 1 AND b.n = 2
JOIN slips s ON s.opp_id = a.opp_id AND s.week_start > b.week_start AND s.acv <= 0.9 * b.acv
LEFT JOIN ends e ON e.opp_id = a.opp_id
QUALIFY row_number() OVER (PARTITION BY a.opp_id ORDER BY s.week_start) = 1"""

LIFECYCLE_SQL = {
    "booked_vs_expected": BOOKED_VS_EXPECTED_SQL,
    "manager_peak_load": MANAGER_PEAK_LOAD_SQL,
    "win_time_curve": WIN_TIME_CURVE_SQL,
    "slipped_then_shrunk": SLIPPED_THEN_SHRUNK_SQL,
}
