"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each constant is one self-contained query over the raw extract tables, registered as
views under their stored names (booked_deals, open_opportunities, forecast_submissions,
sales_targets). The cleaning rules are restated here in SQL, independently of the
DataFrame code. Ratios are rounded in integer arithmetic, because DuckDB divides
decimals as doubles.
"""

from __future__ import annotations

from quarterdeck.model import (
    DEFAULT_PERIOD, MSG_CHURN_NAME, MSG_FORECAST_REGION, MSG_PIPELINE_ACV, MSG_REGION_REPAIRED,
    MSG_RENEWAL, MSG_TARGET_ACV, MSG_UNMARKED_CHURN, NULL_TOKENS, VALID_REGIONS,
)

_P0, _P1 = f"DATE '{DEFAULT_PERIOD.start}'", f"DATE '{DEFAULT_PERIOD.end}'"
_D = DEFAULT_PERIOD.days


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_q(t) for t in NULL_TOKENS)
_REGIONS = ", ".join(_q(r) for r in VALID_REGIONS)


def _tok(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _money(c: str) -> str:
    body = f"trim(regexp_replace({_tok(c)}, '[$,]', '', 'g'))"
    return (f"(CASE WHEN regexp_full_match({body}, '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST(round(TRY_CAST({body} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END)")


def _date(c: str) -> str:
    t = f"trim({_tok(c)})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE)"
        f" WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d %H:%M:%S') AS DATE)"
        f" WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE)"
        f" WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') THEN CAST(try_strptime(regexp_replace({t}, '/(\\d{{2}})$', '/20\\1'), '%m/%d/%Y') AS DATE)"
        " END)"
    )


def _ratio(a: str, b: str, scale: int) -> str:
    """round(a / b, scale) half away from zero, exact, for money a and b."""
    p = 10 ** scale
    ai, bi = f"CAST(round(({a}) * 100) AS HUGEINT)", f"CAST(round(({b}) * 100) AS HUGEINT)"
    return (f"CAST(CAST(sign({ai}) * sign({bi}) * ((2 * abs({ai}) * {p} + abs({bi})) // nullif(2 * abs({bi}), 0)) AS DOUBLE)"
            f" / {p} AS DECIMAL(18,{scale}))")


_DATES = ["close_date", "start_date", "created_date", "qualified_date", "week_start"]

CLEAN_BOOKINGS_CTE = f"""
cb0 AS (
  SELECT row_index, {_tok('opp_id')} AS opp_id, {_tok('opp_name')} AS opp_name, {_tok('opp_type')} AS opp_type,
         {_tok('"type"')} AS "type", {_tok('deal_type')} AS deal_type, {_tok('product_flag')} AS product_flag,
         {_tok('reporting_region')} AS rr, {_tok('crm_region')} AS crm_region,
         {_tok('reporting_manager')} AS reporting_manager, {_money('net_new_acv_usd')} AS acv,
         {', '.join(f"{_date(c)} AS {c}" for c in _DATES)}, loaded_at
  FROM booked_deals),
cb1 AS (
  SELECT *, NOT coalesce(rr IN ({_REGIONS}), false) AS h4, coalesce(acv < 0, false) AS neg,
         coalesce(acv < 0, false) AND NOT coalesce(starts_with(opp_name, 'CHURN'), false) AS h5
  FROM cb0),
cb2 AS (
  SELECT *, (CASE WHEN h4 THEN {_q(MSG_REGION_REPAIRED + '; ')} ELSE '' END
          || CASE WHEN h5 THEN {_q(MSG_CHURN_NAME + '; ')} ELSE '' END
          || CASE WHEN neg THEN {_q(MSG_RENEWAL + '; ')} ELSE '' END
          || CASE WHEN neg THEN {_q(MSG_UNMARKED_CHURN + '; ')} ELSE '' END) AS dq_flag
  FROM cb1),
clean_bookings AS (
  SELECT row_index, opp_id, CASE WHEN h5 THEN 'CHURN - ' || opp_name ELSE opp_name END AS opp_name,
         CASE WHEN neg THEN 'Renewal' ELSE opp_type END AS opp_type, "type", deal_type, product_flag,
         CASE WHEN h4 THEN crm_region ELSE rr END AS reporting_region, crm_region, reporting_manager,
         acv AS net_new_acv_usd, {', '.join(_DATES)}, loaded_at, dq_flag,
         CASE WHEN neg THEN 'Churn' ELSE opp_type END AS outcome,
         CASE WHEN dq_flag <> '' THEN 'Failed' ELSE 'Pass' END AS dq_check, h4, h5, neg,
         opp_type AS original_opp_type
  FROM cb2)"""

CLEAN_PIPELINE_CTE = f"""
clean_open_opps AS (
  SELECT row_index, {_tok('opp_id')} AS opp_id, {_tok('reporting_region')} AS reporting_region,
         {_tok('reporting_manager')} AS reporting_manager, {_tok('product_flag')} AS product_flag,
         {_money('net_new_acv_usd')} AS net_new_acv_usd, {', '.join(f"{_date(c)} AS {c}" for c in _DATES)}, loaded_at,
         CASE WHEN coalesce({_money('net_new_acv_usd')} <= 0, true) THEN {_q(MSG_PIPELINE_ACV + '; ')} ELSE '' END AS dq_flag,
         CASE WHEN coalesce({_money('net_new_acv_usd')} <= 0, true) THEN 'Failed' ELSE 'Pass' END AS dq_check
  FROM open_opportunities)"""

CLEAN_FORECAST_CTE = f"""
cf0 AS (
  SELECT row_index, {_tok('region')} AS region0, {_tok('level')} AS level, {_tok('manager')} AS manager,
         {_tok('product')} AS product, {_money('forecast_value')} AS forecast_value, {_tok('crm_region')} AS crm_region
  FROM forecast_submissions
  WHERE NOT coalesce(lower({_tok('product')}) = 'total', false)),
clean_forecast AS (
  SELECT row_index, CASE WHEN h THEN crm_region ELSE region0 END AS region, level, manager, product, forecast_value,
         crm_region, CASE WHEN h THEN {_q(MSG_FORECAST_REGION + '; ')} ELSE '' END AS dq_flag,
         CASE WHEN h THEN 'Failed' ELSE 'Pass' END AS dq_check
  FROM (SELECT *, NOT coalesce(region0 IN ({_REGIONS}), false) AS h FROM cf0))"""

CLEAN_TARGETS_CTE = f"""
clean_targets AS (
  SELECT row_index, {_tok('region')} AS region, {_tok('hierarchy')} AS hierarchy, {_tok('status')} AS status,
         {_tok('"type"')} AS "type", {_tok('product')} AS product, {_money('net_new_acv_target')} AS net_new_acv_target,
         CASE WHEN coalesce({_money('net_new_acv_target')} <= 0, true) THEN {_q(MSG_TARGET_ACV + '; ')} ELSE '' END AS dq_flag,
         CASE WHEN coalesce({_money('net_new_acv_target')} <= 0, true) THEN 'Failed' ELSE 'Pass' END AS dq_check
  FROM sales_targets
  WHERE NOT coalesce(lower({_tok('"type"')}) = 'total', false))"""

_BOOKING_COLS = ("row_index, opp_id, opp_name, opp_type, \"type\", deal_type, product_flag, reporting_region, crm_region, "
                 "reporting_manager, net_new_acv_usd, close_date, start_date, created_date, qualified_date, week_start, "
                 "loaded_at, dq_flag, outcome, dq_check")

CLEAN_BOOKINGS_SQL = f"WITH {CLEAN_BOOKINGS_CTE}\nSELECT {_BOOKING_COLS} FROM clean_bookings"
CLEAN_OPEN_OPPS_SQL = f"WITH {CLEAN_PIPELINE_CTE}\nSELECT * FROM clean_open_opps"
CLEAN_FORECAST_SQL = f"WITH {CLEAN_FORECAST_CTE}\nSELECT * FROM clean_forecast"
CLEAN_TARGETS_SQL = f"WITH {CLEAN_TARGETS_CTE}\nSELECT * FROM clean_targets"

DQ_ISSUE_LOG_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {CLEAN_PIPELINE_CTE}, {CLEAN_FORECAST_CTE}, {CLEAN_TARGETS_CTE}
SELECT 'bookings' AS dataset, row_index, 'reporting_region' AS "column", {_q(MSG_REGION_REPAIRED)} AS issue, reporting_region AS value FROM clean_bookings WHERE h4
UNION ALL SELECT 'bookings', row_index, 'opp_name', {_q(MSG_CHURN_NAME)}, opp_name FROM clean_bookings WHERE h5
UNION ALL SELECT 'bookings', row_index, 'deal_type', {_q(MSG_RENEWAL)}, deal_type FROM clean_bookings WHERE neg
UNION ALL SELECT 'bookings', row_index, 'net_new_acv_usd', {_q(MSG_UNMARKED_CHURN)}, CAST(net_new_acv_usd AS VARCHAR) FROM clean_bookings WHERE neg
UNION ALL SELECT 'forecast', row_index, 'region', {_q(MSG_FORECAST_REGION)}, region FROM clean_forecast WHERE dq_flag <> ''
UNION ALL SELECT 'pipeline', row_index, 'net_new_acv_usd', {_q(MSG_PIPELINE_ACV)}, CAST(net_new_acv_usd AS VARCHAR) FROM clean_open_opps WHERE dq_flag <> ''
UNION ALL SELECT 'targets', row_index, 'net_new_acv_target', {_q(MSG_TARGET_ACV)}, CAST(net_new_acv_target AS VARCHAR) FROM clean_targets WHERE dq_flag <> ''"""

_CHANNELS = "mc AS (SELECT DISTINCT reporting_manager AS manager, deal_type AS channel_type FROM clean_bookings)"
_CURRENT = ("cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY opp_id ORDER BY week_start DESC, loaded_at DESC, "
            "row_index DESC) AS rn FROM clean_open_opps WHERE week_start IS NOT NULL) WHERE rn = 1)")
_LATEST = ("ldv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY opp_id ORDER BY loaded_at DESC, row_index DESC) AS rn, "
           "count(*) OVER (PARTITION BY opp_id) AS versions FROM clean_bookings) WHERE rn = 1)")


def _with_global(src: str, measure: str, name: str) -> str:
    return (f"SELECT region, product, channel_type, sum({measure}) AS {name} FROM {src} GROUP BY region, product, channel_type "
            f"UNION ALL SELECT 'GLOBAL', product, channel_type, sum({measure}) FROM {src} GROUP BY product, channel_type")


def _on(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} = {b}.{c}" for c in ("region", "product", "channel_type"))


FORECAST_ATTAINMENT_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {CLEAN_FORECAST_CTE}, {CLEAN_TARGETS_CTE}, {_CHANNELS},
f AS (SELECT f.region, f.product, coalesce(mc.channel_type, 'Direct') AS channel_type, f.forecast_value
      FROM clean_forecast f LEFT JOIN mc ON f.manager = mc.manager
      WHERE f.level = 'Manager' AND f.product IS NOT NULL AND lower(f.product) <> 'total'
        AND f.region IN ('AMER', 'EMEA', 'APAC', 'JAPAN', 'DASH')),
fs AS ({_with_global('f', 'forecast_value', 'forecast')}),
t AS (SELECT region, product, "type" AS channel_type, net_new_acv_target FROM clean_targets
      WHERE product IS NOT NULL AND lower(product) <> 'total' AND region IS NOT NULL AND region <> 'GLOBAL'),
ts AS ({_with_global('t', 'net_new_acv_target', 'target')})
SELECT fs.region, fs.product, fs.channel_type, fs.forecast, ts.target, {_ratio('fs.forecast', 'ts.target', 2)} AS attainment_ratio
FROM fs LEFT JOIN ts ON {_on('fs', 'ts')}"""

OPPORTUNITY_COVERAGE_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {CLEAN_PIPELINE_CTE}, {CLEAN_TARGETS_CTE}, {_CHANNELS}, {_CURRENT},
p AS (SELECT c.reporting_region AS region, c.product_flag AS product, coalesce(mc.channel_type, 'UNKNOWN') AS channel_type,
             c.net_new_acv_usd AS acv
      FROM cur c LEFT JOIN mc ON c.reporting_manager = mc.manager
      WHERE c.net_new_acv_usd > 0 AND c.close_date BETWEEN {_P0} AND {_P1}),
ps AS ({_with_global('p', 'acv', 'pipeline')}),
b AS (SELECT reporting_region AS region, product_flag AS product, deal_type AS channel_type, net_new_acv_usd AS acv
      FROM clean_bookings WHERE close_date BETWEEN {_P0} AND {_P1}),
bs AS ({_with_global('b', 'acv', 'bookings')}),
ts AS (SELECT region, product, "type" AS channel_type, sum(net_new_acv_target) AS target FROM clean_targets
       WHERE region IS NOT NULL AND product IS NOT NULL AND "type" IS NOT NULL AND product <> 'Total' AND "type" <> 'Total'
       GROUP BY region, product, "type")
SELECT ps.region, ps.product, ps.channel_type, ps.pipeline, coalesce(bs.bookings, 0) AS bookings, coalesce(ts.target, 0) AS target,
       {_ratio('ps.pipeline', 'ts.target - coalesce(bs.bookings, 0)', 2)} AS coverage_ratio
FROM ps LEFT JOIN bs ON {_on('ps', 'bs')} LEFT JOIN ts ON {_on('ps', 'ts')}"""

_GRID = f"""bk AS (SELECT reporting_region AS region, product_flag AS product, deal_type AS channel_type, close_date AS d,
             net_new_acv_usd AS acv FROM clean_bookings WHERE close_date BETWEEN {_P0} AND {_P1}),
series AS (SELECT DISTINCT region, product, channel_type FROM bk),
cal AS (SELECT CAST(unnest(generate_series({_P0}, {_P1}, INTERVAL 1 DAY)) AS DATE) AS d),
sums AS (SELECT d, region, product, channel_type, sum(acv) AS acv FROM bk GROUP BY d, region, product, channel_type),
filled AS (SELECT c.d, s.region, s.product, s.channel_type, coalesce(x.acv, 0) AS daily
           FROM series s CROSS JOIN cal c
           LEFT JOIN sums x ON c.d = x.d AND s.region = x.region AND s.product = x.product AND s.channel_type = x.channel_type),
w AS (SELECT *, sum(daily) OVER (PARTITION BY region, product, channel_type ORDER BY d ROWS UNBOUNDED PRECEDING) AS run,
             max(CASE WHEN daily > 0 THEN d END) OVER (PARTITION BY region, product, channel_type) AS last_day,
             row_number() OVER (PARTITION BY region, product, channel_type ORDER BY d) AS pday
      FROM filled)"""

DAILY_PACING_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {CLEAN_FORECAST_CTE}, {CLEAN_TARGETS_CTE}, {_GRID},
fr AS (SELECT region, product, 'Direct' AS channel_type, {_ratio('sum(forecast_value)', str(_D), 3)} AS fv FROM clean_forecast
       WHERE level = 'Manager' AND product IS NOT NULL AND lower(product) <> 'total' GROUP BY region, product),
tr AS (SELECT region, product, "type" AS channel_type, {_ratio('sum(net_new_acv_target)', str(_D), 3)} AS tv FROM clean_targets
       WHERE "type" IS NOT NULL AND region IS NOT NULL AND lower("type") <> 'total' AND lower(region) <> 'global'
       GROUP BY region, product, "type")
SELECT w.d AS calendar_day, w.region, w.product, w.channel_type, w.daily AS daily_acv, fr.fv AS forecast_value,
       tr.tv AS target_value, CASE WHEN w.d <= w.last_day THEN w.run END AS cumulative_acv, w.pday AS pacing_day,
       {_ratio('w.pday', str(_D), 3)} AS pct_qtr_elapsed
FROM w LEFT JOIN fr ON {_on('w', 'fr')} LEFT JOIN tr ON {_on('w', 'tr')}"""

PACING_ROLLUP_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {_GRID},
per_day AS (SELECT d, sum(daily) AS daily, max(pday) AS pday FROM w GROUP BY d),
curve AS (SELECT d, daily, sum(daily) OVER (ORDER BY d ROWS UNBOUNDED PRECEDING) AS cum, pday,
                 {_ratio('pday', str(_D), 4)} AS pct FROM per_day)
SELECT d AS calendar_day, daily AS daily_acv, cum AS cumulative_acv, pday AS pacing_day, pct AS pct_qtr_elapsed,
       pct * max(cum) OVER () AS linear_pace
FROM curve"""

MANAGER_CHANNELS_SQL = f"WITH {CLEAN_BOOKINGS_CTE}, {_CHANNELS}\nSELECT manager, channel_type FROM mc"

ACTIVE_SERIES_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}
SELECT reporting_region AS region, product_flag AS product, deal_type AS channel_type, count(*) AS "rows"
FROM clean_bookings WHERE close_date BETWEEN {_P0} AND {_P1} GROUP BY 1, 2, 3"""

CURRENT_OPEN_OPPS_SQL = f"WITH {CLEAN_PIPELINE_CTE}, {_CURRENT}\nSELECT * EXCLUDE (rn) FROM cur"

LATEST_DEAL_VERSIONS_SQL = f"WITH {CLEAN_BOOKINGS_CTE}, {_LATEST}\nSELECT {_BOOKING_COLS}, versions FROM ldv"

PERIOD_BOOKINGS_BY_DIMS_SQL = f"""WITH {CLEAN_BOOKINGS_CTE},
b AS (SELECT reporting_region AS region, product_flag AS product, deal_type AS channel_type, net_new_acv_usd AS acv
      FROM clean_bookings WHERE close_date BETWEEN {_P0} AND {_P1})
SELECT 'region' AS level, region, product, channel_type, sum(acv) AS bookings, count(*) AS deals FROM b GROUP BY 2, 3, 4
UNION ALL SELECT 'global', 'GLOBAL', product, channel_type, sum(acv), count(*) FROM b GROUP BY 3, 4"""

WEEKLY_BOOKINGS_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}
SELECT CAST(date_trunc('week', close_date) AS DATE) AS week, reporting_region AS region, product_flag AS product,
       deal_type AS channel_type, sum(net_new_acv_usd) AS acv, count(*) AS deals,
       count(*) FILTER (WHERE net_new_acv_usd < 0) AS churn_deals
FROM clean_bookings WHERE close_date IS NOT NULL GROUP BY 1, 2, 3, 4"""

BOOKINGS_SUBTOTALS_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}
SELECT CAST(GROUPING(reporting_region, product_flag, deal_type) AS INTEGER) AS grouping_id, reporting_region AS region,
       product_flag AS product, deal_type AS channel_type, sum(net_new_acv_usd) AS acv, count(*) AS deals
FROM clean_bookings WHERE close_date BETWEEN {_P0} AND {_P1}
GROUP BY CUBE (reporting_region, product_flag, deal_type)"""

REGION_MISMATCH_MATRIX_SQL = f"""SELECT rr AS reporting_region, crm AS crm_region, count(*) AS "rows", sum(acv) AS acv,
       NOT coalesce(rr IN ({_REGIONS}), false) AS repaired,
       CASE WHEN NOT coalesce(rr IN ({_REGIONS}), false) THEN crm ELSE rr END AS result_region
FROM (SELECT {_tok('reporting_region')} AS rr, {_tok('crm_region')} AS crm, {_money('net_new_acv_usd')} AS acv FROM booked_deals)
GROUP BY rr, crm"""

GLOBAL_TARGET_CHECK_SQL = f"""WITH {CLEAN_TARGETS_CTE},
t AS (SELECT * FROM clean_targets WHERE product IS NOT NULL AND "type" IS NOT NULL AND product <> 'Total' AND "type" <> 'Total'),
d AS (SELECT product, "type" AS channel_type, sum(net_new_acv_target) AS derived_global FROM t
      WHERE region IS NOT NULL AND region <> 'GLOBAL' GROUP BY 1, 2),
s AS (SELECT product, "type" AS channel_type, sum(net_new_acv_target) AS stored_global FROM t WHERE region = 'GLOBAL' GROUP BY 1, 2)
SELECT coalesce(d.product, s.product) AS product, coalesce(d.channel_type, s.channel_type) AS channel_type,
       derived_global, stored_global, stored_global - derived_global AS difference
FROM d FULL OUTER JOIN s ON d.product = s.product AND d.channel_type = s.channel_type"""

TARGET_RUN_RATE_SQL = f"""WITH {CLEAN_TARGETS_CTE}
SELECT region, product, "type" AS channel_type, {_ratio('sum(net_new_acv_target)', str(_D), 3)} AS target_value
FROM clean_targets
WHERE "type" IS NOT NULL AND region IS NOT NULL AND lower("type") <> 'total' AND lower(region) <> 'global'
GROUP BY region, product, "type\""""

FORECAST_RUN_RATE_SQL = f"""WITH {CLEAN_FORECAST_CTE}
SELECT region, product, 'Direct' AS channel_type, {_ratio('sum(forecast_value)', str(_D), 3)} AS forecast_value
FROM clean_forecast WHERE level = 'Manager' AND product IS NOT NULL AND lower(product) <> 'total'
GROUP BY region, product"""

PARSE_AMOUNTS_SQL = f"""SELECT 'bookings' AS dataset, row_index, net_new_acv_usd AS raw_value, {_money('net_new_acv_usd')} AS amount FROM booked_deals
UNION ALL SELECT 'pipeline', row_index, net_new_acv_usd, {_money('net_new_acv_usd')} FROM open_opportunities
UNION ALL SELECT 'forecast', row_index, forecast_value, {_money('forecast_value')} FROM forecast_submissions
UNION ALL SELECT 'targets', row_index, net_new_acv_target, {_money('net_new_acv_target')} FROM sales_targets"""


def _copies(table: str, dataset: str, cols: str) -> str:
    return (f"SELECT '{dataset}' AS dataset, min(row_index) AS first_row_index, opp_id, count(*) AS copies, "
            f"list_sort(list(row_index)) AS row_indexes FROM {table} GROUP BY {cols} HAVING count(*) >= 2")


DUPLICATE_EXTRACT_ROWS_SQL = (
    _copies("booked_deals", "bookings", "opp_id, opp_name, opp_type, \"type\", deal_type, product_flag, reporting_region, "
            "crm_region, reporting_manager, net_new_acv_usd, close_date, start_date, created_date, qualified_date, week_start, loaded_at")
    + "\nUNION ALL\n"
    + _copies("open_opportunities", "pipeline", "opp_id, reporting_region, reporting_manager, product_flag, net_new_acv_usd, "
              "close_date, start_date, created_date, qualified_date, week_start, loaded_at")
)

MANAGER_RANKINGS_SQL = f"""WITH {CLEAN_BOOKINGS_CTE},
per AS (SELECT reporting_region AS region, reporting_manager AS manager, sum(net_new_acv_usd) AS acv, count(*) AS deals
        FROM clean_bookings WHERE close_date BETWEEN {_P0} AND {_P1} AND reporting_manager IS NOT NULL AND net_new_acv_usd IS NOT NULL
        GROUP BY 1, 2)
SELECT region, manager, acv, deals, CAST(rank() OVER (PARTITION BY region ORDER BY acv DESC) AS INTEGER) AS rank,
       CAST(acv AS DOUBLE) / nullif(CAST(sum(acv) OVER (PARTITION BY region) AS DOUBLE), 0) AS share
FROM per"""

HEAVY_HITTER_MANAGERS_SQL = """WITH per AS (SELECT reporting_manager AS manager, count(*) AS n FROM booked_deals GROUP BY 1),
tot AS (SELECT sum(n) AS total FROM per)
SELECT manager, n AS est_rows, n / total AS share FROM per, tot WHERE manager IS NOT NULL AND n >= 0.01 * total"""


_IN_P = f"BETWEEN {_P0} AND {_P1}"
_UTC_DAY = "CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)"
_QEND = "CAST(date_trunc('quarter', close_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE)"
_WEEKLY = ("wk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY opp_id, week_start ORDER BY loaded_at DESC, "
           "row_index DESC) AS rn FROM clean_open_opps WHERE week_start IS NOT NULL) WHERE rn = 1)")
_FORECAST_DIMS = f"""f AS (SELECT f.region, f.product, coalesce(mc.channel_type, 'Direct') AS channel_type, f.forecast_value
      FROM clean_forecast f LEFT JOIN mc ON f.manager = mc.manager
      WHERE f.level = 'Manager' AND f.product IS NOT NULL AND lower(f.product) <> 'total'
        AND f.region IN ('AMER', 'EMEA', 'APAC', 'JAPAN', 'DASH'))"""
_PIPE_ROWS = f"""p AS (SELECT c.reporting_region AS region, c.product_flag AS product, coalesce(mc.channel_type, 'UNKNOWN') AS channel_type,
             c.net_new_acv_usd AS acv
      FROM cur c LEFT JOIN mc ON c.reporting_manager = mc.manager
      WHERE c.net_new_acv_usd > 0 AND c.close_date {_IN_P})"""

PERIOD_OPEN_OPPS_BY_DIMS_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {CLEAN_PIPELINE_CTE}, {_CHANNELS}, {_CURRENT}, {_PIPE_ROWS}
SELECT 'region' AS level, region, product, channel_type, sum(acv) AS pipeline, count(*) AS opps FROM p GROUP BY 2, 3, 4
UNION ALL SELECT 'global', 'GLOBAL', product, channel_type, sum(acv), count(*) FROM p GROUP BY 3, 4"""

MANAGER_DQ_ISSUES_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}
SELECT reporting_manager AS manager, count(*) AS "rows", count(*) FILTER (WHERE dq_check = 'Failed') AS failed_rows,
       count(*) FILTER (WHERE h4) AS region_repairs, count(*) FILTER (WHERE h5) AS name_repairs,
       count(*) FILTER (WHERE neg) AS churn_rows,
       CAST(count(*) FILTER (WHERE dq_check = 'Failed') AS DOUBLE) / count(*) AS failed_share
FROM clean_bookings GROUP BY 1"""

CHURN_BY_DIMS_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}
SELECT CAST(date_trunc('month', close_date) AS DATE) AS month, reporting_region AS region, product_flag AS product,
       deal_type AS channel_type, count(*) AS churn_deals, sum(net_new_acv_usd) AS churn_acv,
       count(*) FILTER (WHERE h5) AS renamed,
       count(*) FILTER (WHERE NOT coalesce(contains(lower(original_opp_type), 'churn'), false)) AS untyped
FROM clean_bookings WHERE outcome = 'Churn' AND close_date IS NOT NULL GROUP BY 1, 2, 3, 4"""

OUTCOME_MIX_BY_MONTH_SQL = f"""WITH {CLEAN_BOOKINGS_CTE},
per AS (SELECT CAST(date_trunc('month', close_date) AS DATE) AS month, outcome, count(*) AS deals, sum(net_new_acv_usd) AS acv
        FROM clean_bookings WHERE close_date IS NOT NULL GROUP BY 1, 2)
SELECT month, outcome, deals, acv, CAST(deals AS DOUBLE) / sum(deals) OVER (PARTITION BY month) AS share_of_month FROM per"""

CHANNEL_MIX_SQL = f"""WITH {CLEAN_BOOKINGS_CTE},
per AS (SELECT reporting_region AS region, product_flag AS product, deal_type AS channel_type, sum(net_new_acv_usd) AS acv,
               count(*) AS deals FROM clean_bookings WHERE close_date {_IN_P} AND net_new_acv_usd > 0 GROUP BY 1, 2, 3)
SELECT region, product, channel_type, acv, deals,
       CAST(acv AS DOUBLE) / nullif(CAST(sum(acv) OVER (PARTITION BY region, product) AS DOUBLE), 0) AS acv_share FROM per"""

DEAL_SIZE_BANDS_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {_LATEST}
SELECT product_flag AS product,
       CASE WHEN net_new_acv_usd < 0 THEN 'negative' WHEN net_new_acv_usd < 10000 THEN '0-9999.99'
            WHEN net_new_acv_usd < 50000 THEN '10000-49999.99' WHEN net_new_acv_usd < 250000 THEN '50000-249999.99'
            ELSE '250000 and over' END AS band,
       count(*) AS deals, sum(net_new_acv_usd) AS acv
FROM ldv WHERE close_date {_IN_P} AND net_new_acv_usd IS NOT NULL GROUP BY 1, 2"""

LATE_BOOKING_ARRIVALS_SQL = f"""WITH {CLEAN_BOOKINGS_CTE},
r AS (SELECT CAST(date_trunc('quarter', close_date) AS DATE) AS quarter_start, {_QEND} AS qend, {_UTC_DAY} AS loaded,
             net_new_acv_usd AS acv FROM clean_bookings WHERE close_date IS NOT NULL)
SELECT quarter_start, count(*) AS "rows", count(*) FILTER (WHERE loaded > qend) AS late_rows, sum(acv) AS acv,
       sum(acv) FILTER (WHERE loaded > qend) AS late_acv,
       CAST(count(*) FILTER (WHERE loaded > qend) AS DOUBLE) / count(*) AS late_share,
       CAST(max(loaded - qend) FILTER (WHERE loaded > qend) AS INTEGER) AS max_days_late
FROM r GROUP BY 1"""

QUARTERLY_BOOKINGS_TREND_SQL = f"""WITH {CLEAN_BOOKINGS_CTE},
q AS (SELECT CAST(date_trunc('quarter', close_date) AS DATE) AS quarter_start, reporting_region AS region, product_flag AS product,
             deal_type AS channel_type, sum(net_new_acv_usd) AS acv FROM clean_bookings WHERE close_date IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT q.quarter_start, q.region, q.product, q.channel_type, q.acv, p.acv AS prev_acv,
       CASE WHEN q.acv IS NOT NULL AND p.acv IS NOT NULL THEN {_ratio('q.acv - p.acv', 'p.acv', 4)} END AS growth
FROM q LEFT JOIN q AS p ON p.quarter_start = CAST(q.quarter_start - INTERVAL 3 MONTH AS DATE)
  AND p.region IS NOT DISTINCT FROM q.region AND p.product IS NOT DISTINCT FROM q.product
  AND p.channel_type IS NOT DISTINCT FROM q.channel_type"""

ROLLING_BOOKINGS_30D_SQL = f"""WITH {CLEAN_BOOKINGS_CTE},
regions AS (SELECT DISTINCT reporting_region AS region FROM clean_bookings WHERE close_date {_IN_P} AND reporting_region IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series({_P0}, {_P1}, INTERVAL 1 DAY)) AS DATE) AS day)
SELECT d.day, r.region, coalesce(sum(b.net_new_acv_usd), 0) AS acv_30d, count(b.row_index) AS deals_30d
FROM regions r CROSS JOIN days d
LEFT JOIN clean_bookings b ON b.reporting_region = r.region AND b.close_date BETWEEN d.day - 29 AND d.day
GROUP BY 1, 2"""

MANAGER_CHANNEL_CONFLICTS_SQL = f"""WITH {CLEAN_BOOKINGS_CTE},
tot AS (SELECT count(*) AS n FROM clean_bookings),
per AS (SELECT reporting_manager AS manager, list_sort(list(DISTINCT deal_type)) AS channels, count(*) AS booking_rows
        FROM clean_bookings WHERE reporting_manager IS NOT NULL AND deal_type IS NOT NULL GROUP BY 1)
SELECT manager, channels, booking_rows, CAST(booking_rows AS DOUBLE) / n AS share_of_rows FROM per, tot
WHERE len(channels) >= 2"""

LAST_ACTIVE_DAY_SQL = f"""WITH {CLEAN_BOOKINGS_CTE},
d AS (SELECT reporting_region AS region, product_flag AS product, deal_type AS channel_type, close_date, sum(net_new_acv_usd) AS net
      FROM clean_bookings WHERE close_date {_IN_P} AND reporting_region IS NOT NULL AND product_flag IS NOT NULL
        AND deal_type IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT region, product, channel_type, max(close_date) AS last_close_date FROM d WHERE net > 0 GROUP BY 1, 2, 3"""

PACING_GAP_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {CLEAN_TARGETS_CTE}, {_GRID},
tr AS (SELECT region, product, "type" AS channel_type, {_ratio('sum(net_new_acv_target)', str(_D), 3)} AS tv FROM clean_targets
       WHERE "type" IS NOT NULL AND region IS NOT NULL AND lower("type") <> 'total' AND lower(region) <> 'global'
       GROUP BY region, product, "type")
SELECT w.d AS calendar_day, w.region, w.product, w.channel_type, w.run AS running_acv, tr.tv * w.pday AS on_pace_acv,
       w.run - tr.tv * w.pday AS gap, (w.run - tr.tv * w.pday) < 0 AS behind
FROM w LEFT JOIN tr ON {_on('w', 'tr')}"""

CLOSE_DATE_SLIPPAGE_SQL = f"""WITH {CLEAN_PIPELINE_CTE},
wk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY opp_id, week_start ORDER BY loaded_at DESC, row_index DESC) AS rn
       FROM clean_open_opps WHERE week_start IS NOT NULL AND close_date IS NOT NULL) WHERE rn = 1),
per AS (SELECT opp_id, min(week_start) AS first_week, max(week_start) AS last_week, arg_min(close_date, week_start) AS first_close,
               arg_max(close_date, week_start) AS last_close FROM wk GROUP BY 1)
SELECT opp_id, first_week, last_week, first_close, last_close, CAST(last_close - first_close AS INTEGER) AS slip_days,
       first_close {_IN_P} AND last_close > {_P1} AS left_period FROM per"""

OPEN_OPPS_WEEKLY_TREND_SQL = f"""WITH {CLEAN_PIPELINE_CTE}, {_WEEKLY}
SELECT week_start, reporting_region AS region, product_flag AS product, count(*) AS opps,
       sum(net_new_acv_usd) FILTER (WHERE net_new_acv_usd > 0) AS open_acv,
       count(*) FILTER (WHERE dq_check = 'Failed') AS invalid_rows
FROM wk GROUP BY 1, 2, 3"""

OPEN_OPP_AGING_SQL = f"""WITH {CLEAN_PIPELINE_CTE}, {_WEEKLY},
a AS (SELECT reporting_region AS region, net_new_acv_usd, created_date, week_start - created_date AS age FROM wk
      WHERE week_start = DATE '2025-03-31')
SELECT region, CASE WHEN created_date IS NULL THEN 'unknown' WHEN age < 0 THEN 'negative' WHEN age <= 30 THEN '0-30'
                    WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180' WHEN age <= 365 THEN '181-365' ELSE 'over 365' END AS band,
       count(*) AS opps, sum(net_new_acv_usd) FILTER (WHERE net_new_acv_usd > 0) AS open_acv
FROM a GROUP BY 1, 2"""

OPP_CREATION_BY_MONTH_SQL = f"""WITH {CLEAN_PIPELINE_CTE}, {_CURRENT}
SELECT CAST(date_trunc('month', created_date) AS DATE) AS month, reporting_region AS region, product_flag AS product,
       count(*) AS created_opps, sum(net_new_acv_usd) FILTER (WHERE net_new_acv_usd > 0) AS created_acv
FROM cur WHERE created_date IS NOT NULL GROUP BY 1, 2, 3"""

SNAPSHOT_COMPLETENESS_SQL = f"""WITH {CLEAN_PIPELINE_CTE},
r AS (SELECT * FROM clean_open_opps WHERE week_start IS NOT NULL),
per AS (SELECT week_start, count(*) AS "rows", count(DISTINCT opp_id) AS opps,
               count(*) FILTER (WHERE {_UTC_DAY} > week_start + 7) AS late_rows FROM r GROUP BY 1),
pairs AS (SELECT DISTINCT week_start, opp_id FROM r),
carried AS (SELECT a.week_start, count(*) AS n FROM pairs a JOIN pairs b ON b.opp_id = a.opp_id AND b.week_start = a.week_start - 7
            GROUP BY 1)
SELECT p.week_start, p."rows", p.opps, p."rows" - p.opps AS repeated_rows, p.late_rows, q.opps AS prev_opps,
       CASE WHEN q.opps IS NOT NULL THEN coalesce(c.n, 0) END AS carried_opps
FROM per p LEFT JOIN per q ON q.week_start = p.week_start - 7 LEFT JOIN carried c ON c.week_start = p.week_start"""

COVERAGE_BY_MANAGER_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {CLEAN_PIPELINE_CTE}, {_CURRENT},
o AS (SELECT reporting_manager AS manager, sum(net_new_acv_usd) FILTER (WHERE net_new_acv_usd > 0) AS open_acv, count(*) AS opps
      FROM cur WHERE close_date {_IN_P} AND reporting_manager IS NOT NULL GROUP BY 1),
b AS (SELECT reporting_manager AS manager, sum(net_new_acv_usd) AS booked FROM clean_bookings
      WHERE close_date {_IN_P} AND reporting_manager IS NOT NULL GROUP BY 1),
k AS (SELECT DISTINCT reporting_manager AS manager FROM clean_bookings WHERE reporting_manager IS NOT NULL)
SELECT coalesce(o.manager, b.manager) AS manager, o.open_acv, coalesce(o.opps, 0) AS open_opps, b.booked,
       k.manager IS NOT NULL AS known_in_bookings
FROM o FULL OUTER JOIN b ON o.manager = b.manager LEFT JOIN k ON k.manager = coalesce(o.manager, b.manager)"""

BOOKINGS_WITHOUT_OPP_HISTORY_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {_LATEST},
seen AS (SELECT DISTINCT opp_id FROM open_opportunities),
d AS (SELECT l.*, s.opp_id IS NULL AS untracked FROM ldv l LEFT JOIN seen s ON s.opp_id = l.opp_id WHERE l.close_date {_IN_P})
SELECT reporting_region AS region, product_flag AS product, deal_type AS channel_type, count(*) AS deals,
       count(*) FILTER (WHERE untracked) AS untracked_deals, sum(net_new_acv_usd) FILTER (WHERE untracked) AS untracked_acv,
       CAST(count(*) FILTER (WHERE untracked) AS DOUBLE) / count(*) AS untracked_share
FROM d GROUP BY 1, 2, 3"""

OPP_CONVERSION_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {CLEAN_PIPELINE_CTE}, {_CURRENT}, {_LATEST},
booked AS (SELECT DISTINCT opp_id FROM booked_deals),
o AS (SELECT c.*, b.opp_id IS NOT NULL AS won, l.net_new_acv_usd AS won_acv FROM cur c
      LEFT JOIN booked b ON b.opp_id = c.opp_id LEFT JOIN ldv l ON l.opp_id = c.opp_id WHERE c.close_date {_IN_P})
SELECT reporting_region AS region, product_flag AS product, count(*) AS opps, count(*) FILTER (WHERE won) AS won_opps,
       CAST({_ratio('count(*) FILTER (WHERE won)', 'count(*)', 4)} AS DECIMAL(10,4)) AS win_rate,
       sum(net_new_acv_usd) AS open_acv, sum(won_acv) FILTER (WHERE won) AS won_acv
FROM o GROUP BY 1, 2"""

QUARTER_LANDING_PROJECTION_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {CLEAN_PIPELINE_CTE}, {_CHANNELS}, {_CURRENT},
s AS (SELECT DISTINCT reporting_region AS region, product_flag AS product, deal_type AS channel_type FROM clean_bookings
      WHERE close_date {_IN_P} AND reporting_region IS NOT NULL AND product_flag IS NOT NULL AND deal_type IS NOT NULL),
b AS (SELECT reporting_region AS region, product_flag AS product, deal_type AS channel_type, sum(net_new_acv_usd) AS booked
      FROM clean_bookings WHERE close_date BETWEEN {_P0} AND DATE '2025-05-15' GROUP BY 1, 2, 3),
o AS (SELECT c.reporting_region AS region, c.product_flag AS product, coalesce(mc.channel_type, 'UNKNOWN') AS channel_type,
             sum(c.net_new_acv_usd) AS open_remaining
      FROM cur c LEFT JOIN mc ON c.reporting_manager = mc.manager
      WHERE c.net_new_acv_usd > 0 AND c.close_date > DATE '2025-05-15' AND c.close_date <= {_P1} GROUP BY 1, 2, 3)
SELECT s.region, s.product, s.channel_type, coalesce(b.booked, 0) AS booked_to_date,
       {_ratio(f'coalesce(b.booked, 0) * {_D}', '45', 2)} AS linear_landing, o.open_remaining
FROM s LEFT JOIN b ON {_on('s', 'b')} LEFT JOIN o ON {_on('s', 'o')}"""

MANAGER_FORECAST_VS_BOOKINGS_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {CLEAN_FORECAST_CTE},
f AS (SELECT manager, product, sum(forecast_value) AS forecast FROM clean_forecast
      WHERE level = 'Manager' AND manager IS NOT NULL AND product IS NOT NULL AND lower(product) <> 'total' GROUP BY 1, 2),
b AS (SELECT reporting_manager AS manager, product_flag AS product, sum(net_new_acv_usd) AS booked, count(*) AS n
      FROM clean_bookings WHERE close_date {_IN_P} AND reporting_manager IS NOT NULL AND product_flag IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(f.manager, b.manager) AS manager, coalesce(f.product, b.product) AS product, f.forecast, b.booked,
       coalesce(b.n, 0) AS booked_deals, {_ratio('b.booked', 'f.forecast', 2)} AS ratio
FROM f FULL OUTER JOIN b ON f.manager = b.manager AND f.product = b.product"""

FORECAST_SUBTOTAL_CHECK_SQL = f"""WITH r0 AS (
  SELECT row_index, {_tok('region')} AS region0, {_tok('crm_region')} AS crm, {_tok('level')} AS level,
         {_tok('manager')} AS manager, {_tok('product')} AS product, {_money('forecast_value')} AS amount
  FROM forecast_submissions),
r AS (SELECT *, CASE WHEN NOT coalesce(region0 IN ({_REGIONS}), false) THEN crm ELSE region0 END AS region,
             coalesce(lower(product) = 'total', false) AS is_total FROM r0),
parts AS (SELECT * FROM r WHERE level = 'Manager' AND product IS NOT NULL AND NOT is_total),
pm AS (SELECT manager, sum(amount) AS s FROM parts GROUP BY 1),
pr AS (SELECT region, product, sum(amount) AS s FROM parts GROUP BY 1, 2),
sub AS (SELECT *, CASE WHEN level = 'Manager' THEN 'manager_total' ELSE 'region_product' END AS kind FROM r
        WHERE (level = 'Manager' AND is_total) OR (level = 'Region' AND NOT is_total))
SELECT sub.row_index, kind, sub.region, sub.manager, sub.product, amount AS stored_value,
       CASE WHEN kind = 'manager_total' THEN pm.s ELSE pr.s END AS parts_sum,
       amount - CASE WHEN kind = 'manager_total' THEN pm.s ELSE pr.s END AS difference
FROM sub LEFT JOIN pm ON kind = 'manager_total' AND pm.manager = sub.manager
LEFT JOIN pr ON kind = 'region_product' AND pr.region = sub.region AND pr.product = sub.product"""

QUARTER_SCORECARD_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {CLEAN_PIPELINE_CTE}, {CLEAN_FORECAST_CTE}, {CLEAN_TARGETS_CTE}, {_CHANNELS},
{_CURRENT}, {_PIPE_ROWS}, {_FORECAST_DIMS},
b AS (SELECT reporting_region AS region, product_flag AS product, deal_type AS channel_type, sum(net_new_acv_usd) AS bookings
      FROM clean_bookings WHERE close_date {_IN_P} GROUP BY 1, 2, 3),
ps AS (SELECT region, product, channel_type, sum(acv) AS pipeline FROM p GROUP BY 1, 2, 3),
fs AS (SELECT region, product, channel_type, sum(forecast_value) AS forecast FROM f GROUP BY 1, 2, 3),
ts AS (SELECT region, product, "type" AS channel_type, sum(net_new_acv_target) AS target FROM clean_targets
       WHERE product IS NOT NULL AND lower(product) <> 'total' AND region IS NOT NULL AND region <> 'GLOBAL' GROUP BY 1, 2, 3),
fa AS (SELECT fs.*, ts.target FROM fs LEFT JOIN ts ON {_on('fs', 'ts')}),
keys AS (SELECT region, product, channel_type FROM b UNION SELECT region, product, channel_type FROM ps
         UNION SELECT region, product, channel_type FROM fa)
SELECT k.region, k.product, k.channel_type, b.bookings, ps.pipeline, fa.forecast, fa.target,
       {_ratio('b.bookings', 'fa.target', 2)} AS booked_vs_target, {_ratio('b.bookings', 'fa.forecast', 2)} AS booked_vs_forecast
FROM keys k LEFT JOIN b ON {_on('k', 'b')} LEFT JOIN ps ON {_on('k', 'ps')} LEFT JOIN fa ON {_on('k', 'fa')}
WHERE k.region IS NOT NULL AND k.product IS NOT NULL AND k.channel_type IS NOT NULL"""

SALES_CYCLE_STATS_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {_LATEST}
SELECT product_flag AS product, deal_type AS channel_type, count(*) AS deals,
       CAST(median(close_date - created_date) AS DOUBLE) AS median_days, avg(close_date - created_date) AS mean_days,
       CAST(max(close_date - created_date) AS INTEGER) AS max_days
FROM ldv WHERE net_new_acv_usd > 0 AND created_date IS NOT NULL AND close_date IS NOT NULL AND close_date >= created_date
GROUP BY 1, 2"""

ACV_OUTLIERS_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {_LATEST},
d AS (SELECT opp_id, product_flag AS product, net_new_acv_usd AS acv FROM ldv WHERE net_new_acv_usd > 0),
m AS (SELECT product, median(CAST(acv AS DOUBLE)) AS median_acv FROM d GROUP BY 1),
dev AS (SELECT d.*, m.median_acv, abs(CAST(d.acv AS DOUBLE) - m.median_acv) AS dv FROM d JOIN m ON d.product IS NOT DISTINCT FROM m.product),
mad AS (SELECT product, median(dv) AS mad FROM dev GROUP BY 1),
s AS (SELECT dev.opp_id, dev.product, dev.acv, dev.median_acv, mad.mad,
             CASE WHEN mad.mad <> 0 THEN dev.dv / mad.mad END AS score
      FROM dev JOIN mad ON dev.product IS NOT DISTINCT FROM mad.product)
SELECT * FROM s WHERE score > 5"""

OPP_CHANGE_HISTORY_SQL = f"""WITH {CLEAN_PIPELINE_CTE}, {_WEEKLY},
c AS (SELECT *, row_number() OVER w = 1
         OR (net_new_acv_usd IS DISTINCT FROM lag(net_new_acv_usd) OVER w)
         OR (close_date IS DISTINCT FROM lag(close_date) OVER w)
         OR (reporting_region IS DISTINCT FROM lag(reporting_region) OVER w)
         OR (reporting_manager IS DISTINCT FROM lag(reporting_manager) OVER w)
         OR (product_flag IS DISTINCT FROM lag(product_flag) OVER w) AS starts
      FROM wk WINDOW w AS (PARTITION BY opp_id ORDER BY week_start)),
v AS (SELECT *, lead(week_start) OVER (PARTITION BY opp_id ORDER BY week_start) AS valid_to FROM c WHERE starts)
SELECT opp_id, week_start AS valid_from, valid_to, valid_to IS NULL AS is_current, net_new_acv_usd, close_date,
       reporting_region, reporting_manager, product_flag FROM v"""

PARSE_EXTRACT_DATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ds}' AS dataset, row_index, '{c}' AS column_name, {c} AS raw_value, {_date(c)} AS parsed,
       CASE WHEN {_date(c)} IS NULL THEN NULL
            WHEN regexp_full_match(trim({_tok(c)}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN 'yyyy-MM-dd'
            WHEN regexp_full_match(trim({_tok(c)}), '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') THEN 'yyyy-MM-dd HH:mm:ss'
            WHEN regexp_full_match(trim({_tok(c)}), '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN 'M/d/yyyy' ELSE 'M/d/yy' END AS format
FROM {t}"""
    for ds, t in (("bookings", "booked_deals"), ("pipeline", "open_opportunities")) for c in _DATES
)

AMOUNT_FORMAT_PROFILE_SQL = f"""WITH a AS ({PARSE_AMOUNTS_SQL}),
c AS (SELECT *, CASE WHEN raw_value IS NULL THEN 'null' WHEN raw_value IN ({_TOKENS}) THEN 'token' WHEN raw_value = '$-' THEN 'dash'
                     WHEN starts_with(raw_value, '(') AND ends_with(raw_value, ')') THEN 'parenthesised'
                     WHEN amount < 0 THEN 'negative' WHEN amount = 0 THEN 'zero' WHEN amount <> floor(amount) THEN 'fractional'
                     WHEN amount IS NOT NULL THEN 'whole' ELSE 'junk' END AS class FROM a)
SELECT dataset, class, count(*) AS "rows", count(amount) AS parsed_rows, sum(amount) AS amount_sum FROM c GROUP BY 1, 2"""

DQ_SCORECARD_SQL = f"""WITH log AS ({DQ_ISSUE_LOG_SQL.replace('WITH ', 'SELECT * FROM (WITH ', 1)})),
{CLEAN_BOOKINGS_CTE}, {CLEAN_PIPELINE_CTE}, {CLEAN_FORECAST_CTE}, {CLEAN_TARGETS_CTE},
rows_ AS (SELECT 'bookings' AS dataset, dq_check FROM clean_bookings UNION ALL SELECT 'pipeline', dq_check FROM clean_open_opps
          UNION ALL SELECT 'forecast', dq_check FROM clean_forecast UNION ALL SELECT 'targets', dq_check FROM clean_targets),
tot AS (SELECT dataset, count(*) AS n, count(*) FILTER (WHERE dq_check = 'Failed') AS failed FROM rows_ GROUP BY 1),
per AS (SELECT dataset, issue, count(*) AS flagged FROM log GROUP BY 1, 2)
SELECT per.dataset, issue, flagged AS flagged_rows, n AS dataset_rows, CAST(flagged AS DOUBLE) / n AS flagged_share
FROM per JOIN tot USING (dataset)
UNION ALL SELECT dataset, NULL, failed, n, CAST(failed AS DOUBLE) / n FROM tot"""

# Query name -> reference SQL.

_BRIDGE_WEEKS = f"""kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY opp_id, week_start ORDER BY loaded_at DESC, row_index DESC) AS rn
         FROM clean_open_opps WHERE week_start IS NOT NULL) WHERE rn = 1),
counted AS (SELECT * FROM kept WHERE net_new_acv_usd > 0 AND close_date BETWEEN {_P0} AND {_P1}),
weeks AS (SELECT DISTINCT week_start AS w FROM kept)"""

OPEN_VALUE_BRIDGE_SQL = f"""WITH {CLEAN_PIPELINE_CTE}, {_BRIDGE_WEEKS},
now AS (SELECT w, opp_id, reporting_region AS region, net_new_acv_usd AS acv FROM weeks JOIN counted ON week_start = w),
old AS (SELECT w, opp_id, reporting_region AS region, net_new_acv_usd AS acv FROM weeks JOIN counted ON week_start = w - 7),
both_sides AS (
  SELECT coalesce(n.w, o.w) AS w, CASE WHEN n.w IS NULL THEN o.region ELSE n.region END AS region,
         coalesce(n.opp_id, o.opp_id) AS opp_id, n.acv AS n, o.acv AS o
  FROM now n FULL JOIN old o ON n.w = o.w AND n.opp_id = o.opp_id AND n.region IS NOT DISTINCT FROM o.region),
seen AS (
  SELECT b.*, EXISTS (SELECT 1 FROM kept k WHERE k.opp_id = b.opp_id AND k.week_start = b.w - 7) AS before,
         EXISTS (SELECT 1 FROM kept k WHERE k.opp_id = b.opp_id AND k.week_start = b.w) AS after,
         b.opp_id IN (SELECT opp_id FROM booked_deals) AS is_booked
  FROM both_sides b)
SELECT CAST(w AS DATE) AS week_start, region, coalesce(sum(o), 0) AS opening,
       coalesce(sum(n) FILTER (o IS NULL AND NOT before), 0) AS entered, coalesce(sum(n) FILTER (o IS NULL AND before), 0) AS moved_in,
       coalesce(sum(n - o), 0) AS revalued, coalesce(sum(o) FILTER (n IS NULL AND after), 0) AS moved_out,
       coalesce(sum(o) FILTER (n IS NULL AND NOT after AND is_booked), 0) AS booked,
       coalesce(sum(o) FILTER (n IS NULL AND NOT after AND NOT is_booked), 0) AS dropped, coalesce(sum(n), 0) AS closing
FROM seen GROUP BY w, region"""

RESTATED_QUARTERS_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {_LATEST},
quarters AS (SELECT DISTINCT CAST(date_trunc('quarter', close_date) AS DATE) AS q FROM clean_bookings WHERE close_date IS NOT NULL),
ended AS (
  SELECT q, opp_id, max_by(row_index, (loaded_at, row_index)) AS row_index
  FROM quarters JOIN clean_bookings ON loaded_at < CAST(q + INTERVAL 3 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC'
  GROUP BY q, opp_id),
then_known AS (
  SELECT e.q, b.opp_id, b.reporting_region AS region, b.net_new_acv_usd AS acv
  FROM ended e JOIN clean_bookings b ON b.row_index = e.row_index
  WHERE date_trunc('quarter', b.close_date) = e.q AND b.net_new_acv_usd IS NOT NULL),
now_known AS (
  SELECT CAST(date_trunc('quarter', close_date) AS DATE) AS q, opp_id, reporting_region AS region, net_new_acv_usd AS acv
  FROM ldv WHERE close_date IS NOT NULL AND net_new_acv_usd IS NOT NULL),
pairs AS (
  SELECT coalesce(n.q, t.q) AS q, CASE WHEN n.q IS NULL THEN t.region ELSE n.region END AS region, n.acv AS n, t.acv AS t,
         EXISTS (SELECT 1 FROM ended e WHERE e.q = n.q AND e.opp_id = n.opp_id) AS seen
  FROM now_known n FULL JOIN then_known t ON n.q = t.q AND n.opp_id = t.opp_id AND n.region IS NOT DISTINCT FROM t.region)
SELECT q AS quarter_start, region, coalesce(sum(t), 0) AS reported, coalesce(sum(n) FILTER (t IS NULL AND NOT seen), 0) AS late,
       coalesce(sum(n) FILTER (t IS NULL AND seen), 0) AS moved_in, coalesce(sum(n - t), 0) AS revised,
       coalesce(sum(t) FILTER (n IS NULL), 0) AS moved_out, coalesce(sum(n), 0) AS current
FROM pairs GROUP BY q, region"""

_DIMENSION_CELLS = " UNION ALL ".join(
    f"SELECT '{dimension}' AS dimension, {_tok(column)} AS v FROM {table}" for dimension, column, table in (
        ("region", "reporting_region", "booked_deals"), ("region", "crm_region", "booked_deals"),
        ("region", "reporting_region", "open_opportunities"), ("region", "region", "forecast_submissions"),
        ("region", "crm_region", "forecast_submissions"), ("region", "region", "sales_targets"),
        ("product", "product_flag", "booked_deals"), ("product", "product_flag", "open_opportunities"),
        ("product", "product", "forecast_submissions"), ("product", "product", "sales_targets"),
        ("channel", "deal_type", "booked_deals"), ("channel", '"type"', "sales_targets"),
        ("manager", "reporting_manager", "booked_deals"), ("manager", "reporting_manager", "open_opportunities"),
        ("manager", "manager", "forecast_submissions")))
# Every character with the Unicode property White_Space.
_WHITE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

CONFORM_DIMENSIONS_SQL = f"""WITH cells AS ({_DIMENSION_CELLS}),
spellings AS (
  SELECT dimension, v, count(*) AS n, lower(trim(regexp_replace(v, '{_WHITE}', ' ', 'g'))) AS k FROM cells WHERE v IS NOT NULL GROUP BY dimension, v)
SELECT dimension, v AS raw_value,
       first_value(v) OVER (PARTITION BY dimension, k ORDER BY dimension = 'region' AND v IN ({_REGIONS}) DESC, n DESC, v) AS conformed, n AS cells
FROM spellings WHERE k <> ''"""


REFERENCE_SQL = {
    "clean_bookings": CLEAN_BOOKINGS_SQL,
    "clean_open_opps": CLEAN_OPEN_OPPS_SQL,
    "clean_forecast": CLEAN_FORECAST_SQL,
    "clean_targets": CLEAN_TARGETS_SQL,
    "dq_issue_log": DQ_ISSUE_LOG_SQL,
    "forecast_attainment": FORECAST_ATTAINMENT_SQL,
    "opportunity_coverage": OPPORTUNITY_COVERAGE_SQL,
    "daily_pacing": DAILY_PACING_SQL,
    "pacing_rollup": PACING_ROLLUP_SQL,
    "manager_channels": MANAGER_CHANNELS_SQL,
    "active_series": ACTIVE_SERIES_SQL,
    "current_open_opps": CURRENT_OPEN_OPPS_SQL,
    "latest_deal_versions": LATEST_DEAL_VERSIONS_SQL,
    "period_bookings_by_dims": PERIOD_BOOKINGS_BY_DIMS_SQL,
    "weekly_bookings": WEEKLY_BOOKINGS_SQL,
    "bookings_subtotals": BOOKINGS_SUBTOTALS_SQL,
    "region_mismatch_matrix": REGION_MISMATCH_MATRIX_SQL,
    "global_target_check": GLOBAL_TARGET_CHECK_SQL,
    "target_run_rate": TARGET_RUN_RATE_SQL,
    "forecast_run_rate": FORECAST_RUN_RATE_SQL,
    "parse_amounts": PARSE_AMOUNTS_SQL,
    "duplicate_extract_rows": DUPLICATE_EXTRACT_ROWS_SQL,
    "manager_rankings": MANAGER_RANKINGS_SQL,
    "heavy_hitter_managers": HEAVY_HITTER_MANAGERS_SQL,
    "period_open_opps_by_dims": PERIOD_OPEN_OPPS_BY_DIMS_SQL,
    "manager_dq_issues": MANAGER_DQ_ISSUES_SQL,
    "churn_by_dims": CHURN_BY_DIMS_SQL,
    "outcome_mix_by_month": OUTCOME_MIX_BY_MONTH_SQL,
    "channel_mix": CHANNEL_MIX_SQL,
    "deal_size_bands": DEAL_SIZE_BANDS_SQL,
    "late_booking_arrivals": LATE_BOOKING_ARRIVALS_SQL,
    "quarterly_bookings_trend": QUARTERLY_BOOKINGS_TREND_SQL,
    "rolling_bookings_30d": ROLLING_BOOKINGS_30D_SQL,
    "manager_channel_conflicts": MANAGER_CHANNEL_CONFLICTS_SQL,
    "last_active_day": LAST_ACTIVE_DAY_SQL,
    "pacing_gap": PACING_GAP_SQL,
    "close_date_slippage": CLOSE_DATE_SLIPPAGE_SQL,
    "open_opps_weekly_trend": OPEN_OPPS_WEEKLY_TREND_SQL,
    "open_opp_aging": OPEN_OPP_AGING_SQL,
    "opp_creation_by_month": OPP_CREATION_BY_MONTH_SQL,
    "snapshot_completeness": SNAPSHOT_COMPLETENESS_SQL,
    "coverage_by_manager": COVERAGE_BY_MANAGER_SQL,
    "bookings_without_opp_history": BOOKINGS_WITHOUT_OPP_HISTORY_SQL,
    "opp_conversion": OPP_CONVERSION_SQL,
    "quarter_landing_projection": QUARTER_LANDING_PROJECTION_SQL,
    "manager_forecast_vs_bookings": MANAGER_FORECAST_VS_BOOKINGS_SQL,
    "forecast_subtotal_check": FORECAST_SUBTOTAL_CHECK_SQL,
    "quarter_scorecard": QUARTER_SCORECARD_SQL,
    "sales_cycle_stats": SALES_CYCLE_STATS_SQL,
    "acv_outliers": ACV_OUTLIERS_SQL,
    "opp_change_history": OPP_CHANGE_HISTORY_SQL,
    "parse_extract_dates": PARSE_EXTRACT_DATES_SQL,
    "amount_format_profile": AMOUNT_FORMAT_PROFILE_SQL,
    "dq_scorecard": DQ_SCORECARD_SQL,
    "open_value_bridge": OPEN_VALUE_BRIDGE_SQL,
    "restated_quarters": RESTATED_QUARTERS_SQL,
    "conform_dimensions": CONFORM_DIMENSIONS_SQL,
}
