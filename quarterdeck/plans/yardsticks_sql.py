"""Reference SQL (DuckDB dialect) for the yardsticks and for drift, used to test them."""

from __future__ import annotations

from quarterdeck.model import DEFAULT_PERIOD
from quarterdeck.plans.lifecycle_sql import _ENDS, _SNAPSHOTS_CTE, _WEEKLY
from quarterdeck.plans.reference_sql import (
    CLEAN_BOOKINGS_CTE, CLEAN_PIPELINE_CTE, CLEAN_TARGETS_CTE, CONFORM_DIMENSIONS_SQL, _CURRENT, _LATEST, _date, _money, _ratio,
)

_PERIOD = f"DATE '{DEFAULT_PERIOD.start}' AND DATE '{DEFAULT_PERIOD.end}'"


def _named(dimension: str, column: str) -> str:
    return f"(SELECT conformed FROM names WHERE dimension = '{dimension}' AND raw_value = {column})"


MANAGER_QUOTAS_SQL = f"""WITH names AS ({CONFORM_DIMENSIONS_SQL}), {CLEAN_BOOKINGS_CTE}, {CLEAN_TARGETS_CTE}, {_LATEST},
t0 AS (SELECT {_named('region', 'region')} AS region, {_named('product', 'product')} AS product, {_named('channel', '"type"')} AS channel_type, net_new_acv_target AS v
       FROM clean_targets),
t AS (SELECT region, product, channel_type, sum(v) AS target FROM t0
      WHERE lower(region) NOT IN ('global', 'total') AND lower(product) NOT IN ('global', 'total') AND lower(channel_type) NOT IN ('global', 'total')
      GROUP BY ALL HAVING sum(v) > 0),
w0 AS (SELECT {_named('region', 'reporting_region')} AS region, {_named('product', 'product_flag')} AS product, {_named('channel', 'deal_type')} AS channel_type,
              {_named('manager', 'reporting_manager')} AS manager, net_new_acv_usd AS v
       FROM ldv WHERE close_date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'),
w AS (SELECT region, product, channel_type, manager, sum(v) AS weight FROM w0 WHERE manager IS NOT NULL GROUP BY ALL HAVING sum(v) > 0),
s AS (SELECT t.*, w.manager, w.weight, CAST(target * 100 AS HUGEINT) AS tc, CAST(weight * 100 AS HUGEINT) AS wc,
             CAST(sum(weight) OVER (PARTITION BY region, product, channel_type) * 100 AS HUGEINT) AS ac
      FROM t LEFT JOIN w USING (region, product, channel_type)),
q AS (SELECT *, tc * wc // ac AS cents, row_number() OVER (PARTITION BY region, product, channel_type ORDER BY tc * wc % ac DESC, manager) AS place FROM s)
SELECT region, product, channel_type, manager, target, weight,
       CASE WHEN manager IS NULL THEN target
            ELSE (cents + CASE WHEN place <= tc - sum(cents) OVER (PARTITION BY region, product, channel_type) THEN 1 ELSE 0 END) / 100 END AS quota
FROM q"""

COVERAGE_BENCHMARK_SQL = f"""WITH {_SNAPSHOTS_CTE}, {_ENDS}, {_WEEKLY},
opps AS (SELECT w.opp_id, arg_max(struct_pack(r := w.reporting_region), w.week_start).r AS region, arg_max(w.net_new_acv_usd, w.week_start) FILTER (w.net_new_acv_usd > 0) AS worth
         FROM weekly w GROUP BY w.opp_id),
o AS (SELECT opps.*, CASE WHEN e.result = 'won' THEN e.closed_on END AS won_on FROM opps LEFT JOIN ends e USING (opp_id) WHERE worth IS NOT NULL),
weeks AS (SELECT DISTINCT week_start AS w, CAST(date_trunc('quarter', week_start) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS e
          FROM weekly WHERE week_start BETWEEN DATE '2023-10-01' AND DATE '2025-03-31'),
seen AS (SELECT k.w, o.region, o.worth, s.net_new_acv_usd AS acv, coalesce(o.won_on BETWEEN k.w AND k.e, false) AS won
         FROM weeks k CROSS JOIN o LEFT JOIN weekly s ON s.opp_id = o.opp_id AND s.week_start = k.w AND s.net_new_acv_usd > 0 AND s.close_date BETWEEN k.w AND k.e),
sums AS (SELECT w, region, coalesce(sum(acv), 0) AS open_acv, coalesce(sum(worth) FILTER (won AND acv IS NOT NULL), 0) AS won_open,
                coalesce(sum(worth) FILTER (won AND acv IS NULL), 0) AS won_other
         FROM seen WHERE won OR acv IS NOT NULL GROUP BY w, region)
SELECT w AS week_start, region, open_acv, won_open, won_other, {_ratio('open_acv', 'won_open + won_other', 2)} AS needed_coverage FROM sums"""

_ROWS = "region, product, channel_type, row_index, amount"
COVERAGE_SOURCE_ROWS_SQL = f"""WITH {CLEAN_BOOKINGS_CTE}, {CLEAN_PIPELINE_CTE}, {CLEAN_TARGETS_CTE}, {_CURRENT},
mc AS (SELECT DISTINCT reporting_manager AS manager, deal_type FROM clean_bookings),
p AS (SELECT c.reporting_region AS region, c.product_flag AS product, coalesce(mc.deal_type, 'UNKNOWN') AS channel_type, c.row_index, sum(c.net_new_acv_usd) AS amount
      FROM cur c LEFT JOIN mc ON c.reporting_manager = mc.manager
      WHERE c.net_new_acv_usd > 0 AND c.close_date BETWEEN {_PERIOD} GROUP BY 1, 2, 3, 4),
b AS (SELECT reporting_region AS region, product_flag AS product, deal_type AS channel_type, row_index, net_new_acv_usd AS amount
      FROM clean_bookings WHERE close_date BETWEEN {_PERIOD})
SELECT 'pipeline' AS measure, false AS rolled_up, {_ROWS} FROM p
UNION ALL SELECT 'pipeline', true, 'GLOBAL', product, channel_type, row_index, amount FROM p
UNION ALL SELECT 'bookings', false, {_ROWS} FROM b
UNION ALL SELECT 'bookings', true, 'GLOBAL', product, channel_type, row_index, amount FROM b
UNION ALL SELECT 'target', false, region, product, "type", row_index, net_new_acv_target FROM clean_targets
  WHERE region IS NOT NULL AND product <> 'Total' AND "type" <> 'Total'"""


def _cells(dataset: str, table: str, columns: tuple[str, ...]) -> str:
    cells = [(c, f'"{c}"') for c in columns] + [(c, f"CAST({read(c)} IS NOT NULL AS VARCHAR)") for c, read in (("net_new_acv_usd", _money), ("close_date", _date))]
    return " UNION ALL ".join(
        f"SELECT '{dataset}' AS d, '{name}' AS c, CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS m, {value} AS v FROM {table}" for name, value in cells)


EXTRACT_DRIFT_SQL = f"""WITH cells AS (
  {_cells('bookings', 'booked_deals', ('product_flag', 'reporting_region', 'opp_type', 'type', 'deal_type', 'crm_region'))}
  UNION ALL {_cells('pipeline', 'open_opportunities', ('product_flag', 'reporting_region'))}),
months AS (SELECT d, c, m, count(*) AS n FROM cells GROUP BY ALL),
counts AS (SELECT d, c, m, v, count(*) AS n FROM cells GROUP BY ALL),
kinds AS (SELECT DISTINCT d, c, v FROM cells),
shares AS (
  SELECT k.d, k.c, k.v, t.m, t.n, coalesce((SELECT n FROM counts x WHERE x.d = k.d AND x.c = k.c AND x.m = t.m AND x.v IS NOT DISTINCT FROM k.v), 0) AS now,
         coalesce((SELECT sum(n) FROM counts x WHERE x.d = k.d AND x.c = k.c AND x.m < t.m AND x.v IS NOT DISTINCT FROM k.v), 0) AS before,
         (SELECT sum(n) FROM months x WHERE x.d = t.d AND x.c = t.c AND x.m < t.m) AS before_all
  FROM kinds k JOIN months t ON t.d = k.d AND t.c = k.c)
SELECT d AS dataset, c AS "column", m AS month, n AS rows, sum(abs(now / n - before / before_all)) / 2 AS drift, count(*) FILTER (now > 0 AND before = 0) AS new_values
FROM shares WHERE before_all IS NOT NULL GROUP BY d, c, m, n"""

YARDSTICKS_SQL = {
    "manager_quotas": MANAGER_QUOTAS_SQL,
    "coverage_benchmark": COVERAGE_BENCHMARK_SQL,
    "coverage_source_rows": COVERAGE_SOURCE_ROWS_SQL,
    "extract_drift": EXTRACT_DRIFT_SQL,
}
