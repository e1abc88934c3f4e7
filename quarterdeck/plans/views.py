"""Catalog views of the attainment and coverage reports over a loaded namespace.

A catalog view must be stored as SQL, so these restate the two reports in Spark SQL
over the namespace's audited tables; each read of the view recomputes the report from
the current tables. Tests keep them equal to the DataFrame reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarterdeck.model import FORECAST_REGIONS, Period

_REGIONS = ", ".join(f"'{r}'" for r in FORECAST_REGIONS)


def _ratio(num: str, den: str) -> str:
    return (f"CAST(round(try_divide(CAST({num} AS DECIMAL(18,2)), nullif(CAST({den} AS DECIMAL(18,2)), 0)), 2) "
            "AS DECIMAL(18,2))")


def _with_global(src: str, measure: str, name: str) -> str:
    return (f"SELECT CASE WHEN grouping(region) = 1 THEN 'GLOBAL' ELSE region END AS region, product, channel_type, "
            f"CAST(sum({measure}) AS DECIMAL(18,2)) AS {name} FROM {src} "
            "GROUP BY GROUPING SETS ((region, product, channel_type), (product, channel_type))")


_ON = "{a}.region = {b}.region AND {a}.product = {b}.product AND {a}.channel_type = {b}.channel_type"
_ORDER = "ORDER BY region ASC NULLS LAST, product ASC NULLS LAST, channel_type ASC NULLS LAST"


def forecast_attainment_sql(ns: str) -> str:
    return f"""
WITH mc AS (SELECT DISTINCT reporting_manager AS manager, deal_type AS channel_type FROM `{ns}`.bookings),
f AS (SELECT f.region, f.product, coalesce(mc.channel_type, 'Direct') AS channel_type, f.forecast_value
      FROM `{ns}`.forecast f LEFT JOIN mc ON f.manager = mc.manager
      WHERE f.level = 'Manager' AND f.product IS NOT NULL AND lower(f.product) <> 'total' AND f.region IN ({_REGIONS})),
fs AS ({_with_global('f', 'forecast_value', 'forecast')}),
t AS (SELECT region, product, type AS channel_type, net_new_acv_target FROM `{ns}`.targets
      WHERE product IS NOT NULL AND lower(product) <> 'total' AND region IS NOT NULL AND region <> 'GLOBAL'),
ts AS ({_with_global('t', 'net_new_acv_target', 'target')})
SELECT fs.region, fs.product, fs.channel_type, fs.forecast, ts.target, {_ratio('fs.forecast', 'ts.target')} AS attainment_ratio
FROM fs LEFT JOIN ts ON {_ON.format(a='fs', b='ts')}
{_ORDER}"""


def opportunity_coverage_sql(ns: str, period: Period) -> str:
    p0, p1 = f"DATE'{period.start}'", f"DATE'{period.end}'"
    return f"""
WITH mc AS (SELECT DISTINCT reporting_manager AS manager, deal_type AS channel_type FROM `{ns}`.bookings),
cur AS (SELECT c.* FROM (SELECT max_by(struct(reporting_region, reporting_manager, product_flag, net_new_acv_usd, close_date),
                                      struct(week_start, loaded_at, row_index)) AS c
                         FROM `{ns}`.pipeline WHERE week_start IS NOT NULL GROUP BY opp_id)),
m AS (SELECT reporting_region AS region, product_flag AS product, reporting_manager, sum(net_new_acv_usd) AS acv FROM cur
      WHERE net_new_acv_usd > 0 AND close_date BETWEEN {p0} AND {p1} GROUP BY reporting_region, product_flag, reporting_manager),
p AS (SELECT m.region, m.product, coalesce(mc.channel_type, 'UNKNOWN') AS channel_type, m.acv
      FROM m LEFT JOIN mc ON m.reporting_manager = mc.manager),
ps AS ({_with_global('p', 'acv', 'pipeline')}),
b AS (SELECT reporting_region AS region, product_flag AS product, deal_type AS channel_type, net_new_acv_usd AS acv
      FROM `{ns}`.bookings WHERE close_date BETWEEN {p0} AND {p1}),
bs AS ({_with_global('b', 'acv', 'bookings')}),
ts AS (SELECT region, product, type AS channel_type, CAST(sum(net_new_acv_target) AS DECIMAL(18,2)) AS target
       FROM `{ns}`.targets
       WHERE region IS NOT NULL AND product IS NOT NULL AND type IS NOT NULL AND product <> 'Total' AND type <> 'Total'
       GROUP BY region, product, type)
SELECT ps.region, ps.product, ps.channel_type, ps.pipeline,
       CAST(coalesce(bs.bookings, 0) AS DECIMAL(18,2)) AS bookings, CAST(coalesce(ts.target, 0) AS DECIMAL(18,2)) AS target,
       {_ratio('ps.pipeline', 'ts.target - coalesce(bs.bookings, 0)')} AS coverage_ratio
FROM ps LEFT JOIN bs ON {_ON.format(a='ps', b='bs')} LEFT JOIN ts ON {_ON.format(a='ps', b='ts')}
{_ORDER}"""


def publish_report_views(spark: SparkSession, ns: str, period: Period) -> dict[str, DataFrame]:
    """Create or replace the two report views in ``ns`` and return them."""
    views = {"forecast_attainment": forecast_attainment_sql(ns), "opportunity_coverage": opportunity_coverage_sql(ns, period)}
    for name, sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{ns}`.`{name}` AS {sql}")
    return {name: spark.table(f"`{ns}`.`{name}`") for name in views}
