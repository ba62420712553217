"""The deterministic jobs restated as DuckDB SQL over the raw tables.

Each constant is one job's result written independently in SQL, with the
input tables registered as views under their own names (``order_lines``,
``sales_csv_lines``, ``predict_requests``).  The tests run both and compare
them; they are a cross-check of the Spark plans, not a second engine.
"""

from __future__ import annotations

# Canonical sales frame: day-first dates, H:mm:ss times, rounded units and cents.
_PARSE = r"""
WITH raw AS (
  SELECT *,
         regexp_replace(order_date, '^\s+|\s+$', '', 'g') AS d_txt,
         regexp_replace(order_time, '^\s+|\s+$', '', 'g') AS t_txt
  FROM {source}
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(d_txt, '(\d{{1,2}})/(\d{{1,2}})/(\d{{4}})|(\d{{1,2}})-(\d{{1,2}})-(\d{{4}})')
         THEN CAST(try_strptime(replace(d_txt, '-', '/'), '%d/%m/%Y') AS DATE) END AS order_day,
    CASE WHEN regexp_full_match(t_txt, '\d{{1,2}}:\d{{2}}:\d{{2}}') THEN t_txt
         WHEN regexp_full_match(t_txt, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') THEN substr(t_txt, 12)
    END AS t_norm
  FROM raw
), timed AS (
  SELECT *,
    CAST(split_part(t_norm, ':', 1) AS INTEGER) AS th,
    CAST(split_part(t_norm, ':', 2) AS INTEGER) AS tm,
    CAST(split_part(t_norm, ':', 3) AS INTEGER) AS ts
  FROM typed
), valid AS (
  SELECT *, CASE WHEN th <= 23 AND tm <= 59 AND ts <= 59 THEN th END AS vh,
            CASE WHEN th <= 23 AND tm <= 59 AND ts <= 59 THEN tm END AS vm,
            CASE WHEN th <= 23 AND tm <= 59 AND ts <= 59 THEN ts END AS vs
  FROM timed
), {name} AS (
  SELECT pizza_id, order_id, pizza_name_id, order_day,
    make_timestamp(year(order_day), month(order_day), day(order_day), vh, vm, vs) AS order_ts,
    CAST(dayofweek(order_day) + 1 AS INTEGER) * (CASE WHEN vh IS NULL THEN NULL ELSE 1 END) AS day_of_week,
    CAST(month(order_day) AS INTEGER) * (CASE WHEN vh IS NULL THEN NULL ELSE 1 END) AS month,
    vh AS hour,
    pizza_size AS size, pizza_category AS category, pizza_ingredients AS ingredients,
    TRY_CAST(round(quantity) AS BIGINT) AS quantity,
    CAST(round(CAST(total_price AS DECIMAL(38,6)), 2) AS DECIMAL(18,2)) AS total_price
    {extra}
  FROM valid
)
"""


def parse_cte(source: str = "order_lines", name: str = "sales", extra: str = "") -> str:
    return _PARSE.format(source=source, name=name, extra=extra)


SALES = parse_cte()

PARSE_ORDER_LINES = SALES + "SELECT * FROM sales"

QUARANTINE_ORDER_LINES = SALES.replace(
    "    {extra}", ""
) + """
SELECT pizza_id, order_id, order_date, order_time,
       CASE WHEN order_day IS NULL AND vh IS NULL THEN 'both'
            WHEN order_day IS NULL THEN 'date' ELSE 'time' END AS reason
FROM valid WHERE order_day IS NULL OR vh IS NULL
"""

SALES_TOTALS = SALES + """
SELECT CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(total_price) AS DECIMAL(28,2)) AS revenue FROM sales
"""

CATEGORY_SIZE_REVENUE_SHARE = SALES + """
, g AS (SELECT category, size, coalesce(sum(total_price), 0) AS rev, coalesce(sum(quantity), 0) AS qty FROM sales GROUP BY category, size)
SELECT category, size, CAST(rev AS DOUBLE) AS revenue,
       CAST(round(100 * CAST(rev AS DECIMAL(38,2)) / sum(rev) OVER (), 2) AS DOUBLE) AS revenue_pct,
       CAST(qty AS BIGINT) AS quantity,
       CAST(round(100 * CAST(qty AS DECIMAL(38,2)) / sum(qty) OVER (), 2) AS DOUBLE) AS quantity_pct
FROM g ORDER BY revenue DESC, quantity DESC, category, size
"""

WEEKDAY_HOUR_DEMAND = SALES + """
SELECT day_of_week,
       ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][day_of_week] AS weekday_name,
       hour, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM sales WHERE order_ts IS NOT NULL GROUP BY day_of_week, hour ORDER BY day_of_week, hour
"""

DAILY_DEMAND = SALES + """
SELECT order_day, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM sales WHERE order_day IS NOT NULL GROUP BY order_day ORDER BY order_day
"""

_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

MONTHLY_DEMAND = SALES + f"""
SELECT CAST(month(order_day) AS INTEGER) AS month, {_MONTHS}[month(order_day)] AS month_name,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM sales WHERE order_day IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""

MONTHLY_REVENUE_BY_YEAR = SALES + """
SELECT CAST(year(order_day) AS INTEGER) AS year, CAST(month(order_day) AS INTEGER) AS month,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS revenue
FROM sales WHERE order_day IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

PRICE_CONSISTENCY_CHECK = """
WITH l AS (SELECT * FROM order_lines UNION ALL BY NAME SELECT * FROM counter_lines),
d AS (SELECT *, TRY_CAST(CAST(total_price AS VARCHAR) AS DECIMAL(18,6))
        - TRY_CAST(CAST(quantity AS VARCHAR) AS DECIMAL(12,3)) * TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(12,3)) AS diff FROM l)
SELECT pizza_id, order_id, quantity, unit_price, total_price, CAST(diff AS DOUBLE) AS difference
FROM d WHERE abs(diff) > 0.01
"""

HOUR_SIZE_DEMAND = SALES + """
SELECT size, hour, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM sales WHERE hour IS NOT NULL AND size IS NOT NULL GROUP BY size, hour ORDER BY size, hour
"""

HOUR_CATEGORY_DEMAND = SALES + """
SELECT category, hour, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM sales WHERE hour IS NOT NULL AND category IS NOT NULL GROUP BY category, hour ORDER BY category, hour
"""

MONTH_SIZE_DEMAND = SALES + f"""
SELECT month, {_MONTHS}[month] AS month_name, size, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM sales WHERE order_ts IS NOT NULL GROUP BY month, size ORDER BY month, size NULLS LAST
"""

SIZE_MIX_SHARE = SALES + """
, g AS (
  SELECT CASE WHEN size IN ('XL', 'XXL') THEN 'XL + XXL' ELSE size END AS size,
         CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
  FROM sales WHERE size IN ('S', 'M', 'L', 'XL', 'XXL') GROUP BY 1)
SELECT size, quantity,
       CAST(round(100 * CAST(quantity AS DECIMAL(38,2)) / sum(quantity) OVER (), 1) AS DOUBLE) AS share_pct
FROM g ORDER BY size
"""

SIZE_DEMAND_WITH_SUBTOTAL = SALES + """
, g AS (SELECT size, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity FROM sales GROUP BY size)
SELECT size, false AS is_subtotal, quantity FROM g
UNION ALL
SELECT 'XL + XXL', true, CAST(sum(quantity) FILTER (WHERE size IN ('XL', 'XXL')) AS BIGINT) FROM g
"""

CATEGORY_LINE_SHARE_FOR_SIZE = SALES + """
, g AS (SELECT category, count(*) AS lines FROM sales WHERE size = 'S' GROUP BY category)
SELECT category, CAST(lines AS BIGINT) AS lines,
       CAST(round(100 * CAST(lines AS DECIMAL(38,2)) / sum(lines) OVER (), 1) AS DOUBLE) AS share_pct
FROM g ORDER BY lines DESC, category NULLS LAST
"""

CATEGORY_LINE_SHARE_BY_SIZE = SALES + """
, g AS (SELECT size, category, count(*) AS lines FROM sales GROUP BY size, category)
SELECT size, category, CAST(lines AS BIGINT) AS lines,
       CAST(round(100 * CAST(lines AS DECIMAL(38,2)) / sum(lines) OVER (PARTITION BY size), 1) AS DOUBLE)
         AS share_pct
FROM g ORDER BY size NULLS LAST, lines DESC, category NULLS LAST
"""

INGREDIENT_DEMAND = SALES + """
, t AS (SELECT unnest(string_split(ingredients, ', ')) AS ingredient, quantity
        FROM sales WHERE ingredients IS NOT NULL)
SELECT ingredient, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM t GROUP BY ingredient HAVING coalesce(sum(quantity), 0) > 0
ORDER BY quantity DESC, ingredient
"""

MISSING_VALUE_COUNTS = """
SELECT column_name, CAST(missing AS BIGINT) AS missing FROM (
  SELECT count(*) FILTER (WHERE pizza_id IS NULL) AS pizza_id,
         count(*) FILTER (WHERE order_id IS NULL) AS order_id,
         count(*) FILTER (WHERE pizza_name_id IS NULL) AS pizza_name_id,
         count(*) FILTER (WHERE quantity IS NULL OR isnan(quantity)) AS quantity,
         count(*) FILTER (WHERE order_date IS NULL) AS order_date,
         count(*) FILTER (WHERE order_time IS NULL) AS order_time,
         count(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price)) AS unit_price,
         count(*) FILTER (WHERE total_price IS NULL OR isnan(total_price)) AS total_price,
         count(*) FILTER (WHERE pizza_size IS NULL) AS pizza_size,
         count(*) FILTER (WHERE pizza_category IS NULL) AS pizza_category,
         count(*) FILTER (WHERE pizza_ingredients IS NULL) AS pizza_ingredients,
         count(*) FILTER (WHERE pizza_name IS NULL) AS pizza_name
  FROM order_lines
) UNPIVOT (missing FOR column_name IN (pizza_id, order_id, pizza_name_id, quantity, order_date, order_time,
           unit_price, total_price, pizza_size, pizza_category, pizza_ingredients, pizza_name))
"""


def _numeric_profile(name: str, dtype: str) -> str:
    v = f"CASE WHEN NOT isnan(CAST({name} AS DOUBLE)) THEN CAST({name} AS DOUBLE) END"
    return f"""
SELECT '{name}' AS column_name, '{dtype}' AS data_type, CAST(count({name}) AS BIGINT) AS count,
       avg({v}) AS mean, stddev_samp({v}) AS stddev, min({v}) AS min_number,
       quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, quantile_cont({v}, 0.75) AS p75,
       max({v}) AS max_number, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text
FROM order_lines"""


def _text_profile(name: str) -> str:
    return f"""
SELECT '{name}', 'string', CAST(count({name}) AS BIGINT), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, min({name}), max({name})
FROM order_lines"""


_ORDER_LINE_TYPES = [
    ("pizza_id", "bigint"),
    ("order_id", "bigint"),
    ("pizza_name_id", "string"),
    ("quantity", "double"),
    ("order_date", "string"),
    ("order_time", "string"),
    ("unit_price", "double"),
    ("total_price", "double"),
    ("pizza_size", "string"),
    ("pizza_category", "string"),
    ("pizza_ingredients", "string"),
    ("pizza_name", "string"),
]

COLUMN_PROFILE = "\nUNION ALL".join(
    _text_profile(n) if t == "string" else _numeric_profile(n, t) for n, t in _ORDER_LINE_TYPES
)

_LEVEL_SUMS = """
    CAST(coalesce(sum(quantity) FILTER (WHERE size = 'S'), 0) AS BIGINT) AS S_count,
    CAST(coalesce(sum(quantity) FILTER (WHERE size = 'M'), 0) AS BIGINT) AS M_count,
    CAST(coalesce(sum(quantity) FILTER (WHERE size = 'L'), 0) AS BIGINT) AS L_count,
    CAST(coalesce(sum(quantity) FILTER (WHERE size = 'XL'), 0) AS BIGINT) AS XL_count,
    CAST(coalesce(sum(quantity) FILTER (WHERE size = 'XXL'), 0) AS BIGINT) AS XXL_count,
    CAST(coalesce(sum(quantity) FILTER (WHERE category = 'Classic'), 0) AS BIGINT) AS Classic,
    CAST(coalesce(sum(quantity) FILTER (WHERE category = 'Chicken'), 0) AS BIGINT) AS Chicken,
    CAST(coalesce(sum(quantity) FILTER (WHERE category = 'Supreme'), 0) AS BIGINT) AS Supreme,
    CAST(coalesce(sum(quantity) FILTER (WHERE category = 'Veggie'), 0) AS BIGINT) AS Veggie,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
    CAST(coalesce(sum(total_price), 0) AS DECIMAL(28,2)) AS total_sales"""


def _rollup(source_cte: str) -> str:
    return f"""
, hourly AS (
  SELECT date_trunc('hour', order_ts) AS order_timestamp_hour,
         CAST(dayofweek(date_trunc('hour', order_ts)) + 1 AS INTEGER) AS day_of_week,
         CAST(month(date_trunc('hour', order_ts)) AS INTEGER) AS month,
         CAST(hour(date_trunc('hour', order_ts)) AS INTEGER) AS hour,
         {_LEVEL_SUMS}
  FROM {source_cte} WHERE order_ts IS NOT NULL GROUP BY 1, 2, 3, 4)
"""


_LAGGED = [
    "total_quantity", "total_sales", "S_count", "M_count", "L_count", "XL_count", "XXL_count",
    "Classic", "Chicken", "Supreme", "Veggie",
]


def _lags() -> str:
    cols = []
    for m in _LAGGED:
        cast = "DECIMAL(28,2)" if m == "total_sales" else "BIGINT"
        for k in (1, 3, 5):
            cols.append(
                f"CAST(coalesce(lag({m}, {k}) OVER (PARTITION BY month ORDER BY order_timestamp_hour), 0) "
                f"AS {cast}) AS lag_{m}_{k}"
            )
    return ",\n       ".join(cols)


HOURLY_ROLLUP = SALES + _rollup("sales") + "SELECT * FROM hourly"

HOURLY_FEATURES = SALES + _rollup("sales") + f"SELECT *, {_lags()} FROM hourly"


# Feature rows numbered in time order with n and the fold test size t = n // 6.
_INDEXED = HOURLY_FEATURES.replace(
    f"SELECT *, {_lags()} FROM hourly", f", feats AS (SELECT *, {_lags()} FROM hourly)"
) + """
, indexed AS (
  SELECT *, row_number() OVER (ORDER BY order_timestamp_hour) - 1 AS idx,
         count(*) OVER () AS n, count(*) OVER () // 6 AS t
  FROM feats)
, roles AS (
  SELECT indexed.*, f.fold,
         CASE WHEN idx >= n - (6 - f.fold) * t THEN 'test' ELSE 'train' END AS role
  FROM indexed, (SELECT unnest(range(1, 6)) AS fold) f
  WHERE idx < n - (5 - f.fold) * t)
"""

EXPANDING_FOLDS = _INDEXED + """
SELECT order_timestamp_hour, CAST(fold AS INTEGER) AS fold, role FROM roles
"""

LEADING_FRACTION_SPLIT = _INDEXED + """
SELECT order_timestamp_hour, CAST(idx AS BIGINT) AS row_number,
       CASE WHEN idx < floor(0.8 * n) THEN 'train' ELSE 'holdout' END AS role
FROM indexed
"""

FOLD_IQR_OUTLIER_FILTER = _INDEXED + """
, fences AS (
  SELECT fold, count(*) AS train_rows,
         quantile_cont(total_quantity, 0.25) AS q1, quantile_cont(total_quantity, 0.75) AS q3
  FROM roles WHERE role = 'train' GROUP BY fold)
SELECT f.fold::INTEGER AS fold, f.train_rows::BIGINT AS train_rows,
       count(*) FILTER (WHERE r.total_quantity < f.q1 - 1.5 * (f.q3 - f.q1)
                           OR r.total_quantity > f.q3 + 1.5 * (f.q3 - f.q1))::BIGINT AS removed_rows,
       f.q1, f.q3, f.q1 - 1.5 * (f.q3 - f.q1) AS lower_fence, f.q3 + 1.5 * (f.q3 - f.q1) AS upper_fence
FROM fences f JOIN roles r ON r.fold = f.fold AND r.role = 'train'
GROUP BY f.fold, f.train_rows, f.q1, f.q3 ORDER BY f.fold
"""

TARGET_OUTLIER_FLAGS = _INDEXED + """
, train AS (SELECT * FROM indexed WHERE idx < floor(0.8 * n))
, q AS (SELECT quantile_cont(total_quantity, 0.25) AS q1, quantile_cont(total_quantity, 0.75) AS q3 FROM train)
SELECT order_timestamp_hour, total_quantity,
       (total_quantity < q1 - 1.5 * (q3 - q1) OR total_quantity > q3 + 1.5 * (q3 - q1)) AS is_outlier,
       q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM train, q
"""

_ALL_LAG = ["hour", "month", "day_of_week"] + [f"lag_{m}_{k}" for m in _LAGGED for k in (1, 3, 5)]

STANDARDIZE_FEATURES = _INDEXED + """
, long AS (SELECT fold, feature, CAST(value AS DOUBLE) AS value FROM (
    SELECT fold, """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _ALL_LAG) + """
    FROM roles WHERE role = 'train')
  UNPIVOT (value FOR feature IN (""" + ", ".join(_ALL_LAG) + """)))
SELECT CAST(fold AS INTEGER) AS fold, feature, avg(value) AS mean, stddev_pop(value) AS std
FROM long GROUP BY fold, feature
"""

HOUR_MEAN_BASELINE_BACKTEST = _INDEXED + """
, per_hour AS (SELECT fold, hour, avg(total_quantity) AS hm FROM roles WHERE role = 'train' GROUP BY fold, hour)
, overall AS (SELECT fold, avg(total_quantity) AS fm, count(*) AS train_rows FROM roles WHERE role = 'train'
              GROUP BY fold)
, scored AS (
  SELECT r.fold, r.total_quantity - coalesce(p.hm, o.fm) AS e, o.train_rows
  FROM roles r LEFT JOIN per_hour p ON p.fold = r.fold AND p.hour = r.hour JOIN overall o ON o.fold = r.fold
  WHERE r.role = 'test')
SELECT CAST(fold AS INTEGER) AS fold, CAST(any_value(train_rows) AS BIGINT) AS train_rows,
       CAST(count(*) AS BIGINT) AS test_rows, avg(e * e) AS mse, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM scored GROUP BY fold ORDER BY fold
"""


_NUMERIC_JSON = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def _request_field(f: str) -> str:
    text = f"trim(json_extract_string(j, '$.{f}'))"
    return (
        f"CASE WHEN json_type(j, '$.{f}') IN {_NUMERIC_JSON} "
        f"OR (json_type(j, '$.{f}') = 'VARCHAR' AND regexp_full_match({text}, "
        r"'[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')) "
        f"THEN CAST({text} AS DOUBLE) END AS {f}"
    )


# Request features as doubles and validity; the free-text error is left out.
REQUEST_FEATURES_CHECK = f"""
WITH p AS (
  SELECT request_id,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM predict_requests),
f AS (SELECT request_id, {_request_field('hour')}, {_request_field('day_of_week')}, {_request_field('month')}
      FROM p)
SELECT request_id,
       CASE WHEN hour IS NOT NULL AND day_of_week IS NOT NULL AND month IS NOT NULL THEN hour END AS hour,
       CASE WHEN hour IS NOT NULL AND day_of_week IS NOT NULL AND month IS NOT NULL THEN day_of_week END
         AS day_of_week,
       CASE WHEN hour IS NOT NULL AND day_of_week IS NOT NULL AND month IS NOT NULL THEN month END AS month,
       coalesce(hour IS NOT NULL AND day_of_week IS NOT NULL AND month IS NOT NULL, false) AS is_valid
FROM f
"""

DEDUPE_ORDER_LINES = "SELECT DISTINCT ON (pizza_id) * FROM order_lines"

PRODUCT_REVENUE_SHARE = SALES + """
, g AS (SELECT pizza_name_id, coalesce(sum(total_price), 0) AS rev, coalesce(sum(quantity), 0) AS qty FROM sales GROUP BY pizza_name_id)
SELECT pizza_name_id, CAST(rev AS DOUBLE) AS revenue,
       CAST(round(100 * CAST(rev AS DECIMAL(38,2)) / sum(rev) OVER (), 2) AS DOUBLE) AS revenue_pct,
       CAST(qty AS BIGINT) AS quantity,
       CAST(round(100 * CAST(qty AS DECIMAL(38,2)) / sum(qty) OVER (), 2) AS DOUBLE) AS quantity_pct
FROM g ORDER BY revenue DESC, quantity DESC, pizza_name_id
"""

ORDER_BASKET_SIZES = SALES + """
, lines AS (SELECT DISTINCT ON (pizza_id) * FROM sales)
, per_order AS (SELECT order_id, count(*) AS lines, coalesce(sum(quantity), 0) AS units FROM lines GROUP BY order_id)
SELECT lines, CAST(count(*) AS BIGINT) AS orders, CAST(sum(units) AS BIGINT) AS quantity
FROM per_order GROUP BY lines ORDER BY lines
"""

PRODUCT_PAIR_AFFINITY = """
WITH p AS (SELECT DISTINCT order_id, pizza_name_id AS p FROM order_lines WHERE pizza_name_id IS NOT NULL),
one AS (SELECT p, count(*) AS c FROM p GROUP BY p), n AS (SELECT count(DISTINCT order_id) AS n FROM p),
two AS (SELECT a.p AS a, b.p AS b, count(*) AS c FROM p a JOIN p b ON a.order_id = b.order_id AND a.p < b.p GROUP BY a.p, b.p)
SELECT a AS product_a, b AS product_b, two.c AS orders, two.c / n AS support, two.c / x.c AS confidence_a_b,
       two.c / y.c AS confidence_b_a, (two.c / n) / ((x.c / n) * (y.c / n)) AS lift
FROM two JOIN one x ON x.p = a JOIN one y ON y.p = b, n
"""

PRODUCT_DEMAND_TRENDS = SALES + """
, d AS (SELECT min(order_day) AS a, max(order_day) AS b FROM sales WHERE order_day IS NOT NULL)
, p AS (SELECT DISTINCT pizza_name_id AS p FROM sales WHERE order_day IS NOT NULL AND pizza_name_id IS NOT NULL)
, q AS (SELECT pizza_name_id AS p, order_day, sum(quantity) AS q FROM sales GROUP BY ALL)
, days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM d)
, g AS (SELECT p.p, day, coalesce(q.q, 0) AS q FROM p CROSS JOIN days LEFT JOIN q ON q.p = p.p AND q.order_day = day)
, t AS (SELECT x.p, x.day, CAST(any_value(x.q) AS BIGINT) AS q, CASE WHEN count(*) = 7 THEN sum(y.q) / 7 END AS trend
        FROM g x JOIN g y ON x.p = y.p AND y.day BETWEEN x.day - 3 AND x.day + 3 GROUP BY x.p, x.day)
, w AS (SELECT p, dayofweek(day) AS w, avg(q - trend) AS m FROM t GROUP BY ALL)
, l AS (SELECT p, avg(m) AS level FROM w GROUP BY p)
SELECT t.p AS pizza_name_id, day AS order_day, q AS quantity, round(trend, 6) AS trend, round(m - level, 6) AS weekly,
       round(q - trend - (m - level), 6) AS rest
FROM t JOIN w ON w.p = t.p AND w.w = dayofweek(day) JOIN l ON l.p = t.p
"""
