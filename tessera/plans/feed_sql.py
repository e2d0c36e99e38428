"""Expected-result SQL (DuckDB) for the feed-level jobs of ``feed_jobs``.

The statements read the delivered tables ``card_feed`` and ``cash_feed`` registered as
views and state each job's result independently of the Spark code: alignment by name,
first delivery by row order, typing rules, and the per-line derivations.
"""

from __future__ import annotations

from tessera.schema import CASH_COLUMNS, CASH_TO_CARD, CARD_COLUMNS, CONFORMED_TEXT, ID_COLUMNS

_CARD_PRESENT = set(CARD_COLUMNS)
_CASH_BY_CARD = {CASH_TO_CARD.get(c, c): c for c in CASH_COLUMNS}


def _aligned_select(feed: str) -> str:
    if feed == "card":
        cols = [c if c in _CARD_PRESENT else f"CAST(NULL AS VARCHAR) AS {c}" for c in CONFORMED_TEXT]
        head = "'sa_card_sales' AS source_system, 'src_card_sales' AS source_entity, id"
        table = "card_feed"
    else:
        cols = [f"{_CASH_BY_CARD[c]} AS {c}" if c in _CASH_BY_CARD else f"CAST(NULL AS VARCHAR) AS {c}"
                for c in CONFORMED_TEXT]
        head = "'sa_cash_sales' AS source_system, 'src_cash_sales' AS source_entity, id"
        table = "cash_feed"
    return f"SELECT {head}, {', '.join(cols)}, CAST(batch_id AS INTEGER) AS batch_id FROM {table}"


ALIGNED_ROWS_SQL = f"{_aligned_select('card')}\nUNION ALL\n{_aligned_select('cash')}"


def _first_delivery(feed: str) -> str:
    columns = CARD_COLUMNS if feed == "card" else CASH_COLUMNS
    order = ", ".join(f"{c} NULLS FIRST" for c in columns)
    table = f"{feed}_feed"
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trim(id) ORDER BY batch_id, {order}) AS rn "
            f"FROM {table} WHERE id IS NOT NULL AND trim(id) <> '') WHERE rn = 1")


def _staged_select(feed: str) -> str:
    aligned = _aligned_select(feed).replace(f"FROM {feed}_feed", f"FROM ({_first_delivery(feed)})")
    return aligned


STAGED_COLUMNS_SQL = ", ".join(["source_system", "id", "batch_id"] + CONFORMED_TEXT)

STAGED_LINES_SQL = (
    f"SELECT source_system, trim(id) AS id, batch_id, {', '.join(CONFORMED_TEXT)} FROM ("
    f"{_staged_select('card')} UNION ALL {_staged_select('cash')})"
)

_PLAIN = r"'-?[0-9]+(\.[0-9]+)?'"


def _plain(c: str) -> str:
    return f"coalesce(regexp_full_match(trim({c}), {_PLAIN}), false)"


def _date(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE) END")


def _quantity(c: str) -> str:
    return f"TRY_CAST(round(TRY_CAST(trim({c}) AS DECIMAL(38,18)), 0) AS INTEGER)"


def _money(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DECIMAL(18,2))"


def _canonical(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN {t} = '' THEN NULL "
            f"WHEN regexp_full_match({t}, '[0-9]+') THEN coalesce(nullif(ltrim({t}, '0'), ''), '0') "
            f"WHEN regexp_full_match({t}, '-[0-9]+') THEN CASE WHEN coalesce(nullif(ltrim(substr({t}, 2), '0'), ''), '0') = '0' "
            f"THEN '0' ELSE '-' || ltrim(substr({t}, 2), '0') END "
            f"ELSE {t} END")


_MEASURES = ["quantity", "revenue", "regular_price", "cost", "profit"]


def _reasons(length_limits: dict[str, int] | None = None) -> str:
    items = [f"CASE WHEN {_date('date')} IS NULL THEN 'date:cast' END"]
    for c in _MEASURES:
        typed = _quantity(c) if c == "quantity" else _money(c)
        items.append(f"CASE WHEN {c} IS NOT NULL AND (NOT {_plain(c)} OR {typed} IS NULL) THEN '{c}:cast' END")
    for c, n in (length_limits or {}).items():
        items.append(f"CASE WHEN length({c}) > {n} THEN '{c}:length' END")
    return f"list_sort(list_filter([{', '.join(items)}], lambda x: x IS NOT NULL))"


_TYPED_TEXT = [c for c in CONFORMED_TEXT if c not in _MEASURES and c != "date"]


def _typed_select() -> str:
    cols = ["source_system", "id", "batch_id", f"{_date('date')} AS event_dt", f"{_quantity('quantity')} AS quantity"]
    cols += [f"{_money(c)} AS {c}" for c in ["revenue", "regular_price", "cost", "profit"]]
    cols += [f"{_canonical(c)} AS {c}" if c in ID_COLUMNS else c for c in _TYPED_TEXT]
    return (f"SELECT {', '.join(cols)} FROM ({STAGED_LINES_SQL}) WHERE len({_reasons()}) = 0")


TYPED_LINES_SQL = _typed_select()

DUPLICATE_DELIVERIES_SQL = f"""
WITH rows AS (SELECT source_system, trim(id) AS tid, * EXCLUDE (source_system, source_entity)
              FROM ({ALIGNED_ROWS_SQL}) WHERE id IS NOT NULL AND trim(id) <> ''),
versions AS (SELECT source_system, tid, count(*) AS versions FROM (
    SELECT DISTINCT source_system, tid, {', '.join(CONFORMED_TEXT)} FROM rows) GROUP BY 1, 2)
SELECT r.source_system, r.tid AS id, count(*) AS deliveries, any_value(v.versions) AS versions,
       CAST(min(batch_id) AS INTEGER) AS first_batch, CAST(max(batch_id) AS INTEGER) AS last_batch
FROM rows r JOIN versions v ON r.source_system = v.source_system AND r.tid = v.tid
GROUP BY 1, 2 HAVING count(*) > 1
"""

PENDING_ROWS_SQL = f"SELECT * FROM ({STAGED_LINES_SQL}) WHERE batch_id NOT IN (1, 2)"

SPLIT_FEEDS_SQL = f"""
SELECT CASE WHEN trim(payment_method_id) = '4' THEN 'cash' ELSE 'card' END AS feed, id, batch_id, payment_method_id
FROM ({ALIGNED_ROWS_SQL})
"""

COUNT_DISTINCT_GRAIN_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT DISTINCT source_system, product_id, customer_id, store_id, employee_id,
        promotion_id, payment_method_id, event_dt FROM ({TYPED_LINES_SQL}))) AS distinct_tuples,
       (SELECT count(*) FROM ({TYPED_LINES_SQL})) AS lines
"""

SALE_RATIOS_SQL = f"""
SELECT source_system, id,
  CASE WHEN CAST(revenue AS DOUBLE) <> 0 AND CAST(cost AS DOUBLE) <> 0
       THEN (CAST(revenue AS DOUBLE) / CAST(cost AS DOUBLE)) / CAST(revenue AS DOUBLE) END AS margin,
  CASE WHEN CAST(cost AS DOUBLE) <> 0 THEN CAST(profit AS DOUBLE) / CAST(cost AS DOUBLE) * 100.0 END AS roi,
  CASE WHEN CAST(revenue AS DOUBLE) <> 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS gross_margin
FROM ({TYPED_LINES_SQL})
"""

FILL_DEFAULTS_SQL = f"""
SELECT source_system, id, coalesce(customer_firstname, 'n. a.') AS first_name,
  coalesce(customer_surname, 'n. a.') AS last_name, coalesce(customer_gender, 'n. a.') AS gender,
  coalesce(customer_email, 'n. a.') AS email, coalesce({_date('customer_birth')}, DATE '1900-01-01') AS birth_date,
  coalesce(customer_address_id, 'n. a.') AS address_src_id
FROM ({TYPED_LINES_SQL})
"""

COMPOSE_TRANSACTION_ID_SQL = f"""
SELECT source_system, id,
  CASE WHEN customer_id IS NOT NULL AND employee_id IS NOT NULL AND store_id IS NOT NULL AND event_dt IS NOT NULL
       THEN concat_ws('|', customer_id, employee_id, store_id, strftime(event_dt, '%Y-%m-%d')) END AS transaction_key
FROM ({TYPED_LINES_SQL})
"""

_NUMERIC_ID = "CASE WHEN regexp_full_match(id, '-?[0-9]+') THEN 0 ELSE 1 END, TRY_CAST(id AS DECIMAL(38,0)), id"

FIRST_ROW_PER_KEY_SQL = f"""
SELECT source_system, customer_src_id, id, event_dt, batch_id FROM (
  SELECT source_system, customer_id AS customer_src_id, id, event_dt, batch_id,
         row_number() OVER (PARTITION BY source_system, customer_id ORDER BY event_dt, {_NUMERIC_ID}) AS rn
  FROM ({TYPED_LINES_SQL}) WHERE customer_id IS NOT NULL) WHERE rn = 1
"""

STACK_ROLE_COLUMNS_SQL = f"""
WITH t AS ({TYPED_LINES_SQL})
SELECT DISTINCT * FROM (
  SELECT source_system, 'store' AS address_role, store_address_id AS address_src_id, store_address AS street,
         store_city_id AS city_src_id FROM t WHERE store_address_id IS NOT NULL
  UNION ALL
  SELECT source_system, 'employee', employee_address_id, employee_address, employee_city_id FROM t
  WHERE source_system = 'sa_card_sales' AND employee_address_id IS NOT NULL
  UNION ALL
  SELECT source_system, 'customer', customer_address_id, customer_address, customer_city_id FROM t
  WHERE customer_address_id IS NOT NULL)
"""

SPLIT_BASKETS_SQL = f"""
SELECT source_system, transaction_id, CAST(count(DISTINCT batch_id) AS INTEGER) AS loads,
       CAST(min(batch_id) AS INTEGER) AS first_batch, CAST(max(batch_id) AS INTEGER) AS last_batch,
       count(*) AS lines
FROM ({TYPED_LINES_SQL}) WHERE transaction_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT batch_id) > 1
"""


def _row_contract() -> str:
    from tessera.operators.casting import LENGTH_LIMITS
    return (f"SELECT source_system, id, reasons FROM (SELECT source_system, id, {_reasons(LENGTH_LIMITS)} AS reasons "
            f"FROM ({STAGED_LINES_SQL})) WHERE len(reasons) > 0")


CHECK_ROW_CONTRACT_SQL = _row_contract()

_NUMERIC_CUSTOMER = ("CASE WHEN regexp_full_match(customer_src_id, '-?[0-9]+') THEN 0 ELSE 1 END, "
                     "TRY_CAST(customer_src_id AS DECIMAL(38,0)), customer_src_id")

ASSIGN_SURROGATE_KEYS_SQL = f"""
SELECT source_system, customer_src_id,
       row_number() OVER (ORDER BY first_batch, source_system, {_NUMERIC_CUSTOMER}) AS surrogate_key, first_batch
FROM (SELECT source_system, customer_id AS customer_src_id, CAST(min(batch_id) AS INTEGER) AS first_batch
      FROM ({TYPED_LINES_SQL}) WHERE customer_id IS NOT NULL GROUP BY 1, 2)
"""

LAST_ACTIVITY_DATE_SQL = f"""
SELECT source_system, customer_id AS customer_src_id, max(event_dt) AS last_sale_dt
FROM ({TYPED_LINES_SQL}) WHERE batch_id IN (1, 2, 3) AND customer_id IS NOT NULL GROUP BY 1, 2
"""

CSV_FEED_EXPORT_SQL = (f"SELECT source_system, id, batch_id, {', '.join(CONFORMED_TEXT)} "
                       f"FROM ({ALIGNED_ROWS_SQL})")

QUERIES = {
    "conform_feed": ALIGNED_ROWS_SQL,
    "stage_feeds": STAGED_LINES_SQL,
    "cast_staged_columns": TYPED_LINES_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "pending_rows": PENDING_ROWS_SQL,
    "split_feeds": SPLIT_FEEDS_SQL,
    "count_distinct_grain": COUNT_DISTINCT_GRAIN_SQL,
    "sale_ratios": SALE_RATIOS_SQL,
    "fill_defaults": FILL_DEFAULTS_SQL,
    "compose_transaction_id": COMPOSE_TRANSACTION_ID_SQL,
    "first_row_per_key": FIRST_ROW_PER_KEY_SQL,
    "stack_role_columns": STACK_ROLE_COLUMNS_SQL,
    "split_baskets": SPLIT_BASKETS_SQL,
    "check_row_contract": CHECK_ROW_CONTRACT_SQL,
    "assign_surrogate_keys": ASSIGN_SURROGATE_KEYS_SQL,
    "last_activity_date": LAST_ACTIVITY_DATE_SQL,
    "csv_feed_export": CSV_FEED_EXPORT_SQL,
}
