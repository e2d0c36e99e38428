"""Expected-result SQL (DuckDB) for the feed-preparation jobs of ``prepare_jobs``.

The statements read ``raw_sales``, ``person_profiles``, ``documents`` and ``holidays``
registered as views.
"""

from __future__ import annotations

CLEANED_RAW_SALES_SQL = """
SELECT product_id, store_id, date, sales AS quantity, revenue, price AS regular_price
FROM raw_sales
WHERE (sales <> 0 OR sales IS NULL)
  AND product_id IS NOT NULL AND store_id IS NOT NULL AND date IS NOT NULL
  AND sales IS NOT NULL AND NOT isnan(sales) AND revenue IS NOT NULL AND NOT isnan(revenue)
  AND price IS NOT NULL AND NOT isnan(price)
  AND date < '2019-01-03'
"""

STRIPPED_IDS_SQL = """
SELECT product_id, store_id, date,
  CASE WHEN regexp_full_match(substr(product_id, 2), '[0-9]+') THEN TRY_CAST(substr(product_id, 2) AS BIGINT) END
    AS product_num,
  CASE WHEN regexp_full_match(substr(store_id, 2), '[0-9]+') THEN TRY_CAST(substr(store_id, 2) AS INTEGER) END
    AS store_num
FROM raw_sales
"""


def _bins(kind: str, column: str, n: int) -> str:
    prefix = "product_id" if column == "product_num" else "store_id"
    value = (f"CASE WHEN regexp_full_match(substr({prefix}, 2), '[0-9]+') "
             f"THEN TRY_CAST(substr({prefix}, 2) AS BIGINT) END")
    return f"""
SELECT '{kind}' AS kind, value,
  CAST(CASE WHEN hi = lo THEN 1 ELSE greatest(1, ((value - lo) * {n} + (hi - lo) - 1) // (hi - lo)) END AS INTEGER)
    AS bin
FROM (SELECT DISTINCT {value} AS value FROM ({CLEANED_RAW_SALES_SQL})) v,
     (SELECT min({value}) AS lo, max({value}) AS hi FROM ({CLEANED_RAW_SALES_SQL})) r
WHERE value IS NOT NULL"""


EQUAL_WIDTH_BINS_SQL = " UNION ALL ".join([
    _bins("category", "product_num", 32), _bins("city", "store_num", 20), _bins("employee", "store_num", 200)])

MONTHLY_RAW_SALES_SQL = f"""
SELECT CAST(date_trunc('month', TRY_CAST(date AS DATE)) AS DATE) AS event_month,
  coalesce(CAST(bin AS VARCHAR), 'n. a.') AS category_src_id, count(*) AS lines,
  CAST(sum(round(quantity)) AS BIGINT) AS quantity,
  CAST(sum(CAST(revenue AS DECIMAL(18, 2))) AS DECIMAL(38, 2)) AS revenue
FROM (SELECT *, CASE WHEN regexp_full_match(substr(product_id, 2), '[0-9]+')
                     THEN TRY_CAST(substr(product_id, 2) AS BIGINT) END AS value FROM ({CLEANED_RAW_SALES_SQL}))
LEFT JOIN ({_bins("category", "product_num", 32)}) USING (value)
WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(date AS DATE) IS NOT NULL
GROUP BY ALL
"""

VOCABULARY_SQL = r"""
SELECT DISTINCT lower(w) AS word
FROM (SELECT unnest(regexp_extract_all(text, '\p{L}+')) AS w FROM documents)
WHERE length(lower(w)) > 2
"""

ASSIGN_LABELS_SQL = f"""
WITH nums AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(substr(product_id, 2), '[0-9]+')
                       THEN TRY_CAST(substr(product_id, 2) AS BIGINT) END AS product_num
  FROM ({CLEANED_RAW_SALES_SQL})),
ranked AS (SELECT product_num, row_number() OVER (ORDER BY product_num) AS k FROM nums WHERE product_num IS NOT NULL),
words AS (SELECT word, row_number() OVER (ORDER BY word) AS k FROM ({VOCABULARY_SQL}))
SELECT product_num, word AS product_name FROM ranked LEFT JOIN words USING (k)
"""

SPLIT_PROFILE_FIELDS_SQL = r"""
SELECT profile_id,
  CASE WHEN len(tokens) > 1 THEN array_to_string(tokens[1:len(tokens) - 1], ' ') ELSE '' END AS first_name,
  tokens[len(tokens)] AS surname, sex AS gender, CAST(birthdate AS DATE) AS birth, mail AS email,
  split_part(address, chr(10), 1) AS street
FROM (SELECT *, regexp_split_to_array(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+') AS tokens
      FROM person_profiles)
"""

DENSE_RANK_ENCODE_SQL = """
SELECT store_id, CAST(dense_rank() OVER (ORDER BY store_id) AS INTEGER) AS store_rank
FROM (SELECT DISTINCT store_id FROM raw_sales WHERE store_id IS NOT NULL)
"""

CALENDAR_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS date_date,
  strftime(d, '%-d %B %Y') AS date_full_date_description, strftime(d, '%A') AS date_day_of_week,
  CAST(day(d) AS INTEGER) AS date_day_number_in_calendar_month,
  CAST(dayofyear(d) AS INTEGER) AS date_day_number_in_calendar_year,
  CAST(day(d) AS INTEGER) AS date_day_number_in_fiscal_month,
  CAST(dayofyear(d) AS INTEGER) AS date_day_number_in_fiscal_year,
  CAST(last_day(d) AS DATE) AS date_last_day_in_month,
  CAST(d + (7 - isodow(d)) * INTERVAL 1 DAY AS DATE) AS date_week_ending_date,
  CAST(week(d) AS INTEGER) AS date_week_number, strftime(d, '%B') AS date_month_name,
  CAST(month(d) AS INTEGER) AS date_month_number, strftime(d, '%Y-%m') AS date_year_month,
  'Q' || quarter(d) AS date_quarter, strftime(d, '%Y') || '-Q' || quarter(d) AS date_year_quarter,
  CAST(year(d) AS INTEGER) AS date_year, CASE WHEN month(d) <= 6 THEN 'H1' ELSE 'H2' END AS date_half_year,
  d IN (SELECT CAST(holiday_date AS DATE) FROM holidays) AS date_is_holiday,
  isodow(d) >= 6 AS date_is_weekend
FROM (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2020-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
"""

QUERIES = {
    "clean_raw_sales": CLEANED_RAW_SALES_SQL,
    "strip_id_prefix": STRIPPED_IDS_SQL,
    "equal_width_bins": EQUAL_WIDTH_BINS_SQL,
    "build_vocabulary": VOCABULARY_SQL,
    "assign_labels": ASSIGN_LABELS_SQL,
    "split_profile_fields": SPLIT_PROFILE_FIELDS_SQL,
    "dense_rank_encode": DENSE_RANK_ENCODE_SQL,
    "build_calendar": CALENDAR_SQL,
    "warehouse_from_raw_sales": MONTHLY_RAW_SALES_SQL,
}
