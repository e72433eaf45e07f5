"""Reference SQL (DuckDB dialect) for the cleaning jobs.

Each constant states, over the stored tables registered as views under their
own names, what the matching job in ``cleaning.py`` returns. The tests run
both and compare them. DuckDB has no look-around in regular expressions, so
the model pattern consumes the slash and ends the family token with a word
boundary; the two differ only before an underscore.
"""

from ..functions.text import battery_pattern, model_pattern

WS = r"[\s\p{Z}]"

MODEL_RE = model_pattern(end=r"\b")
BATTERY_RE = battery_pattern()
ACCESSORY_RE = (r"(?i)\b(?:case|cover|screen protector|protector|lens|charger|cable|box only|"
                r"empty box|back glass|housing|bezel|digitizer|battery)\b")
DAMAGE_RE = r"(?i)crack|broken|no face ?id"
LOT_RE = rf"(?i)\b(?:lot|bulk|wholesale|[0-9]+{WS}*(?:pcs|units|pieces))\b"
DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"

MODELS_SQL = ("['8','8 Plus','X','XR','XS','XS Max','11','11 Pro','11 Pro Max','12 Mini','12',"
              "'12 Pro','12 Pro Max','13 Mini','13','13 Pro','13 Pro Max','14','14 Plus','14 Pro',"
              "'14 Pro Max','15','15 Plus','15 Pro','15 Pro Max','16e','16','16 Plus','16 Pro',"
              "'16 Pro Max','17e','17','17 Pro','17 Pro Max','Air']")
CONDITIONS_SQL = ("['Parts Only','Pre-Owned','Good - Refurbished','Very Good - Refurbished',"
                  "'Excellent - Refurbished','Certified - Refurbished','Refurbished','Open Box',"
                  "'New (Other)','Brand New']")
FAMILIES_SQL = "['8','X','XR','XS','11','12','13','14','15','16e','16','17e','17','Air']"


def _trim(col: str) -> str:
    return rf"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def _decimal(col: str) -> str:
    t = _trim(col)
    return f"CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END"


def _count(col: str) -> str:
    t = _trim(col)
    return (f"COALESCE(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') "
            f"AND regexp_extract({t}, '^[+-]?([0-9]*)', 1) <> '' "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || regexp_extract({t}, '^[+-]?([0-9]*)', 1) AS BIGINT) END, 0)")


def _number(col: str) -> str:
    raw = f"replace(regexp_extract({col}, '([0-9,]+\\.?[0-9]*)', 1), ',', '')"
    return f"CASE WHEN regexp_matches({raw}, '[0-9]') THEN TRY_CAST({raw} AS DOUBLE) END"


def _sold_date(col: str) -> str:
    months = "['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec']"
    by_name = (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}') THEN "
               f"TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part({col}, ' ', 3) AS INT), "
               f"list_position({months}, lower(split_part({col}, ' ', 2))), "
               f"CAST(split_part({col}, ' ', 1) AS INT)) AS DATE) END")
    by_number = (f"CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN "
                 f"TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part({col}, '/', 3) AS INT), "
                 f"CAST(split_part({col}, '/', 2) AS INT), CAST(split_part({col}, '/', 1) AS INT)) AS DATE) END")
    return f"COALESCE({by_name}, {by_number})"


def _model(col: str) -> str:
    name = ("CASE WHEN lower(x[1]) = 'air' THEN 'Air' WHEN lower(x[1]) LIKE 'x%' THEN upper(x[1]) "
            "ELSE lower(x[1]) END || COALESCE(CASE lower(regexp_replace(x[2], '" + WS + "+', '', 'g')) "
            "WHEN 'promax' THEN ' Pro Max' WHEN 'pro' THEN ' Pro' WHEN 'plus' THEN ' Plus' "
            "WHEN 'max' THEN ' Max' WHEN 'mini' THEN ' Mini' END, '')")
    names = (f"list_distinct(list_transform(list_zip(regexp_extract_all({col}, '{MODEL_RE}', 1), "
             f"regexp_extract_all({col}, '{MODEL_RE}', 2)), lambda x: {name}))")
    return f"CASE WHEN len({names}) = 1 THEN {names}[1] END"


def _storage(col: str) -> str:
    gb = f"list_transform(regexp_extract_all({col}, '(?i)([0-9]+){WS}*GB', 1), lambda s: TRY_CAST(s AS DOUBLE))"
    tb = f"list_transform(regexp_extract_all({col}, '(?i)([0-9]+){WS}*TB', 1), lambda s: TRY_CAST(s AS DOUBLE) * 1024)"
    known = "[64.0, 128.0, 256.0, 512.0, 1024.0, 2048.0]"
    return f"list_min(list_filter(list_concat({gb}, {tb}), lambda s: list_contains({known}, s)))"


def _battery(col: str) -> str:
    g = f"TRY_CAST(regexp_extract(regexp_extract({col}, '{BATTERY_RE}'), '[0-9]+') AS DOUBLE)"
    return f"CASE WHEN {g} BETWEEN 50 AND 100 THEN {g} END"


def _location(col: str) -> str:
    t = _trim(col)
    return f"CASE WHEN {t} IS NULL OR {t} = '' THEN 'Canada' ELSE {t} END"


PARSED_TITLE_MODEL_SQL = f"""
SELECT row_id, {_model('title')} AS model, split_part({_model('title')}, ' ', 1) AS family
FROM listing_rows
"""

PARSED_TITLE_SPECS_SQL = f"""
SELECT row_id, {_storage('title')} AS storage_gb,
       CASE WHEN COALESCE(regexp_matches(title, '(?i)\\bunlocked\\b'), false) THEN 'Unlocked' ELSE 'Locked' END AS carrier_status,
       {_battery('title')} AS battery_health_pct,
       CAST(COALESCE(regexp_matches(title, '(?i)\\bsealed\\b'), false) AS INT) AS sealed
FROM listing_rows
"""

PARSED_PRICE_FIELDS_SQL = f"""
SELECT row_id,
       CASE WHEN price IS NULL OR contains(lower(price), ' to ') THEN NULL ELSE {_number('price')} END AS price_cad,
       CASE WHEN s <= 500 THEN s END AS shipping_cad
FROM (SELECT *, CASE WHEN shipping IS NULL OR NOT contains(lower(shipping), 'shipping') THEN NULL
                     WHEN contains(lower(shipping), 'free') THEN 0.0
                     ELSE {_number('shipping')} END AS s FROM listing_rows)
"""

PARSED_SELLER_FIELDS_SQL = f"""
SELECT row_id,
       CASE WHEN condition = 'For parts or not working' THEN 'Parts Only' ELSE condition END AS condition,
       {_location('location')} AS location,
       {_decimal('seller_feedback_pct')} AS seller_feedback_pct,
       {_count('seller_feedback_count')} AS seller_feedback_count,
       {_decimal('product_stars')} AS product_stars,
       {_count('product_ratings_count')} AS product_ratings_count,
       {_sold_date('sold_date')} AS sold_date
FROM listing_rows
"""

_BOUND = """
SELECT l.row_id, l.file_name, l.line_no,
       CASE WHEN list_contains(f.header, 'listing_id') THEN l.listing_id END AS listing_id,
       CASE WHEN list_contains(f.header, 'title') THEN l.title END AS title,
       CASE WHEN list_contains(f.header, 'condition') THEN l.condition END AS condition,
       CASE WHEN list_contains(f.header, 'price') THEN l.price END AS price,
       CASE WHEN list_contains(f.header, 'shipping') THEN l.shipping END AS shipping,
       CASE WHEN list_contains(f.header, 'seller_name') THEN l.seller_name END AS seller_name,
       CASE WHEN list_contains(f.header, 'seller_feedback_pct') THEN l.seller_feedback_pct END AS seller_feedback_pct,
       CASE WHEN list_contains(f.header, 'seller_feedback_count') THEN l.seller_feedback_count END AS seller_feedback_count,
       CASE WHEN list_contains(f.header, 'product_stars') THEN l.product_stars END AS product_stars,
       CASE WHEN list_contains(f.header, 'product_ratings_count') THEN l.product_ratings_count END AS product_ratings_count,
       CASE WHEN list_contains(f.header, 'location') THEN l.location END AS location,
       CASE WHEN list_contains(f.header, 'sold_date') THEN l.sold_date END AS sold_date,
       CASE WHEN list_contains(f.header, 'page') THEN l.page END AS page
FROM listing_rows l JOIN snapshot_files f USING (file_name)
WHERE f.mode = 'sold'
"""

STACKED_SOLD_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no, row_id) AS seq, row_id, file_name,
       listing_id, title, condition, price, shipping, seller_name, seller_feedback_pct,
       seller_feedback_count, product_stars, product_ratings_count, location, sold_date, page
FROM ({_BOUND})
"""

FIRST_SIGHTINGS_SQL = f"""
SELECT * FROM ({STACKED_SOLD_SQL})
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seq) = 1
"""

FIRST_SIGHTINGS_STREAM_SQL = f"""
SELECT row_id, file_name, line_no, listing_id, title, condition, price, shipping, seller_name,
       seller_feedback_pct, seller_feedback_count, product_stars, product_ratings_count, location, sold_date, page
FROM ({_BOUND})
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY file_name, line_no, row_id) = 1
"""

_PARSED = f"""
SELECT row_id, listing_id, title,
       CASE WHEN condition = 'For parts or not working' THEN 'Parts Only' ELSE condition END AS condition,
       {_location('location')} AS location,
       {_model('title')} AS model,
       CASE WHEN COALESCE(regexp_matches(title, '(?i)\\bunlocked\\b'), false) THEN 'Unlocked' ELSE 'Locked' END AS carrier_status,
       {_storage('title')} AS storage_gb,
       {_decimal('seller_feedback_pct')} AS seller_feedback_pct,
       {_count('seller_feedback_count')} AS seller_feedback_count,
       {_decimal('product_stars')} AS product_stars,
       {_count('product_ratings_count')} AS product_ratings_count,
       CAST(COALESCE(regexp_matches(title, '(?i)\\bsealed\\b'), false) AS INT) AS sealed,
       {_battery('title')} AS battery_health_pct,
       CASE WHEN price IS NULL OR contains(lower(price), ' to ') THEN NULL ELSE {_number('price')} END AS price_cad,
       CASE WHEN ship <= 500 THEN ship END AS shipping_cad,
       {_sold_date('sold_date')} AS sold_date
FROM (SELECT *, CASE WHEN shipping IS NULL OR NOT contains(lower(shipping), 'shipping') THEN NULL
                     WHEN contains(lower(shipping), 'free') THEN 0.0
                     ELSE {_number('shipping')} END AS ship
      FROM ({FIRST_SIGHTINGS_SQL}))
"""

ANNOTATED_SQL = f"""
SELECT *, CASE
  WHEN NOT COALESCE(contains(lower(title), 'iphone'), false) THEN 2
  WHEN regexp_matches(title, '{ACCESSORY_RE}') THEN 3
  WHEN regexp_matches(title, '{DAMAGE_RE}') THEN 4
  WHEN regexp_matches(title, '{LOT_RE}') THEN 5
  WHEN model IS NULL OR NOT list_contains({MODELS_SQL}, model) THEN 6
  WHEN condition IS NULL OR NOT list_contains({CONDITIONS_SQL}, condition) THEN 7
  WHEN NOT (sold_date IS NULL OR sold_date > DATE '2025-07-07') THEN 8
  WHEN storage_gb IS NULL THEN 9
  WHEN price_cad IS NULL THEN 10
  WHEN NOT (price_cad BETWEEN 20 AND 4000) THEN 11
  WHEN seller_feedback_pct IS NULL THEN 12
END AS failed_step
FROM ({_PARSED})
"""

CLEAN_SNAPSHOTS_SQL = f"""
SELECT row_id, listing_id, condition, location, model, carrier_status, storage_gb,
       seller_feedback_pct, seller_feedback_count, product_stars, product_ratings_count, sealed,
       battery_health_pct, price_cad, shipping_cad, sold_date
FROM ({ANNOTATED_SQL}) WHERE failed_step IS NULL
"""

FUNNEL_REPORT_SQL = f"""
WITH steps(step_no, step) AS (VALUES (0, 'raw'), (1, 'unique listing_id'), (2, 'mentions iphone'),
  (3, 'not accessory'), (4, 'not damaged'), (5, 'not multi-device lot'), (6, 'known single model'),
  (7, 'known condition'), (8, 'sold within 12 months'), (9, 'has storage in title'),
  (10, 'has single price'), (11, 'price within bounds'), (12, 'has seller feedback')),
raw AS (SELECT count(*) AS n FROM ({_BOUND})),
firsts AS (SELECT count(*) AS n FROM ({FIRST_SIGHTINGS_SQL})),
fails AS (SELECT failed_step AS step_no, count(*) AS n FROM ({ANNOTATED_SQL}) WHERE failed_step IS NOT NULL GROUP BY 1),
drops AS (
  SELECT s.step_no, s.step,
         CASE WHEN s.step_no = 0 THEN 0
              WHEN s.step_no = 1 THEN (SELECT n FROM raw) - (SELECT n FROM firsts)
              ELSE COALESCE(f.n, 0) END AS dropped
  FROM steps s LEFT JOIN fails f USING (step_no))
SELECT CAST(step_no AS INT) AS step_no, step,
       CAST((SELECT n FROM raw) - sum(dropped) OVER (ORDER BY step_no) AS BIGINT) AS remaining,
       CAST(dropped AS BIGINT) AS dropped
FROM drops ORDER BY step_no
"""

FAMILY_PRICE_SUMMARY_SQL = f"""
SELECT family, CAST(list_position({FAMILIES_SQL}, family) AS INT) AS ordinal,
       count(*) AS listings, median(price_cad) AS median_price
FROM (SELECT split_part(model, ' ', 1) AS family, price_cad FROM ({CLEAN_SNAPSHOTS_SQL}))
GROUP BY family HAVING list_position({FAMILIES_SQL}, family) > 0
ORDER BY ordinal
"""

CONDITION_PRICE_SUMMARY_SQL = f"""
SELECT condition, CAST(list_position({CONDITIONS_SQL}, condition) AS INT) AS ordinal,
       count(*) AS listings, median(price_cad) AS median_price
FROM ({CLEAN_SNAPSHOTS_SQL}) GROUP BY condition ORDER BY ordinal
"""

PROFILE_TABLE_SQL = f"""
WITH t AS ({CLEAN_SNAPSHOTS_SQL}),
txt AS (
  SELECT column_name, sum(n) AS non_null, count(*) AS "distinct",
         arg_min(value, (-n, value)) AS top
  FROM (SELECT column_name, value, count(*) AS n FROM (
          SELECT 'condition' AS column_name, condition AS value FROM t UNION ALL
          SELECT 'location', location FROM t UNION ALL
          SELECT 'model', model FROM t UNION ALL
          SELECT 'carrier_status', carrier_status FROM t) WHERE value IS NOT NULL GROUP BY 1, 2)
  GROUP BY column_name),
num AS (
  SELECT 'storage_gb' AS column_name, count(storage_gb) AS non_null, avg(storage_gb) AS mean, min(storage_gb)::DOUBLE AS min_value, max(storage_gb)::DOUBLE AS max_value FROM t UNION ALL
  SELECT 'seller_feedback_pct', count(seller_feedback_pct), avg(seller_feedback_pct), min(seller_feedback_pct), max(seller_feedback_pct) FROM t UNION ALL
  SELECT 'seller_feedback_count', count(seller_feedback_count), avg(seller_feedback_count), min(seller_feedback_count), max(seller_feedback_count) FROM t UNION ALL
  SELECT 'product_stars', count(product_stars), avg(product_stars), min(product_stars), max(product_stars) FROM t UNION ALL
  SELECT 'product_ratings_count', count(product_ratings_count), avg(product_ratings_count), min(product_ratings_count), max(product_ratings_count) FROM t UNION ALL
  SELECT 'sealed', count(sealed), avg(sealed), min(sealed), max(sealed) FROM t UNION ALL
  SELECT 'battery_health_pct', count(battery_health_pct), avg(battery_health_pct), min(battery_health_pct), max(battery_health_pct) FROM t UNION ALL
  SELECT 'price_cad', count(price_cad), avg(price_cad), min(price_cad), max(price_cad) FROM t UNION ALL
  SELECT 'shipping_cad', count(shipping_cad), avg(shipping_cad), min(shipping_cad), max(shipping_cad) FROM t),
dt AS (SELECT 'sold_date' AS column_name, count(sold_date) AS non_null, min(sold_date) AS min_date, max(sold_date) AS max_date FROM t),
cols(column_name, ordinal) AS (VALUES ('condition', 1), ('location', 2), ('model', 3), ('carrier_status', 4),
  ('storage_gb', 5), ('seller_feedback_pct', 6), ('seller_feedback_count', 7), ('product_stars', 8),
  ('product_ratings_count', 9), ('sealed', 10), ('battery_health_pct', 11), ('price_cad', 12),
  ('shipping_cad', 13), ('sold_date', 14))
SELECT c.column_name, CAST(c.ordinal AS INT) AS ordinal,
       CAST(COALESCE(txt.non_null, num.non_null, dt.non_null, 0) AS BIGINT) AS non_null,
       CAST(CASE WHEN c.ordinal <= 4 THEN COALESCE(txt."distinct", 0) END AS BIGINT) AS "distinct",
       txt.top, num.mean, num.min_value, num.max_value, dt.min_date, dt.max_date
FROM cols c LEFT JOIN txt USING (column_name) LEFT JOIN num USING (column_name) LEFT JOIN dt USING (column_name)
ORDER BY c.ordinal
"""

TARGET_ROWS_PRICE_SQL = f"""
SELECT row_id, condition, location, model, carrier_status, storage_gb, seller_feedback_pct,
       seller_feedback_count, product_stars, product_ratings_count, sealed, battery_health_pct,
       price_cad AS label
FROM ({CLEAN_SNAPSHOTS_SQL})
"""
