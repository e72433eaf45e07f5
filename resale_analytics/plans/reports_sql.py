"""Reference SQL (DuckDB dialect) for the jobs in ``reports.py``."""

from .cleaning_sql import CLEAN_SNAPSHOTS_SQL, WS

SELLER_CONCENTRATION_SQL = f"""
WITH sold AS (
  SELECT row_id, CASE WHEN seller_name <> 'NaN' AND regexp_replace(seller_name, '{WS}+', '', 'g') <> ''
                      THEN seller_name END AS seller_name
  FROM listing_rows WHERE file_name IN (SELECT file_name FROM snapshot_files WHERE mode = 'sold'))
SELECT seller_name, count(*) AS rows, count(*) / (SELECT count(*) FROM sold) AS share,
       count(c.row_id) AS listings, median(c.price_cad) AS median_price_cad,
       seller_name IS NOT NULL AND count(*) / (SELECT count(*) FROM sold) > 0.05 AS dominant
FROM sold LEFT JOIN ({CLEAN_SNAPSHOTS_SQL}) c USING (row_id) GROUP BY seller_name
"""

MONTHLY_PRICE_TREND_SQL = f"""
WITH m AS (
  SELECT model, storage_gb, date_trunc('month', sold_date)::DATE AS month, count(*) AS sales,
         median(price_cad) AS median_price_cad
  FROM ({CLEAN_SNAPSHOTS_SQL}) WHERE sold_date IS NOT NULL GROUP BY ALL)
SELECT m.*, m.median_price_cad / b.median_price_cad - 1 AS change
FROM m LEFT JOIN m b ON b.model = m.model AND b.storage_gb = m.storage_gb AND b.month + INTERVAL 1 MONTH = m.month
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH seen AS (
  SELECT f.mode, r.file_name, r.listing_id, min(r.ingested_at) AS first
  FROM listing_rows r JOIN (SELECT DISTINCT file_name, mode FROM snapshot_files) f USING (file_name) GROUP BY ALL),
displaced AS (
  SELECT a.mode, a.file_name, count(*) AS displaced FROM seen a
  WHERE NOT EXISTS (SELECT 1 FROM seen b WHERE b.mode = a.mode AND b.listing_id IS NOT DISTINCT FROM a.listing_id
                    AND b.file_name < a.file_name)
    AND EXISTS (SELECT 1 FROM seen b WHERE b.mode = a.mode AND b.listing_id IS NOT DISTINCT FROM a.listing_id
                AND b.first < a.first)
  GROUP BY ALL)
SELECT f.file_id, f.file_name, f.mode, count(r.row_id) AS rows,
       (epoch_us(min(r.ingested_at)) - epoch_us(f.written_at)) / 86400e6 AS first_delay_days,
       (epoch_us(max(r.ingested_at)) - epoch_us(f.written_at)) / 86400e6 AS last_delay_days,
       COALESCE(any_value(d.displaced), 0) AS displaced
FROM snapshot_files f LEFT JOIN listing_rows r USING (file_name)
LEFT JOIN displaced d ON d.file_name = f.file_name AND d.mode = f.mode
GROUP BY f.file_id, f.file_name, f.mode, f.written_at
"""
