"""Plain DuckDB statements of what the named queries return.

They are written the direct way (range joins, correlated counts, windows per
event) so that they share no trick with the Spark plans, and the tests
compare each query with its statement over the same Parquet tables, which
are registered as views under their table names. ``BASE`` defines the shared
silver tables and events as common table expressions.
"""

from __future__ import annotations

from pricewake.functions.text import accent_map

# Shared common table expressions: silver bars, bar series, silver filings,
# merged labels and events.
BASE = r"""
WITH
bars_text AS (
  SELECT regexp_replace(file_name, '\.csv$', '') AS symbol,
         regexp_replace(bar_time, '^\s+|\s+$', '', 'g') AS s,
         open, high, low, close, volume, ingest_seq
  FROM price_bars),
bars_parsed AS (
  SELECT symbol,
         CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?$')
              THEN try_strptime(replace(substr(s, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS local_ts,
         substr(s, 20) AS off,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, ingest_seq
  FROM bars_text),
silver_bars AS (
  SELECT symbol,
         CAST(local_ts + to_minutes(-180 - CASE WHEN off = '' OR off = 'Z' THEN 0
              ELSE (CASE WHEN substr(off, 1, 1) = '-' THEN -1 ELSE 1 END)
                   * (CAST(substr(off, 2, 2) AS INT) * 60 + CAST(substr(off, 5, 2) AS INT)) END) AS TIMESTAMP) AS ts,
         open, high, low, close, volume, ingest_seq
  FROM bars_parsed WHERE local_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY ingest_seq DESC) = 1),
bar_series AS (
  SELECT symbol, ts, close FROM silver_bars WHERE close IS NOT NULL),
filings_text AS (
  SELECT *, regexp_replace(filed_at, '^\s+|\s+$', '', 'g') AS fa,
         regexp_replace(reference_date, '^\s+|\s+$', '', 'g') AS rd,
         regexp_replace(collected_at, '^\s+|\s+$', '', 'g') AS ca
  FROM filing_records),
silver_filings AS (
  SELECT ingest_seq, company, trading_name,
         regexp_replace(regexp_replace(issuer_code, '^\s+|\s+$', '', 'g'), '^0+', '') AS issuer_code,
         category, subject, type, kind, status,
         CAST(CASE WHEN regexp_matches(rd, '^\d{2}/\d{2}/\d{4}$') THEN try_strptime(rd, '%d/%m/%Y') END AS DATE) AS reference_day,
         filed_at,
         CAST(coalesce(
           CASE WHEN regexp_matches(fa, '^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$') THEN try_strptime(fa, '%d/%m/%Y %H:%M') END,
           CASE WHEN regexp_matches(fa, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(fa, '%Y-%m-%d %H:%M:%S') END
         ) AS TIMESTAMP) AS filed_ts,
         version, document_url, download_url, year, quarter,
         CAST(CASE WHEN regexp_matches(ca, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$') THEN try_strptime(ca, '%Y-%m-%dT%H:%M:%S') END AS TIMESTAMP) AS collected_ts,
         company_original
  FROM filings_text
  QUALIFY row_number() OVER (PARTITION BY document_url, filed_at, company ORDER BY ingest_seq DESC) = 1),
labels_clean AS (
  SELECT ingest_seq, event_id,
         (error IS NULL AND sentiment IS NOT NULL) AS ok,
         CASE WHEN error IS NULL AND sentiment IS NOT NULL THEN
           CASE WHEN lower(regexp_replace(sentiment, '^\s+|\s+$', '', 'g')) IN ('positive', 'neutral', 'negative')
                THEN lower(regexp_replace(sentiment, '^\s+|\s+$', '', 'g')) ELSE 'neutral' END END AS sentiment,
         CASE WHEN error IS NULL AND sentiment IS NOT NULL THEN
           CASE WHEN lower(regexp_replace(intensity, '^\s+|\s+$', '', 'g')) IN ('mild', 'moderate', 'severe')
                THEN lower(regexp_replace(intensity, '^\s+|\s+$', '', 'g')) ELSE 'mild' END END AS intensity,
         CASE WHEN error IS NULL AND sentiment IS NOT NULL THEN
           CASE WHEN materiality IS NULL OR isnan(materiality) THEN 0.0
                ELSE least(greatest(materiality, 0.0), 1.0) END END AS materiality,
         text_source, has_text, error
  FROM label_cache),
labels_merged AS (
  SELECT event_id, ok, sentiment, intensity, materiality, text_source, has_text, error, ingest_seq
  FROM labels_clean
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ok DESC, ingest_seq DESC) = 1),
comp AS (
  SELECT regexp_replace(regexp_replace(issuer_code, '^\s+|\s+$', '', 'g'), '^0+', '') AS code,
         symbol, regexp_replace(sector, '^\s+|\s+$', '', 'g') AS sector,
         regexp_replace(name, '^\s+|\s+$', '', 'g') AS company_name
  FROM companies),
ev_text AS (
  SELECT f.*, c.symbol, c.sector, c.company_name,
         lower(strip_accents(f.category || ' ' || f.subject)) AS cat_text,
         lower(strip_accents(f.subject || ' ' || f.category)) AS tone_text
  FROM silver_filings f JOIN comp c ON f.issuer_code = c.code
  WHERE f.filed_ts IS NOT NULL),
ev_kw AS (
  SELECT e.*,
    coalesce((SELECT arg_min(k.rule, k.priority) FROM keyword_terms k
              WHERE k.rule IN ('earnings', 'mna', 'dividends', 'guidance', 'regulatory', 'governance')
                AND contains(e.cat_text, k.term)), 'operational') AS kw_category,
    (SELECT count(DISTINCT k.term) FROM keyword_terms k WHERE k.rule = 'positive' AND contains(e.tone_text, k.term))
    - (SELECT count(DISTINCT k.term) FROM keyword_terms k WHERE k.rule = 'negative' AND contains(e.tone_text, k.term)) AS tone_score,
    (SELECT count(*) FROM keyword_terms k WHERE k.rule = 'strong' AND contains(e.tone_text, k.term)) AS strong_hits
  FROM ev_text e),
events_kw AS (
  SELECT CASE WHEN coalesce(regexp_replace(document_url, '^\s+|\s+$', '', 'g'), '') <> '' THEN document_url
              ELSE symbol || '_' || strftime(filed_ts, '%Y%m%d%H%M%S') END AS event_id,
         symbol, sector, filed_ts AS event_ts, kw_category AS category,
         CASE WHEN tone_score > 0 THEN 'positive' WHEN tone_score < 0 THEN 'negative' ELSE 'neutral' END AS kw_sentiment,
         CASE WHEN strong_hits > 0 THEN 'severe'
              WHEN kw_category IN ('earnings', 'mna', 'dividends', 'regulatory') THEN 'moderate' ELSE 'mild' END AS kw_intensity,
         subject, ingest_seq, company, document_url, download_url, company_name
  FROM ev_kw
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_seq) = 1),
events AS (
  SELECT e.event_id, e.symbol, e.sector, e.event_ts, e.category,
         coalesce(l.sentiment, e.kw_sentiment) AS sentiment,
         coalesce(l.intensity, e.kw_intensity) AS intensity,
         coalesce(l.materiality, 0.0) AS materiality,
         e.subject, e.ingest_seq, e.company, e.document_url, e.company_name
  FROM events_kw e LEFT JOIN (SELECT * FROM labels_merged WHERE ok) l USING (event_id)),
study_events AS (
  SELECT * FROM events WHERE symbol IN (SELECT symbol FROM bar_series WHERE symbol <> '^MKTX')),
idx_bars AS (SELECT ts, close AS m FROM bar_series WHERE symbol = '^MKTX'),
aligned AS (
  SELECT b.symbol, b.ts, b.close, i.m FROM bar_series b JOIN idx_bars i USING (ts) WHERE b.symbol <> '^MKTX'),
est_win AS (
  SELECT e.event_id, a.ts, a.close, a.m FROM study_events e JOIN aligned a
    ON a.symbol = e.symbol AND a.ts >= e.event_ts - INTERVAL 60 DAY AND a.ts < e.event_ts),
est_ret AS (
  SELECT event_id,
         ln(close) - ln(lag(close) OVER (PARTITION BY event_id ORDER BY ts)) AS y,
         ln(m) - ln(lag(m) OVER (PARTITION BY event_id ORDER BY ts)) AS x
  FROM est_win),
est_fit AS (
  SELECT event_id, count(x) AS n_ret, regr_slope(y, x) AS slope, var_pop(x) AS vx, avg(x) AS mx, avg(y) AS my
  FROM est_ret WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY event_id),
est_n AS (SELECT event_id, count(*) AS n_bars FROM est_win GROUP BY event_id),
model AS (
  SELECT e.event_id, e.symbol, e.event_ts, coalesce(n.n_bars, 0) AS n_bars,
         CASE WHEN n.n_bars >= 30 AND f.n_ret >= 20 THEN
           CASE WHEN f.vx = 0 OR f.slope IS NULL OR isnan(f.slope) THEN 0.0 ELSE f.slope END END AS beta,
         f.mx, f.my
  FROM study_events e LEFT JOIN est_n n USING (event_id) LEFT JOIN est_fit f USING (event_id)),
model_ab AS (
  SELECT event_id, symbol, event_ts, n_bars, my - beta * mx AS alpha, beta FROM model),
bar_ord AS (
  SELECT symbol, ts, close, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS o FROM bar_series),
ev_pos AS (
  SELECT e.event_id, e.symbol, e.event_ts,
    (SELECT count(*) FROM bar_series b WHERE b.symbol = e.symbol AND b.ts < e.event_ts) AS s_lt,
    (SELECT count(*) FROM bar_series b WHERE b.symbol = e.symbol AND b.ts <= e.event_ts) AS s_le,
    (SELECT count(*) FROM bar_series b WHERE b.symbol = '^MKTX' AND b.ts < e.event_ts) AS m_lt,
    (SELECT count(*) FROM bar_series b WHERE b.symbol = '^MKTX' AND b.ts <= e.event_ts) AS m_le
  FROM study_events e),
cars AS (
  SELECT p.event_id, p.symbol, p.event_ts, m.n_bars, m.alpha, m.beta,
    ln(s1.close / s0.close) - 1 * m.alpha - m.beta * ln(i1.close / i0.close) AS car_1,
    ln(s6.close / s0.close) - 6 * m.alpha - m.beta * ln(i6.close / i0.close) AS car_6,
    ln(s24.close / s0.close) - 24 * m.alpha - m.beta * ln(i24.close / i0.close) AS car_24
  FROM ev_pos p JOIN model_ab m USING (event_id)
  LEFT JOIN bar_ord s0 ON s0.symbol = p.symbol AND s0.o = p.s_lt
  LEFT JOIN bar_ord s1 ON s1.symbol = p.symbol AND s1.o = p.s_le + 1
  LEFT JOIN bar_ord s6 ON s6.symbol = p.symbol AND s6.o = p.s_le + 6
  LEFT JOIN bar_ord s24 ON s24.symbol = p.symbol AND s24.o = p.s_le + 24
  LEFT JOIN bar_ord i0 ON i0.symbol = '^MKTX' AND i0.o = p.m_lt
  LEFT JOIN bar_ord i1 ON i1.symbol = '^MKTX' AND i1.o = p.m_le + 1
  LEFT JOIN bar_ord i6 ON i6.symbol = '^MKTX' AND i6.o = p.m_le + 6
  LEFT JOIN bar_ord i24 ON i24.symbol = '^MKTX' AND i24.o = p.m_le + 24)
"""

SILVER_BARS = BASE + "SELECT symbol, ts, open, high, low, close, volume, ingest_seq FROM silver_bars"
BAR_SERIES = BASE + "SELECT symbol, ts, close FROM bar_series"
DAILY_CLOSE = BASE + """
SELECT symbol, CAST(ts AS DATE) AS day, arg_max(close, ts) AS close
FROM silver_bars WHERE close IS NOT NULL GROUP BY 1, 2"""
SILVER_FILINGS = BASE + "SELECT * FROM silver_filings"
SANITIZE_LABELS = BASE + """
SELECT ingest_seq, event_id, ok, sentiment, intensity, materiality, text_source, has_text, error
FROM labels_clean"""
MERGE_LABEL_CACHE = BASE + "SELECT * FROM labels_merged"
PREPARE_EVENTS = BASE + """
SELECT event_id, symbol, sector, event_ts, category, sentiment, intensity, materiality, subject, ingest_seq
FROM events"""
PENDING_LABELS = BASE + """
SELECT event_id, symbol, event_ts, subject, coalesce(document_url, '') AS document_url
FROM events_kw WHERE event_id NOT IN (SELECT event_id FROM labels_merged WHERE ok)"""
MARKET_MODEL = BASE + "SELECT event_id, symbol, n_bars, alpha, beta FROM model_ab"
ABNORMAL_RETURN_MARKET = BASE + "SELECT event_id, symbol, event_ts, car_1, car_6, car_24 FROM cars"

# Study events with their abnormal returns, thresholds, targets and splits.
STUDY = BASE + r""",
sf AS (
  SELECT c.event_id, c.symbol, c.event_ts, c.car_1, c.car_6, c.car_24, e.category, e.sentiment, e.sector,
         e.ingest_seq, e.intensity, e.materiality, e.subject
  FROM cars c JOIN events e USING (event_id)),
thr AS (
  SELECT a.event_id,
    (SELECT count(b.car_6) FROM sf b WHERE b.symbol = a.symbol AND b.event_ts < a.event_ts) AS n_sym,
    (SELECT stddev_samp(b.car_6) FROM sf b WHERE b.symbol = a.symbol AND b.event_ts < a.event_ts) AS sd_sym,
    (SELECT count(b.car_6) FROM sf b WHERE b.event_ts < a.event_ts) AS n_all,
    (SELECT stddev_samp(b.car_6) FROM sf b WHERE b.event_ts < a.event_ts) AS sd_all
  FROM sf a),
thresholds AS (
  SELECT event_id, CASE WHEN n_sym >= 5 THEN sd_sym WHEN n_all >= 20 THEN sd_all END AS sigma,
         1.5 * CASE WHEN n_sym >= 5 THEN sd_sym WHEN n_all >= 20 THEN sd_all END AS threshold
  FROM thr),
targets AS (
  SELECT s.event_id, s.car_6, t.threshold,
         CASE WHEN s.car_6 IS NULL OR t.threshold IS NULL THEN NULL
              WHEN s.car_6 > t.threshold THEN 1 WHEN s.car_6 < -t.threshold THEN -1 ELSE 0 END AS target
  FROM sf s JOIN thresholds t USING (event_id)),
labelled AS (
  SELECT s.*, t.target, CASE WHEN t.target <> 0 THEN 1 ELSE 0 END AS moved,
         row_number() OVER (ORDER BY s.event_ts, s.event_id) - 1 AS rank,
         count(*) OVER () AS n
  FROM sf s JOIN targets t USING (event_id) WHERE t.target IS NOT NULL),
splits AS (
  SELECT *, CASE WHEN rank < floor(0.7 * n) THEN 'train'
                 WHEN rank < floor(0.7 * n) + floor(0.15 * n) THEN 'validation' ELSE 'test' END AS split,
            CASE WHEN rank < floor(0.85 * n) THEN 'train' ELSE 'test' END AS prod_split
  FROM labelled)
"""

DYNAMIC_THRESHOLD = STUDY + "SELECT event_id, sigma, threshold FROM thresholds"
REACTION_TARGET = STUDY + """
SELECT event_id, car_6, threshold, target, CASE WHEN target IS NULL THEN NULL WHEN target <> 0 THEN 1 ELSE 0 END AS moved
FROM targets"""
SIMILAR_EVENT_MEAN = STUDY + """
SELECT a.event_id, coalesce((SELECT avg(b.car_6) FROM sf b WHERE b.symbol = a.symbol AND b.category = a.category
  AND b.sentiment = a.sentiment AND b.event_ts < a.event_ts), 0.0) AS similar_mean FROM sf a"""
REACTION_VOLATILITY = STUDY + """
SELECT a.event_id, CASE WHEN (SELECT count(b.car_6) FROM sf b WHERE b.symbol = a.symbol AND b.event_ts < a.event_ts) >= 3
  THEN (SELECT stddev_samp(b.car_6) FROM sf b WHERE b.symbol = a.symbol AND b.event_ts < a.event_ts) ELSE 0.0 END
  AS reaction_vol FROM sf a"""
NEGATIVE_COUNT_12M = BASE + """
SELECT a.event_id, (SELECT count(*) FROM events b WHERE b.symbol = a.symbol AND b.sentiment = 'negative'
  AND b.event_ts >= a.event_ts - INTERVAL 365 DAY AND b.event_ts < a.event_ts) AS negative_12m FROM events a"""
CATEGORY_SPEED_RECOVERY = STUDY + """,
hist AS (
  SELECT a.event_id,
    (SELECT count(*) FROM sf b WHERE b.category = a.category AND b.event_ts < a.event_ts
       AND b.car_1 IS NOT NULL AND b.car_6 IS NOT NULL AND b.car_24 IS NOT NULL) AS n_full,
    (SELECT avg(abs(b.car_1) / abs(b.car_6)) FROM sf b WHERE b.category = a.category AND b.event_ts < a.event_ts
       AND b.car_1 IS NOT NULL AND b.car_6 IS NOT NULL AND b.car_24 IS NOT NULL AND b.car_6 <> 0) AS speed,
    (SELECT avg(b.car_24 / b.car_6) FROM sf b WHERE b.category = a.category AND b.event_ts < a.event_ts
       AND b.car_1 IS NOT NULL AND b.car_6 IS NOT NULL AND b.car_24 IS NOT NULL AND b.car_6 <> 0) AS recovery
  FROM sf a)
SELECT event_id, CASE WHEN n_full >= 5 AND speed IS NOT NULL THEN speed ELSE 0.5 END AS speed,
       CASE WHEN n_full >= 5 AND recovery IS NOT NULL THEN recovery ELSE 1.0 END AS recovery FROM hist"""
TEMPORAL_SPLIT = STUDY + "SELECT event_id, rank, split, prod_split FROM splits"
EXPANDING_FOLDS = STUDY + """,
f AS (SELECT * FROM labelled, range(1, 5) r(fold))
SELECT CAST(fold AS INT) AS fold, event_id,
       CASE WHEN rank >= n - (5 - fold) * (n // 5) AND rank < n - (4 - fold) * (n // 5) THEN 'test' ELSE 'train' END AS role
FROM f WHERE rank < n - (4 - fold) * (n // 5)"""
CLASS_WEIGHTS = STUDY + """,
c AS (SELECT target, count(*) AS cnt FROM labelled GROUP BY target)
SELECT l.event_id, CAST(l.target AS INT) AS target,
  (SELECT count(*) FROM labelled) * 1.0 / ((SELECT count(*) FROM c) * c.cnt) AS weight_3,
  CASE WHEN l.moved = 1 THEN (SELECT count(*) FROM labelled WHERE moved = 0) * 1.0
         / greatest((SELECT count(*) FROM labelled WHERE moved = 1), 1) ELSE 1.0 END AS weight_gate
FROM labelled l JOIN c USING (target)"""
REACTION_OVERVIEW = STUDY + """
SELECT count(*) AS events, count(*) FILTER (WHERE target <> 0) AS moved,
  round_even(100.0 * count(*) FILTER (WHERE target <> 0) / nullif(count(*), 0), 1) AS pct_moved,
  count(*) FILTER (WHERE target = 1) AS ups, count(*) FILTER (WHERE target = 0) AS flats,
  count(*) FILTER (WHERE target = -1) AS downs
FROM labelled"""
REACTION_BY_COMPANY = STUDY + """,
g AS (SELECT symbol, count(*) AS events, count(*) FILTER (WHERE target <> 0) AS moved,
        round_even(100.0 * count(*) FILTER (WHERE target <> 0) / count(*), 1) AS pct_moved,
        count(*) FILTER (WHERE target = 1) AS ups, count(*) FILTER (WHERE target = -1) AS downs
      FROM labelled GROUP BY symbol)
SELECT *, CAST(row_number() OVER (ORDER BY pct_moved DESC, events DESC, symbol) AS INT) AS rank FROM g"""
CATEGORY_REACTION_STUDY = STUDY + """
SELECT category, count(*) AS events, count(*) FILTER (WHERE target <> 0) AS moved,
  count(*) FILTER (WHERE target = 1) AS ups, count(*) FILTER (WHERE target = -1) AS downs,
  round_even(100.0 * count(*) FILTER (WHERE target <> 0) / count(*), 1) AS pct_moved,
  avg(car_6) AS mean_car_6, avg(abs(car_6)) AS mean_abs_car_6
FROM labelled GROUP BY category"""
TOP_CATEGORIES = STUDY + """
SELECT category, count(*) AS events, round_even(100.0 * count(*) FILTER (WHERE target <> 0) / count(*), 1) AS pct_moved
FROM labelled GROUP BY category ORDER BY events DESC, category LIMIT 10"""

EVENT_PRICE_IMPACT = BASE + r""",
dc AS (SELECT symbol, CAST(ts AS DATE) AS day, arg_max(close, ts) AS close
       FROM silver_bars WHERE close IS NOT NULL GROUP BY 1, 2),
f AS (SELECT s.ingest_seq, c.symbol, s.filed_ts FROM silver_filings s JOIN comp c ON s.issuer_code = c.code
      WHERE s.filed_ts IS NOT NULL AND c.symbol IN (SELECT symbol FROM dc)),
p AS (SELECT ingest_seq, symbol, filed_ts, side,
        CASE WHEN side = 'at' THEN filed_ts
             WHEN side = 'before' THEN filed_ts - to_days(CASE dayofweek(filed_ts) WHEN 6 THEN 5 WHEN 0 THEN 6 ELSE 7 END)
             ELSE filed_ts + to_days(CASE dayofweek(filed_ts) WHEN 6 THEN 6 WHEN 0 THEN 5 ELSE 7 END) END AS pt
      FROM f, (VALUES ('before'), ('at'), ('after')) v(side)),
cand AS (SELECT p.ingest_seq, p.side, d.close,
           row_number() OVER (PARTITION BY p.ingest_seq, p.side
             ORDER BY abs(epoch_us(CAST(d.day AS TIMESTAMP)) - epoch_us(p.pt)), d.day) AS rn
         FROM p JOIN dc d ON d.symbol = p.symbol
           AND abs(epoch_us(CAST(d.day AS TIMESTAMP)) - epoch_us(p.pt)) <= 14 * 86400000000),
best AS (SELECT ingest_seq,
           max(close) FILTER (WHERE side = 'before') AS close_before,
           max(close) FILTER (WHERE side = 'at') AS close_at,
           max(close) FILTER (WHERE side = 'after') AS close_after
         FROM cand WHERE rn = 1 GROUP BY 1)
SELECT f.ingest_seq, f.symbol, f.filed_ts, b.close_before, b.close_at, b.close_after,
  CASE WHEN b.close_before <> 0 THEN 100 * (b.close_at / b.close_before - 1) END AS pct_before,
  CASE WHEN b.close_at <> 0 THEN 100 * (b.close_after / b.close_at - 1) END AS pct_after
FROM f LEFT JOIN best b USING (ingest_seq)"""

COMPANY_SUMMARY = BASE + r""",
dc AS (SELECT symbol, CAST(ts AS DATE) AS day, arg_max(close, ts) AS close
       FROM silver_bars WHERE close IS NOT NULL GROUP BY 1, 2),
last_bar AS (SELECT symbol, max(ts) AS last_ts, arg_max(close, ts) AS last_close FROM silver_bars GROUP BY 1),
d2 AS (SELECT symbol, close, row_number() OVER (PARTITION BY symbol ORDER BY day DESC) AS rn FROM dc),
chg AS (SELECT symbol, CASE WHEN count(*) >= 2 AND max(close) FILTER (WHERE rn = 2) <> 0 THEN
          100 * (max(close) FILTER (WHERE rn = 1) / max(close) FILTER (WHERE rn = 2) - 1) END AS day_change_pct
        FROM d2 WHERE rn <= 2 GROUP BY 1)
SELECT c.symbol, regexp_replace(c.name, '^\s+|\s+$', '', 'g') AS name, c2.sector, l.last_ts, l.last_close,
  g.day_change_pct,
  (SELECT count(*) FROM silver_filings s WHERE s.issuer_code = c2.code
     AND s.filed_ts >= TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 7 DAY) AS filings_7d,
  (SELECT count(*) FROM silver_filings s WHERE s.issuer_code = c2.code
     AND s.filed_ts >= TIMESTAMP '2026-04-01 00:00:00' - INTERVAL 30 DAY) AS filings_30d
FROM companies c JOIN comp c2 ON c2.symbol = c.symbol
LEFT JOIN last_bar l ON l.symbol = c.symbol LEFT JOIN chg g ON g.symbol = c.symbol"""

PRICE_SERIES = BASE + """
SELECT ts, round_even(coalesce(open, close), 4) AS open, round_even(coalesce(high, close), 4) AS high,
  round_even(coalesce(low, close), 4) AS low, round_even(close, 4) AS close, coalesce(volume, 0) AS volume
FROM silver_bars WHERE symbol = 'ZBNK4' AND close IS NOT NULL ORDER BY ts"""

COMPANY_FILINGS = BASE + """
SELECT ingest_seq, CAST(filed_ts AS DATE) AS day, filed_ts, subject, category, document_url
FROM silver_filings WHERE issuer_code = '913' ORDER BY filed_ts DESC NULLS LAST"""

LATEST_EVENTS = BASE + """
SELECT event_id, symbol, event_ts FROM study_events ORDER BY event_ts DESC, event_id DESC LIMIT 500"""

SPREAD_SAMPLE = BASE + """,
r AS (SELECT event_id, symbol, event_ts, row_number() OVER (ORDER BY event_ts, event_id) - 1 AS rank,
        count(*) OVER () AS n FROM study_events)
SELECT event_id, symbol, event_ts, rank FROM r
WHERE n <= 200 OR rank IN (SELECT CAST(round_even(j * (n - 1) / 199.0, 0) AS BIGINT) FROM range(200) t(j))"""

DATASET_PROFILE = BASE + """
SELECT 'category' AS "column", category AS value, count(*) AS count, NULL::BIGINT AS companies,
  NULL::TIMESTAMP AS first_ts, NULL::TIMESTAMP AS last_ts FROM events GROUP BY 2
UNION ALL SELECT 'sentiment', sentiment, count(*), NULL, NULL, NULL FROM events GROUP BY 2
UNION ALL SELECT 'intensity', intensity, count(*), NULL, NULL, NULL FROM events GROUP BY 2
UNION ALL SELECT 'sector', sector, count(*), NULL, NULL, NULL FROM events GROUP BY 2
UNION ALL SELECT 'all', NULL, count(*), count(DISTINCT symbol), min(event_ts), max(event_ts) FROM events"""

SESSION_TIMING = BASE + """
SELECT event_id,
  CASE WHEN isodow(event_ts) <= 5 AND hour(event_ts) >= 10 AND hour(event_ts) < 17 THEN 1 ELSE 0 END AS in_session,
  CASE WHEN isodow(event_ts) <= 5 AND NOT (hour(event_ts) >= 10 AND hour(event_ts) < 17) THEN 1 ELSE 0 END AS off_hours,
  CASE WHEN isodow(event_ts) >= 6 THEN 1 ELSE 0 END AS weekend, hour(event_ts) AS hour
FROM events"""

ENCODE_CATEGORICALS = BASE + """,
v AS (SELECT list_sort(list(DISTINCT sector)) AS sectors FROM events WHERE sector IS NOT NULL)
SELECT event_id,
  CAST(category = 'earnings' AS INT) AS cat_earnings, CAST(category = 'mna' AS INT) AS cat_mna,
  CAST(category = 'dividends' AS INT) AS cat_dividends, CAST(category = 'guidance' AS INT) AS cat_guidance,
  CAST(category = 'regulatory' AS INT) AS cat_regulatory, CAST(category = 'governance' AS INT) AS cat_governance,
  CAST(category = 'operational' AS INT) AS cat_operational,
  CASE sentiment WHEN 'negative' THEN -1 WHEN 'positive' THEN 1 ELSE 0 END AS sentiment_ord,
  CASE intensity WHEN 'mild' THEN 1 WHEN 'moderate' THEN 2 WHEN 'severe' THEN 3 ELSE 0 END AS intensity_ord,
  v.sectors, list_transform(v.sectors, lambda s: CAST(coalesce(s = e.sector, false) AS INT)) AS sector_onehot
FROM events e, v"""

# Typed fundamentals: locale numbers, latest scrape per (symbol, period_end).
FUND = r""",
fund_typed AS (
  SELECT snapshot_id, symbol, period_end, collected_on, price,
    {cols}
  FROM ratio_snapshots),
fund AS (
  SELECT symbol, period_end, collected_on, price, pe, pb, ev_ebitda, roe, roic, net_margin, net_debt_equity,
         dividend_yield, equity, net_debt_equity AS debt_ebitda
  FROM fund_typed
  QUALIFY row_number() OVER (PARTITION BY symbol, period_end ORDER BY collected_on DESC, snapshot_id DESC) = 1),
fund_asof AS (
  SELECT e.event_id, e.symbol, e.sector, e.event_ts, f.period_end, f.pe, f.debt_ebitda, f.roe, f.net_margin
  FROM events e LEFT JOIN fund f ON f.symbol = e.symbol AND f.period_end = (
    SELECT max(g.period_end) FROM fund g WHERE g.symbol = e.symbol
      AND g.period_end + INTERVAL 45 DAY <= CAST(e.event_ts AS DATE)))
""".format(cols=",\n    ".join(
    "CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[+-]?(\\d{{1,3}}(\\.\\d{{3}})+|\\d+)(,\\d+)?%?$') "
    "THEN CAST(replace(regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[.%]', '', 'g'), ',', '.') AS DOUBLE) END AS {c}"
    .format(c=c) for c in ("pe", "pb", "ev_ebitda", "roe", "roic", "net_margin", "net_debt_equity", "dividend_yield", "equity")))

FUNDAMENTALS_INGEST = BASE + FUND + "SELECT * FROM fund"
FUNDAMENTALS_ASOF = BASE + FUND + "SELECT event_id, period_end, pe, debt_ebitda, roe, net_margin FROM fund_asof"
MARGIN_TREND = BASE + FUND + """,
last3 AS (
  SELECT e.event_id, f.period_end, f.net_margin,
         row_number() OVER (PARTITION BY e.event_id ORDER BY f.period_end DESC) AS rn
  FROM events e JOIN fund f ON f.symbol = e.symbol AND f.period_end + INTERVAL 45 DAY <= CAST(e.event_ts AS DATE)
  QUALIFY rn <= 3),
vals AS (
  SELECT event_id, period_end, net_margin, lag(net_margin) OVER (PARTITION BY event_id ORDER BY period_end) AS prev
  FROM last3 WHERE net_margin IS NOT NULL),
agg AS (
  SELECT event_id, count(*) AS n, bool_and(prev IS NULL OR net_margin > prev) AS up,
         bool_and(prev IS NULL OR net_margin < prev) AS down FROM vals GROUP BY event_id)
SELECT e.event_id, CAST(CASE WHEN coalesce(a.n, 0) < 2 THEN 0 WHEN a.up THEN 1 WHEN a.down THEN -1 ELSE 0 END AS INT)
  AS margin_trend
FROM events e LEFT JOIN agg a USING (event_id)"""
SECTOR_RELATIVE = BASE + FUND + """,
members AS (SELECT DISTINCT sector, symbol FROM events WHERE sector IS NOT NULL),
member_rows AS (
  SELECT e.event_id, f.pe, f.roe, f.debt_ebitda
  FROM events e JOIN members m ON m.sector = e.sector
  JOIN fund f ON f.symbol = m.symbol AND f.period_end = (
    SELECT max(g.period_end) FROM fund g WHERE g.symbol = m.symbol
      AND g.period_end + INTERVAL 45 DAY <= CAST(e.event_ts AS DATE))),
med AS (
  SELECT event_id,
    CASE WHEN count(*) FILTER (WHERE pe IS NULL) > 0 THEN NULL ELSE median(pe) END AS m_pe,
    CASE WHEN count(*) FILTER (WHERE roe IS NULL) > 0 THEN NULL ELSE median(roe) END AS m_roe,
    CASE WHEN count(*) FILTER (WHERE debt_ebitda IS NULL) > 0 THEN NULL ELSE median(debt_ebitda) END AS m_de
  FROM member_rows GROUP BY event_id)
SELECT a.event_id, coalesce(a.pe - m.m_pe, 0.0) AS pe_gap, coalesce(a.roe - m.m_roe, 0.0) AS roe_gap,
       coalesce(a.debt_ebitda - m.m_de, 0.0) AS debt_gap
FROM fund_asof a LEFT JOIN med m USING (event_id)"""

PEERS = r""",
pb AS (SELECT symbol, ts, avg(close) AS close FROM bar_series WHERE symbol <> '^MKTX'
       AND ts >= (SELECT max(ts) FROM bar_series WHERE symbol <> '^MKTX') - INTERVAL 60 DAY GROUP BY 1, 2),
grid AS (SELECT ts, row_number() OVER (ORDER BY ts) AS gi FROM (SELECT DISTINCT ts FROM pb)),
pg AS (SELECT pb.symbol, grid.gi, ln(pb.close) AS lc FROM pb JOIN grid USING (ts)),
rets AS (SELECT a.symbol, a.gi, a.lc - b.lc AS r FROM pg a JOIN pg b ON a.symbol = b.symbol AND b.gi = a.gi - 1),
pairs AS (SELECT x.symbol, y.symbol AS peer, count(*) AS n, corr(x.r, y.r) AS c, var_pop(x.r) AS vx, var_pop(y.r) AS vy
          FROM rets x JOIN rets y ON x.gi = y.gi AND x.symbol <> y.symbol GROUP BY 1, 2),
edges AS (SELECT symbol, peer, c AS correlation FROM pairs WHERE n >= 2 AND vx > 0 AND vy > 0 AND NOT isnan(c))
"""
PEER_CORRELATION = BASE + PEERS + "SELECT * FROM edges"
PEER_CONTAGION = BASE + PEERS + """
SELECT e.event_id,
  CASE WHEN EXISTS (SELECT 1 FROM edges g JOIN events n ON n.symbol = g.peer
                    WHERE g.symbol = e.symbol AND g.correlation > 0.6 AND n.sentiment = 'negative'
                      AND n.event_ts >= e.event_ts - INTERVAL 24 HOUR AND n.event_ts < e.event_ts) THEN 1 ELSE 0 END
    AS contagion,
  coalesce((SELECT avg(g.correlation) FROM edges g WHERE g.symbol = e.symbol), 0.0) AS peer_corr_mean
FROM events e"""

# Raw paged responses flattened to one row per result.
_PAGE_FIELDS = (
    ("issuer_code", "company.codeCVM"), ("company_name", "company.companyName"),
    ("trading_name", "company.tradingName"), ("category", "category"), ("subject", "subject"),
    ("type", "type"), ("kind", "kind"), ("status", "status"), ("reference_date", "dateReference"),
    ("filed_at", "deliveryDate"), ("version", "version"), ("document_url", "urlSearch"),
    ("download_url", "urlDownload"),
)
PAGES = r"""
WITH
pg AS (SELECT page_id, window_start, body FROM source_pages WHERE json_valid(body)),
res AS (
  SELECT page_id, window_start, body,
         unnest(range(CAST(coalesce(json_array_length(body, '$.results'), 0) AS BIGINT))) AS pos
  FROM pg),
flat AS (
  SELECT page_id, CAST(pos AS INT) AS pos, """ + ",\n         ".join(
    f"coalesce(regexp_replace(json_extract_string(body, '$.results[' || pos || '].{path}'), "
    f"'^\\s+|\\s+$', '', 'g'), '') AS {name}" for name, path in _PAGE_FIELDS) + r""",
         CAST(year(window_start) AS INT) AS year, 'Q' || quarter(window_start) AS quarter
  FROM res)
"""
FLATTEN_FILING_PAGES = PAGES + "SELECT * FROM flat"
FILING_BACKFILL = PAGES + "SELECT DISTINCT " + ", ".join(n for n, _ in _PAGE_FIELDS) + ", year, quarter FROM flat"

# Stored documents: index by file name, matches to events, and what is missing.
# Accent folding shares the rule-built map of the column builders: DuckDB's
# strip_accents leaves letters such as 'ª' alone, which NFKD folds to 'a'.
_ACCENT_SRC, _ACCENT_DST = accent_map()


def _fold_key(expr: str) -> str:
    """DuckDB text of the folded key of ``expr``: lower case, accents folded, only a-z and 0-9."""
    return (f"regexp_replace(lower(translate({expr}, '{_ACCENT_SRC}', '{_ACCENT_DST}')), "
            f"'[^a-z0-9]', '', 'g')")


DOCS = r""",
doc_names AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM filing_files),
doc_index AS (
  SELECT path,
    """ + _fold_key(r"regexp_extract(name, '^(.+)_(\d{2})-(\d{2})-(\d{4})_(.*)\.pdf$', 1)") + r""" AS company,
    CAST(try_strptime(regexp_extract(name, '^(.+)_(\d{2})-(\d{2})-(\d{4})_(.*)\.pdf$', 2) || '/' ||
                      regexp_extract(name, '^(.+)_(\d{2})-(\d{2})-(\d{4})_(.*)\.pdf$', 3) || '/' ||
                      regexp_extract(name, '^(.+)_(\d{2})-(\d{2})-(\d{4})_(.*)\.pdf$', 4), '%d/%m/%Y') AS DATE) AS doc_date,
    """ + _fold_key(r"regexp_extract(name, '^(.+)_(\d{2})-(\d{2})-(\d{4})_(.*)\.pdf$', 5)") + r""" AS slug
  FROM doc_names WHERE regexp_matches(name, '^(.+)_(\d{2})-(\d{2})-(\d{4})_(.*)\.pdf$')),
doc_index_ok AS (SELECT * FROM doc_index WHERE doc_date IS NOT NULL),
ev_doc AS (
  SELECT event_id, CAST(event_ts AS DATE) AS d,
         substr(""" + _fold_key("company") + r""", 1, 6) AS prefix,
         """ + _fold_key("coalesce(subject, '')") + r""" AS subj
  FROM events),
doc_cand AS (
  SELECT e.event_id, i.path,
    CAST(len(list_filter(list_distinct(string_split(substr(i.slug, 1, 20), '')),
                         lambda c: c <> '' AND list_contains(string_split(substr(e.subj, 1, 20), ''), c))) AS INT) AS score
  FROM ev_doc e JOIN doc_index_ok i ON i.doc_date = e.d AND starts_with(i.company, e.prefix)),
doc_best AS (
  SELECT event_id, path, score FROM doc_cand
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY score DESC, path) = 1),
wanted_docs AS (
  SELECT ingest_seq,
    company || '_' || strftime(filed_ts, '%d-%m-%Y') || '_' ||
      array_to_string(list_slice(list_filter(regexp_split_to_array(
        list_aggregate(list_filter(string_split(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), ''),
                                   lambda c: strip_accents(c) = c OR NOT regexp_matches(strip_accents(c), '^[a-z0-9]$')), 'string_agg', ''),
        '\s+'), lambda w: w <> ''), 1, 4), '_') || '.pdf' AS document_name,
    download_url, document_url
  FROM silver_filings
  WHERE filed_ts IS NOT NULL AND (coalesce(download_url, '') <> '' OR coalesce(document_url, '') <> ''))
"""
DOCUMENT_INDEX = BASE + DOCS + "SELECT path, company, doc_date, slug FROM doc_index_ok"
MATCH_DOCUMENTS = BASE + DOCS + "SELECT event_id, path, score FROM doc_best"
MISSING_DOCUMENTS = BASE + DOCS + """
SELECT ingest_seq, document_name, download_url, document_url FROM wanted_docs
WHERE document_name NOT IN (SELECT name FROM doc_names)"""

LABELLING_SUMMARY = BASE + """,
ok AS (SELECT * FROM labels_merged WHERE ok),
errs AS (SELECT error AS value, count(*) AS count FROM labels_merged WHERE NOT ok AND error IS NOT NULL
         GROUP BY error ORDER BY count DESC, value LIMIT 3)
SELECT 'text_source' AS dimension, text_source AS value, count(*) AS count, NULL::DOUBLE AS mean FROM ok GROUP BY text_source
UNION ALL SELECT 'sentiment', sentiment, count(*), NULL FROM ok GROUP BY sentiment
UNION ALL SELECT 'intensity', intensity, count(*), NULL FROM ok GROUP BY intensity
UNION ALL SELECT 'has_text', 'true', count(*) FILTER (WHERE has_text), NULL FROM ok
UNION ALL SELECT 'materiality', NULL, count(*), avg(materiality) FROM ok
UNION ALL SELECT 'error', value, count, NULL FROM errs"""

# Market-model abnormal returns of arbitrary probes: each row of ``probes``
# (pid, symbol, t, h, offset) gets the car over h bars after t, with the model
# fitted on the 60 days before t. A statement defines ``probes`` first.
PROBE_CARS = r""",
probe_pts AS (SELECT DISTINCT pid, symbol, t FROM probes),
pw AS (
  SELECT p.pid, a.ts, a.close, a.m FROM probe_pts p JOIN aligned a
    ON a.symbol = p.symbol AND a.ts >= p.t - INTERVAL 60 DAY AND a.ts < p.t),
pret AS (
  SELECT pid, ln(close) - ln(lag(close) OVER (PARTITION BY pid ORDER BY ts)) AS y,
         ln(m) - ln(lag(m) OVER (PARTITION BY pid ORDER BY ts)) AS x
  FROM pw),
pfit AS (
  SELECT pid, count(x) AS n_ret, regr_slope(y, x) AS slope, var_pop(x) AS vx, avg(x) AS mx, avg(y) AS my
  FROM pret WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY pid),
pn AS (SELECT pid, count(*) AS n_bars FROM pw GROUP BY pid),
pmodel AS (
  SELECT p.pid, p.symbol, p.t,
         CASE WHEN n.n_bars >= 30 AND f.n_ret >= 20 THEN
           CASE WHEN f.vx = 0 OR f.slope IS NULL OR isnan(f.slope) THEN 0.0 ELSE f.slope END END AS beta,
         f.mx, f.my
  FROM probe_pts p LEFT JOIN pn n USING (pid) LEFT JOIN pfit f USING (pid)),
ppos AS (
  SELECT p.pid,
    (SELECT count(*) FROM bar_series b WHERE b.symbol = p.symbol AND b.ts < p.t) AS s_lt,
    (SELECT count(*) FROM bar_series b WHERE b.symbol = p.symbol AND b.ts <= p.t) AS s_le,
    (SELECT count(*) FROM bar_series b WHERE b.symbol = '^MKTX' AND b.ts < p.t) AS m_lt,
    (SELECT count(*) FROM bar_series b WHERE b.symbol = '^MKTX' AND b.ts <= p.t) AS m_le
  FROM probe_pts p),
pcar AS (
  SELECT q.pid, q.h, q."offset",
         ln(sh.close / s0.close) - q.h * (m.my - m.beta * m.mx) - m.beta * ln(ih.close / i0.close) AS car
  FROM probes q JOIN pmodel m USING (pid) JOIN ppos o USING (pid)
  LEFT JOIN bar_ord s0 ON s0.symbol = m.symbol AND s0.o = o.s_lt
  LEFT JOIN bar_ord sh ON sh.symbol = m.symbol AND sh.o = o.s_le + q.h
  LEFT JOIN bar_ord i0 ON i0.symbol = '^MKTX' AND i0.o = o.m_lt
  LEFT JOIN bar_ord ih ON ih.symbol = '^MKTX' AND ih.o = o.m_le + q.h)
"""

EVENT_STUDY_CURVE = BASE + r""",
probes AS (
  SELECT event_id AS pid, symbol, event_ts AS t, k AS h, k AS "offset"
  FROM study_events, range(1, 25) r(k)
  UNION ALL
  SELECT event_id || '#-' || k, symbol, event_ts - to_hours(k), k, -k
  FROM study_events, range(1, 7) r(k))
""" + PROBE_CARS + r""",
grid AS (SELECT CAST(k AS INT) AS "offset" FROM range(-6, 25) r(k)),
agg AS (SELECT "offset", count(car) AS n, avg(car) AS mean, stddev_pop(car) AS sd FROM pcar GROUP BY "offset")
SELECT g."offset", coalesce(a.n, 0) AS n,
  CASE WHEN a.n > 0 THEN a.mean END AS mean,
  CASE WHEN a.n > 0 THEN a.sd / sqrt(greatest(a.n, 1)) END AS se,
  CASE WHEN a.n > 0 THEN a.mean - 1.96 * a.sd / sqrt(greatest(a.n, 1)) END AS lower,
  CASE WHEN a.n > 0 THEN a.mean + 1.96 * a.sd / sqrt(greatest(a.n, 1)) END AS upper
FROM grid g LEFT JOIN agg a USING ("offset")"""

UPSERT_FILINGS = r"""
WITH
fr AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(collected_at, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
                 THEN try_strptime(regexp_replace(collected_at, '^\s+|\s+$', '', 'g'), '%Y-%m-%dT%H:%M:%S') END AS cts
  FROM filing_records),
h AS (SELECT * FROM fr WHERE coalesce(cts < TIMESTAMP '2026-03-25 00:00:00', false)
      QUALIFY row_number() OVER (PARTITION BY document_url, filed_at, company ORDER BY ingest_seq DESC) = 1),
b AS (SELECT * FROM fr WHERE NOT coalesce(cts < TIMESTAMP '2026-03-25 00:00:00', false)
      QUALIFY row_number() OVER (PARTITION BY document_url, filed_at, company ORDER BY ingest_seq DESC) = 1),
m AS (
  SELECT b.*, NOT EXISTS (SELECT 1 FROM h WHERE h.document_url IS NOT DISTINCT FROM b.document_url
                          AND h.filed_at IS NOT DISTINCT FROM b.filed_at AND h.company IS NOT DISTINCT FROM b.company) AS inserted
  FROM b
  UNION ALL
  SELECT h.*, false FROM h WHERE NOT EXISTS (
    SELECT 1 FROM b WHERE h.document_url IS NOT DISTINCT FROM b.document_url
      AND h.filed_at IS NOT DISTINCT FROM b.filed_at AND h.company IS NOT DISTINCT FROM b.company))
SELECT ingest_seq, document_url, filed_at, company,
       regexp_replace(regexp_replace(issuer_code, '^\s+|\s+$', '', 'g'), '^0+', '') AS issuer_code, inserted
FROM m"""

UPSERT_BARS = r"""
WITH
ranked AS (SELECT *, row_number() OVER (ORDER BY ingest_seq) AS rk, count(*) OVER () AS n FROM price_bars),
txt AS (
  SELECT regexp_replace(file_name, '\.csv$', '') AS symbol, regexp_replace(bar_time, '^\s+|\s+$', '', 'g') AS s,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close, volume, ingest_seq, rk <= ceil(n / 2) AS stored
  FROM ranked),
parsed AS (
  SELECT symbol,
         CASE WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?$')
              THEN try_strptime(replace(substr(s, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS local_ts,
         substr(s, 20) AS off, close, volume, ingest_seq, stored
  FROM txt),
clean AS (
  SELECT symbol,
         CAST(local_ts + to_minutes(-180 - CASE WHEN off = '' THEN -180 WHEN off = 'Z' THEN 0
              ELSE (CASE WHEN substr(off, 1, 1) = '-' THEN -1 ELSE 1 END)
                   * (CAST(substr(off, 2, 2) AS INT) * 60 + CAST(substr(off, 5, 2) AS INT)) END) AS TIMESTAMP) AS ts,
         close, volume, ingest_seq, stored
  FROM parsed WHERE local_ts IS NOT NULL),
hw AS (SELECT symbol, CAST(max(ts) AS DATE) AS hw_day FROM clean WHERE stored GROUP BY symbol),
accepted AS (
  SELECT c.* FROM clean c LEFT JOIN hw USING (symbol)
  WHERE c.stored OR CAST(c.ts AS DATE) >= coalesce(hw.hw_day, DATE '2025-01-01'))
SELECT symbol, ts, close, volume, ingest_seq FROM accepted
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY (NOT stored) DESC, ingest_seq DESC) = 1"""

_COMPARED = ("category", "company_original", "download_url", "issuer_code", "kind", "quarter", "reference_date",
             "status", "subject", "trading_name", "type", "version", "year")
FILING_VERSIONS = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY document_url, filed_at, company ORDER BY ingest_seq) AS n,
         count(*) OVER (PARTITION BY document_url, filed_at, company) AS total
  FROM filing_records),
steps AS (
  SELECT a.*, b.n IS NULL AS is_first,
         list_filter([{", ".join(f"CASE WHEN b.n IS NOT NULL AND a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)}],
                     lambda x: x IS NOT NULL) AS changed
  FROM numbered a LEFT JOIN numbered b
    ON a.document_url IS NOT DISTINCT FROM b.document_url AND a.filed_at IS NOT DISTINCT FROM b.filed_at
       AND a.company IS NOT DISTINCT FROM b.company AND b.n = a.n - 1)
SELECT ingest_seq AS from_seq, lead(ingest_seq) OVER w AS to_seq, document_url, filed_at, company,
       row_number() OVER w AS version_no, coalesce(lead(n) OVER w, total + 1) - n AS copies, subject, status, changed
FROM steps WHERE is_first OR len(changed) > 0
WINDOW w AS (PARTITION BY document_url, filed_at, company ORDER BY ingest_seq)"""
FILING_OUTCOMES = STUDY + """,
stages AS (
  SELECT e.ingest_seq, max(CASE
    WHEN e.symbol = '^MKTX' OR e.symbol NOT IN (SELECT symbol FROM bar_series) THEN 4
    WHEN m.alpha IS NULL THEN 5 WHEN c.car_6 IS NULL THEN 6 WHEN t.threshold IS NULL THEN 7 ELSE 8 END) AS stage
  FROM events e LEFT JOIN model_ab m USING (event_id) LEFT JOIN cars c USING (event_id) LEFT JOIN thresholds t USING (event_id)
  GROUP BY e.ingest_seq)
SELECT r.ingest_seq, CASE
    WHEN f.ingest_seq IS NULL THEN 'superseded' WHEN f.filed_ts IS NULL THEN 'undated'
    WHEN NOT EXISTS (SELECT 1 FROM comp WHERE comp.code = f.issuer_code) THEN 'unknown_issuer'
    WHEN s.stage IS NULL THEN 'repeated_event'
    ELSE ['no_bars', 'no_model', 'no_return', 'no_threshold', 'labelled'][s.stage - 3] END AS outcome
FROM filing_records r LEFT JOIN silver_filings f USING (ingest_seq) LEFT JOIN stages s USING (ingest_seq)"""
