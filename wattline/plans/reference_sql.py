"""Independent DuckDB statements of what the named queries return.

They are a test oracle: each statement runs over the same tables registered as
views under their own names and must give the same rows as the Spark query of
the same name. They state results plainly (DISTINCT ON, ASOF JOIN, window
functions over whole tables) with no regard for scale.
"""

from __future__ import annotations

# Optionally signed ASCII integer, and decimal with optional fraction and exponent.
_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Raw meter lines classified one per seq; accepted readings with catalog values.
_NORMALIZED = rf"""
msgs AS (
  SELECT seq, any_value(value) AS value, any_value(publish_time) AS publish_time
  FROM raw_readings GROUP BY seq),
parts AS (SELECT seq, value, publish_time, string_split(value, ',') AS f FROM msgs),
trimmed AS (
  SELECT seq, value, publish_time, len(f) AS n,
         trim(f[1], ' ') AS f1, trim(f[2], ' ') AS f2, trim(f[3], ' ') AS f3, trim(f[4], ' ') AS f4
  FROM parts),
typed AS (
  SELECT seq, value, publish_time, n,
    CASE WHEN regexp_full_match(f1, '{_INT}') THEN TRY_CAST(f1 AS BIGINT) END AS r_ts,
    CASE WHEN regexp_full_match(f2, '{_INT}') THEN TRY_CAST(f2 AS BIGINT) END AS r_sid,
    CASE WHEN regexp_full_match(f3, '{_DEC}') THEN TRY_CAST(f3 AS DOUBLE) END AS r_v0,
    CASE WHEN regexp_full_match(f4, '{_DEC}') THEN TRY_CAST(f4 AS DOUBLE) END AS r_i0
  FROM trimmed),
finite AS (
  SELECT *, CASE WHEN isfinite(r_v0) THEN r_v0 END AS r_v, CASE WHEN isfinite(r_i0) THEN r_i0 END AS r_i
  FROM typed),
outcome AS (
  SELECT t.seq, t.value, t.publish_time, t.r_ts, t.r_sid, t.r_v, t.r_i,
         c.sensor_name AS c_name, c.room AS c_room, c.lat AS c_lat, c.lon AS c_lon, c.home_id AS c_home,
         CASE WHEN t.n < 4 THEN 'too_few_fields'
              WHEN t.r_ts IS NULL OR t.r_sid IS NULL OR t.r_v IS NULL OR t.r_i IS NULL THEN 'bad_number'
              WHEN c.sensor_id IS NULL THEN 'unknown_sensor' END AS reason
  FROM finite t LEFT JOIN sensor_catalog c ON c.sensor_id = t.r_sid),
accepted AS (
  SELECT seq, publish_time, r_ts, r_sid, r_v, r_i, c_name, c_room, c_lat, c_lon, c_home
  FROM outcome WHERE reason IS NULL)
"""

# Valid price ticks, one per seq, and the counting tick of each second.
_TICKS = rf"""
tick_msgs AS (
  SELECT seq, any_value(value) AS value, any_value(event_time) AS event_time,
         any_value(publish_time) AS publish_time
  FROM price_ticks GROUP BY seq),
tick_parsed AS (
  SELECT seq, event_time, publish_time, epoch_ms(event_time) // 1000 AS tick_s,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS txt
  FROM tick_msgs),
tick_typed AS (
  SELECT seq, event_time, publish_time, tick_s,
         CASE WHEN regexp_full_match(txt, '{_DEC}') THEN TRY_CAST(txt AS DOUBLE) END AS p0
  FROM tick_parsed),
valid AS (SELECT seq, tick_s, publish_time, p0 AS price FROM tick_typed WHERE isfinite(p0)),
counting AS (SELECT tick_s, arg_max(price, seq) AS price, max(seq) AS seq FROM valid GROUP BY tick_s)
"""

_PRICED = rf"""
priced AS (
  SELECT a.*, coalesce(k.price, 0.0) AS price, k.seq AS tick_seq
  FROM accepted a ASOF LEFT JOIN counting k ON a.r_ts >= k.tick_s),
powered AS (
  SELECT *, (r_v * r_i) / 1000.0 AS pkw, ((r_v * r_i) / 1000.0) * price / 3600.0 AS cons FROM priced)
"""

_KEPT = r"""
kept AS (
  SELECT DISTINCT ON (measurement, sensor_id, sensor_name, room, time_ms)
         measurement, sensor_id, sensor_name, room, time_ms, "V", "I", "Pkw", power_cons, seq
  FROM power_points
  ORDER BY measurement, sensor_id, sensor_name, room, time_ms, seq DESC)
"""

_DAY_MS = "(DATE '1970-01-01' + CAST(floor(time_ms / 86400000) AS INTEGER))"

NORMALIZE_JOB_SQL = f"""
WITH {_NORMALIZED}
SELECT seq, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN r_ts END AS "timestamp",
       CASE WHEN reason IS NULL THEN r_sid END AS sensor_id,
       CASE WHEN reason IS NULL THEN r_v END AS "V",
       CASE WHEN reason IS NULL THEN r_i END AS "I",
       CASE WHEN reason IS NULL THEN c_name END AS sensor_name,
       CASE WHEN reason IS NULL THEN c_room END AS room,
       CASE WHEN reason IS NULL THEN c_lat END AS lat,
       CASE WHEN reason IS NULL THEN c_lon END AS lon,
       value
FROM outcome
"""

FILTER_ARITY_SQL = """
WITH msgs AS (SELECT seq, any_value(value) AS value FROM raw_readings GROUP BY seq)
SELECT seq, value, string_split(value, ',') AS fields FROM msgs WHERE len(string_split(value, ',')) >= 4
"""

PARSE_READINGS_SQL = f"""
WITH {_NORMALIZED}
SELECT seq, r_ts AS "timestamp", r_sid AS sensor_id, r_v AS "V", r_i AS "I" FROM finite
WHERE n >= 4 AND r_ts IS NOT NULL AND r_sid IS NOT NULL AND r_v IS NOT NULL AND r_i IS NOT NULL
"""

ROUTE_REJECTS_SQL = f"""
WITH {_NORMALIZED}
SELECT seq, reason, value, publish_time FROM outcome WHERE reason IS NOT NULL
"""

ENRICH_SENSORS_SQL = f"""
WITH {_NORMALIZED}
SELECT seq, r_ts AS "timestamp", r_sid AS sensor_id, r_v AS "V", r_i AS "I",
       c_name AS sensor_name, c_room AS room, c_lat AS lat, c_lon AS lon, c_home AS home_id
FROM accepted
"""

POWER_KW_SQL = f"""
WITH {_NORMALIZED}
SELECT seq, r_v AS "V", r_i AS "I", (r_v * r_i) / 1000.0 AS "Pkw" FROM accepted
"""

ASOF_PRICE_SQL = f"""
WITH {_NORMALIZED}, {_TICKS}, {_PRICED}
SELECT seq, r_ts AS "timestamp", price, tick_seq FROM priced
"""

SAMPLE_COST_SQL = f"""
WITH {_NORMALIZED}, {_TICKS}, {_PRICED}
SELECT seq, pkw AS "Pkw", price, cons AS power_cons FROM powered
"""

POWER_RECORDS_SQL = f"""
WITH {_NORMALIZED}, {_TICKS}, {_PRICED}
SELECT seq, r_ts AS "timestamp", CAST(r_sid AS VARCHAR) AS sensor_id, c_name AS sensor_name,
       c_room AS room, c_lat AS lat, c_lon AS lon, r_v AS "V", r_i AS "I", pkw AS "Pkw", price,
       cons AS power_cons
FROM powered
"""

_E2E_POINTS = f"""
e2e AS (
  SELECT DISTINCT ON (r_sid, r_ts)
         'power' AS measurement, r_ts * 1000 AS time_ms, CAST(r_sid AS VARCHAR) AS sensor_id,
         c_name AS sensor_name, c_room AS room, r_v AS "V", r_i AS "I", pkw AS "Pkw",
         cons AS power_cons, seq, c_home AS home_id
  FROM powered ORDER BY r_sid, r_ts, seq DESC)
"""

END_TO_END_JOB_SQL = f"""
WITH {_NORMALIZED}, {_TICKS}, {_PRICED}, {_E2E_POINTS}
SELECT measurement, time_ms, sensor_id, sensor_name, room, "V", "I", "Pkw", power_cons, seq FROM e2e
"""

ROOM_DAILY_COST_SQL = f"""
WITH {_NORMALIZED}, {_TICKS}, {_PRICED}, {_E2E_POINTS}
SELECT home_id, room, {_DAY_MS} AS day, count(*) AS samples, sum("Pkw") / 3600.0 AS energy_kwh,
       sum(power_cons) AS cost
FROM e2e GROUP BY ALL
"""

ARRIVAL_ORDER_PRICING_SQL = f"""
WITH {_NORMALIZED}, {_TICKS},
by_pub AS (SELECT epoch_ms(publish_time) AS pub_ms, arg_max(price, seq) AS price, max(seq) AS seq
           FROM valid GROUP BY 1),
acc AS (SELECT *, epoch_ms(publish_time) AS r_pub FROM accepted),
p AS (SELECT a.*, coalesce(b.price, 0.0) AS price, b.seq AS tick_seq
      FROM acc a ASOF LEFT JOIN by_pub b ON a.r_pub >= b.pub_ms)
SELECT seq, price, tick_seq, ((r_v * r_i) / 1000.0) * price / 3600.0 AS power_cons FROM p
"""

REPRICE_CORRECTIONS_SQL = f"""
WITH {_NORMALIZED}, {_TICKS}, {_PRICED},
live AS (
  SELECT a.seq,
         (SELECT arg_max(v.price, (v.tick_s, v.seq)) FROM valid v
          WHERE v.publish_time <= a.publish_time AND v.tick_s <= a.r_ts) AS live0
  FROM accepted a),
both_prices AS (
  SELECT p.seq, p.r_sid, p.r_ts, p.r_v, p.r_i, coalesce(l.live0, 0.0) AS live_price, p.price AS batch_price
  FROM priced p JOIN live l USING (seq))
SELECT seq, r_sid AS sensor_id, r_ts AS "timestamp", live_price, batch_price,
       ((r_v * r_i) / 1000.0) * batch_price / 3600.0 - ((r_v * r_i) / 1000.0) * live_price / 3600.0 AS cost_delta
FROM both_prices WHERE live_price <> batch_price
"""

REJECT_SUMMARY_SQL = f"""
WITH {_NORMALIZED},
d AS (SELECT (DATE '1970-01-01' + CAST(floor(epoch_ms(publish_time) / 86400000) AS INTEGER)) AS day, reason
      FROM outcome),
tot AS (SELECT day, count(*) AS n FROM d GROUP BY day)
SELECT d.day, d.reason, count(*) AS rejects, count(*) / any_value(tot.n) AS share
FROM d JOIN tot USING (day) WHERE d.reason IS NOT NULL GROUP BY d.day, d.reason
"""

UNKNOWN_SENSOR_REPORT_SQL = f"""
WITH {_NORMALIZED}
SELECT r_sid AS sensor_id, count(*) AS messages, to_timestamp(min(r_ts)) AS first_seen,
       to_timestamp(max(r_ts)) AS last_seen
FROM outcome WHERE reason = 'unknown_sensor' GROUP BY r_sid
"""

SENSOR_GAPS_SQL = f"""
WITH {_NORMALIZED},
s AS (SELECT DISTINCT r_sid, r_ts FROM accepted),
l AS (SELECT r_sid, r_ts, lag(r_ts) OVER (PARTITION BY r_sid ORDER BY r_ts) AS prev FROM s)
SELECT r_sid AS sensor_id, to_timestamp(prev) AS gap_start, to_timestamp(r_ts) AS gap_end, r_ts - prev AS gap_s
FROM l WHERE r_ts - prev > 3600
"""

SENSOR_COMPLETENESS_SQL = f"""
WITH {_NORMALIZED}
SELECT r_sid AS sensor_id, (DATE '1970-01-01' + CAST(floor(r_ts / 86400) AS INTEGER)) AS day,
       count(*) AS readings, count(DISTINCT r_ts) AS seconds, count(DISTINCT r_ts) / 86400.0 AS coverage,
       count(*) - count(DISTINCT r_ts) AS repeated
FROM accepted GROUP BY ALL
"""

LATE_READINGS_SQL = f"""
WITH {_NORMALIZED}
SELECT seq, r_sid AS sensor_id, r_ts AS "timestamp", publish_time, epoch_ms(publish_time) - r_ts * 1000 AS lag_ms
FROM accepted WHERE epoch_ms(publish_time) - r_ts * 1000 > 300000
"""

READING_QUALITY_PROFILE_SQL = f"""
WITH {_NORMALIZED}
SELECT r_sid AS sensor_id, count(*) AS readings, count(*) FILTER (WHERE r_i = 0) AS zero_current,
       count(*) FILTER (WHERE r_i < 0) AS negative_current, min(r_v) AS min_v, max(r_v) AS max_v,
       min(r_i) AS min_i, max(r_i) AS max_i, to_timestamp(min(r_ts)) AS first_ts, to_timestamp(max(r_ts)) AS last_ts
FROM accepted GROUP BY r_sid
"""

SILENT_SENSORS_SQL = f"""
WITH {_NORMALIZED}
SELECT sensor_id, sensor_name, room, home_id FROM sensor_catalog
WHERE sensor_id NOT IN (SELECT r_sid FROM accepted)
"""

CATALOG_ISSUES_SQL = """
SELECT sensor_id, 'null_name' AS issue FROM sensor_catalog WHERE sensor_name IS NULL
UNION ALL SELECT sensor_id, 'null_room' FROM sensor_catalog WHERE room IS NULL
UNION ALL SELECT sensor_id, 'room_spelling' FROM sensor_catalog
  WHERE room IS NOT NULL AND NOT regexp_full_match(room, '[a-z_]+')
UNION ALL SELECT sensor_id, 'null_position' FROM sensor_catalog WHERE lat IS NULL OR lon IS NULL
UNION ALL SELECT sensor_id, 'bad_position' FROM sensor_catalog
  WHERE lat < -90 OR lat > 90 OR lon < -180 OR lon > 180
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT value, count(DISTINCT seq) AS copies, min(seq) AS first_seq, max(seq) AS last_seq,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM raw_readings GROUP BY value HAVING count(DISTINCT seq) >= 2
"""

DEDUPE_RAW_SQL = """
SELECT DISTINCT ON (value) seq, key, value, event_time, publish_time FROM raw_readings ORDER BY value, seq
"""

PARSE_PRICES_SQL = f"""
WITH {_TICKS}
SELECT seq, to_timestamp(tick_s) AS tick_time, CASE WHEN isfinite(p0) THEN p0 END AS price,
       CASE WHEN isfinite(p0) THEN NULL ELSE 'bad_number' END AS reason
FROM tick_typed
"""

_INTERVALS = "iv AS (SELECT tick_s AS lo, lead(tick_s) OVER (ORDER BY tick_s) AS hi, price, seq FROM counting)"

PRICE_INTERVALS_SQL = f"""
WITH {_TICKS}, {_INTERVALS}
SELECT to_timestamp(lo) AS lo, to_timestamp(hi) AS hi, price, seq FROM iv
"""

PRICE_GAPS_SQL = f"""
WITH {_TICKS}, {_INTERVALS}
SELECT to_timestamp(lo) AS lo, to_timestamp(hi) AS hi, hi - lo AS gap_s FROM iv WHERE hi - lo > 60
"""

LATEST_PRICE_SQL = f"""
WITH {_TICKS}
SELECT price, to_timestamp(tick_s) AS tick_time, seq FROM counting ORDER BY tick_s DESC LIMIT 1
"""

LATE_TICKS_SQL = f"""
WITH {_TICKS},
r AS (SELECT seq, event_time, publish_time,
             max(event_time) OVER (ORDER BY publish_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM tick_msgs)
SELECT seq, event_time, publish_time, (epoch_ms(m) - epoch_ms(event_time)) // 1000 AS behind_s
FROM r WHERE event_time < m
"""

PRICE_DAILY_STATS_SQL = f"""
WITH {_TICKS}, {_INTERVALS},
days AS (SELECT range AS d FROM range((SELECT min(lo) // 86400 FROM iv), (SELECT max(lo) // 86400 FROM iv) + 1)),
secs AS (
  SELECT d, sum(price * (least(coalesce(hi, (lo // 86400 + 1) * 86400), (d + 1) * 86400)
                        - greatest(lo, d * 86400))) AS w,
            sum(least(coalesce(hi, (lo // 86400 + 1) * 86400), (d + 1) * 86400) - greatest(lo, d * 86400)) AS s
  FROM days JOIN iv ON lo < (d + 1) * 86400 AND coalesce(hi, (lo // 86400 + 1) * 86400) > d * 86400
  GROUP BY d),
st AS (SELECT lo // 86400 AS d, count(*) AS ticks, min(price) AS mn, max(price) AS mx, avg(price) AS av
       FROM iv GROUP BY 1)
SELECT DATE '1970-01-01' + CAST(days.d AS INTEGER) AS day, coalesce(st.ticks, 0) AS ticks,
       st.mn AS min_price, st.mx AS max_price, st.av AS avg_price, secs.w / secs.s AS twa_price
FROM days LEFT JOIN st USING (d) LEFT JOIN secs USING (d)
"""

UPSERT_POINTS_SQL = f"WITH {_KEPT} SELECT * FROM kept"

SELECT_SERIES_SQL = f"""
WITH {_KEPT}
SELECT * FROM kept WHERE time_ms >= 1736726400000 AND time_ms < 1737331200000 AND sensor_id IN ('4200000003')
"""

CONSUMPTION_BY_WINDOW_SQL = f"""
WITH {_KEPT}
SELECT sensor_id, to_timestamp((time_ms // 3600000) * 3600) AS window_start,
       to_timestamp((time_ms // 3600000) * 3600 + 3600) AS window_end,
       count(*) AS samples, sum("Pkw") / 3600.0 AS energy_kwh, sum(power_cons) AS cost,
       min("Pkw") AS min_pkw, avg("Pkw") AS avg_pkw, max("Pkw") AS max_pkw,
       min("V") AS min_v, avg("V") AS avg_v, max("V") AS max_v,
       min("I") AS min_i, avg("I") AS avg_i, max("I") AS max_i
FROM kept GROUP BY sensor_id, time_ms // 3600000
"""

_KEPT_HOME = f"""
{_KEPT},
kh AS (SELECT k.*, c.home_id FROM kept k LEFT JOIN sensor_catalog c ON CAST(c.sensor_id AS VARCHAR) = k.sensor_id)
"""

CONSUMPTION_TOTALS_SQL = f"""
WITH {_KEPT_HOME}
SELECT CASE grouping(home_id, room, sensor_id) WHEN 0 THEN 'sensor' WHEN 1 THEN 'room'
            WHEN 3 THEN 'home' ELSE 'all' END AS level,
       home_id, room, sensor_id, count(*) AS samples, sum("Pkw") / 3600.0 AS energy_kwh, sum(power_cons) AS cost
FROM kh GROUP BY ROLLUP (home_id, room, sensor_id)
"""

LATEST_BY_SENSOR_SQL = f"""
WITH {_KEPT}
SELECT DISTINCT ON (sensor_id) sensor_id, time_ms, sensor_name, room, "V", "I", "Pkw", power_cons, seq
FROM kept ORDER BY sensor_id, time_ms DESC, seq DESC
"""

SENSOR_DAILY_ENERGY_SQL = f"""
WITH {_KEPT}
SELECT sensor_id, {_DAY_MS} AS day, count(*) AS samples, sum("Pkw") / 3600.0 AS energy_kwh,
       sum(power_cons) AS cost
FROM kept GROUP BY ALL
"""

HOURLY_LOAD_PROFILE_SQL = f"""
WITH {_KEPT}
SELECT sensor_name, CAST((time_ms // 3600000) % 24 AS INTEGER) AS hour_of_day, count(*) AS samples,
       avg("Pkw") AS avg_pkw, max("Pkw") AS max_pkw
FROM kept GROUP BY ALL
"""

HOME_DAILY_BILL_SQL = f"""
WITH {_KEPT_HOME}
SELECT home_id, {_DAY_MS} AS day, count(*) AS samples, count(DISTINCT sensor_id) AS sensors,
       sum("Pkw") / 3600.0 AS energy_kwh, sum(power_cons) AS cost
FROM kh WHERE home_id IS NOT NULL GROUP BY ALL
"""

HOME_MONTHLY_BILL_SQL = f"""
WITH {_KEPT_HOME}
SELECT home_id, CAST(date_trunc('month', {_DAY_MS}) AS DATE) AS month, count(DISTINCT {_DAY_MS}) AS days,
       sum("Pkw") / 3600.0 AS energy_kwh, sum(power_cons) AS cost
FROM kh WHERE home_id IS NOT NULL GROUP BY ALL
"""

TOP_SENSORS_BY_COST_SQL = f"""
WITH {_KEPT},
d AS (SELECT {_DAY_MS} AS day, sensor_id, sum(power_cons) AS cost FROM kept
      WHERE sensor_id IS NOT NULL GROUP BY ALL HAVING sum(power_cons) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY cost DESC, sensor_id) AS INTEGER) AS rank FROM d)
SELECT day, rank, sensor_id, cost FROM r WHERE rank <= 10
"""

PEAK_DEMAND_BY_HOME_SQL = f"""
WITH {_KEPT_HOME},
s AS (SELECT home_id, time_ms, sum("Pkw") AS demand, count("Pkw") AS n FROM kh
      WHERE home_id IS NOT NULL GROUP BY ALL HAVING sum("Pkw") IS NOT NULL)
SELECT DISTINCT ON (home_id, {_DAY_MS}) home_id, {_DAY_MS} AS day, demand AS peak_kw,
       make_timestamp(time_ms * 1000) AS peak_time, n AS sensors_at_peak
FROM s ORDER BY home_id, {_DAY_MS}, demand DESC, time_ms
"""

COST_SHARE_BY_ROOM_SQL = f"""
WITH {_KEPT_HOME},
r AS (SELECT home_id, room, {_DAY_MS} AS day, sum(power_cons) AS cost FROM kh
      WHERE home_id IS NOT NULL GROUP BY ALL),
h AS (SELECT *, sum(cost) OVER (PARTITION BY home_id, day) AS home_cost FROM r)
SELECT home_id, room, day, cost, home_cost, CASE WHEN home_cost <> 0 THEN cost / home_cost END AS share FROM h
"""

ROLLING_COST_24H_SQL = f"""
WITH {_KEPT},
f AS (SELECT k.*, time_ms // 3600000 - o AS ws FROM kept k, range(0, 24) t(o))
SELECT sensor_id, to_timestamp(ws * 3600) AS window_start, to_timestamp(ws * 3600 + 86400) AS window_end,
       count(*) AS samples, sum("Pkw") / 3600.0 AS energy_kwh, sum(power_cons) AS cost
FROM f GROUP BY sensor_id, ws
"""

DAY_OVER_DAY_CHANGE_SQL = f"""
WITH {_KEPT},
d AS (SELECT sensor_id, {_DAY_MS} AS day, sum("Pkw") / 3600.0 AS energy_kwh FROM kept GROUP BY ALL)
SELECT a.sensor_id, a.day, a.energy_kwh, b.energy_kwh AS prev_energy_kwh, a.energy_kwh - b.energy_kwh AS change_kwh
FROM d a LEFT JOIN d b ON a.sensor_id IS NOT DISTINCT FROM b.sensor_id AND b.day = a.day - 1
"""

STANDBY_POWER_SQL = f"""
WITH {_KEPT},
h AS (SELECT sensor_id, time_ms // 3600000 AS hr, avg("Pkw") AS kw FROM kept WHERE "Pkw" IS NOT NULL GROUP BY ALL)
SELECT sensor_id, DATE '1970-01-01' + CAST(hr // 24 AS INTEGER) AS day, min(kw) AS standby_kw, count(*) AS hours,
       to_timestamp(arg_min(hr, (kw, hr)) * 3600) AS standby_hour
FROM h GROUP BY sensor_id, hr // 24
"""

APPLIANCE_ON_SESSIONS_SQL = f"""
WITH {_KEPT},
o AS (SELECT *, coalesce("Pkw" > 0.05, false) AS is_on,
             lag(time_ms) OVER w AS pt, lag(coalesce("Pkw" > 0.05, false)) OVER w AS pon
      FROM kept WINDOW w AS (PARTITION BY sensor_id ORDER BY time_ms, seq)),
s AS (SELECT *, sum(CASE WHEN is_on AND (pon IS NULL OR NOT pon OR time_ms - pt > 300000) THEN 1 ELSE 0 END)
               OVER (PARTITION BY sensor_id ORDER BY time_ms, seq ROWS UNBOUNDED PRECEDING) AS sid
      FROM o)
SELECT sensor_id, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS points,
       sum("Pkw") / 3600.0 AS energy_kwh, sum(power_cons) AS cost
FROM s WHERE is_on GROUP BY sensor_id, sid
"""

COST_RECONCILIATION_SQL = f"""
WITH {_KEPT},
w AS (SELECT DISTINCT ON (seq) * FROM power_points),
a AS (SELECT room, {_DAY_MS} AS day, count(*) AS writes, coalesce(sum(power_cons), 0.0) AS all_cost FROM w GROUP BY ALL),
k AS (SELECT room, {_DAY_MS} AS day, count(*) AS kept, coalesce(sum(power_cons), 0.0) AS kept_cost FROM kept GROUP BY ALL)
SELECT a.room, a.day, a.writes, k.kept, a.all_cost, k.kept_cost, a.all_cost - k.kept_cost AS diff
FROM a JOIN k ON a.room IS NOT DISTINCT FROM k.room AND a.day = k.day
"""

HOURLY_PRICE_PROFILE_SQL = f"""
WITH {_TICKS}, {_INTERVALS},
e AS (SELECT lo, coalesce(hi, (lo // 86400 + 1) * 86400) AS en, price FROM iv),
hours AS (SELECT range AS h FROM range((SELECT min(lo) // 3600 FROM e), (SELECT max(en) // 3600 + 1 FROM e))),
p AS (SELECT h, price, least(en, (h + 1) * 3600) - greatest(lo, h * 3600) AS secs
      FROM hours JOIN e ON lo < (h + 1) * 3600 AND en > h * 3600)
SELECT CAST(h % 24 AS INTEGER) AS hour_of_day, sum(secs) AS seconds, sum(price * secs) / sum(secs) AS twa_price,
       min(price) AS min_price, max(price) AS max_price
FROM p WHERE secs > 0 GROUP BY 1
"""

ACTIVE_ENERGY_COST_SQL = rf"""
WITH {_NORMALIZED}, {_TICKS}, {_PRICED},
last AS (SELECT DISTINCT ON (r_sid, r_ts) * FROM powered ORDER BY r_sid, r_ts, seq DESC),
w AS (SELECT l.*, trim(string_split(o.value, ',')[8], ' ') AS txt FROM last l JOIN outcome o USING (seq)),
p AS (SELECT *, CASE WHEN regexp_full_match(txt, '{_DEC}') THEN TRY_CAST(txt AS DOUBLE) END / 1000.0 AS kw FROM w)
SELECT r_sid AS sensor_id, DATE '1970-01-01' + CAST(floor(r_ts / 86400) AS INTEGER) AS day, count(*) AS samples,
       sum(pkw) / 3600.0 AS apparent_kwh, sum(kw) / 3600.0 AS active_kwh,
       sum(pkw * price) / 3600.0 AS apparent_cost, sum(kw * price) / 3600.0 AS active_cost
FROM p WHERE isfinite(kw) GROUP BY 1, 2
"""

DOWNSAMPLE_POINTS_JOB_SQL = f"""
WITH {_KEPT},
cut AS (SELECT (max(time_ms) // 86400000 - 6) * 86400000 AS ms FROM kept)
SELECT measurement, sensor_id, sensor_name, room, time_ms, CAST(1 AS INTEGER) AS width_s, CAST(1 AS BIGINT) AS samples,
       "V", "I", "Pkw", "Pkw" / 3600.0 AS energy_kwh, power_cons
FROM kept, cut WHERE time_ms >= ms OR time_ms IS NULL
UNION ALL
SELECT measurement, sensor_id, sensor_name, room, time_ms // 60000 * 60000, 60, count(*),
       avg("V"), avg("I"), avg("Pkw"), sum("Pkw") / 3600.0, sum(power_cons)
FROM kept, cut WHERE time_ms < ms GROUP BY ALL
"""

# White space of any script, as RE2 writes it.
_ANY_SPACE = r"[\s\v\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

RETAG_POINTS_JOB_SQL = f"""
WITH tagged AS (
  SELECT p.* EXCLUDE (sensor_name, room), coalesce(c.sensor_name, p.sensor_name) AS sensor_name,
         nullif(regexp_replace(lower(regexp_replace(coalesce(c.room, p.room), '^{_ANY_SPACE}|{_ANY_SPACE}$', '', 'g')),
                               '{_ANY_SPACE}', '_', 'g'), '') AS room
  FROM power_points p LEFT JOIN sensor_catalog c ON CAST(c.sensor_id AS VARCHAR) = p.sensor_id)
SELECT DISTINCT ON (measurement, sensor_id, sensor_name, room, time_ms)
       measurement, time_ms, sensor_id, sensor_name, room, "V", "I", "Pkw", power_cons, seq
FROM tagged ORDER BY measurement, sensor_id, sensor_name, room, time_ms, seq DESC
"""

TARIFF_PERIOD_COST_SQL = f"""
WITH {_KEPT}, {_TICKS}, {_INTERVALS},
e AS (SELECT lo, coalesce(hi, (lo // 86400 + 1) * 86400) AS en, price FROM iv),
days AS (SELECT range AS d FROM range((SELECT min(lo) // 86400 FROM e), (SELECT max(en) // 86400 + 1 FROM e))),
secs AS (SELECT d, price, sum(least(en, (d + 1) * 86400) - greatest(lo, d * 86400)) AS n
         FROM days JOIN e ON lo < (d + 1) * 86400 AND en > d * 86400 GROUP BY ALL),
upto AS (SELECT d, price, sum(n) OVER (PARTITION BY d ORDER BY price) AS u, sum(n) OVER (PARTITION BY d) AS n FROM secs),
bands AS (SELECT d, min(price) FILTER (3 * u >= n) AS p1, min(price) FILTER (3 * u >= 2 * n) AS p2 FROM upto GROUP BY d),
h AS (SELECT k.*, c.home_id FROM kept k JOIN sensor_catalog c ON CAST(c.sensor_id AS VARCHAR) = k.sensor_id),
q AS (SELECT h.*, iv.price FROM h LEFT JOIN iv
      ON h.time_ms // 1000 >= iv.lo AND h.time_ms // 1000 < coalesce(iv.hi, 9000000000000))
SELECT home_id, CASE WHEN price IS NULL THEN 'none' WHEN p1 IS NULL OR price <= p1 THEN 'low'
                     WHEN price <= p2 THEN 'mid' ELSE 'high' END AS band,
       count(*) AS samples, sum("Pkw") / 3600.0 AS energy_kwh, sum(power_cons) AS cost
FROM q LEFT JOIN bands ON d = time_ms // 86400000 GROUP BY 1, 2
"""

UNMETERED_LOAD_SQL = f"""
WITH {_KEPT},
loads AS (SELECT sensor_id, {_DAY_MS} AS day, avg("Pkw") AS kw FROM kept WHERE "Pkw" IS NOT NULL GROUP BY ALL),
named AS (
  SELECT c.home_id, l.day, l.kw, coalesce(lower(regexp_replace(c.sensor_name, '^\\s+|\\s+$', '', 'g')) = 'mains', false) AS m
  FROM loads l JOIN sensor_catalog c ON CAST(c.sensor_id AS VARCHAR) = l.sensor_id),
homes AS (
  SELECT home_id, day, sum(kw) FILTER (m) AS mains_kw, sum(kw) FILTER (NOT m) AS appliances_kw,
         count(*) FILTER (NOT m) AS appliances
  FROM named GROUP BY ALL)
SELECT *, mains_kw - appliances_kw AS unmetered_kw,
       CASE WHEN mains_kw <> 0 THEN (mains_kw - appliances_kw) / mains_kw END AS unmetered_share
FROM homes WHERE mains_kw IS NOT NULL AND appliances_kw IS NOT NULL
"""

FILLED_LOAD_CURVE_SQL = f"""
WITH {_KEPT},
steps AS (SELECT sensor_id, CAST(floor(time_ms / 3600000) AS BIGINT) AS k, count(*) AS n, avg("Pkw") AS kw
          FROM kept WHERE "Pkw" IS NOT NULL GROUP BY ALL),
ends AS (SELECT sensor_id, unnest(range(min(k), max(k) + 1)) AS k FROM steps GROUP BY sensor_id),
wide AS (
  SELECT e.sensor_id, e.k, s.n, s.kw,
         last_value(CASE WHEN s.n > 0 THEN {{'k': e.k, 'kw': s.kw}} END IGNORE NULLS) OVER past AS a,
         first_value(CASE WHEN s.n > 0 THEN {{'k': e.k, 'kw': s.kw}} END IGNORE NULLS) OVER future AS b
  FROM ends e LEFT JOIN steps s ON s.sensor_id IS NOT DISTINCT FROM e.sensor_id AND s.k = e.k
  WINDOW past AS (PARTITION BY e.sensor_id ORDER BY e.k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         future AS (PARTITION BY e.sensor_id ORDER BY e.k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT sensor_id, make_timestamp(k * 3600000000) AS step_start, coalesce(n, 0) AS samples,
       coalesce(kw, a.kw + (b.kw - a.kw) * (k - a.k) / (b.k - a.k)) AS pkw
FROM wide
"""

APPROX_POWER_QUANTILES_SQL = None  # approximate by design; checked by rank tolerance instead

REFERENCE_SQL = {
    name[: -len("_SQL")].lower(): text
    for name, text in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(text, str)
}
