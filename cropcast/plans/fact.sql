-- The 23-column quote fact over the views raw_files and price_quotes_raw,
-- written for DuckDB. It is an independent statement of the cleaning and
-- feature rules, used by the tests to check the Spark jobs. Other report
-- statements are appended after it and read the CTE named fact.
WITH header_names AS (
    SELECT source_file, landed_at, header_line,
           list_transform(
               string_split(header_line, ','),
               lambda x: lower(regexp_replace(regexp_replace(trim(x), '[^0-9A-Za-z]+', '_', 'g'), '^_+|_+$', '', 'g'))
           ) AS names0
    FROM raw_files
),
header_std AS (
    SELECT source_file, landed_at, header_line,
           list_transform(names0, lambda n: CASE n
               WHEN 'district_name' THEN 'district'
               WHEN 'market_name' THEN 'market'
               WHEN 'price_date' THEN 'arrival_date'
               WHEN 'date' THEN 'arrival_date'
               WHEN 'minimum_price' THEN 'min_price'
               WHEN 'maximum_price' THEN 'max_price'
               WHEN 'mode_price' THEN 'modal_price'
               ELSE n END) AS names
    FROM header_names
),
usable_files AS (
    SELECT source_file, landed_at FROM header_std
    WHERE header_line IS NOT NULL
      AND len(list_filter(names, lambda n: n = 'state')) = 1
      AND len(list_filter(names, lambda n: n = 'district')) = 1
      AND len(list_filter(names, lambda n: n = 'market')) = 1
      AND len(list_filter(names, lambda n: n = 'commodity')) = 1
      AND len(list_filter(names, lambda n: n = 'variety')) = 1
      AND len(list_filter(names, lambda n: n = 'grade')) = 1
      AND len(list_filter(names, lambda n: n = 'arrival_date')) = 1
      AND len(list_filter(names, lambda n: n = 'min_price')) = 1
      AND len(list_filter(names, lambda n: n = 'max_price')) = 1
      AND len(list_filter(names, lambda n: n = 'modal_price')) = 1
),
staged AS (
    SELECT l.source_file, u.landed_at, l.state, l.district, l.market, l.commodity, l.variety,
           l.grade, l.arrival_date, l.min_price, l.max_price, l.modal_price
    FROM price_quotes_raw l JOIN usable_files u ON l.source_file = u.source_file
),
trimmed AS (
    SELECT source_file, landed_at,
           state AS raw_state, district AS raw_district, market AS raw_market,
           commodity AS raw_commodity, variety AS raw_variety, grade AS raw_grade,
           arrival_date AS raw_arrival_date, min_price AS raw_min_price,
           max_price AS raw_max_price, modal_price AS raw_modal_price,
           regexp_replace(state, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_state,
           regexp_replace(district, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_district,
           regexp_replace(market, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_market,
           regexp_replace(commodity, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_commodity,
           regexp_replace(variety, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_variety,
           regexp_replace(grade, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_grade,
           regexp_replace(arrival_date, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_arrival_date,
           regexp_replace(min_price, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_min_price,
           regexp_replace(max_price, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_max_price,
           regexp_replace(modal_price, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t_modal_price
    FROM staged
),
nulled AS (
    SELECT source_file, landed_at, raw_state, raw_district, raw_market, raw_commodity, raw_variety,
           raw_grade, raw_arrival_date, raw_min_price, raw_max_price, raw_modal_price,
           CASE WHEN t_state IN ('', 'NA', 'N/A', 'null', 'NULL', 'None', 'NaN', 'nan') THEN NULL ELSE t_state END AS n_state,
           CASE WHEN t_district IN ('', 'NA', 'N/A', 'null', 'NULL', 'None', 'NaN', 'nan') THEN NULL ELSE t_district END AS n_district,
           CASE WHEN t_market IN ('', 'NA', 'N/A', 'null', 'NULL', 'None', 'NaN', 'nan') THEN NULL ELSE t_market END AS n_market,
           CASE WHEN t_commodity IN ('', 'NA', 'N/A', 'null', 'NULL', 'None', 'NaN', 'nan') THEN NULL ELSE t_commodity END AS n_commodity,
           CASE WHEN t_variety IN ('', 'NA', 'N/A', 'null', 'NULL', 'None', 'NaN', 'nan') THEN NULL ELSE t_variety END AS n_variety,
           CASE WHEN t_grade IN ('', 'NA', 'N/A', 'null', 'NULL', 'None', 'NaN', 'nan') THEN NULL ELSE t_grade END AS n_grade,
           CASE WHEN t_arrival_date IN ('', 'NA', 'N/A', 'null', 'NULL', 'None', 'NaN', 'nan') THEN NULL ELSE t_arrival_date END AS n_arrival_date,
           CASE WHEN t_min_price IN ('', 'NA', 'N/A', 'null', 'NULL', 'None', 'NaN', 'nan') THEN NULL ELSE t_min_price END AS n_min_price,
           CASE WHEN t_max_price IN ('', 'NA', 'N/A', 'null', 'NULL', 'None', 'NaN', 'nan') THEN NULL ELSE t_max_price END AS n_max_price,
           CASE WHEN t_modal_price IN ('', 'NA', 'N/A', 'null', 'NULL', 'None', 'NaN', 'nan') THEN NULL ELSE t_modal_price END AS n_modal_price
    FROM trimmed
),
parsed AS (
    SELECT source_file, landed_at, raw_state, raw_district, raw_market, raw_commodity, raw_variety,
           raw_grade, raw_arrival_date, raw_min_price, raw_max_price, raw_modal_price,
           CASE lower(n_commodity)
               WHEN 'onion' THEN 'Onion' WHEN 'tomato' THEN 'Tomato' WHEN 'potato' THEN 'Potato'
               WHEN 'wheat' THEN 'Wheat' WHEN 'rice' THEN 'Rice' END AS commodity,
           array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(n_state, '[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '(\p{L}+|\P{L}+)', 1), lambda p: upper(p[1]) || p[2:]), '') AS title_state,
           array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(n_district, '[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '(\p{L}+|\P{L}+)', 1), lambda p: upper(p[1]) || p[2:]), '') AS district,
           array_to_string(list_transform(regexp_extract_all(lower(regexp_replace(n_market, '[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')), '(\p{L}+|\P{L}+)', 1), lambda p: upper(p[1]) || p[2:]), '') AS market,
           coalesce(n_variety, 'Unknown') AS variety,
           coalesce(n_grade, 'Unknown') AS grade,
           coalesce(try_strptime(n_arrival_date, '%Y-%m-%d'), try_strptime(n_arrival_date, '%m/%d/%Y'),
                    try_strptime(n_arrival_date, '%d/%m/%Y'))::DATE AS arrival_date,
           CASE WHEN regexp_full_match(n_min_price, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                     AND NOT isinf(TRY_CAST(n_min_price AS DOUBLE)) THEN TRY_CAST(n_min_price AS DOUBLE) END AS min_price,
           CASE WHEN regexp_full_match(n_max_price, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                     AND NOT isinf(TRY_CAST(n_max_price AS DOUBLE)) THEN TRY_CAST(n_max_price AS DOUBLE) END AS max_price,
           CASE WHEN regexp_full_match(n_modal_price, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                     AND NOT isinf(TRY_CAST(n_modal_price AS DOUBLE)) THEN TRY_CAST(n_modal_price AS DOUBLE) END AS modal_price
    FROM nulled
),
checked AS (
    SELECT *,
           CASE title_state
               WHEN 'Chattisgarh' THEN 'Chhattisgarh' WHEN 'Gao' THEN 'Goa'
               WHEN 'Jammu & Kashmir' THEN 'Jammu and Kashmir' WHEN 'Jammu And Kashmir' THEN 'Jammu and Kashmir'
               WHEN 'Orissa' THEN 'Odisha' WHEN 'Tamilnadu' THEN 'Tamil Nadu' WHEN 'Uttrakhand' THEN 'Uttarakhand'
               ELSE title_state END AS state,
           title_state IN ('Chattisgarh', 'Gao', 'Jammu & Kashmir', 'Jammu And Kashmir', 'Orissa', 'Tamilnadu', 'Uttrakhand') AS state_aliased,
           CASE
               WHEN commodity IS NULL THEN 'non_target_commodity'
               WHEN title_state IS NULL OR district IS NULL OR market IS NULL OR arrival_date IS NULL
                    OR min_price IS NULL OR max_price IS NULL OR modal_price IS NULL THEN 'missing_or_invalid'
               WHEN least(min_price, max_price, modal_price) <= 0 THEN 'non_positive_price'
               WHEN max_price < min_price THEN 'max_below_min'
           END AS reject_reason
    FROM parsed
),
quotes AS (
    SELECT DISTINCT state, district, market, commodity, variety, grade, arrival_date,
           min_price, max_price, modal_price
    FROM checked WHERE reject_reason IS NULL
),
daily AS (
    SELECT commodity, state, district, market, arrival_date, avg(modal_price) AS daily_mean
    FROM quotes GROUP BY ALL
),
rolling AS (
    SELECT commodity, state, district, market, arrival_date,
           avg(daily_mean) OVER (PARTITION BY commodity, state, district, market ORDER BY arrival_date
                                 RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS rolling_30d_avg
    FROM daily
),
cstats AS (
    SELECT commodity, avg(modal_price) AS c_mean, stddev_samp(modal_price) AS c_std
    FROM quotes GROUP BY commodity
),
scored AS (
    SELECT q.*, r.rolling_30d_avg,
           abs(q.modal_price - r.rolling_30d_avg) / r.rolling_30d_avg AS dev_ratio,
           (q.modal_price - s.c_mean) / NULLIF(s.c_std, 0) AS z
    FROM quotes q
    JOIN rolling r USING (commodity, state, district, market, arrival_date)
    JOIN cstats s USING (commodity)
),
fact AS (
    SELECT state, district, market, commodity, variety, grade, arrival_date,
           min_price, max_price, modal_price,
           CAST(CASE WHEN modal_price BETWEEN min_price AND max_price THEN 0 ELSE 1 END AS INTEGER) AS price_consistency_flag,
           CAST(year(arrival_date) AS INTEGER) AS year,
           CAST(month(arrival_date) AS INTEGER) AS month_number,
           monthname(arrival_date) AS month,
           strftime(arrival_date, '%Y-%m') AS year_month,
           'Q' || CAST(quarter(arrival_date) AS VARCHAR) AS quarter,
           CASE WHEN month(arrival_date) IN (7, 8, 9, 10) THEN 'Kharif'
                WHEN month(arrival_date) IN (11, 12, 1, 2, 3) THEN 'Rabi'
                WHEN month(arrival_date) IN (4, 5, 6) THEN 'Zaid' ELSE 'Unknown' END AS season,
           max_price - min_price AS price_range,
           rolling_30d_avg,
           dev_ratio * 100 AS price_deviation_pct,
           CAST(CASE WHEN dev_ratio > 0.30 THEN 1 ELSE 0 END AS INTEGER) AS price_volatility_flag,
           z AS price_z_score,
           CAST(CASE WHEN abs(z) > 2 THEN 1 ELSE 0 END AS INTEGER) AS anomaly_flag
    FROM scored
)
