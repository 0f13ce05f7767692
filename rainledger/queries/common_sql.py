"""Common table expressions shared by the ``*_SQL`` constants in the query modules.

Each constant is a DuckDB SQL reference implementation of a query, independent of the Spark code,
and runs on views named after the tables. The tests compare the Spark and DuckDB results.
"""


def label_days(source: str) -> str:
    """Build SQL adding a description and category to daily weather; NaNs must already be null."""
    return f"""
    SELECT *,
        CASE wmo_code
            WHEN 0 THEN 'Céu limpo' WHEN 1 THEN 'Predominantemente limpo'
            WHEN 2 THEN 'Parcialmente nublado' WHEN 3 THEN 'Nublado'
            WHEN 45 THEN 'Nevoeiro' WHEN 48 THEN 'Nevoeiro com geada'
            WHEN 51 THEN 'Garoa leve' WHEN 53 THEN 'Garoa moderada' WHEN 55 THEN 'Garoa intensa'
            WHEN 61 THEN 'Chuva fraca' WHEN 63 THEN 'Chuva moderada' WHEN 65 THEN 'Chuva forte'
            WHEN 71 THEN 'Neve fraca' WHEN 80 THEN 'Pancadas de chuva'
            WHEN 81 THEN 'Pancadas moderadas' WHEN 82 THEN 'Pancadas violentas'
            WHEN 95 THEN 'Tempestade' WHEN 99 THEN 'Tempestade com granizo'
            ELSE 'Desconhecido' END AS weather_desc,
        CASE WHEN rain_mm >= 10 THEN 'Chuva intensa' WHEN rain_mm >= 1 THEN 'Chuva leve'
            WHEN temp_mean_c >= 30 THEN 'Calor extremo' WHEN temp_mean_c >= 24 THEN 'Quente'
            WHEN temp_mean_c <= 15 THEN 'Frio' ELSE 'Agradável' END AS weather_category
    FROM {source}"""


def heat_index(temperature: str, humidity: str = "NULL") -> str:
    air_temp = f"coalesce({temperature}, 25)"
    vapour_pressure = f"coalesce({humidity}, 60) / 100 * 6.105 * exp(17.27 * {air_temp} / (237.7 + {air_temp}))"
    return f"{air_temp} + 0.33 * {vapour_pressure} - 4"


def percent(value: str, total: str) -> str:
    return f"CASE WHEN coalesce({total}, 0) = 0 THEN 0 ELSE 100 * ({value})::DOUBLE / ({total}) END"


def growth(value: str, baseline: str) -> str:
    return percent(f"coalesce({value}, 0) - {baseline}", baseline)


def nan_to_null(*columns: str) -> str:
    return ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns)


REVENUE = "sum(order_revenue)::DOUBLE"

COORDINATES = f"""coordinates AS (
    SELECT customer_city, {nan_to_null("lat", "lon")} FROM city_coordinates
)"""

WEATHER = f"""readings AS (
    SELECT customer_city, weather_date,
        {nan_to_null("temp_max_c", "temp_min_c", "temp_mean_c", "rain_mm", "wind_kmh")}, wmo_code
    FROM daily_weather
), weather AS ({label_days("readings")}
)"""

ITEM_TOTALS = """item_totals AS (
    SELECT order_id, coalesce(sum(price), 0) AS order_revenue,
        coalesce(sum(freight_value), 0) AS order_freight, count(order_item_id) AS items_count,
        coalesce(sum(price), 0)::DOUBLE / greatest(count(order_item_id), 1) AS ticket_medio
    FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
)"""

MAIN_CATEGORIES = """main_categories AS (
    SELECT order_id, coalesce(product_category_name_english, 'unknown') AS main_category
    FROM order_items
    LEFT JOIN products USING (product_id)
    LEFT JOIN category_translations USING (product_category_name)
    WHERE order_id IS NOT NULL
    GROUP BY order_id, product_category_name_english
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id
        ORDER BY count(product_category_name_english) DESC, product_category_name_english)
)"""

PAYMENT_TOTALS = """payment_totals AS (
    SELECT order_id, coalesce(sum(sum(payment_value)) OVER same_order, 0) AS total_payment,
        max(max(payment_installments)) OVER same_order AS installments, payment_type
    FROM order_payments WHERE order_id IS NOT NULL
    GROUP BY order_id, payment_type
    WINDOW same_order AS (PARTITION BY order_id)
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id
        ORDER BY count(payment_type) DESC, payment_type)
)"""

REVIEW_SCORES = """review_scores AS (
    SELECT order_id, avg(review_score) AS review_score
    FROM order_reviews WHERE order_id IS NOT NULL GROUP BY order_id
)"""

DELIVERED = """delivered AS (
    SELECT order_id, o.customer_id, customer_city, customer_state,
        order_purchase_timestamp AS purchased_at, purchased_at::DATE AS purchase_date,
        year(purchased_at) AS purchase_year, month(purchased_at) AS purchase_month,
        strftime(purchased_at, '%Y-%m') AS year_month, dayname(purchased_at) AS purchase_dow,
        hour(purchased_at) AS purchase_hour,
        coalesce(isodow(purchased_at) >= 6, false) AS is_weekend,
        floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date))
            / 86400e6)::BIGINT AS delivery_delay_days,
        coalesce(delivery_delay_days > 0, false) AS is_late,
        CASE WHEN purchase_month IN (12, 1, 2) THEN 'Verão'
            WHEN purchase_month IN (3, 4, 5) THEN 'Outono'
            WHEN purchase_month IN (6, 7, 8) THEN 'Inverno' ELSE 'Primavera' END AS season,
        CASE WHEN purchase_hour BETWEEN 6 AND 11 THEN 'Manhã'
            WHEN purchase_hour BETWEEN 12 AND 17 THEN 'Tarde'
            WHEN purchase_hour BETWEEN 18 AND 22 THEN 'Noite' ELSE 'Madrugada' END AS period_of_day,
        CASE WHEN customer_state IN ('DF', 'GO', 'MS', 'MT') THEN 'Centro-Oeste'
            WHEN customer_state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE')
                THEN 'Nordeste'
            WHEN customer_state IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
            WHEN customer_state IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
            WHEN customer_state IN ('PR', 'RS', 'SC') THEN 'Sul' ELSE 'Desconhecido' END AS region
    FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
    WHERE order_status = 'delivered'
)"""


def build_fact_sql(coordinates_table: str, weather_table: str) -> str:
    """Build the ``fact`` CTE from ``delivered`` and the given tables. Amounts remain decimal."""
    return f"""{ITEM_TOTALS}, {MAIN_CATEGORIES}, {PAYMENT_TOTALS}, {REVIEW_SCORES}, fact AS (
    SELECT d.*, order_revenue, order_freight, items_count, ticket_medio, main_category,
        total_payment, installments, payment_type, review_score, lat, lon,
        temp_mean_c, temp_max_c, temp_min_c, rain_mm, wind_kmh, wmo_code,
        weather_desc, weather_category, coalesce(rain_mm >= 1, false) AS is_rainy,
        CASE WHEN temp_mean_c < -10 THEN NULL WHEN temp_mean_c < 10 THEN 'Muito frio'
            WHEN temp_mean_c < 18 THEN 'Frio' WHEN temp_mean_c < 24 THEN 'Agradável'
            WHEN temp_mean_c < 30 THEN 'Quente' WHEN temp_mean_c < 50 THEN 'Muito quente'
            END AS temp_band,
        {heat_index("temp_mean_c")} AS heat_index
    FROM delivered d
    LEFT JOIN item_totals USING (order_id) LEFT JOIN main_categories USING (order_id)
    LEFT JOIN payment_totals USING (order_id) LEFT JOIN review_scores USING (order_id)
    LEFT JOIN {coordinates_table} c ON c.customer_city = d.customer_city
    LEFT JOIN {weather_table} w ON w.customer_city = d.customer_city AND weather_date = purchase_date
)"""


FACT = (
    f"{DELIVERED}, {COORDINATES}, {WEATHER}, {build_fact_sql('coordinates', 'weather')}"
)

PUBLISHED_FACT = """
SELECT order_id, customer_id, purchase_date, purchase_year, purchase_month, purchase_dow,
    purchase_hour, customer_city, customer_state, region, main_category,
    order_revenue::DOUBLE AS order_revenue, order_freight::DOUBLE AS order_freight,
    total_payment::DOUBLE AS total_payment, items_count, ticket_medio, installments, payment_type,
    review_score, is_weekend, is_rainy, is_late, season, period_of_day, temp_mean_c, temp_max_c,
    temp_min_c, rain_mm, wind_kmh, weather_desc, weather_category, temp_band, heat_index,
    delivery_delay_days, lat, lon
FROM fact"""

SUMMARY = f"""
SELECT count(*) AS total_orders, coalesce({REVENUE}, 0) AS total_revenue_brl,
    round_even(avg(ticket_medio) * 100, 0) / 100 AS avg_ticket_brl,
    round_even(avg(is_rainy::INT) * 1000, 0) / 10 AS rainy_orders_pct,
    count(temp_mean_c) AS cities_with_weather,
    min(purchase_date)::VARCHAR AS date_range_start, max(purchase_date)::VARCHAR AS date_range_end
FROM fact"""

CALENDAR = """calendar AS (
    SELECT day::DATE AS date, year(day) AS year, month(day) AS month, monthname(day) AS month_name,
        quarter(day) AS quarter, week(day) AS week, dayname(day) AS day_of_week,
        isodow(day) >= 6 AS is_weekend,
        ['Verão', 'Outono', 'Inverno', 'Primavera', 'Verão'][month(day) // 3 + 1] AS season,
        strftime(day, '%Y-%m') AS year_month
    FROM generate_series(DATE '2016-01-01', DATE '2018-12-31', INTERVAL 1 DAY) days(day)
)"""

WEATHER_DIMENSION = """weather_kinds AS (
    SELECT weather_category, weather_category LIKE 'Chuva%' AS is_precipitation,
        comfort::BIGINT AS comfort_score, online_shopping_tendency
    FROM (VALUES ('Céu limpo', 5, 'Neutra'), ('Agradável', 4, 'Neutra'), ('Chuva leve', 3, 'Alta'),
        ('Chuva intensa', 2, 'Alta'), ('Quente', 3, 'Neutra'), ('Calor extremo', 2, 'Alta'),
        ('Frio', 3, 'Alta')) kinds(weather_category, comfort, online_shopping_tendency)
)"""

CATEGORY_GROUP = """CASE WHEN main_category IS NULL THEN NULL
    WHEN lower(main_category) ~ '.*(electronics|computer|tablet|telephony).*' THEN 'Eletrônicos'
    WHEN lower(main_category) ~ '.*(furniture|home|bed|bath|kitchen).*' THEN 'Casa e Decoração'
    WHEN lower(main_category) ~ '.*(fashion|shoes|watches|sport).*' THEN 'Moda e Esporte'
    WHEN lower(main_category) ~ '.*(health|beauty|perfumery|baby).*' THEN 'Saúde e Beleza'
    WHEN lower(main_category) ~ '.*(food|drinks|market).*' THEN 'Alimentos'
    WHEN lower(main_category) ~ '.*(auto|construction|tools).*' THEN 'Auto e Ferramentas'
    WHEN lower(main_category) ~ '.*(books|music|dvds|art).*' THEN 'Livros e Cultura'
    ELSE 'Outros' END"""

GEOCODES = """geocode_bodies AS (
    SELECT DISTINCT response_id, customer_city,
        CASE WHEN json_valid(response_body) THEN response_body END AS body
    FROM geocode_responses
), geocodes AS (
    SELECT response_id, customer_city,
        CASE WHEN found THEN (body ->> '$[0].lat')::DOUBLE END AS lat,
        CASE WHEN found THEN (body ->> '$[0].lon')::DOUBLE END AS lon
    FROM (
        SELECT *, json_type(body, '$[0].lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND json_type(body, '$[0].lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AS found
        FROM geocode_bodies)
)"""

WEATHER_RESPONSES = """answers AS (
    SELECT DISTINCT response_id, endpoint, customer_city, requested_for, fetched_at,
        CASE WHEN json_valid(response_body) THEN response_body END AS body
    FROM weather_responses WHERE http_status = 200
)"""

DECODED_DAYS = rf"""{WEATHER_RESPONSES}, day_texts AS (
    SELECT response_id, customer_city,
        generate_subscripts(body ->> '$.daily.time[*]', 1) - 1 AS position,
        unnest(body ->> '$.daily.time[*]') AS day,
        unnest(body ->> '$.daily.temperature_2m_max[*]') AS high,
        unnest(body ->> '$.daily.temperature_2m_min[*]') AS low,
        unnest(body ->> '$.daily.temperature_2m_mean[*]') AS mean,
        unnest(body ->> '$.daily.precipitation_sum[*]') AS rain,
        unnest(body ->> '$.daily.windspeed_10m_max[*]') AS wind,
        unnest(body ->> '$.daily.weathercode[*]') AS code
    FROM answers WHERE endpoint = 'daily'
), decoded_days AS (
    SELECT response_id, position::INT AS position, customer_city,
        TRY_CAST(day AS DATE) AS weather_date, TRY_CAST(high AS DOUBLE) AS temp_max_c,
        TRY_CAST(low AS DOUBLE) AS temp_min_c, TRY_CAST(mean AS DOUBLE) AS temp_mean_c,
        TRY_CAST(rain AS DOUBLE) AS rain_mm, TRY_CAST(wind AS DOUBLE) AS wind_kmh,
        CASE WHEN TRY_CAST(code AS INT) = TRY_CAST(code AS DOUBLE) THEN TRY_CAST(code AS INT)
            END AS wmo_code,
        'open_meteo' AS source
    FROM day_texts WHERE day ~ '\d{{4}}-\d\d-\d\d' AND TRY_CAST(day AS DATE) IS NOT NULL
)"""

FETCHED_WEATHER = f"""{DECODED_DAYS}, first_days AS (
    SELECT * EXCLUDE (position, source) FROM decoded_days
    QUALIFY response_id = min(response_id) OVER (PARTITION BY customer_city)
        AND position = min(position) OVER (PARTITION BY response_id, weather_date)
), fetched_weather AS ({label_days("first_days")}
)"""

# Requires the ``delivered`` and ``coordinates`` CTEs.
REFRESHED_COORDINATES = f"""{GEOCODES}, refreshed_coordinates AS (
    SELECT *, false AS is_new FROM coordinates
    UNION ALL
    SELECT customer_city, lat, lon, true FROM geocodes
    SEMI JOIN delivered USING (customer_city) ANTI JOIN coordinates USING (customer_city)
    QUALIFY response_id = min(response_id) OVER (PARTITION BY customer_city)
)"""


def build_refreshed_weather_sql(coordinates_table: str) -> str:
    """Build the ``refreshed_weather`` CTE from ``delivered``, ``weather`` and the given table."""
    return f"""{FETCHED_WEATHER}, refreshed_weather AS (
    SELECT *, 'open_meteo' AS source, false AS is_new FROM weather
    UNION ALL
    SELECT * EXCLUDE (response_id), 'open_meteo', true FROM fetched_weather
    SEMI JOIN delivered USING (customer_city) ANTI JOIN weather USING (customer_city)
    WHERE customer_city IN (SELECT customer_city FROM {coordinates_table} WHERE lat IS NOT NULL)
)"""


OBSERVATIONS = f"""{WEATHER_RESPONSES}, observations AS (
    SELECT response_id, endpoint, customer_city, requested_for, fetched_at,
        TRY_CAST(reading ->> '$.main.temp' AS DOUBLE) AS temp_c,
        TRY_CAST(reading ->> '$.main.humidity' AS DOUBLE) AS humidity,
        TRY_CAST(coalesce(reading ->> '$.rain."1h"', '0') AS DOUBLE) AS rain_mm,
        round_even(TRY_CAST(reading ->> '$.wind.speed' AS DOUBLE) * 36, 0) / 10 AS wind_kmh,
        reading ->> '$.weather[0].main' AS weather_main,
        reading ->> '$.weather[0].description' AS weather_desc,
        'openweather_' || endpoint AS source
    FROM (
        SELECT *, json_extract(body, '$.list[0]') AS reading FROM answers
        WHERE endpoint = 'history' AND json_array_length(body, '$.list') > 0
        UNION ALL
        SELECT *, body FROM answers WHERE endpoint = 'current' AND len(json_keys(body)) > 0)
)"""
