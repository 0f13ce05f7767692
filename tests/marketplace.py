"""A small synthetic marketplace dataset: CSV source files and landed API responses."""

import json
from datetime import datetime
from pathlib import Path

from tests.builders import write_table

SOURCE_FILES = {
    "shop_orders": """order_id,customer_id,order_status,order_purchase_timestamp,\
order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2018-01-06 23:30:00,2018-01-21 00:00:00,2018-01-20 00:00:00
o2,c2,delivered,2018-01-07 09:00:00,2018-01-19 18:00:00,2018-01-20 00:00:00
o3,c3,delivered,2018-01-06 12:00:00,,2018-01-20 00:00:00
o4,c4,delivered,2018-01-06 12:00:00,,
o5,c5,delivered,2018-01-07 12:00:00,,
o6,c9,delivered,NA,,
o7,c1,canceled,2019-01-01 00:00:00,,
""",
    "shop_customers": """customer_state,customer_id,customer_city
SP,c1,são brás
BA,c2,"barra; a ""velha"", sul"
RS,c3,lugar nenhum
AM,c4,sem clima
AM,c5,sem resposta
""",
    "order_items": """order_id,order_item_id,product_id,price,freight_value
o1,1,p1,10.10,1.00
o1,2,p2,30.20,2.00
o2,1,p9,5.00,
""",
    "products": "product_id,product_category_name\np1,brinquedos\np2,carros\n",
    "category_translations": """product_category_name,product_category_name_english
brinquedos,toys
carros,auto
""",
    "order_payments": """order_id,payment_type,payment_installments,payment_value
o1,voucher,1,40.00
o1,boleto,3,3.30
""",
    "order_reviews": 'order_id,review_comment_message,review_score\no1,"bom,\nmas",4\no1,,5\n',
}
SAO_BRAS = "são brás"
BARRA = 'barra; a "velha", sul'
FETCHED_AT = datetime(2018, 2, 1)


def make_geocode_response(response_id: int, city: str, lat: float | None) -> tuple:
    candidates = [] if lat is None else [{"lat": lat, "lon": -40.5}]
    return response_id, city, FETCHED_AT, 200, json.dumps(candidates)


def make_daily_response(
    response_id: int, city: str, rain_by_day: dict, status: int = 200
) -> tuple:
    daily = {
        "time": list(rain_by_day),
        "precipitation_sum": list(rain_by_day.values()),
        "temperature_2m_mean": [31.5] * len(rain_by_day),
    }
    return (
        response_id,
        "daily",
        city,
        None,
        FETCHED_AT,
        status,
        json.dumps({"daily": daily}),
    )


def write_marketplace(data_dir: Path) -> str:
    """Write five cities' data: two with weather, a geocode miss, an HTTP 429 and no response."""
    data_dir.mkdir(exist_ok=True)
    for name, text in SOURCE_FILES.items():
        (data_dir / f"{name}.csv").write_text(text, encoding="utf-8")
    latitudes = {SAO_BRAS: -23.5, BARRA: -12.0, "lugar nenhum": None, "sem clima": -3.0}
    geocode_rows = [
        make_geocode_response(n, *city_lat)
        for n, city_lat in enumerate(latitudes.items())
    ]
    write_table(
        data_dir / "geocode_responses.parquet" / "1.parquet",
        "geocode_responses",
        geocode_rows,
    )
    rain_by_day = {"2018-01-06": 12.5, "2018-01-07": 0}
    weather_rows = [
        make_daily_response(1, SAO_BRAS, rain_by_day),
        make_daily_response(2, BARRA, rain_by_day),
        make_daily_response(3, "sem clima", rain_by_day, status=429),
        make_daily_response(4, "lugar nenhum", rain_by_day),
    ]
    write_table(
        data_dir / "weather_responses.parquet" / "1.parquet",
        "weather_responses",
        weather_rows,
    )
    return str(data_dir)
