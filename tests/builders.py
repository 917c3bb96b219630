"""Small hand-built inputs for the tests (invented values, not real data)."""

import datetime

from shiplens import schemas
from shiplens.sources.tables import network_from_frames


def processed_rows(spark, rows):
    """Processed orders from dicts; missing columns are null."""
    names = [f.name for f in schemas.PROCESSED_ORDERS.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schemas.PROCESSED_ORDERS)


def order_line(row_id, **kw):
    base = dict(
        row_id=row_id,
        order_id=f"SO-{row_id}",
        order_date=datetime.date(2023, 1, 1),
        ship_date=datetime.date(2023, 1, 3),
        ship_mode="Standard Class",
        customer_id=1,
        country_region="Testland",
        city="Testville",
        state_province="Alpha",
        postal_code="00001",
        region="North",
        division="Chocolate",
        product_id="P1",
        product_name="Bar",
        sales=10.0,
        units=2,
        gross_profit=4.0,
        cost=6.0,
        ingested_at=datetime.datetime(2023, 1, 2, 0, 0, 0),
    )
    base.update(kw)
    return base


def order_lines(spark, rows):
    names = [f.name for f in schemas.ORDER_LINES.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.ORDER_LINES)


def small_network(spark, strict=True, extra_destinations=(), extra_factories=()):
    destinations = spark.createDataFrame(
        [("Alpha", "Testland", "North", 40.0, -100.0), ("Beta", "Testland", "South", 30.0, -90.0),
         ("Gamma", "Testland", "North", None, None)] + list(extra_destinations),
        schemas.DESTINATIONS,
    )
    factories = spark.createDataFrame(
        [("Plant \"A\"", 40.0, -100.0), ("Bob's, Inc.", 35.0, -95.0)] + list(extra_factories), schemas.FACTORIES
    )
    products = spark.createDataFrame(
        [("P1", "Bar", "Chocolate", "Plant \"A\"", 2.0, 1.0), ("P2", "Gum", "Gum", "Bob's, Inc.", 1.0, 0.5)],
        schemas.PRODUCTS,
    )
    ship_modes = spark.createDataFrame(
        [("Same Day", 0.5, 2000.0), ("Standard Class", 3.0, 500.0)], schemas.SHIP_MODES
    )
    return network_from_frames(destinations, factories, products, ship_modes, strict=strict)
