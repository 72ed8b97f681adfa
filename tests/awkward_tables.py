"""Generate a small export dominated by edge cases.

All data is synthetic, including the malformed JSON and CSV lines. Values are sampled from small
pools so that ties, duplicates and nulls occur in every combination. The data is skewed: product 1
accounts for about a third of the price feed, product details and product history.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from pricetrail.sources import schemas
from pricetrail.sources.exports import TABLE_SCHEMAS
from pricetrail.sources.schemas import BIGINT, DATE, INT, STRING, TIME, record

_ID_NAME_STRUCT = record(id=BIGINT, name=STRING)

SCHEMAS = {
    **TABLE_SCHEMAS,
    "price_feed": schemas.PRICE_FEED,
    "stored_prices": record(
        product_id=BIGINT,
        dt=DATE,
        hour=INT,
        price=BIGINT,
        list_price=BIGINT,
        quantity_sold=INT,
        inventory_status=STRING,
        crawled_at=TIME,
        page=INT,
    ),
    "product_details": record(
        fetch_id=BIGINT,
        product_id=BIGINT,
        fetched_at=TIME,
        price=BIGINT,
        list_price=BIGINT,
        brand=_ID_NAME_STRUCT,
        current_seller=_ID_NAME_STRUCT,
        categories=_ID_NAME_STRUCT,
        breadcrumbs=ArrayType(record(category_id=BIGINT, name=STRING)),
        specifications=ArrayType(
            record(name=STRING, attributes=ArrayType(record(code=STRING, value=STRING)))
        ),
        benefits=ArrayType(record(text=STRING)),
        warranty_info=ArrayType(record(name=STRING, value=STRING)),
    ),
    "seller_csv_lines": record(line_id=BIGINT, file_name=STRING, line=STRING),
}

CATEGORIES = {"tea-sets": 11, "teapots": 12, "Bags": 13, "007": 7}
PRODUCTS = [None, *range(1, 12), 5_000_000_001]
PRICES = [None, -1, 0, 0, 10, 100, 100, 100, 101, 150, 500, 3_000_000_001]
STATUSES = [None, "", "available", "available", "Available ", "out_of_stock"]
TEXTS = [None, "", "Ấm", " ấm ", "Ấm", "two\nlines", "\U0001fad6 pot", "ｚ", "a-b--c"]
SPECIFICATIONS = (
    "|+12|-0| 250 |.5|5.|.|1e3|1e999|1d|NaN|1,5|２４|9223372036854775808|12\n|TRUE|yes"
    "|2024-02-29|2025-02-29|2025-1-01"
).split("|")
BROKEN_JSON = [
    "",
    "null",
    "[]",
    "<html>",
    '{"id": 1',
    '{"id": 1} x',
    '{"id": 1},{"id": 2}',
    "{'id': 1}",
    '[{"id": 1}]',
]
CSV_HEADER = "seller_id,seller_name,postal_code,joined_on,commission_rate,is_official"


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the tables as a Parquet export. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


class EdgeCaseDataGenerator(random.Random):
    """Generate all test tables from a single random seed."""

    def tables(self) -> dict[str, list[dict]]:
        return {name: list(getattr(self, name)()) for name in SCHEMAS}

    def pick(self, *values):
        return self.choice(values)

    def some(self, factory):
        """Return None or a list of up to three items, each None or generated by `factory`."""
        return self.pick(
            None,
            [self.pick(None, factory(), factory()) for _ in range(self.randrange(4))],
        )

    def time_near(self, start: datetime, days: int) -> datetime:
        micros = self.pick(0, 0, 250_000, 999_999)
        return start + timedelta(
            hours=6 * self.randrange(4 * days), microseconds=micros
        )

    def attributes(self, product_id: int | None) -> dict:
        defaults = {
            "sku": f"sku-{product_id}",
            "name": f"Product {product_id}",
            "url_key": f"product-{product_id}",
            "brand_id": product_id and product_id % 3,
            "brand_name": TEXTS[(product_id or 0) % 5],
            "seller_id": product_id and product_id % 2,
            "category_id": 11,
            "is_authentic": True,
            "thumbnail_url": f"picture-{product_id}",
        }
        edge_cases = {
            "sku": self.pick(None, "", "ab", "picture-3", f"sku-{self.randrange(60)}"),
            "thumbnail_url": self.pick(None, "", f"picture-{self.randrange(60)}"),
            "is_authentic": False,
            **{
                n: self.pick(None, 0, 12, 99)
                for n in ("brand_id", "seller_id", "category_id")
            },
            **{
                n: self.choice(TEXTS)
                for n in ("name", "url_key", "brand_name", "seller_name")
            },
        }
        overrides = {
            name: value for name, value in edge_cases.items() if self.random() < 0.04
        }
        return {"product_id": product_id, **defaults, **overrides}

    def crawl_categories(self):
        for name, category_id in [*CATEGORIES.items(), ("never-crawled", 14)]:
            yield {"category": name, "category_id": category_id}

    def silver_listings(self):
        days = ["2019-12-31", "2025-11-20", "2025-12-20", "2025-12-31"]
        days += [f"2026-01-{day:02}" for day in (2, 3, 4, 5, 7, 8, 11)]
        for day in days:
            for hour in self.sample(["00", "06", "12"], self.pick(1, 1, 2)):
                next_day = date.fromisoformat(day) + timedelta(days=1)
                timestamps = [f"{day}T05:00:06+00:00"] * 6 + [
                    f"{day}T11:00:00+07:00"
                ] * 2
                timestamps += [f"{day}T17:00:00+00:00", f"{next_day}T05:00:06+00:00"]
                timestamps += [None] * self.pick(0, 0, 1, 50)
                for category in self.sample(list(CATEGORIES), 3):
                    product_ids = (
                        [None] if day == "2026-01-05" else self.sample(PRODUCTS, 6)
                    )
                    for product_id in product_ids:
                        partition = {"dt": day, "hour": hour, "category": category}
                        yield {
                            **self.listing(product_id),
                            **partition,
                            "crawled_at": self.choice(timestamps),
                        }

    def listing(self, product_id: int | None) -> dict:
        return {
            **self.attributes(product_id),
            "primary_category_name": self.choice(TEXTS),
            "price": self.choice(PRICES),
            "list_price": self.pick(0, 100, 200, 800, 2**62),
            "discount": self.pick(None, 0, 5),
            "discount_rate": self.pick(None, 0, 19, 20, 50),
            "rating_average": self.pick(None, 4.5, 4.5, 4.5, 3.0),
            "review_count": self.pick(None, 0, 7, 7, 7),
            "quantity_sold": self.pick(None, 0, 5, 5, 9, 40),
            "inventory_status": self.choice(STATUSES),
            "badge_count": self.randrange(3),
            "page": self.pick(None, 1, 1, 1, 2),
        }

    def product_history(self):
        for index, product_id in enumerate([None, None, *PRODUCTS[:-2], 77]):
            max_versions = 9 if product_id == 1 else self.pick(1, 1, 2, 3)
            starts = sorted(
                {self.time_near(datetime(2025, 12, 30), 3) for _ in range(max_versions)}
            )
            for start, next_start in zip(starts, [*starts[1:], None]):
                yield {
                    **self.attributes(product_id),
                    "scd_id": f"{self.getrandbits(32):08x}{index}",
                    "category_name": self.choice(TEXTS),
                    "updated_at": start,
                    "valid_from": start,
                    "valid_to": self.pick(
                        *[next_start] * 5, None, start, start + timedelta(days=1)
                    ),
                }

    def spot_check(self, first_day: int) -> dict:
        day = date(2026, 1, first_day + self.randrange(6))
        crawled_at = self.time_near(datetime.combine(day, datetime.min.time()), 1)
        return {
            "product_id": self.pick(None, 1, 1, 1, *range(2, 7)),
            "dt": day,
            "hour": self.pick(0, 12),
            "price": self.choice(PRICES),
            "list_price": self.choice(PRICES),
            "quantity_sold": self.pick(None, 3),
            "inventory_status": self.choice(STATUSES),
            "crawled_at": self.pick(None, *[crawled_at] * 6),
        }

    def stored_prices(self):
        for _ in range(60):
            yield from [
                {**self.spot_check(13), "page": self.pick(None, 1, 2)}
            ] * self.pick(1, 1, 2)

    def price_feed(self):
        for update_id in self.sample(range(1000), 120):
            update = {
                **self.spot_check(15),
                "update_id": update_id,
                "is_flash_deal": self.pick(None, True, False),
                "received_at": self.time_near(datetime(2026, 1, 18), 4),
            }
            yield from [update] * self.pick(1, 1, 3)

    def product_details(self):
        def make_id_name_struct():
            return self.pick(
                None, {"id": self.pick(None, 4), "name": self.choice(TEXTS)}
            )

        def make_attribute():
            return {
                "code": self.choice(TEXTS),
                "value": self.pick(None, *SPECIFICATIONS),
            }

        for fetch_id in self.sample(range(1000), 300):
            yield {
                "fetch_id": fetch_id,
                "product_id": self.pick(1, 1, 1, 1, *range(2, 9), 88),
                "fetched_at": self.time_near(datetime(2025, 12, 20, 5, 0, 6), 20),
                "price": self.choice(PRICES),
                "list_price": self.choice(PRICES),
                "brand": make_id_name_struct(),
                "current_seller": make_id_name_struct(),
                "categories": make_id_name_struct(),
                "breadcrumbs": self.some(lambda: {"name": self.choice(TEXTS)}),
                "specifications": self.some(
                    lambda: {"attributes": self.some(make_attribute)}
                ),
                "benefits": self.some(lambda: {"text": self.choice(TEXTS)}),
                "warranty_info": self.some(lambda: {"value": self.choice(TEXTS)}),
            }

    def raw_listing(self) -> dict:
        def make_badge():
            return {
                "code": self.pick(None, "authentic_brand", "Authentic_Brand", "gift")
            }

        tracking = {
            "is_authentic": self.pick(None, 0, 1, 2),
            "seller_type": self.choice(TEXTS),
            "primary_category_name": self.choice(TEXTS),
            "is_flash_deal": self.pick(None, True, False, "true", 1),
        }
        fields = {
            "id": self.pick(None, 1, 2, 3),
            "sku": self.pick(None, "a"),
            "name": self.choice(TEXTS),
            "url_key": self.choice(TEXTS),
            "price": self.choice(PRICES),
            "list_price": self.pick(None, 0, 200),
            "original_price": self.pick(None, 300),
            "rating_average": self.pick(None, 4, 4.5),
            "quantity_sold": self.pick(None, {}, {"value": 5}),
            "badges_new": self.some(make_badge),
            "visible_impression_info": self.pick(
                None, {}, *[{"amplitude": tracking}] * 4
            ),
            "primary_category_path": self.pick(
                None, 12, "1/22", "1/", "33", "1/2x", "1" * 19
            ),
            "Price": self.pick([1], {"a": 1}, "1", False),
        }
        type_mismatches = {
            "id": self.pick("1", 1.0, 2**63),
            "name": self.pick(5, {"a": 1}, True),
            "price": self.pick("100", 100.0, [1]),
            "review_count": 2**31,
            "rating_average": "NaN",
            "quantity_sold": self.pick(5, "", {"text": 5}),
            "badges_new": self.pick({}, ["x"], [{"code": 5}]),
        }
        return {
            **{name: value for name, value in fields.items() if self.random() < 0.85},
            **{
                name: value
                for name, value in type_mismatches.items()
                if self.random() < 0.04
            },
        }

    def bronze_lines(self):
        runs = ["2026-01-11/hour=00", "2026-01-11/hour=12"]
        runs += ["2026-01-12/hour=12", "2026-01-12/hour=06"]
        for line_id in range(400):
            run = self.choice(runs)
            category = self.pick(*CATEGORIES, "12345")
            metadata = {
                "_category_id": CATEGORIES.get(category),
                "_page": self.pick(None, 1, 1, 2),
                "_crawled_at": self.pick(None, f"{run[:10]}T05:00:06+00:00"),
            }
            line = json.dumps(
                {**self.raw_listing(), **metadata}, ensure_ascii=self.random() < 0.5
            )
            if self.random() < 0.1 or (
                category == "Bags" and run.startswith("2026-01-11")
            ):
                line = self.choice(BROKEN_JSON)
            path = f"bronze/dt={run}/category={category}/listings.jsonl.gz"
            yield {"line_id": line_id, "file_path": path, "line": line}

    def listing_pages(self):
        times = ["05:00:04+00:00", "12:00:04+07:00", "12:41:00+07:00", "17:00:00+00:00"]
        tokens = [
            "teapots",
            " teapots ",
            "tea-sets",
            "007",
            " 42",
            "bags",
            "",
            "1" * 19,
        ]
        for response_id in self.sample(range(1000), 200):
            invalid_items = [None, 5, "text", '{"id": 9}', "{x}", [1], {}]
            listings = [
                self.pick(*[self.raw_listing()] * 9, self.choice(invalid_items))
                for _ in range(2)
            ]
            valid_json = json.dumps({"data": listings}, indent=self.pick(None, 1))
            empty_json = self.pick(
                "{}", '{"data": []}', '{"data": null}', '{"data": {"id": 1}}'
            )
            yield {
                "response_id": response_id,
                "crawled_at": f"2026-01-15T{self.choice(times)}",
                "category_token": self.choice(tokens),
                "page": self.pick(0, 1, 1, 2, 2, 3, 5, 2**31 - 1),
                "http_status": self.pick(None, 503, *[200] * 8),
                "payload": self.pick(
                    None,
                    empty_json,
                    self.choice(BROKEN_JSON),
                    valid_json + "x",
                    *[valid_json] * 8,
                ),
            }

    def seller_csv_lines(self):
        yield {"line_id": 0, "file_name": "a.csv", "line": CSV_HEADER}
        yield {"line_id": 1, "file_name": "b.csv", "line": CSV_HEADER}
        for line_id in range(2, 150):
            fields = [
                self.pick("1", "2", "007", '"3"', "", "1.5", " 4"),
                self.pick(
                    "Shop ",
                    '"Tea, Ltd"',
                    '"The ""Pot"""',
                    '""',
                    "",
                    "back\\slash",
                    "#1",
                ),
                self.pick("00120", "70000", ""),
                self.pick("2024-02-29", "2020-01-01", "", "2025-02-29"),
                self.pick("0.05", "1", "1e-2", "", "5%"),
                self.pick("true", "FALSE", "True", "", "yes"),
                "extra",
            ]
            line = ",".join(fields[: self.pick(0, 5, 7, *[6] * 12)])
            yield {
                "line_id": line_id,
                "file_name": self.pick("a.csv", "b.csv"),
                "line": line,
            }

    def sale_calendar(self):
        sale_periods = [(-400, 2), (2, 1), (2, 1), (3, 4), (4, 0), (9, 30), (90, 0)]
        for sale_id, (start_offset, duration) in enumerate(sale_periods):
            first_day = date(2026, 1, 1) + timedelta(days=start_offset)
            yield {
                "sale_id": sale_id,
                "sale_name": self.pick(None, "Sale"),
                "first_day": first_day,
                "last_day": first_day + timedelta(days=duration),
                "announced_on": first_day - timedelta(days=self.pick(2, 30)),
            }
