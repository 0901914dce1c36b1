"""Synthetic data for a small retail chain, with rule-based labels for evaluating model accuracy on held-out rows.

Each table ends with a few edge cases: nulls, duplicates, empty strings and incorrect labels. All data, including the
reviews and searches, is made up for the tests.
"""

import math
import random
from datetime import date, datetime, timedelta

OLD, NEW = date(2025, 6, 1), date(2026, 10, 1)
EARLIER = datetime(2026, 11, 10)
LATER = datetime(2026, 11, 24)

# The allergen or animal source of each ingredient. Those mapped to None only sound like an allergen.
INGREDIENT_SOURCES = {
    "whey": "milk",
    "whole milk": "milk",
    "albumen": "egg",
    "groundnuts": "peanuts",
    "miso": "soy",
    "marzipan": "tree_nuts",
    "semolina": "wheat",
    "gelatin": "meat",
    "coconut milk": None,
    "nutmeg": None,
    "buckwheat": None,
}
DIET_EXCLUSIONS = {
    "dairy_free": {"milk"},
    "gluten_free": {"wheat"},
    "vegan": {"milk", "egg", "meat"},
    "vegetarian": {"meat"},
}
SPANISH_TRANSLATIONS = {
    "loaf": "pan",
    "cheese": "queso",
    "soup": "sopa",
    "cake": "tarta",
    "rice": "arroz",
    "juice": "zumo",
}
PRODUCT_KINDS = list(SPANISH_TRANSLATIONS)
BRANDS = ["alder", "birch", "cedar", "dogwood", "elm"]
COMPLAINT_TEMPLATES = {
    "out_of_stock": "the {} was sold out again",
    "price": "the {} costs far too much",
    "wait_time": "queued for ages to pay for the {}",
    "quality": "the {} had gone off",
    "staff": "a clerk shrugged when I asked about the {}",
    "none": "the {} was lovely",
}


def _generate_embedding(group: int, rng: random.Random) -> list[float]:
    """Generate an embedding so close to the group's centroid that only the brand distinguishes its products."""
    centroid_rng = random.Random(group)
    return [centroid_rng.gauss(0, 1) + rng.gauss(0, 0.01) for _ in range(16)]


def _generate_product(n: int, rng: random.Random) -> dict:
    group = n // len(BRANDS)
    brand = BRANDS[n % len(BRANDS)]
    kind = PRODUCT_KINDS[group % len(PRODUCT_KINDS)]
    price_cents = rng.randrange(100, 900)
    shelf_level = rng.randint(1, 4)
    ingredients = rng.sample(list(INGREDIENT_SOURCES), 3)
    sources = {INGREDIENT_SOURCES[ingredient] for ingredient in ingredients} - {None}
    nut_badges = ["contains_nuts"] if sources & {"peanuts", "tree_nuts"} else []
    return dict(
        sku=f"P{n:03d}",
        listed_on=NEW if n % 7 == 0 else OLD,
        name=f"{brand} {kind}",
        brand=brand,
        kind=kind,
        category=kind,
        department=["bakery", "dairy"][n % 2],
        price_cents=price_cents,
        shelf_level=shelf_level,
        organic=rng.random() < 0.5,
        weekly_units=len(kind) * shelf_level * 1000 / price_cents,
        ingredients=", ".join(ingredients),
        allergens=sorted(sources - {"meat"}),
        badges=nut_badges
        + [
            badge
            for badge, excluded in DIET_EXCLUSIONS.items()
            if not sources & excluded
        ],
        tag_en=f"{kind.title()} {shelf_level} kg now ${price_cents / 100:.2f}",
        tag_es=f"{SPANISH_TRANSLATIONS[kind].title()} {shelf_level} kg ahora {price_cents // 100},{price_cents % 100:02d} $",
        es_keywords=SPANISH_TRANSLATIONS[kind],
        embedding=_generate_embedding(group, rng),
    )


def _generate_edge_case_products() -> list[dict]:
    rows = [
        dict(),
        dict(ingredients="", tag_en="", embedding=[0.0] * 16, weekly_units=math.nan),
        dict(ingredients="крупа,,", allergens=[None], badges=None, embedding=[1.0]),
        dict(
            ingredients="WHEY",
            allergens=["soy", "soy"],
            badges=[],
            tag_en="Soup 1 kg",
            tag_es="Pan 2 kg",
        ),
    ]
    return [
        row | dict(sku=f"X{n}-{listed_on}", listed_on=listed_on)
        for n, row in enumerate(rows)
        for listed_on in (OLD, NEW)
    ]


def _generate_shopper_texts(products: list[dict], rng: random.Random) -> list[dict]:
    texts = []
    for written_at in [EARLIER] * 150 + [LATER] * 60:
        issue = rng.choice(list(COMPLAINT_TEMPLATES))
        n = rng.randrange(len(products))
        common_fields = dict(
            written_at=written_at,
            store_id=rng.choice(["S1", "S2", None]),
            sku=products[n]["sku"],
        )
        body = COMPLAINT_TEMPLATES[issue].format(products[n]["name"])
        texts.append(
            common_fields
            | dict(
                body=rng.choice([body, body.upper()]),
                issue=issue,
                problem=issue == "quality",
            )
        )
        search = dict(
            kind="search",
            body=products[n]["name"],
            embedding=_generate_embedding(n // len(BRANDS), rng),
        )
        texts.append(common_fields | search)
    edge_cases = [
        dict(),
        dict(body=""),
        dict(body="🙂 " * 3000, issue="unheard of"),
        dict(body="the rice was lovely", issue="price", problem=True),
        dict(kind="search", embedding=[1.0] * 16),
        dict(kind="search", body="elm", embedding=[]),
    ]
    return texts + [
        row | dict(written_at=written_at)
        for row in edge_cases
        for written_at in (EARLIER, LATER)
    ]


def _generate_shelf_days(rng: random.Random) -> list[dict]:
    """Generate daily sales with weekend and promotion uplift. The forecast ignores both and is far too low for dairy."""
    rows = []
    for n in range(16):
        for day in (
            date(2026, 11, 30) - timedelta(days=days_ago) for days_ago in range(98)
        ):
            base_demand = 20 + 5 * n
            on_promo = rng.random() < 0.2
            demand = (
                base_demand
                * (1.4 if day.weekday() >= 5 else 1)
                * (1.8 if on_promo else 1)
            )
            on_hand = round(base_demand * rng.uniform(0.4, 2.5))
            rows.append(
                dict(
                    sku=f"P{n:03d}",
                    sale_date=day,
                    units=round(demand * rng.uniform(0.9, 1.1)),
                    price_cents=rng.choice([200] * 9 + [None]),
                    on_promo=on_promo,
                    on_hand=on_hand,
                    forecast_units=base_demand / (2 if n % 2 else 1),
                    stockout=on_hand < demand,
                )
            )
    edge_cases = [
        dict(sku="UNKNOWN", on_hand=-3, forecast_units=5.0, stockout=True),
        dict(sku="P100", units=0, on_hand=4, forecast_units=math.inf, stockout=False),
        dict(sku="P101", units=-1),
    ]
    return rows + rows[:30] + edge_cases


def generate_synthetic_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    products = [_generate_product(n, rng) for n in range(240)]
    return {
        "products": products + _generate_edge_case_products(),
        "shopper_texts": _generate_shopper_texts(products, rng),
        "shelf_days": _generate_shelf_days(rng),
    }
