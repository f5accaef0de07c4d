"""Generate small random tables with frequent nulls, ties, duplicates, gaps and malformed payloads.

All data is synthetic, including the corrupted responses and the log files.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from friperie.conditions.detail_pages import ENTRY_CLASS
from friperie.search.snapshots import SEARCH_HOST

TITLES = [
    None,
    "",
    " \t\n",
    "Robe longue ÉCRU",
    "robe  longue\nécru ",
    'Sac "seau", cuir \\ *~+%',
    "Robe e\u0301cru 👗",
    "#ligne\r\nsuivante\r",
]
CONDITIONS = [
    None,
    "",
    "État neuf",
    "TRÈS BON ÉTAT",
    "bon état",
    "bon état ",
    "Jamais servi",
    "usé",
]
AMOUNTS = [
    None,
    5,
    9.5,
    "18.0",
    " 12 ",
    "1e1",
    "+5",
    "5.",
    ".5",
    "-INF",
    "",
    "1,000",
    "5f",
    "NaN",
]
PRICES = [
    None,
    0.0,
    -1.0,
    2.5,
    10.0,
    20.0,
    20.0,
    55.55,
    90.0,
    120.0,
    math.inf,
    math.nan,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "<html>refusé</html>",
    '{"items": [{"id": 1}, {"id"',
    '{"items": [{"id": 1}]} trailing',
    '{"items": [{"id": 1}]}{"items": []}',
    "{'items': []}",
    '{"items": null}',
    '{"items": {"id": 1}}',
    '{"results": null, "hits": []}',
    '{"hits": 3}',
    '{"code": 7}',
    '[{"items": [{"id": 1}]}]',
    "null",
    "12",
]
TAXONOMY_PATHS = [
    ("Femme", 1, "Vêtements", 10, "Robes", "200.0", "Robe longue", 1500),
    ("Femme", 1, "Vêtements", 10, "Robes", "200", "Robe midi", 1501),
    ("Femme", 1, "Sacs", 12, "Cabas", "232.0", None, None),
    ("Homme", 2, "Sacs", 22, None, None, None, None),
    ("Femme", 1, "Vêtements", 10, "Anciennes robes", "200.0", "Robe de soirée", 1500),
    (None, 2, "Vêtements", None, "Robes", "300", None, 1501),
]
LEVEL_COLUMNS = (
    "universe universe_id parent_cat parent_cat_id "
    "category category_id sub_category sub_category_id"
).split()


class DirtyDataGenerator(random.Random):
    """Random test data generator with one method per input table."""

    def pick(self, *options):
        return self.choice(options)

    def some_id(self, max_offset: int) -> int | None:
        return None if self.random() < 0.1 else 2**53 + self.randint(1, max_offset)

    def some_time(self) -> datetime:
        # The base timestamp falls in the Europe/Paris daylight saving time gap.
        start = datetime(2025, 3, 30, 2, 30)
        days = self.pick(0, 1, 7, 8, 14, 35)
        minutes = self.randrange(0, 50, 7)
        return start + timedelta(
            days=-days, minutes=minutes, microseconds=self.pick(0, 999_999)
        )

    def with_gaps(self, fields: dict) -> dict:
        sampled = {
            name: value for name, value in fields.items() if self.random() > 0.08
        }
        return {
            name: None if self.random() < 0.08 else value
            for name, value in sampled.items()
        }

    def payload(self, body) -> str | None:
        if self.random() < 0.2:
            return self.choice(MALFORMED_PAYLOADS)
        return json.dumps(
            body, ensure_ascii=self.pick(True, False), indent=self.pick(None, 1)
        )

    def page_numbers(self, first_page: int) -> list[int]:
        numbers = range(first_page - 1, first_page + self.pick(1, 2, 3, 5, 21))
        return [
            number
            for number in numbers
            for _ in range(self.pick(0, 1, 1, 1, 1, 1, 1, 2))
        ]

    def shuffled(self, rows: list[dict]) -> list[dict]:
        return self.sample(rows, len(rows))

    def brands(self):
        return [
            dict(
                brand_id=1,
                brand_name="été & co",
                catalog_link="/ete-co/",
                shop_domain="a.example",
            ),
            dict(
                brand_id=2,
                brand_name="deux",
                catalog_link="/ete-/co",
                shop_domain="b.example",
            ),
            dict(brand_id=3, brand_name="trois", catalog_link="//"),
            dict(brand_id=9, brand_name="neuf"),
        ]

    def catalog_taxonomy(self):
        rows = [(30, None), (10, "Sac seau"), (None, "Divers"), (20, "Robe")]
        rows += [(30, "Jupe"), (50, "")]
        return [
            dict(category_id=category_id, category_name=name)
            for category_id, name in rows
        ]

    def catalog_item(self) -> dict:
        price = {
            "amount": self.choice(AMOUNTS),
            "currency_code": self.pick("EUR", "EUR", "GBP"),
        }
        return self.with_gaps(
            {
                "id": self.some_id(12),
                "title": self.choice(TITLES),
                "price": self.with_gaps(price),
                "view_count": self.choice(AMOUNTS),
                "status": self.choice(CONDITIONS),
                "user": self.pick(
                    {"id": self.some_id(5), "business": True}, {}, "", []
                ),
                "photo": {
                    "id": self.pick(7, "none"),
                    "width": self.pick(600, "600", True, [1]),
                },
            }
        )

    def catalog_pages(self):
        cats_args = [
            None,
            None,
            " ALL ",
            "all",
            "10, 20.7,x,,10",
            "+30.,-.5,1e1,40," + "9" * 20,
        ]
        pages = []
        for run_id, cats_arg in enumerate(cats_args * 2):
            feeds = {(self.randint(1, 4), self.pick(10, 20, 30, 40)) for _ in range(5)}
            for brand_id, category_id in feeds:
                for page_no in self.page_numbers(1):
                    items = [
                        self.catalog_item()
                        for _ in range(self.pick(0, 1, 2, 2, 3, 3, 4))
                    ]
                    page = dict(
                        run_id=run_id, brand_id=brand_id, category_id=category_id
                    )
                    page.update(page_no=page_no, fetched_at=self.some_time())
                    page["cats_arg"] = (
                        cats_arg if self.random() < 0.95 else self.choice(cats_args)
                    )
                    pages.append(page | {"payload": self.payload({"items": items})})
        return self.shuffled(pages)

    def catalog_listings(self):
        return [
            dict(
                brand_id=self.pick(1, 1, 2, 3),
                category_id=self.pick(10, 10, 20, 30, 40),
                collected_at=self.some_time(),
                id=self.some_id(self.pick(3, 12, 400)),
                title=self.choice(TITLES),
                price_amount=self.choice(PRICES),
                price_currency=self.pick("EUR", "EUR", "EUR", "EUR", "eur", "", None),
                service_fee_amount=self.pick(None, 0.0, 0.004),
                total_item_price_amount=self.choice(PRICES),
                is_visible=self.pick(None, True, False),
                favourite_count=self.pick(None, 0, 7),
                view_count=self.pick(None, 3),
                size_title=self.pick(None, "", "S", "m", "38"),
                status=self.choice(CONDITIONS),
                user_id=self.some_id(6),
                user_business=self.pick(None, True, False),
                photo_id=self.some_id(600),
                search_score=self.choice(PRICES),
            )
            for _ in range(900)
        ]

    def feed_state(self):
        feeds = [
            (brand_id, category_id)
            for brand_id in (1, 2, 7)
            for category_id in (10, 20, 40)
        ]
        return [
            dict(
                brand_id=brand_id,
                category_id=category_id,
                last_seen_item_id=self.some_id(14),
            )
            for brand_id, category_id in feeds
        ]

    def search_taxonomy(self):
        full_rows = [
            dict(zip(LEVEL_COLUMNS, path))
            for path in [*TAXONOMY_PATHS, TAXONOMY_PATHS[1]]
        ]
        return [
            *full_rows,
            dict(taxonomy="macro"),
            dict(taxonomy="macro", universe="Femme"),
        ]

    def search_item(self) -> dict:
        return self.with_gaps(
            {
                "id": self.some_id(30),
                "name": self.choice(TITLES),
                "link": f"/{self.randrange(9)}.html",
                "sold": self.pick(True, False),
                "price": self.pick({"cents": self.randrange(9_000)}, {}, "gratuit"),
                "seller": {"id": self.some_id(5)},
                "condition": {"label": self.choice(CONDITIONS)},
                "pictures": self.pick(
                    [], [7], ["/a.jpg"], ["/a.jpg", None, [1], "/b.jpg"]
                ),
                "réf. atelier": self.pick(1, 2.5, "x", [1], {}, False),
            }
        )

    def search_pages(self):
        filter_ids = [path[1::2] for path in TAXONOMY_PATHS] + [
            (None,) * 4,
            (3, 30, "999", 1999),
        ]
        pages = []
        for run_id in range(12):
            for ids in dict.fromkeys(self.sample(filter_ids, 5)):
                request = dict(
                    zip(LEVEL_COLUMNS[1::2], ids), run_id=run_id, brand_id=run_id % 6
                )
                count = self.pick(
                    None, "70", 70.5, -3, 0, 60, 61, 130, 130, 900, 901, 5_000
                )
                for page_no in self.page_numbers(0):
                    items = [self.search_item() for _ in range(self.randrange(4))]
                    body = {
                        "items": items,
                        "facets": {"fields": {"brand": [{"count": count}]}},
                    }
                    page = dict(page_no=page_no, fetched_at=self.some_time())
                    pages.append(
                        request | page | {"payload": self.payload(self.with_gaps(body))}
                    )
        return self.shuffled(pages)

    def file_kind(self) -> str:
        return (
            "progress" if self.random() < 0.005 else self.pick("dated", "dated", "full")
        )

    def search_snapshots(self):
        names = [path[::2] for path in TAXONOMY_PATHS] + [
            (None,) * 4,
            ("Femme", "Sacs", "Retirés", ""),
        ]
        return [
            dict(
                zip(LEVEL_COLUMNS[::2], self.choice(names)),
                brand_id=self.pick(1, 1, 1, 1, 2, 3, 4),
                file_kind=self.file_kind(),
                snapshot_date=date(2025, 3, self.pick(1, 8, 9, 22, 29)),
                id=self.some_id(self.pick(20, 400)),
                name=self.choice(TITLES),
                description=self.choice(CONDITIONS),
                link=self.pick(None, *(f"/{number}.html" for number in range(30))),
                price_cents=self.pick(None, -1, 0, 4_999, 5_000, 10_001, 100_000),
                sold=self.pick(None, True, False, False, False),
                likes=self.pick(None, -1, 0, 12),
                seller_id=self.some_id(9),
                country=self.pick(None, "", "fr", "FR"),
                model_name=self.pick(None, "", "Aurore"),
                direct_shipping=self.pick(None, True, False),
                created_at=self.pick(None, self.some_time(), self.some_time()),
            )
            for _ in range(700)
        ]

    def detail_page(self) -> str:
        labels = ["État", "&Eacute;tat", "<b>É</b>TAT", "E\u0301tat", "Teinte"]
        conditions = [
            "tr&#xE8;s bon",
            "jamais porté",
            "avec étiquette",
            "Correct",
            "abîmé",
        ]
        templates = [
            '<li class="{0}">{1}</li>',
            "<li id='x' class='wide {0} last'>{1}</li>",
            '<li class="{0}-hint">{1}</li>',
            '<!-- <li class="{0}">{1}</li> -->',
            '<script>"<li class="{0}">{1}</li>"</script>',
        ]
        texts = (
            f"{self.choice(labels)}&nbsp;:\n{self.choice(conditions)}" for _ in range(4)
        )
        return f"<ul>{''.join(self.choice(templates).format(ENTRY_CLASS, text) for text in texts)}</ul>"

    def detail_pages(self):
        fetches = sorted({(self.randrange(25), self.some_time()) for _ in range(60)})
        pages = [
            dict(url=f"{SEARCH_HOST}/{number}.html", fetched_at=fetched_at, html=html)
            for number, fetched_at in fetches
            for html in [self.pick(None, "", *(self.detail_page() for _ in range(3)))]
        ]
        return pages + pages[:10]

    def product(self) -> dict:
        def make_variant() -> dict:
            return {
                "id": self.some_id(25),
                "@id": self.pick("", "/articles/1"),
                "title": self.choice(TITLES),
                "price": self.pick(0, 1, 2, 1_005, 2_675),
                "state": self.choice(CONDITIONS),
                "type": self.pick("", "Robe", "robe"),
                "sub_category": self.pick("", "robe longue", "sac", "sac seau", "ROBE"),
                "collection": self.pick("", "Saison 1", "saison 1"),
                "photos": self.pick([], ["/a.jpg", "/b.jpg"], [None]),
            }

        variants = [self.with_gaps(make_variant()) for _ in range(self.randrange(4))]
        product = {
            "id": self.some_id(9),
            "title": "Robe",
            "slug": "robe",
            "choices": variants,
        }
        return self.with_gaps(product)

    def shop_pages(self):
        pages = []
        for run_id in range(14):
            for name in self.sample(
                ["ÉTÉ & CO", "été & co", "Deux", "deux ", "trois"], 3
            ):
                for page_no in self.page_numbers(0):
                    items = [
                        self.product() for _ in range(self.pick(0, 1, 2, 2, 2, 2, 3))
                    ]
                    total = self.pick(None, 40)
                    bodies = [
                        {"results": items, "total": total},
                        {"results": items, "hits": []},
                    ]
                    bodies += [
                        {"hits": items, "estimatedTotalHits": total},
                        items,
                        self.product(),
                    ]
                    page = dict(run_id=run_id, brand_name=name, page_no=page_no)
                    page["http_status"] = self.pick(None, 502, *[200] * 18)
                    pages.append(page | {"payload": self.payload(self.choice(bodies))})
        return self.shuffled(pages)

    def shop_history_pages(self):
        return [page | {"fetched_at": self.some_time()} for page in self.shop_pages()]

    def exchange_rates(self):
        return [
            dict(
                currency=self.pick("eur", "eur", "", "EUR", "PLN"),
                rate_date=self.some_time().date() + timedelta(days=self.pick(0, 1)),
                eur_per_unit=self.pick(1e308, *PRICES),
            )
            for _ in range(30)
        ]

    def article_prices(self):
        records = [
            dict(
                id=self.some_id(32),
                price_resale=self.pick(None, 0, 1_001, 1_002),
                price_origin=self.pick(None, 0, 9_000, 9_000),
                price_offer=self.pick(None, 501, 504),
                state=self.pick(None, "A", "B"),
            )
            for _ in range(45)
        ]
        return records + records[:8]

    def log_text(self) -> str:
        mobile_agents = ["x (Linux; Android)", "X (iPad; Mac OS X)"]
        user_agent = self.pick("", *mobile_agents, "Macintosh", "LINUX", "bot")
        req_headers = self.pick(
            {}, {"User-Agent": user_agent}, {"a": "b", "user-agent": user_agent}
        )
        hosts = ["a.example:80", " http://B.example:1\r", "# c:1", "u@d:1"]
        hosts += ["e:1:2", "", "x://y://z"]
        host_lines = self.sample(hosts, 4) + [
            f"n{self.randrange(900)}:80" for _ in range(40)
        ]
        body = self.pick(
            "", "STATUS: 1\n\nURL: x", "é👗" * 2_500, *["\n".join(host_lines)] * 3
        )
        feed_params = (
            f"catalog_ids={self.pick(10, 20, '')}&brand_ids={self.pick(1, 2, 7, '1,2')}"
        )
        url = self.pick(
            "/a", *(f"/a?per_page=96&page={page}&{feed_params}" for page in (1, 2, 3))
        )
        resp_headers = self.pick(
            {}, *({"Retry-After": delay} for delay in ("100", "900", "demain"))
        )
        request = f"URL: {url}\nMETHOD: GET\nREQ_HEADERS: {req_headers}"
        log_header = f"{request}\nRESP_HEADERS: {resp_headers}\nSTATUS: 200"
        text = f"{self.pick('', 'note')}\n{log_header}\n\n{body}"
        return text[: self.randrange(120)] if self.random() < 0.25 else text

    def response_logs(self):
        def make_log_path() -> str:
            folder = self.pick("", "a/", "a/b_1/")
            prefix = self.pick("", "api_x_500", "host_list")
            status = self.pick(200, 399, 400, 429, 42)
            offset_seconds = self.randrange(150) * 100
            extension = self.pick(*["log"] * 9, "txt")
            return f"{folder}{prefix}_{status}_{1_743_296_000 + offset_seconds}.{extension}"

        paths = sorted({make_log_path() for _ in range(300)})
        return [dict(file_path=path, log_text=self.log_text()) for path in paths]
