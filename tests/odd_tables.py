"""Generate small input tables with many ties, nulls, duplicates and edge-case strings.

All data is synthetic, including the deliberately malformed markup. Values are drawn from short
lists, so key collisions and timestamp ties are far more frequent than in real data.
"""

from __future__ import annotations

import random
import unicodedata
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

from shelfscope.sources import tables
from tests.support import save

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE = "\N{IDEOGRAPHIC SPACE}"

MODEL_NAMES = [
    "북 15",
    "북  15",
    "Book",
    "book",
    "탭 <A&B>",
    "탭 중고",
    "",
    "😀 패드",
    "ｚ 패드",
    "재고 없음 북",
]
MODEL_NAMES += [f"모델 {number}" for number in range(12)]
AMOUNTS = [
    "1,000원",
    "1000",
    "900원",
    f"{WIDE}7,100 원{NO_BREAK}",
    "10,000",
    "99,000원",
    "0원",
    "007",
]
AMOUNTS += ["", "문의", "1 000", "-5", "1.5", "１２", "9" * 15, "9" * 16, "12\n", "원"]
PRODUCT_NAMES = [
    "사과",
    "사과 ",
    unicodedata.normalize("NFD", "사과 옵션"),
    "배 택배",
    "best5",
    "",
    WIDE,
    None,
]
VARIANT_PRODUCT_NAMES = [
    "귤 옵션",
    "감 3종",
    f"BEST{WIDE}5",
    "1/2",
    "포도 2송이",
    "택1",
]
DAYS = [date(2024, 3, day) for day in (1, 2, 3, 6, 9, 10, 13, 14, 14)] + [
    date(2024, 2, 29),
    None,
]
URLS = [f"https://shop.example/{letter}" for letter in "abcdefgA"]
SHIPPING_TEXTS = [
    "무료배송",
    "배송비 2,500원",
    "배송비2,500원",
    "2 일 3,000원",
    "30,00원",
    "",
    "5만원 이상 무료",
]
SHIPPING_TEXTS += [f"택배{NO_BREAK}100원", "9" * 16]
ANSWERS = [
    None,
    "",
    " ",
    "nan",
    "inf",
    "12d",
    "1,000",
    "1000",
    "3500",
    "+1e3",
    "-.5",
    "1.",
]
ANSWERS += ["1e999", f"{WIDE}900 ", "0x10", "."]
PANEL_TEXTS = [
    "(품절)",
    " (품절) ",
    "(품절) 배",
    "*사과",
    "배",
    "*",
    " ",
    "1",
    "1*2",
    "수량올리기",
    "",
]
PANEL_TEXTS += ["DELIVERY", "검색 결과", "담기", "구매하기", "정가 1,000원"]
PANEL_PRICES = [
    "5,000원",
    "7,100원 10,000원",
    "10,000원 9,000원",
    "9,900원~",
    "100원 0원",
    " 1,원",
]
PANEL_PRICES += [
    "900원, 100원",
    "1원 원 2원 3원",
    f"900원{WIDE}1,000원",
    "1" * 16 + "원 5원",
]
BOUNDS = [
    "[0,0][11,21]",
    "[-1,2][3,4]",
    "[1,2][3]",
    "[1,2][3,4][5]",
    "[1,2][3,1234567890]",
    None,
]
BOUNDS += ["[999999999,1][999999999,2]"]
CARD_TEXTS = [
    "사과 1,000원 담기",
    "사과 900원 BADGE 담기",
    "사과 1,000원 BADGE DELIVERY",
    "케냐 원두 9,900원 담기",
]
CARD_TEXTS += [
    "2,900원 담기",
    "2,900원 3,000원 담기",
    "우유 담기",
    "담기",
    "그냥 1원",
    f"배{WIDE} 7,100원 담기",
]
CARD_TEXTS += [
    '"귤", 한  상자\n2kg 5원 담기',
    "감 3종 10,000원 DELI담기VERY",
    "\n골라담기 세트 0원",
]
TOTAL_CAPTIONS = [
    "총 3개",
    "총 2개",
    "총 0개",
    "총 1개 중 2개",
    "총 상품",
    "총 1234567890개",
    "3개",
]
CODES = [[0, 0, 0, 0, 1, 2, 0, 0, 1, 15, 0, 0], [1] * 12, [1] * 11 + [-1], [7] * 12]
PRICE_LIMITS = [
    "700000",
    "699999.5",
    " +15000000 ",
    "-0.5",
    "0.125",
    "650000",
    "1,000",
    "1e6",
    "5.",
    "",
]


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Generate every input table and write it to ``data_dir``."""
    generator = _TestDataGenerator(seed)
    for table, rows in {
        tables.CATALOG_SNAPSHOT: generator.catalog(),
        tables.LISTING_PAGES: generator.captures(40, generator.listing_page),
        tables.SHEET_ROWS: generator.sheets(),
        tables.CELL_WRITES: generator.captures(300, generator.cell_write),
        tables.SELLER_RULES: generator.rules(),
        tables.OFFER_PAGES: generator.captures(90, generator.offer_page),
        tables.REVIEW_ANSWERS: generator.answers(),
        tables.DAILY_LISTING: generator.listing(),
        tables.OPTION_SCREENS: generator.captures(220, generator.option_screen),
        tables.CARD_SCREENS: generator.card_screens(),
        tables.SEARCH_PRODUCTS: generator.products(),
        tables.RESULT_PAGES: generator.captures(110, generator.result_page),
    }.items():
        save(data_dir, table, rows)


class _TestDataGenerator(random.Random):
    def often(self, common_value, *alternatives):
        return common_value if self.random() < 0.75 else self.choice(alternatives)

    def some(self, values, max_count):
        return self.choices(values, k=self.randint(0, max_count))

    def time(self):
        start = datetime(2024, 3, self.choice([1, 7, 8, 10]), self.choice([2, 9, 21]))
        return start + timedelta(seconds=self.choice([-1, 0, 0, 30, 61]))

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 6)
        self.shuffle(rows)
        return rows

    def captures(self, count, make_fields):
        return self.with_copies(
            [(row_id, self.time(), *make_fields()) for row_id in range(count)]
        )

    def link(self):
        return self.often(f"https://site.example/{self.randrange(90)}", "", "N/A")

    def catalog(self):
        image_url = "https://img.example/1.jpg"
        return [
            (
                name,
                self.choice([*AMOUNTS[:6], None]),
                image_url,
                self.often(self.link(), None),
                "사양",
            )
            for name in self.sample(MODEL_NAMES, 14)
        ]

    def listing_page(self):
        def make_card():
            image_attrs = self.often(
                ' data-original="//img.example/1.jpg?s=1" src="/blank.gif"',
                ' data-original="" src="http://img.example/2//x"',
                ' src="/relative.jpg"',
                ' src="//"',
                "",
            )
            href_attr = self.often(f' href="{self.link()}"', "")
            parts = [
                f'<div class="thumb_image"><a{href_attr}><img{image_attrs}></a></div>',
                f'<p class="prod_name"><a>&nbsp;{escape(self.choice(MODEL_NAMES[:18]))} </a></p>',
                f'<div class="info"><a>{self.often("사양", "")}</a><br></div>',
                f'<p class="price_sect"><a><b>{self.often("900원", *AMOUNTS)}</b></a></p>',
            ]
            sampled_parts = [part for part in parts if self.random() < 0.97]
            return f'<li class="prod_item prod_layer">{"".join(sampled_parts)}</li>'

        cards = "".join(make_card() for _ in range(self.randint(0, 6)))
        return "https://site.example/", self.often(
            f"<ul>{cards}</ul>", None, "", f"<ul>{cards}"
        )

    def sheets(self):
        def make_watchlist_row(_):
            price = self.choice(
                ["1000", "1000", "3500", " 900 ", "1002", "1,000", None]
            )
            return [
                "",
                "",
                self.choice(MODEL_NAMES[4:8]),
                "",
                "",
                price,
                self.choice([*URLS, "", "x"]),
            ]

        def make_listing_row(row_no):
            if row_no == 4:
                return [
                    "날짜",
                    "",
                    *self.choices(list(tables.LISTING_HEADERS.values()), k=9),
                ]
            days = [
                "2024-03-15",
                "2024-02-29",
                "2023-02-29",
                "2024-3-5",
                "2024-03-15\n",
                "",
                None,
            ]
            return self.choices(days, k=11)

        def make_scenario_row(_):
            codes = [str(code) for code in self.choice(CODES)]
            codes[4] = self.often(
                codes[4], f" +0{codes[4]}{WIDE}", "1.5", "", None, "1" * 10
            )
            return ["", self.choice(PRICE_LIMITS), *codes, "note"]

        row_factories = {
            "watchlist": make_watchlist_row,
            "Watchlist": make_watchlist_row,
            "listing": make_listing_row,
        }
        row_factories |= dict.fromkeys(
            ["qa_chrome", "qa_firefox", "qa_edge", "check_data"], make_scenario_row
        )
        return [
            (workbook_id, tab, row_no, self.often(cells, cells, cells[:6], [], None))
            for workbook_id in range(3)
            for tab, make_row in row_factories.items()
            for row_no in self.sample(range(1, 61), 55)
            if (row_no < 15 or tab == "watchlist") and (cells := make_row(row_no))
        ]

    def cell_write(self):
        run_id = self.choice([*range(14), None])
        tab = self.often("test", "Test", "watchlist")
        row_no = self.often(2, 0, 5, 99)
        col_no = self.often(self.randint(4, 7), -1, 0, 1, 12)
        workbook_id = self.randrange(4)
        value = self.often("True", "False", "true", None)
        return run_id, workbook_id, tab, row_no, col_no, value

    def rules(self):
        return [
            ("own", '//*[@id="a"]/div/span[2]', '//*[@id="b"]/ul/li[2]', None, None),
            ("moved", '//*[@id="a"]/div[1]/span[2]', '//*[@id="b"]', None, None),
            (
                "*",
                '//*[@id="a"]/div[2]/span',
                '//*[@id="b"]/ul/li[2]',
                '//*[@id="h"]',
                "공용 몰",
            ),
        ]

    def offer_page(self):
        header = self.often(" 공용\n몰 ", "다른 몰")
        price = (
            f"<span>1,000원</span><b></b><span>{self.often('1,000원', *AMOUNTS)}</span>"
        )
        partial_html = f'<p id="h">{header}</p><div id="a"><div><span>x</span></div><hr><div>{price}'
        shipping = f'<div id="b"><ul><li></li><li>{self.choice(SHIPPING_TEXTS)}</li></ul></div>'
        full_html = f"{partial_html}</div></div>{shipping}"
        seller = self.choice(["own", "own", "own", "Own", "moved", "", None, "*"])
        return (
            self.choice(URLS),
            seller,
            self.often(full_html, full_html, partial_html, None),
        )

    def answers(self):
        keys = {
            (self.randrange(4), self.randint(1, 50), self.randint(1, 4))
            for _ in range(260)
        }
        return self.with_copies(
            [(*key, self.time(), self.choice(ANSWERS)) for key in sorted(keys)]
        )

    def listing(self):
        def make_row(row_no):
            name = self.choice(PRODUCT_NAMES + VARIANT_PRODUCT_NAMES)
            label = self.choice(["DELIDELIVERYVERY", " a", None])
            price, list_price, sale_price = self.choices(
                [*AMOUNTS, *AMOUNTS[:6], None], k=3
            )
            discount_rate = self.choice(
                ["28%", "29%", "10%", "0%", "-11%", "10% ", "+10%", "", None]
            )
            return (
                row_no,
                self.choice(DAYS),
                name,
                label,
                price,
                label,
                list_price,
                discount_rate,
                sale_price,
            )

        return [make_row(row_no) for row_no in self.sample(range(-5000, 30000), 240)]

    def dump(self, elements):
        def render_element(tag, attributes):
            rendered_attrs = (
                f' {name}="{escape(value, {chr(34): "&quot;", chr(10): "&#10;"})}"'
                for name, value in attributes.items()
                if value is not None
            )
            return f"<{tag}{''.join(rendered_attrs)}/>"

        xml = f"<hierarchy>{''.join(render_element(*element) for element in elements)}</hierarchy>"
        malformed = [None, "", "ERROR", xml[:-3], xml + "x", xml * 2, xml[:-2] + ">"]
        return self.often(xml, *[f"<?xml version='1.0' ?>\n{xml}\n"] * 8, *malformed)

    def option_screen(self):
        name = self.often(self.choice(VARIANT_PRODUCT_NAMES), *PRODUCT_NAMES)
        stage = self.choice(["search", "add", "add", "buy", "Buy"])
        if stage == "search":
            nodes = [
                {
                    "class": "android.widget.TextView",
                    "index": self.often("3", "33"),
                    "text": text,
                }
                for text in self.some([f"새 {name}!", "검색 결과", *PANEL_TEXTS[:9]], 7)
            ] + [
                {
                    "class": "android.widget.Button",
                    "text": text,
                    "bounds": self.choice(BOUNDS),
                }
                for text in self.some(["담기", "재입고 알림", "장바구니 담기"], 9)
            ]
            self.shuffle(nodes)
        else:
            texts = []
            for price in self.some(PANEL_PRICES, 5):
                texts += [
                    *self.some(PANEL_TEXTS, 2),
                    self.often("배", *PANEL_TEXTS),
                    price,
                ]
            texts += [self.often("", *PANEL_TEXTS), self.often("장바구니 담기", "")]
            nodes = [{"text": text} for text in texts]
        body = self.dump(
            [(self.often("node", "node", "other"), node) for node in nodes]
        )
        return name, self.choice(DAYS), stage, body

    def card_screens(self):
        def make_screen(session_id, seq):
            captions = [
                ("android.widget.TextView", {"text": t})
                for t in self.some(TOTAL_CAPTIONS, 2)
            ]
            cards = [
                ("android.view.View", {"content-desc": text})
                for text in self.some(CARD_TEXTS, 6)
            ]
            category = self.often(
                "과일 > 제철", "과일", "과일 > 수입 > 망고", "", " > 빈", None
            )
            return session_id, seq, self.time(), category, self.dump(captions + cards)

        keys = {
            (self.randint(2, 24), self.choice([1, 2, 3, 300, 301, 900]))
            for _ in range(90)
        }
        return self.with_copies([make_screen(*key) for key in sorted(keys)])

    def products(self):
        def make_product(product_id):
            codes = self.often(CODES[0], CODES[1], CODES[2], [None, *CODES[0][1:]])
            price = self.choice(
                [700000, 700000, 699999, 700001, 650000, 0, -1, 15000000, None]
            )
            title = self.often(self.choice(MODEL_NAMES), None, f"단품 {product_id}")
            return product_id, title, price, *codes

        return [make_product(product_id) for product_id in range(70)]

    def result_page(self):
        def make_slot():
            title = escape(
                self.often(self.choice(MODEL_NAMES), f"단품 {self.randrange(70)}")
            )
            card = f'<div><div class="card-body"><div class="card-title"> {title}</div></div></div>'
            return self.often(card, card, "<div>광고</div>", "<hr>")

        slots = "".join(make_slot() for _ in range(self.choice([0, 4, 5, 5, 9, 27])))
        page = f'<div id="root"><div><div><p></p><div><div class="results">{slots}'
        platform = self.choice(["chrome", "CHROME", "Edge", "firefox", "safari"])
        body = self.often(page + "</div>" * 5, page, None, "<div id=root></div>")
        return self.randrange(3), self.randint(6, 14), platform, body
