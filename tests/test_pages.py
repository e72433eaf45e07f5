"""Card extraction from hand-written result pages (made up for the test), new listings, page yield."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from resale_analytics.sources import pages as pg


def card(lid, title, price="C $310.00", spans=(), seller=None, stars=None, ratings=None, caption=None):
    attrs = f' data-listingid="{lid}"' if lid is not None else ""
    body = f'<li class="s-card s-card--horizontal"{attrs}>'
    if title is not None:
        body += f'<div class="s-card__media"><img class="s-card__image" alt=" {title} "></div>'
    if caption:
        body += f'<div class="s-card__caption"><span class="su-styled-text">{caption}</span></div>'
    if price is not None:
        body += f'<div class="s-card__attribute-row"><span class="su-styled-text s-card__price">{price}</span></div>'
    for s in spans:
        body += f'<div class="s-card__attribute-row"><span class="su-styled-text">{s}</span></div>'
    if seller:
        body += (f'<div class="s-card__attribute-row"><span class="su-styled-text">{seller[0]}</span>'
                 f'<span class="su-styled-text">{seller[1]}</span></div>')
    if stars:
        body += f'<div class="x-star-rating"><span class="clipped">{stars}</span></div>'
    if ratings:
        body += f'<span class="s-card__reviews">{ratings}</span>'
    return body + "</li>"


PAGE_1 = ("<html><body><ul>"
          + card("101", "Apple iPhone 13 128GB &amp; case", spans=["Pre-Owned", "+C $18.00 shipping", "from Japan"],
                 seller=("shop_7", "99.2% positive (1.4K)"), stars="4.5 out of 5 stars.",
                 ratings="1,204 product ratings", caption="Sold  3 Jul 2026")
          + card(None, "Promo tile", price="C $1.00")
          + card("102", "iPhone 8 6.1&quot; 64GB",
                 spans=["<span>For parts or not working</span>", "Top Rated", "Free shipping", "from Korea, South",
                        "Pre-Owned"], seller=("shop_8", "98.0% positive (32.3K)"), caption="SOLD 1 Jul 2026")
          + card("101", "Apple iPhone 13 128GB again")
          + '<li class="s-card" data-listingid="103"><img class="s-card__image" alt="no price">'
          + card("104", "iPhone 11", spans=["from Canada", "Brand New"], ratings="7 product ratings")
          + "</ul></body></html>")
PAGE_2 = "<ul>" + card("101", "Apple iPhone 13 128GB") + card("105", "iPhone XR 64GB") + "</ul>"
PAGE_3 = "<ul>" + card("105", "iPhone XR 64GB") + "</ul>"


def _pages(spark):
    rows = [(1, 7, dt.date(2026, 7, 7), "sold", 1, "iPhone 13", 1, PAGE_1),
            (2, 7, dt.date(2026, 7, 7), "sold", 1, "iPhone 13", 2, PAGE_2),
            (3, 7, dt.date(2026, 7, 7), "sold", 1, "iPhone 13", 3, PAGE_3)]
    return spark.createDataFrame(rows, "page_key bigint, run_id bigint, snapshot date, mode string, "
                                       "query_seq int, query string, page int, html string")


def test_tasks_grow_with_the_pages(spark):
    pages = spark.range(2000).selectExpr("id AS page_key", f"'{PAGE_3}' AS html")
    cards = pg.card_structure(pages)
    assert cards.rdd.getNumPartitions() == 40
    assert cards.count() == 2000


def test_cards_leave_a_task_page_by_page():
    batch = pa.RecordBatch.from_pydict({"page_key": [1, 2, 3], "html": [PAGE_1, None, PAGE_3]})
    assert [b.num_rows for b in pg._batches(iter([batch]))] == [6, 0, 1]
