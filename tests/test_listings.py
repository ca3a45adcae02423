"""Listing extraction on made-up pages with malformed markup."""

from __future__ import annotations

import datetime as dt
import re

SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string"
DAY = dt.datetime(2024, 4, 1, 12)

INDEX_1 = """<html><body>
<div class="filters"><a class="offer-title__link" href="https://x.test/ad">ad</a></div>
<div class="offers list"><article><h2><a class="offer-title__link" href="https://x.test/o1?a=1&amp;b=2">One</a></h2>
<a class="offer-title__link" href="https://partner.test/carsmile/9">P</a>
<p><a class="offer-title__link" href="https://x.test/o2">Two</a></div>
<div class="offers list"><a class="offer-title__link" href="https://x.test/o9">no</a></div>
<ul><li class="prev abs"><a href="#p">&lt;</a><li class="next abs"><a href="https://x.test/list?p=2">&gt;</a></ul>
</body></html>"""
INDEX_2 = """<div class="offers list"><a class="offer-title__link" href="https://x.test/o3">3</a></div>
<ul><li class="next abs"><a href="https://x.test/list?p=1">back</a></li></ul>"""
INDEX_3 = """<div class="offers list"></div>"""
OFFER_1 = """<ul><li class="offer-params__item"><span class="offer-params__label">Marka</span>
<a class="offer-params__link"> Audi </a></li>
<li class="offer-params__item"><span class="offer-params__label">Paliwo</span><div class="offer-params__value">
 Diesel &amp; gaz
</div><li class="offer-params__item"><span class="offer-params__label">Marka</span><div class="offer-params__value">
BMW<b>X</div></ul>
<span class="offer-price__number">12 000 <span>PLN</span></span>
<span class="seller-box__seller-address__label">Kraków, <b>Małopolskie</span>
<ul><li class="offer-features__item">ABS<li class="offer-features__item"> GPS </ul>"""
OFFER_NO_PRICE = """<li class="offer-params__item"><span class="offer-params__label">A</span>
<div class="offer-params__value">B</div></li><span class="seller-box__seller-address__label">X</span>"""


def test_chain_walk_through_cycle(spark):
    from strata.operators.chains import follow_chains
    nodes = spark.createDataFrame([(1, 2, 1), (2, 3, 2), (3, 4, 3), (4, 2, 4), (5, None, 5), (6, 9, 1)],
                                  "id bigint, succ bigint, weight bigint")
    starts = spark.createDataFrame([(1,), (5,), (6,)], "id bigint")
    got = sorted(tuple(r) for r in follow_chains(nodes, starts).collect())
    assert got == [(1, 4, 10, 4), (5, 1, 5, 5), (6, 1, 1, 6)]


def catalog_model(pages, details):
    """The catalogue from all pages at once."""
    out = {}
    for p in sorted(pages, key=lambda p: (p.fetched_at, p.page_id)):
        d, row = details.get(p.page_id), out.get(p.url)
        if d is not None:
            price = re.match(r"[0-9](?:\s*[0-9])*", d.cena)
            price = int(re.sub(r"\s", "", price[0])) if price else None
            if row is None:
                row = out[p.url] = {"first_seen": p.fetched_at, "changes": 0, "price": price}
            row |= {"last_seen": p.fetched_at, "params": d.params, "place": d.lokalizacja,
                    "changes": row["changes"] + (price != row["price"]), "price": price}
        if row is not None:
            row["online"] = p.http_status == 200
    return {u: (r["first_seen"], r["last_seen"], r["params"], r["place"], r["price"], r["changes"], r["online"]) for u, r in out.items()}


def offer(price, place="Kraków"):
    return (f'<li class="offer-params__item"><span class="offer-params__label">Marka</span><div class="offer-params__value">Audi {price}</div>'
            f'</li><span class="offer-price__number">{price}</span><span class="seller-box__seller-address__label">{place}</span>')
