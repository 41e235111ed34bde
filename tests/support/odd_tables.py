"""A small dataset covering every table, with frequent data quality issues and edge cases.

All names, pages and documents here, including the corrupted ones, are synthetic test data.
"""

import json
from datetime import date, timedelta
from itertools import count
from random import Random

from tests.support.rows import at, append_rows

HOST = "https://bids.tenders.example"
BID_RING_VENDORS = ["Ring One Pvt Ltd", "Ring Two Corp", "Ring Three & Co."]
VENDOR_NAMES = [
    "Zorvik Traders PVT. Ltd.",
    " zorvik\u00a0 traders pvt ltd",
    "M/s Zorvik Traders",
    "Zorvik Trader Co",
    "Zorvak Trader",
    "Zorvak Trade Inc",
    "Déco co-op",
    'Quote "and", comma',
    "सूरज उद्योग",
    "𝐀lpha Works",
    "ｚenith Works",
    "abc",
    "abd",
    "x ltd .",
    "Limited",
    "nan",
]
MISSING_NAMES = [None, "", " N/A ", "-", "NULL", "."]
PRICES = [
    "100",
    "₹100.00",
    "१००",
    "Rs. 120",
    "150",
    "1,51",
    "1.6e2",
    "2_00",
    "900",
    "(12000)",
]
INVALID_PRICES = [None, "", "NIL", "nan", "-500", "0"]
TITLES = [
    "Steel Pump",
    " steel  PUMP ",
    "Computer-desk, steel",
    "pumps",
    "supply of copper wire heavy duty for the annexe",
    "supply of copper wire heavy duty for the depot",
    "supply of copper wire for the depot",
    None,
]
BUYERS = [
    "Ministry A\nStores",
    "ministry a\r\nstores",
    "Ministry A\nWorks",
    "\nYard",
    None,
    "nil",
]


def write_edge_case_tables(base_dir) -> str:
    """Generate all edge-case tables and write them under `base_dir`."""
    rng = Random(7)
    for table, rows in (
        _generate_scrape_tables(rng)
        | _generate_crawl_tables(rng)
        | _generate_raw_files(rng)
    ).items():
        rng.shuffle(rows)
        append_rows(base_dir, table, rows[::2])
        append_rows(base_dir, table, rows[1::2])
    return str(base_dir)


def _random_name(rng: Random) -> str | None:
    return rng.choice(MISSING_NAMES if rng.random() < 0.12 else VENDOR_NAMES)


def _price(rng: Random) -> str | None:
    return rng.choice(INVALID_PRICES if rng.random() < 0.15 else PRICES)


def _format_date_randomly(rng: Random, day: date) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", "31-02-2025", "soon", "01-01-1899", "1-2-2025"])
    return day.strftime(rng.choice(["%d-%m-%Y 3:00 PM", "\u00a0%d/%m/%Y", "%Y-%m-%d"]))


def _generate_scrape_tables(rng: Random) -> dict[str, list[dict]]:
    listings = []
    results = []
    evaluations = []
    ids = count(1)

    def add_row(
        rows: list, id_column: str, bid_no: int, seconds: float, **fields
    ) -> None:
        delay = rng.choice([5, 86_400, 86_400.5, 2_000_000])
        timestamps = {"scraped_at": at(seconds), "landed_at": at(seconds + delay)}
        bid_id = {0: "", 1: "N/A", 2: "b/3 "}.get(bid_no, f"B/{bid_no}")
        row = {id_column: next(ids), "bid_id": bid_id, **timestamps, **fields}
        rows.extend([row] * rng.choice([1, 1, 1, 1, 2]))

    for bid_no in range(160):
        in_ring = bid_no % 8 == 5
        start_date = date(2025, 1, 1) + timedelta(
            rng.choice([0, 7, 14, 15, 134, 500]) + bid_no % 3
        )
        for scrape_no in range(30 if bid_no == 3 else rng.choice([1, 1, 1, 2, 3])):
            seconds = bid_no * 20 + scrape_no * 1800
            winner = (
                BID_RING_VENDORS[bid_no % 3]
                if in_ring
                else rng.choice([VENDOR_NAMES[0], _random_name(rng)])
            )
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                add_row(
                    listings,
                    "listing_id",
                    bid_no,
                    seconds,
                    buyer=BUYERS[0] if in_ring else rng.choice(BUYERS),
                    category=rng.choice(["Pumps", "PUMPS ", "Pumps", "Wire", "", None]),
                    title=rng.choice(TITLES),
                    uom=rng.choice(["Nos", "nos", "Nos", "Set", "-"]),
                    quantity=rng.choice(["1", "1", "2", "10", "0", "inf"]),
                    bid_value=_price(rng),
                    start_date=_format_date_randomly(rng, start_date),
                    end_date=_format_date_randomly(
                        rng, start_date + timedelta(rng.choice([2, 9]))
                    ),
                    award_date=_format_date_randomly(rng, start_date),
                )
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2])):
                add_row(
                    results,
                    "result_id",
                    bid_no,
                    seconds + rng.choice([-1, 0, 0, 59.9, 3600, 3600.5]),
                    winner_name=winner,
                    winner_price="100" if in_ring or bid_no == 3 else _price(rng),
                    num_bidders=rng.choice([None, 2, 2]),
                )
            vendors = [
                _random_name(rng) for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 9]))
            ]
            if in_ring:
                vendors = BID_RING_VENDORS + ["Always Second"] * (
                    bid_no % 3 == 2 and bid_no < 110 or bid_no < 20
                )
            if bid_no in (6, 7):
                vendors += [f"Crowd {number:x}{number % 7}" for number in range(120)]
            for vendor in vendors:
                price = _price(rng)
                add_row(
                    evaluations,
                    "eval_id",
                    bid_no,
                    seconds,
                    vendor_name=vendor,
                    vendor_price=(
                        f"{bid_no + 100}" if vendor == "Always Second" else price
                    ),
                    vendor_rank=rng.choice(["L1", " l02\t", "L-1", "L12345", "", None]),
                    status_flag=rng.choice(
                        ["Qualified", "Qualified", " DISQUALIFIED", None]
                    ),
                )
    return {
        "bid_listings": listings,
        "bid_results": results,
        "vendor_evaluations": evaluations,
    }


def _generate_raw_files(rng: Random) -> dict[str, list[dict]]:
    def drop_random_fields(fields: dict) -> dict:
        return {key: value for key, value in fields.items() if rng.random() < 0.9}

    def generate_evaluation() -> dict:
        remarks = [
            'a,"b"',
            "back\\slash\\",
            "two\r\nlines\n",
            " padded ",
            "None",
            None,
            "é₹",
        ]
        fields = {
            "vendor_name": _random_name(rng),
            "vendor_price": _price(rng),
            "bid_id": "other",
        }
        return drop_random_fields(fields | {"remarks": rng.choice(remarks)})

    def generate_record() -> dict:
        bid_id = rng.choice([None, "", "Unknown", "NA", *(f"R/{n}" for n in range(24))])
        category = rng.choice([None, "N/A", *"ABCDEFGHIJKLM"])
        bid = drop_random_fields(
            {"bid_id": bid_id, "category": category, "quantity": 7, "numeric_id": "007"}
        )
        result = {
            "winner_name": _random_name(rng),
            "winner_price": _price(rng),
            "num_bidders": None,
        }
        return drop_random_fields(
            {
                "bid": bid,
                "result": rng.choice(
                    [None, {}, result, result, drop_random_fields(result)]
                ),
                "evaluations": [
                    generate_evaluation() for _ in range(rng.choice([0, 1, 2, 5]))
                ],
                "scraped_by": "an extra key",
            }
        )

    invalid_records = [
        None,
        "{}",
        [],
        {"bid": None},
        {"bid": "{}"},
        {"result": []},
        {"result": ""},
        {"evaluations": None},
        {"evaluations": [{}, None]},
        {"evaluations": {}, "bid": {"extra": 1}},
        {
            "bid": {"Title": None, "é": 1},
            "result": {"x": 1},
            "evaluations": [{"y": 1}, {"y": 2}],
        },
    ]
    batches = [[generate_record() for _ in range(14)] for _ in range(5)]
    contents = [json.dumps(batch, indent=rng.choice([None, 2])) for batch in batches]
    contents += [
        contents[0],
        json.dumps([{}, *invalid_records, generate_record()]),
        " [] ",
    ]
    contents += [
        None,
        "",
        "{}",
        '"[]"',
        "null",
        contents[1][:-40],
        "[] []",
        "[{}],1",
        "[{}]]",
    ]
    files = [
        {
            "file_id": n,
            "written_at": at(n % 3),
            "landed_at": at(900 - 100 * n),
            "content": content,
        }
        for n, content in enumerate(contents)
    ]
    return {"raw_files": files}


def _generate_detail_page(rng: Random) -> str | None:
    def generate_name_cell() -> str:
        templates = [
            "{}",
            " {} (MSE)",
            '<span>x</span><span class="a cid">{}<b> two </b></span>',
            "<span class=acid>{}<br>Reseller</span>",
            "<span> <b>{}</b></span>",
            "<SPAN><b>{}</b>\nsecond</SPAN>",
            "<span></span>{}",
            "{}\r\nline <!-- <td>no</td> -->",
            "<table><tr><td>{}</td><td>inner</td></tr></table>",
        ]
        return rng.choice(templates).format(
            (_random_name(rng) or "").replace("&", "&amp;")
        )

    def generate_row() -> str:
        price_span_template = "<i>₹</i><span class='bid_price'>{}</span>"
        price_template = rng.choice(["{}", "&#8377;&nbsp;{}", price_span_template])
        rank = rng.choice(["L1", "<b> l1 </b>", "L2", "L10", "L-1", ""])
        cells = [
            generate_name_cell(),
            price_template.format(_price(rng)),
            rank,
            "Qualified",
        ]
        return "<tr>" + "".join(
            f"<td>{c}</td>" for c in cells[: rng.choice([1, 2, 4, 4, 4])]
        )

    def generate_table() -> str:
        headers = rng.choice(
            [
                ["Seller Name", "Total <i>Price</i>", "Rank", "Status"],
                ["VENDOR price", "Quote", "Rank Status", "Bid Value"],
                ["Bidder", "Amount", "Ranking"],
                [],
            ]
        )
        header_html = "".join(f"<th> {header} </th>" for header in headers)
        rows_html = "".join(
            generate_row() + "</tr>\n" for _ in range(rng.choice([0, 1, 3, 6]))
        )
        body = rng.choice(
            ["<tbody>{}</tbody>"] * 5 + ["{}", "<tbody></tbody><tbody>{}</tbody>"]
        )
        return f'<table title="a > b"><thead><tr>{header_html}</tr></thead>{body.format(rows_html)}</table>'

    def generate_panel() -> str:
        panel_id = rng.choice(
            ["collapseOne", "collapseTwo", "collapseThree", "collapsethree"]
        )
        content = rng.choice(
            [generate_table, generate_table, generate_panel, lambda: "<p>Closed<hr/>"]
        )()
        return f'<div id="{panel_id}">{content}</div>'

    extras = [
        '<span class="small result_date"> 01-02-2025 </span>',
        '<div class="result_date">02-02-<b>2025</b></div>',
        '<script>if (a < b) row = "<table><th>seller</th></table>";</script>',
        "<style>td > b {}</style></td> 1 < 2 <div/>",
        "<iframe src='/x/turnstile'></iframe>",
        '<iframe src="/CAPTCHA"></iframe> captcha <!-- <p id="challenge-running"> -->',
        '<p id="challenge&#45;running">Wait</p>',
        generate_table(),
    ]
    parts = [generate_panel() for _ in range(rng.randrange(3))] + rng.sample(extras, 2)
    rng.shuffle(parts)
    page = f"<!DOCTYPE html><html><body>{''.join(parts)}</body></html>"
    return rng.choice(
        [page] * 9 + [page[: page.rfind("</td>")], "", None, "<p>Sign in</p>"]
    )


def _generate_listing_page(rng: Random, is_last_page: bool) -> str | None:
    titles = ['<a data-content=" Pump &amp; pipe ">P</a>', "<a data-content>Wire</a>"]
    end_dates = [
        '<span class="x end_date">09-02-2025</span>',
        "<p class=end_date>x</p>",
    ]

    def generate_card() -> str:
        bid_no = rng.randrange(12)
        href = rng.choice(
            ["/doc/{}", "doc/{}//", "http://x/{}?a=1&c=2&amp;b", " /{}", ""]
        )
        link = f'<a class="bid_no_hover" href="{href.format(bid_no)}"> C/{bid_no}\n</a>'
        parts = [
            rng.choice([f'<p class="block_header">{link}</p>'] * 8 + [link]),
            '<div class="card-body"><a>plain</a>',
            rng.choice(titles),
            "<p><strong>Items</strong>no<strong>Quantity:</strong>",
            rng.choice([" 12&nbsp;", "<i>?</i>7", " <b>3</b>9", ""]),
            '</p><div class="col-md-5"><b>Department Name And Address:</b> A <br> <br>B</div>',
            rng.choice(end_dates),
        ]
        tag = rng.choice(["div", "div", "li"])
        return f'<{tag} class="card wide">{"".join(parts)}</div></{tag}>'

    pagination = [
        '<span class="current prev">Prev</span>',
        f'<span class="current">{rng.choice(["2", " 7 ", "x", "1.5", "99999999999"])}</span>',
        *(f'<a class="page-link">{text}</a>' for text in ("३", "99999999999", "+9")),
        (
            '<span class="current next">Next</span>'
            if is_last_page
            else '<a class="page-link next">Next</a>'
        ),
    ]
    cards = "".join(generate_card() for _ in range(rng.choice([0] + [3, 4] * 6)))
    status = rng.choice(
        ["<b>AWAR</b>ded", "<!-- awarded -->", '<p title="awarded">Open</p>']
    )
    pager = rng.choice(
        [f'<div class="pagination2">{"".join(pagination)}</div>'] * 9 + [""]
    )
    page = f'<title>awarded</title><body>{generate_card()}{status}<div id="bidCard">{cards}</div>{pager}'
    return rng.choice([page] * 15 + [None])


def _generate_crawl_tables(rng: Random) -> dict[str, list[dict]]:
    target_counts = [None, 5, 0, -1, 100, 7, 9]
    runs = [
        {"run_id": n, "started_at": at(0), "target_count": t}
        for n, t in enumerate(target_counts)
    ]
    final_urls = [f"{HOST}/bidding/bid/getBidResultView/1"] * 9 + [
        f"{HOST}/dashboard/?evaluation",
        f"{HOST}/evaluation?back={HOST}/home/",
        f"https://sso.tenders.example/?to={HOST}/buyer-bid",
        f"{HOST}/auth/logout",
        "https://tenders.example/",
        None,
    ]
    listing_pages = []
    result_pages = []
    ids = count(1)
    for run_id in (0, 1, 2, 3, 4, 5, 99):
        for page_no in (1, 2, 2, 4, 5, 6):
            timestamps = {"fetched_at": at(rng.choice([0, 1])), "landed_at": at(5)}
            metadata = {
                "page_id": next(ids),
                "run_id": run_id,
                "page_no": page_no,
                "url": HOST,
            }
            listing_pages.append(
                timestamps
                | metadata
                | {"html": _generate_listing_page(rng, page_no == 5)}
            )
        seconds = 0.0
        for _ in range(90 if run_id == 4 else 24):
            seconds += rng.choice([0, 1, 10, 10, 10, 20, 300, 300.001])
            view = rng.choice(["getBidResultView", "getSinglePacketResultView"])
            result_pages.append(
                {
                    "capture_id": next(ids),
                    "fetched_at": at(seconds),
                    "landed_at": at(seconds + 60),
                    "run_id": run_id,
                    "bid_id": f"C/{rng.randrange(12)}",
                    "visit": rng.choice(["result", "evaluation"]),
                    "request_url": f"{HOST}/bidding/bid/{view}/1",
                    "final_url": rng.choice(final_urls),
                    "html": _generate_detail_page(rng),
                }
            )
    # The last run's final captures cover a formatting-only change to one bid and a price change to another.
    last_visits = [
        ("Acme Ltd", "₹1,000"),
        ("ACME LTD.", "1000"),
        ("Acme", "5"),
        ("Acme", "6"),
    ]
    for index, (name, price) in enumerate(last_visits):
        header_html = "<th>Seller</th><th>Price</th><th>Rank</th>"
        overrides = {
            "capture_id": next(ids),
            "bid_id": f"C/{index // 2}",
            "visit": ("result", "evaluation")[index % 2],
            "final_url": final_urls[0],
            "html": f"<table>{header_html}<tbody><tr><td>{name}</td><td>{price}</td><td>L1",
        }
        result_pages.append(result_pages[-1] | overrides)
    return {
        "crawl_runs": runs,
        "listing_pages": listing_pages,
        "result_pages": result_pages,
    }
