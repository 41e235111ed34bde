"""Pure-Python reference implementation of the extraction rules, built on `html.parser`."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

BASE_URL = "https://bids.tenders.example"
VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
HEADER_PATTERNS = {"name": "seller|vendor|bidder", "price": "price|value|quote"}
HEADER_PATTERNS |= {"rank": "rank", "status": "status"}


@dataclass(eq=False)
class Element:
    tag: str
    attrs: dict
    parent: "Element | None"
    content: list = field(default_factory=list)

    def walk(self):
        for node in self.content:
            yield node
            if isinstance(node, Element):
                yield from node.walk()

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def has_class(self, name):
        return name in self.attrs.get("class", "").split()

    def all(self, tag=None, class_name=None, where=lambda element: True):
        elements = (node for node in self.walk() if isinstance(node, Element))
        matches = (e for e in elements if tag in (None, e.tag) and where(e))
        return [e for e in matches if class_name is None or e.has_class(class_name)]

    def first(self, *args, **kwargs):
        return next(iter(self.all(*args, **kwargs)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Element("", {}, None)
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {key: value or "" for key, value in attrs}, self.open)
        self.open.content.append(element)
        self.open, self.in_text = self.open if tag in VOID_TAGS else element, False

    def handle_endtag(self, tag):
        matched = next(
            (e for e in [self.open, *self.open.ancestors()] if e.tag == tag), None
        )
        self.open, self.in_text = matched.parent if matched else self.open, False

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        if self.open.tag not in ("script", "style"):
            self.open.content.append(
                (self.open.content.pop() if self.in_text else "") + data
            )
            self.in_text = True


def parse_html(html) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def text(element) -> str:
    return (
        "".join(n.strip() for n in element.walk() if isinstance(n, str))
        if element
        else ""
    )


def _nearest_table(element) -> Element:
    return next(ancestor for ancestor in element.ancestors() if ancestor.tag == "table")


def extract_cells(root) -> list[dict]:
    records = []
    for table_no, table in enumerate(root.all("table"), 1):
        table_rows = [row for row in table.all("tr") if _nearest_table(row) is table]
        for row_no, row in enumerate(table_rows, 1):
            row_cells = [
                cell for cell in row.content if getattr(cell, "tag", "") in ("th", "td")
            ]
            for col_no, cell in enumerate(row_cells, 1):
                ids = (ancestor.attrs.get("id", "") for ancestor in cell.ancestors())
                panel = next(
                    (i for i in ids if re.fullmatch("collapse(One|Two|Three)", i)), None
                )
                position = {"table_no": table_no, "row_no": row_no, "col_no": col_no}
                records.append(
                    position
                    | {"tag": cell.tag, "panel": panel, "cell_text": text(cell)}
                )
    return records


def find_result_table(root) -> dict:
    tables = root.all("table")
    candidates = []
    for panel_id in ("collapseThree", "collapseTwo", "collapseOne"):
        if panel := next(
            (e for e in root.all() if e.attrs.get("id") == panel_id), None
        ):
            candidates += [(panel_id, table) for table in panel.all("table")]
    for table in tables:
        if any(re.search("seller|vendor", text(th).lower()) for th in table.all("th")):
            candidates.append(("header", table))
    columns = dict.fromkeys(f"{role}_col" for role in HEADER_PATTERNS)
    if not candidates:
        return {"found_in": "none", "table_no": None, "headers": None} | columns
    found_in, table = candidates[0]
    headers = [text(th) for th in table.all("th")]
    for position, header in enumerate(headers, 1):
        for role in [
            role
            for role in HEADER_PATTERNS
            if re.search(HEADER_PATTERNS[role], header.lower())
        ][:1]:
            columns[f"{role}_col"] = position
    return {
        "found_in": found_in,
        "table_no": tables.index(table) + 1,
        "headers": headers,
    } | columns


def _extract_display_name(cell) -> str:
    span = cell.first("span")
    if cid_span := cell.first("span", "cid"):
        return text(cid_span)
    if span and span.content and isinstance(span.content[0], str):
        return span.content[0].strip()
    return text(span or cell)


def vendors(root) -> list[dict]:
    table_info = find_result_table(root)
    body = table_info["table_no"] and root.all("table")[
        table_info["table_no"] - 1
    ].first("tbody")
    records = []
    for row in body.all("tr") if body else []:
        cells_by_col = dict(enumerate(row.all("td"), 1))
        name, price, rank, status = (
            cells_by_col.get(table_info[f"{r}_col"], parse_html(""))
            for r in HEADER_PATTERNS
        )
        record = {
            "vendor_name": re.split(r"[(\r\n]", _extract_display_name(name))[0].strip(),
            "vendor_rank": text(rank),
            "vendor_price": text(price.first("span", "bid_price") or price),
            "status_flag": text(status),
        }
        records += [record] * (len(cells_by_col) >= 2 and record["vendor_name"] != "")
    return records


def result(root) -> dict:
    vendor_rows = vendors(root)
    winner = (
        [{}] + [row for row in vendor_rows if row["vendor_rank"] in ("L1", "l1")]
    )[-1]
    return {
        "winner_name": winner.get("vendor_name", ""),
        "winner_price": winner.get("vendor_price", ""),
        "num_bidders": len(vendor_rows),
        "total_participants": len(vendor_rows),
        "result_date": text(
            root.first("div", "result_date") or root.first("span", "result_date")
        ),
    }


def classify_capture(capture: dict) -> dict:
    url = capture["final_url"] or ""
    html = capture["html"] or ""
    page_kinds = {
        "auth/logout": "logout",
        "sso.tenders.example": "login",
        "bids.tenders.example": "bids",
        "tenders.example": "landing",
        "": "other",
    }
    _, host, path = url.rpartition("bids.tenders.example")
    detail_pattern = "get(Bid|SinglePacket)ResultView|showbidDocument|evaluation|bidding/bid|buyer-bid"
    is_home_page = path.strip("/") in ("", "dashboard", "home")
    is_valid_url = bool(host and not is_home_page and re.search(detail_pattern, url))
    markers = (
        "collapse(one|two|three)|seller|vendor|bidder|(financial|technical) evaluation"
    )
    has_content = bool(re.search(f"{markers}|bid_price|bid-result", html.lower()))
    has_captcha = any(
        e.attrs.get("id") == "challenge-running"
        or (
            e.tag == "iframe" and re.search("captcha|turnstile", e.attrs.get("src", ""))
        )
        for e in parse_html(html).all()
    )
    return {
        "page_kind": next(
            kind for substring, kind in page_kinds.items() if substring in url
        ),
        "valid_detail_url": is_valid_url,
        "has_bid_content": has_content,
        "has_captcha": has_captcha,
        "usable": is_valid_url and has_content and not has_captcha,
    }


def _has_ancestor_class(class_name):
    return lambda element: any(
        ancestor.has_class(class_name) for ancestor in element.ancestors()
    )


def _is_in_card_list(element) -> bool:
    return any(
        ancestor.attrs.get("id") == "bidCard" for ancestor in element.ancestors()
    )


def cards(root) -> list[dict]:
    records = []
    for card in root.all(None, "card", _is_in_card_list):
        link = card.first("a", "bid_no_hover", _has_ancestor_class("block_header"))
        if not text(link):
            continue
        title_links = [
            a
            for a in card.all("a", where=_has_ancestor_class("card-body"))
            if "data-content" in a.attrs
        ]
        label = card.first("strong", where=lambda strong: "Quantity" in text(strong))
        siblings = (
            label.parent.content[label.parent.content.index(label) :] if label else []
        )
        buyer_column = card.first(None, "col-md-5") or parse_html("")
        text_nodes = [node for node in buyer_column.walk() if isinstance(node, str)]
        buyer_lines = (
            node.replace("Department Name And Address:", "").strip()
            for node in text_nodes
        )
        records.append(
            {
                "bid_id": text(link),
                "href": link.attrs.get("href", ""),
                "title": next(
                    (a.attrs["data-content"].strip() or text(a) for a in title_links),
                    "",
                ),
                "quantity": next(
                    (node.strip() for node in siblings if isinstance(node, str)), ""
                ),
                "buyer": "\n".join(filter(None, buyer_lines)),
                "start_date": text(card.first("span", "start_date")),
                "end_date": text(card.first("span", "end_date")),
            }
        )
    return records


def resolve_links(href: str) -> dict:
    url = href if href[:4] in ("", "http") else f"{BASE_URL}/{href.removeprefix('/')}"
    last_segment = url.rstrip("/").rpartition("/")[2]
    numeric_id = last_segment if last_segment.isdecimal() else ""
    return {
        "bid_url": url,
        "numeric_id": numeric_id,
        "result_url": numeric_id
        and f"{BASE_URL}/bidding/bid/getBidResultView/{numeric_id}",
        "alternate_url": numeric_id
        and f"{BASE_URL}/bidding/bid/getSinglePacketResultView/{numeric_id}",
    }


def extract_page_state(root) -> dict:
    def parse_page_numbers(elements, pattern):
        numbers = [int(text(e)) for e in elements if re.fullmatch(pattern, text(e))]
        return [number for number in numbers if abs(number) < 2**31]

    in_pagination = _has_ancestor_class("pagination2")
    card_count = len(root.all("div", "card", _is_in_card_list))
    spans = root.all("span", "current", in_pagination)
    current = [
        span for span in spans if not (span.has_class("prev") or span.has_class("next"))
    ]
    return {
        "cards": card_count,
        "awarded": card_count > 0 and "awarded" in text(root.first("body")).lower(),
        "current_page": [*parse_page_numbers(current[:1], r"[+-]?\d+"), 1][0],
        "total_pages": max(
            [1, *parse_page_numbers(root.all("a", "page-link", in_pagination), r"\d+")]
        ),
        "has_next": bool(root.all(None, "pagination2"))
        and not root.all("span", "next", in_pagination),
    }
