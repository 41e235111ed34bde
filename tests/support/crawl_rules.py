"""Row-by-row, pure-Python reference implementations of the queries over captured pages."""

from collections import defaultdict
from datetime import UTC, datetime
from functools import cache
from itertools import groupby
from operator import itemgetter

from bidlens.schemas import BID_FIELDS
from tests.support import page_rules as rules
from tests.support.rows import read_table_rows
from tests.support.text_rules import reference_normalize_name, reference_parse_price


def select_columns(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


@cache
def _parse_captures(tables) -> list[dict]:
    rows = sorted(
        read_table_rows(tables, "result_pages"),
        key=itemgetter("fetched_at", "capture_id"),
    )
    return [
        row | rules.classify_capture(row) | {"root": rules.parse_html(row["html"])}
        for row in rows
    ]


@cache
def _parse_listing_pages(tables) -> list[dict]:
    rows = sorted(
        read_table_rows(tables, "listing_pages"),
        key=itemgetter("fetched_at", "page_id"),
    )
    return [row | {"root": rules.parse_html(row["html"])} for row in rows]


def _extract_page_cards(page: dict) -> list[dict]:
    numbered_cards = enumerate(rules.cards(page["root"]), 1)
    return [
        {"page_id": page["page_id"], "card_no": n} | card for n, card in numbered_cards
    ]


def _collect_run_cards(tables) -> list[dict]:
    all_cards = []
    for run in read_table_rows(tables, "crawl_runs"):
        latest_pages = {
            p["page_no"]: p
            for p in _parse_listing_pages(tables)
            if p["run_id"] == run["run_id"]
        }
        cards = []
        for _, page in sorted(latest_pages.items()):
            cards += _extract_page_cards(page)
            if (
                not _extract_page_cards(page)
                or not rules.extract_page_state(page["root"])["has_next"]
            ):
                break
        target_count = (
            30 if run["target_count"] is None else max(run["target_count"], 0)
        )
        all_cards += [
            {"run_id": run["run_id"], "record_no": n}
            | card
            | rules.resolve_links(card["href"])
            for n, card in enumerate(cards[:target_count], 1)
        ]
    return all_cards


def _get_capture_attempts(tables, card: dict, visit: str) -> list[dict]:
    visit_key = (card["run_id"], card["bid_id"], visit)
    return [
        c
        for c in _parse_captures(tables)
        if (c["run_id"], c["bid_id"], c["visit"]) == visit_key
    ]


def _select_effective_captures(tables, card: dict) -> tuple[list, list]:
    results = [c for c in _get_capture_attempts(tables, card, "result") if c["html"]]
    evaluations = [
        c
        for c in _get_capture_attempts(tables, card, "evaluation")
        if c["valid_detail_url"]
    ]
    return results[-1:], evaluations[-1:]


def _extract_bid_outcome(tables, card: dict) -> tuple[dict | None, list | None]:
    results, evaluations = _select_effective_captures(tables, card)
    return (
        (
            select_columns(card, "bid_id") | rules.result(results[-1]["root"])
            if results
            else None
        ),
        rules.vendors(evaluations[-1]["root"]) if evaluations else None,
    )


def _blocks(captures: list[dict]) -> dict:
    return {
        "captchas": sum(c["has_captcha"] for c in captures),
        "logins": sum(c["page_kind"] == "login" for c in captures),
    }


def html_table_cells(tables):
    captures = _parse_captures(tables)
    return [
        select_columns(c, "capture_id") | cell
        for c in captures
        for cell in rules.extract_cells(c["root"])
    ]


def choose_result_table(tables):
    return [
        select_columns(c, "capture_id") | rules.find_result_table(c["root"])
        for c in _parse_captures(tables)
    ]


def extract_vendor_rows(tables):
    return [
        {"capture_id": c["capture_id"], "row_no": n, "bid_id": c["bid_id"]} | vendor_row
        for c in _parse_captures(tables)
        for n, vendor_row in enumerate(rules.vendors(c["root"]), 1)
    ]


def extract_bid_results(tables):
    nonempty_captures = (c for c in _parse_captures(tables) if c["html"])
    return [
        select_columns(c, "capture_id", "bid_id") | rules.result(c["root"])
        for c in nonempty_captures
    ]


def classify_captures(tables):
    return [
        select_columns(c, "capture_id") | rules.classify_capture(c)
        for c in _parse_captures(tables)
    ]


def extract_bid_cards(tables):
    return [
        card
        for page in _parse_listing_pages(tables)
        for card in _extract_page_cards(page)
    ]


def resolve_bid_links(tables):
    cards = extract_bid_cards(tables)
    return [
        select_columns(c, "page_id", "card_no", "bid_id")
        | rules.resolve_links(c["href"])
        for c in cards
    ]


def listing_page_state(tables):
    return [
        select_columns(page, "page_id") | rules.extract_page_state(page["root"])
        for page in _parse_listing_pages(tables)
    ]


def collect_run_listings(tables):
    columns = ("run_id", "record_no", "page_id", "card_no", "bid_id")
    return [select_columns(card, *columns) for card in _collect_run_cards(tables)]


def extract_bid_records(tables):
    records = []
    for card in _collect_run_cards(tables):
        result, vendors = _extract_bid_outcome(tables, card)
        request_urls = [
            c["request_url"]
            for captures in _select_effective_captures(tables, card)
            for c in captures
        ]
        if card["alternate_url"] in request_urls:
            card = card | {"result_url": card["alternate_url"]}
        nested_fields = {
            "bid": {field: card.get(field, "") for field in BID_FIELDS},
            "result": result,
            "evaluations": [
                select_columns(card, "bid_id") | v | {"remarks": ""}
                for v in vendors or []
            ],
        }
        records.append(select_columns(card, "run_id", "record_no") | nested_fields)
    return records


def crawl_coverage(tables):
    rows, all_cards = [], _collect_run_cards(tables)
    for run in read_table_rows(tables, "crawl_runs"):
        cards = [card for card in all_cards if card["run_id"] == run["run_id"]]
        outcomes = {
            card["bid_id"]: _extract_bid_outcome(tables, card) for card in cards
        }.values()
        result_count = sum(result is not None for result, _ in outcomes)
        evaluations = [vendors for _, vendors in outcomes if vendors is not None]
        rows.append(
            {
                "run_id": run["run_id"],
                "total_bids": len(cards),
                "results_found": result_count,
                "results_skipped": len(cards) - result_count,
                "with_evaluations": sum(map(bool, evaluations)),
                "empty_evaluations": evaluations.count([]),
                "evaluations_failed": len(cards) - len(evaluations),
            }
        )
    return rows


def visit_disagreements(tables):
    def normalize_summary(summary: tuple) -> tuple:
        return (
            summary[0],
            reference_normalize_name(summary[1]),
            repr(reference_parse_price(summary[2])),
        )

    rows = []
    for capture in {
        (c["run_id"], c["bid_id"]): c for c in _parse_captures(tables)
    }.values():
        result, vendors = _extract_bid_outcome(tables, capture)
        if not (result and result["num_bidders"] and vendors):
            continue
        winner = [{}, *(v for v in vendors if v["vendor_rank"] in ("L1", "l1"))][-1]
        result_summary = (
            result["num_bidders"],
            result["winner_name"],
            result["winner_price"],
        )
        evaluation_summary = (
            len(vendors),
            winner.get("vendor_name", ""),
            winner.get("vendor_price", ""),
        )
        if normalize_summary(result_summary) != normalize_summary(evaluation_summary):
            rows.append(select_columns(capture, "run_id", "bid_id"))
            for field, a, b in zip(
                ("bidders", "winner", "price"), result_summary, evaluation_summary
            ):
                rows[-1] |= {f"result_{field}": a, f"evaluation_{field}": b}
    return rows


def refetch_queue(tables):
    queue = []
    for card in {
        (c["run_id"], c["bid_id"]): c for c in reversed(_collect_run_cards(tables))
    }.values():
        for visit, success_flag in (
            ("result", "has_bid_content"),
            ("evaluation", "valid_detail_url"),
        ):
            attempts = _get_capture_attempts(tables, card, visit)
            if card["bid_url"] and not any(
                attempt[success_flag] for attempt in attempts
            ):
                pending_fetch = {
                    "visit": visit,
                    "attempts": len(attempts),
                    "last_kind": attempts[-1]["page_kind"] if attempts else None,
                    "next_url": card["alternate_url" if attempts else "result_url"]
                    or card["bid_url"],
                }
                queue.append(select_columns(card, "run_id", "bid_id") | pending_fetch)
    return queue


def layout_drift(tables):
    layout_groups = defaultdict(list)
    for capture in _parse_captures(tables):
        table = rules.find_result_table(capture["root"])
        if table["table_no"]:
            month = capture["fetched_at"].date().replace(day=1)
            layout_groups[month, "|".join(table["headers"]).lower()].append(
                table | capture
            )
    monthly_totals = {
        m: sum(len(v) for k, v in layout_groups.items() if k[0] == m)
        for m, _ in layout_groups
    }
    return [
        {
            "fetch_month": month,
            "layout": layout,
            "captures": len(group),
            "without_vendors": sum(not rules.vendors(c["root"]) for c in group),
            "without_price_column": sum(c["price_col"] is None for c in group),
            "share_pct": 100 * len(group) / monthly_totals[month],
            "is_new": not any(
                other_layout == layout and other_month < month
                for other_month, other_layout in layout_groups
            ),
        }
        for (month, layout), group in layout_groups.items()
    ]


def blocked_episodes(tables):
    episodes = []
    for run_id in {capture["run_id"] for capture in _parse_captures(tables)}:
        run_captures = [
            capture
            for capture in _parse_captures(tables)
            if capture["run_id"] == run_id
        ]
        streaks = [
            list(group) for _, group in groupby(run_captures, itemgetter("usable"))
        ]
        for streak, next_streak in zip(streaks, [*streaks[1:], [{"fetched_at": None}]]):
            if len(streak) >= 2 and not streak[0]["usable"]:
                episodes.append(
                    {
                        "run_id": run_id,
                        "first_capture_id": streak[0]["capture_id"],
                        "started_at": streak[0]["fetched_at"],
                        "ended_at": streak[-1]["fetched_at"],
                        "captures": len(streak),
                        "bids": len({capture["bid_id"] for capture in streak}),
                        **_blocks(streak),
                        "recovered_at": next_streak[0]["fetched_at"],
                    }
                )
    return episodes


def stream_page_results(tables):
    latest_by_bid = {c["bid_id"]: c for c in _parse_captures(tables) if c["usable"]}
    result_columns = ("winner_name", "winner_price", "num_bidders", "result_date")
    return [
        select_columns(
            c | rules.result(c["root"]),
            "bid_id",
            "capture_id",
            "fetched_at",
            *result_columns,
        )
        for c in latest_by_bid.values()
    ]


def stream_crawl_health(tables):
    windows = defaultdict(list)
    for capture in _parse_captures(tables):
        for offset_seconds in (0, 300):
            windows[
                capture["fetched_at"].timestamp() // 300 * 300 - offset_seconds
            ].append(capture)
    return [
        {
            "window_start": datetime.fromtimestamp(start, UTC),
            "captures": len(group),
            "failed": (failed := sum(not capture["usable"] for capture in group)),
            **_blocks(group),
            "alert": len(group) >= 10 and 4 * failed > len(group),
        }
        for start, group in windows.items()
    ]
