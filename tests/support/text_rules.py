"""Pure-Python reference implementations of price parsing and name normalization."""

import re

from bidlens.functions.names import ABBREVIATIONS


def reference_parse_price(text: str) -> float:
    cleaned = text.translate(dict.fromkeys(map(ord, "₹\u00a0,"))).strip()
    for candidate in (cleaned, *re.findall(r"\d+(?:\.\d+)?", cleaned)):
        try:
            return float(candidate)
        except ValueError:
            continue
    return 0.0


def reference_normalize_name(name: str) -> str:
    tokens = re.findall(r"\w+|\W", " ".join(name.lower().split()))
    return "".join(ABBREVIATIONS.get(token, token) for token in tokens if token != ".")
