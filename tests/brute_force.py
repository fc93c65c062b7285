"""Slow, row-at-a-time reference implementations used as test oracles."""

import hashlib
import re
import unicodedata
from html import escape
from itertools import groupby

import numpy as np

from advertmill import settings

WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c)[0] == "Z"
)


def is_word_character(character: str) -> bool:
    return bool(character) and unicodedata.category(character)[0] in "LN"


def arm(visit_id: int, seed: int = settings.SEED) -> int:
    hash_value = int(hashlib.md5(f"arm:{seed}:{visit_id}".encode()).hexdigest()[:8], 16)
    return (0, 0, 0, 0, 1, 2, 3, 4)[hash_value % 8]


def anonymize(text: str | None, company: str | None) -> tuple[str | None, int]:
    name = (company or "").strip(WHITE_SPACE)
    if text is None or not name:
        return text, 0
    result, count, pos = "", 0, 0
    while pos < len(text):
        prefix, end = text[:pos], pos + len(name)
        has_word_boundaries = not is_word_character(
            prefix[-1:]
        ) and not is_word_character(text[end : end + 1])
        if has_word_boundaries and text[pos:end].lower() == name.lower():
            starts_sentence = not prefix or prefix.endswith(("\n", ". ", "! ", "? "))
            result += "The hiring company" if starts_sentence else "the hiring company"
            count, pos = count + 1, end
        else:
            result, pos = result + text[pos], pos + 1
    return result, count


def _parse_line(line: str) -> tuple[str, str]:
    marker, _, rest = line.partition(" ")
    if not line or (len(line) >= 3 and set(line) == {"-"}):
        return "", ""
    if rest and set(marker) == {"#"}:
        return "h2" if len(marker) <= 2 else "h3", rest
    if len(line) > 4 and line[:2] == line[-2:] == "**" and "*" not in line[2:-2]:
        return "h3", line[2:-2]
    return ("li", rest) if rest and marker in ("*", "-", "•") else ("p", line)


def body_html(description: str | None) -> str:
    elements = (
        _parse_line(line.strip(WHITE_SPACE)) for line in (description or "").split("\n")
    )
    html = ""
    for tag, group in groupby(elements, key=lambda element: element[0]):
        inner = "".join(
            f"<{tag}>{escape(text.strip(WHITE_SPACE), quote=False)}</{tag}>"
            for _, text in group
            if tag
        )
        html += f"<ul>{inner}</ul>" if tag == "li" else inner
    return html


def insert_treatments(html: str, treatment_html: str) -> tuple[str, bool]:
    keyword_match = re.search("|".join(settings.KEYWORDS), html, re.IGNORECASE)
    closing_tag = keyword_match and re.compile("</ul>", re.IGNORECASE).search(
        html, keyword_match.end()
    )
    insert_pos = closing_tag.end() if closing_tag else len(html)
    return html[:insert_pos] + treatment_html + html[insert_pos:], bool(closing_tag)


def area_under_roc(labeled_scores: list[tuple[int | None, float]]) -> float:
    """Compute ROC AUC from (label, score) pairs as the probability that a positive outscores a negative."""
    positives, negatives = (
        [score for label, score in labeled_scores if label == target]
        for target in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / len(positives) / len(negatives)


def estimate_adjusted_effects(units: list[tuple]) -> list[float]:
    """Estimate treatment effects by OLS on (advert, day, arm, continued) rows, with advert and day fixed effects."""
    adverts, days, arms, continued = map(np.array, zip(*units, strict=True))
    factors = (
        (arms, np.arange(1, 5)),
        (adverts, np.unique(adverts)),
        (days, np.unique(days)),
    )
    design_matrix = np.hstack(
        [values[:, None] == levels for values, levels in factors]
    ).astype(float)
    return np.linalg.lstsq(design_matrix, continued.astype(float), rcond=1e-10)[0][
        :4
    ].tolist()
