"""Default vocabulary for the URL filter."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Term:
    """A URL filter term. A ``strict`` term blocks a URL on its own; a soft term adds its ``weight`` once per URL.

    Terms match whole words by default. ``anywhere`` enables substring matching, for terms that are unlikely to
    occur inside ordinary words.
    """

    text: str
    weight: float = 1.0
    strict: bool = False
    anywhere: bool = False


# Indicators of adult, gambling, pharma spam, piracy and advertising sites, from strongest to weakest.
_STRICT_SUBSTRING_TERMS = (
    "porn",
    "hentai",
    "viagra",
    "onlinecasino",
    "sportsbook",
    "paydayloan",
)
_STRICT_WORD_TERMS = (
    "xxx",
    "camgirls",
    "casino",
    "casinos",
    "free spins",
    "cialis",
    "payday loan",
    "payday loans",
    "warez",
)
_HIGH_WEIGHT_TERMS = (
    *("adult", "erotic", "escort", "nude", "sex", "sexy"),
    *(
        "bet",
        "bets",
        "betting",
        "gambling",
        "jackpot",
        "lottery",
        "poker",
        "roulette",
        "slots",
    ),
    *("pills", "steroids", "keygen", "replica", "torrent"),
    *("ads", "adserver", "affiliate", "popunder", "popup"),
)
_LOW_WEIGHT_TERMS = (
    "bonus",
    "cams",
    "cash",
    "cheap",
    "click",
    "crack",
    "free",
    "hot",
    "odds",
    "prize",
    "track",
    "win",
)

TERMS = (
    *(Term(text, strict=True, anywhere=True) for text in _STRICT_SUBSTRING_TERMS),
    *(Term(text, strict=True) for text in _STRICT_WORD_TERMS),
    *(Term(text, 1.0) for text in _HIGH_WEIGHT_TERMS),
    *(Term(text, 0.5) for text in _LOW_WEIGHT_TERMS),
)
