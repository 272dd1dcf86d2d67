"""Classify a (source, medium, campaign) triple into a marketing channel.

The rules are declared in two ordered tables, one for paid traffic and one for unpaid, and the first matching
rule applies. They are rendered as a single SQL expression shared by the DataFrame API and the SQL function.
Matching is literal and case-sensitive, so callers must lowercase their input first.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DIRECT = "direct"
OTHER_PAID = "other_paid"
OTHER = "(other)"

# The source and medium names that the channel rules recognise.
UNSET_MEDIUMS = ("(not set)", "(none)")
PAID_SEARCH_SOURCES = ("google", "bing")
PAID_SOCIAL_SOURCES = (
    "twitter",
    "facebook",
    "fb",
    "instagram",
    "ig",
    "linkedin",
    "pinterest",
)
DISPLAY_MEDIUMS = ("display", "banner", "expandable", "interstitial", "cpm")
SOCIAL_SOURCE_SUBSTRINGS = (
    "twitter",
    "t.co",
    "facebook",
    "instagram",
    "linkedin",
    "lnkd.in",
    "pinterest",
)
SOCIAL_MEDIUMS = (
    "social",
    "social_advertising",
    "social-advertising",
    "social_network",
    "social-network",
    "social_media",
    "social-media",
    "sm",
    "social-unpaid",
    "social_unpaid",
)
SEARCH_SOURCES = ("google", "bing", "yahoo", "baidu", "duckduckgo", "yandex", "ask")
EMAIL_NAMES = ("email", "mail", "e-mail", "e_mail", "e mail")
WEBMAIL_SOURCES = ("mail.google.com",)
AFFILIATE_MEDIUMS = ("affiliate", "affiliates")

# Regexes that identify paid and push-notification mediums.
PAID_MEDIUM_PATTERN = r"cp|^ppc\z|^paid"
PUSH_MEDIUM_PATTERN = r"push\z|mobile|notification"


def _is_in(text: str, *values: str) -> str:
    literals = ", ".join(f"'{value}'" for value in values)
    # Spark's codegen unrolls IN per value, which would push the rules past the JVM's method size limit for compilation.
    return (
        f"array_contains(array({literals}), {text})"
        if len(values) > 1
        else f"{text} = {literals}"
    )


def _contains_any(text: str, *substrings: str) -> str:
    return (
        _matches(text, "|".join(map(re.escape, substrings)))
        if len(substrings) > 1
        else f"contains({text}, '{substrings[0]}')"
    )


def _matches(text: str, pattern: str) -> str:
    return f"{text} RLIKE r'{pattern}'"


def _any(*conditions: str) -> str:
    return f"({' OR '.join(conditions)})"


def _all(*conditions: str) -> str:
    return f"({' AND '.join(conditions)})"


def _paid_rules(source: str, medium: str, campaign: str) -> dict[str, str]:
    return {
        "shopping_paid": _contains_any(campaign, "shop"),
        "search_paid": _is_in(source, *PAID_SEARCH_SOURCES),
        "social_paid": _is_in(source, *PAID_SOCIAL_SOURCES),
        "video_paid": _is_in(source, "youtube"),
        "display": _is_in(medium, *DISPLAY_MEDIUMS),
    }


def _unpaid_rules(source: str, medium: str) -> dict[str, str]:
    return {
        # This is the only rule where a null source or medium counts as a match.
        DIRECT: _all(_is_in(source, "direct"), _is_in(medium, *UNSET_MEDIUMS))
        + " IS NOT FALSE",
        "social_paid": _all(
            _is_in(medium, "social_paid"), _is_in(source, *PAID_SOCIAL_SOURCES)
        ),
        "display": _is_in(medium, *DISPLAY_MEDIUMS),
        "shopping_organic": _contains_any(medium, "shop"),
        "social_organic": _any(
            _contains_any(source, *SOCIAL_SOURCE_SUBSTRINGS),
            _is_in(medium, *SOCIAL_MEDIUMS),
        ),
        "video_organic": _contains_any(medium, "video"),
        "search_organic": _any(
            _is_in(source, *SEARCH_SOURCES), _is_in(medium, "organic")
        ),
        "email": _any(
            _is_in(source, *EMAIL_NAMES, *WEBMAIL_SOURCES), _is_in(medium, *EMAIL_NAMES)
        ),
        "affiliate": _is_in(medium, *AFFILIATE_MEDIUMS),
        "referral": _is_in(medium, "referral"),
        "audio": _is_in(medium, "audio"),
        "sms": _is_in(medium, "sms"),
        "mobile_push": _matches(medium, PUSH_MEDIUM_PATTERN),
    }


def _build_case_when(rules: dict[str, str], default: str) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN '{channel}'" for channel, condition in rules.items()
    )
    return f"CASE {branches} ELSE '{default}' END"


CHANNELS = tuple(
    sorted({*_paid_rules("", "", ""), OTHER_PAID, *_unpaid_rules("", ""), OTHER})
)


def channel_grouping_sql(source: str, medium: str, campaign: str) -> str:
    """Render the channel rules as Spark SQL over three column names or SQL expressions."""
    source = f"({source})"
    medium = f"({medium})"
    campaign = f"({campaign})"
    paid_sql = _build_case_when(_paid_rules(source, medium, campaign), OTHER_PAID)
    return f"if({_matches(medium, PAID_MEDIUM_PATTERN)}, {paid_sql}, {_build_case_when(_unpaid_rules(source, medium), OTHER)})"


def channel_grouping(source: str, medium: str, campaign: str) -> Column:
    """Map three string columns, given by name or as SQL expressions, to one of ``CHANNELS``; never null."""
    return F.expr(channel_grouping_sql(source, medium, campaign))
