"""Rule tables that map raw spellings to canonical categories.

A rule is ``(canonical, exact spellings, substrings)``. Rules apply in order to the
trimmed, lower-cased text and the first match wins; a value matching no rule takes the
column's default. Values here must stay exactly as listed: they define the categories
every downstream table, model and dashboard groups by.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    canonical: str
    exact: tuple[str, ...] = ()
    contains: tuple[str, ...] = ()


@dataclass(frozen=True)
class RuleSet:
    rules: tuple[Rule, ...]
    default: str | None = None


# Gender spellings: exact typos first, then substring rules.
GENDER = RuleSet((
    Rule("female", exact=("female", "fmale", "femal", "f")),
    Rule("male", exact=("male", "mle", "ml", "m")),
    Rule("nonbinary", contains=("non",)),
    Rule("prefer_not_to_say", contains=("prefer",)),
), default="unknown")

# Plan tiers, by substring ('freemium' and 'Free Tier' are free).
PLAN_TYPE = RuleSet((
    Rule("free", contains=("free",)),
    Rule("basic", contains=("basic",)),
    Rule("premium", contains=("premium",)),
), default=None)

# Acquisition channels and their misspellings.
ACQUISITION_CHANNEL = RuleSet((
    Rule("facebook_ads", exact=("facebook_ads", "facebook", "fb", "fbook", "meta_ads")),
    Rule("google_ads", exact=("google_ads", "google", "adwords", "ggl")),
    Rule("referral", exact=("referral", "referal", "friend_ref")),
    Rule("organic", contains=("org",)),
    Rule("email", contains=("mail",)),
), default="unknown")

# Primary device of a user.
PRIMARY_DEVICE = RuleSet((
    Rule("ios", exact=("ios",)),
    Rule("android", exact=("android",)),
    Rule("web", exact=("web",)),
), default="unknown")

# Billing period of a subscription.
BILLING_PERIOD = RuleSet((
    Rule("monthly", exact=("monthly", "mth", "mo")),
    Rule("annual", exact=("annual", "yr", "yearly")),
), default=None)

# Event types and their misspellings.
EVENT_TYPE = RuleSet((
    Rule("app_open", exact=("app_open", "ap_open", "open", "appopen")),
    Rule("complete_session", exact=("complete_session", "complete", "finish_session")),
    Rule("view_paywall", exact=("view_paywall", "view_pay", "paywall_view")),
    Rule("start_trial", exact=("start_trial",)),
    Rule("cancel", exact=("cancel",)),
), default=None)

# Device an event came from.
DEVICE_TYPE = RuleSet((
    Rule("ios", exact=("ios",)),
    Rule("android", exact=("android",)),
    Rule("web", exact=("web",)),
    Rule("other", exact=("windows phone", "playstation")),
), default=None)

# Platform an event came from.
PLATFORM = RuleSet((
    Rule("ios", exact=("ios",)),
    Rule("android", exact=("android",)),
    Rule("web", exact=("web",)),
    Rule("other", exact=("playstation",)),
), default=None)

# Survey ease-of-use answers.
EASE_OF_USE = RuleSet((
    Rule("very_easy", exact=("very_easy", "vry_easy")),
    Rule("easy", exact=("easy",)),
    Rule("neutral", exact=("neutral",)),
    Rule("hard", exact=("hard",)),
    Rule("very_difficult", exact=("very_difficult",)),
), default=None)

# Experiment arms.
VARIANT = RuleSet((
    Rule("control", exact=("control", "cntrl", "cotnrol")),
    Rule("treatment", exact=("treatment", "treatmentt")),
), default=None)

# Event types that count as engagement (every recognised type except cancel).
ENGAGEMENT_EVENTS = ("app_open", "complete_session", "view_paywall", "start_trial")

# Date patterns per raw column, tried in order; the first that parses wins.
SIGNUP_DATE_FORMATS = ("yyyy-M-d", "d-M-yyyy", "M/d/yyyy", "MMM d yyyy")
SUBSCRIPTION_DATE_FORMATS = ("yyyy-M-d",)
RESPONSE_DATE_FORMATS = ("d-M-yyyy", "yyyy-M-d")
ASSIGNMENT_DATE_FORMATS = ("M/d/yyyy", "yyyy-M-d")

# Boolean spellings, compared after trimming and upper-casing.
TRUE_SPELLINGS = ("TRUE", "1", "T")
FALSE_SPELLINGS = ("FALSE", "0", "F")
