"""Candidate extraction and regex, gazetteer and context labelers for personal data (PII).

A *candidate* is a struct with the fields of `spans.matches` plus `kind` and `passes_check`, which
is null for kinds without a validator. A labeler votes +1 for PII, -1 for non-PII, or 0 to abstain.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from indexwarden.functions.logic import let
from indexwarden.llm.spans import matches

# Kinds that count as PII whenever they pass validation. The lookbehinds and possessive quantifiers
# do not affect what matches; they prevent quadratic backtracking and stack overflows on very long
# runs of letters or digits.
BASE_KIND_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# A single-character prefilter is much faster than a regex search and rules out most texts.
_REQUIRED_CHAR_BY_KIND = {"email": "@", "phone": "+"}

# Gazetteers: common given and family names, name stopwords, and street types.
GIVEN_NAMES = """
    ahmed alice ana andrea andrew anna anne antonio barbara carlos carmen catherine charles chen
    claire daniel david elena elizabeth emily emma fatima francisco françois george hans helen
    isabel ivan jacques james jane javier jean jennifer jessica john josé joseph juan julia karen
    klaus laura linda lisa lucía luis manuel maria maría marie mark martin mary matthew michael
    michel miguel mohammed monika nathalie olga oliver patricia paul peter philippe pierre priya
    richard robert sabine sarah sofia sophie stefan susan thomas ursula wei william wolfgang yuki
""".split()
FAMILY_NAMES = """
    ali anderson becker bernard brown chen clark davis doe dubois durand fernández fischer garcia
    garcía gonzález harris hernández hoffmann ivanov jackson johnson jones khan kim kumar laurent
    lee lefebvre leroy lewis li lópez martin martínez meyer miller moore moreau müller nguyen patel
    pérez petit robinson rodríguez rossi sánchez sato schmidt schneider schulz silva singh smith
    suzuki taylor thompson wagner walker wang weber williams wilson zhang
""".split()
NAME_STOPWORDS = """
    the and of to in is it that for with this was are from by on at as be or an der die das und ein
    eine ist mit von le la les de des du et un une el los las que en license licence public general
    version university company bank street road city county river lake north south east west new
    united states kingdom san saint monday tuesday wednesday thursday friday saturday sunday
""".split()
STREET_TYPES = "Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Court|Square|Way"

_NAME_CUES = (
    "Mr|Mrs|Ms|Dr|Prof|Dear|Hello|Hi|Contact|Call|Ask|Herr|Frau|Mme|Señor|Señora"
)
_NAME_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,24}+"

# Kinds that require classification, each mapped to its pattern and the cue words that precede it.
CONTEXTUAL_KINDS = {
    "national_id": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}", "ssn|social security|tax id"),
    "local_phone": (
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])?[0-9]{3}[.-][0-9]{4}",
        "call|phone|tel|telefon|mobile|fax",
    ),
    "birth_date": (
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}",
        "born|birth|birthday|dob|geboren",
    ),
    "address": (
        rf"[0-9]{{1,5}} (?:{_NAME_WORD_PATTERN} ){{1,3}}(?:{STREET_TYPES})",
        "lives?|living|address|resides|ship to",
    ),
    "iban": (
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
        "iban|account|konto",
    ),
    "secret": (
        r"(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{12,}+",
        "password|passwd|pwd|token|secret|key|api_key|bearer",
    ),
    "name": (
        rf"(?=\p{{Lu}})(?!(?:{_NAME_CUES}) ){_NAME_WORD_PATTERN} {_NAME_WORD_PATTERN}",
        f"{_NAME_CUES}|name is|signed|regards",
    ),
}

KINDS = (*BASE_KIND_PATTERNS, *CONTEXTUAL_KINDS)

_NON_PII_CUES = (
    "version|order|invoice|isbn|serial|part|ticket|commit|checksum|md5|pages?"
)
_API_KEY_PREFIX_PATTERN = "^(?:AKIA|ASIA|AIza|gh[opsu]_|sk_live_|sk_test_)"


def extract_base_candidates(text: Column) -> Column:
    """Extract candidates for the base kinds, matching each kind independently."""

    def extract_kind(kind: str, pattern: str) -> Column:
        prefiltered_text = F.when(
            text.contains(_REQUIRED_CHAR_BY_KIND.get(kind, "")), text
        ).otherwise("")
        kind_matches = let(
            prefiltered_text, lambda bound_text: matches(bound_text, pattern)
        )
        return F.transform(
            kind_matches, lambda match: _build_candidate(match, F.lit(kind), [kind])
        )

    return F.concat(
        *[extract_kind(kind, pattern) for kind, pattern in BASE_KIND_PATTERNS.items()]
    )


def extract_contextual_candidates(text: Column) -> Column:
    """Extract all contextual candidates in one pass, assigning each the first matching kind."""
    patterns_by_kind = {kind: regex for kind, (regex, _) in CONTEXTUAL_KINDS.items()}
    # Plain lowercase words cannot match, so skip them before trying any of the patterns.
    token_start = r"(?<![\p{L}0-9_])(?!\p{Ll}++[ ,.])"
    pattern = (
        rf"{token_start}(?:{'|'.join(patterns_by_kind.values())})(?![\p{{L}}0-9_])"
    )

    def to_candidate(match: Column) -> Column:
        kind_cases = [
            F.when(match["value"].rlike(f"^(?:{regex})$"), kind)
            for kind, regex in patterns_by_kind.items()
        ]
        return let(
            F.coalesce(*kind_cases),
            lambda kind: _build_candidate(match, kind, patterns_by_kind),
        )

    return F.transform(matches(text, pattern), to_candidate)


def votes(candidate: Column) -> dict[str, Column]:
    """Return each labeler's vote on a candidate, keyed by labeler name."""
    kind, value, before, after = (
        candidate[field] for field in ("kind", "value", "before", "after")
    )
    is_name = kind == "name"
    is_secret = kind == "secret"
    first_word, last_word = (
        F.lower(F.substring_index(value, " ", count)) for count in (1, -1)
    )
    is_given_name = first_word.isin(GIVEN_NAMES)
    is_family_name = last_word.isin(FAMILY_NAMES)
    has_area_code = kind.endswith("phone") & value.rlike(r"\d{3}\W{1,2}\d{3}\W\d{4}$")
    has_cue = F.coalesce(
        *[
            F.when(kind == name, _follows_cue(before, cues))
            for name, (_, cues) in CONTEXTUAL_KINDS.items()
        ],
        _follows_cue(before, "e-?mail|contact|ip|host|card|visa|call|phone|tel"),
    )
    needs_cue = (
        (kind == "birth_date")
        | ((kind == "local_phone") & ~has_area_code)
        | (is_secret & ~value.rlike(_API_KEY_PREFIX_PATTERN))
        | (is_name & ~(is_given_name & is_family_name))
    )
    return {
        "regex_check": _vote(candidate["passes_check"], ~candidate["passes_check"]),
        "regex_area_code": _vote(yes=has_area_code),
        "regex_key_prefix": _vote(yes=is_secret & value.rlike(_API_KEY_PREFIX_PATTERN)),
        "regex_placeholder": _vote(
            no=value.rlike(r"^(\p{L}+) \1$|^\W*+([0-9])(?:\W|\2)*+$")
        ),
        "gazetteer_given_name": _vote(yes=is_name & is_given_name),
        "gazetteer_family_name": _vote(yes=is_name & is_family_name),
        "gazetteer_no_name": _vote(
            no=is_name
            & (first_word.isin(NAME_STOPWORDS) | last_word.isin(NAME_STOPWORDS))
        ),
        "gazetteer_unknown_name": _vote(
            no=is_name & ~is_given_name & ~is_family_name & ~has_cue
        ),
        "gazetteer_street": _vote(yes=kind == "address"),
        "context_announced": _vote(yes=has_cue),
        "context_unannounced": _vote(no=needs_cue & ~has_cue),
        "context_assigned": _vote(yes=is_secret & before.rlike(r"[=:]\s*[\"']?$")),
        "context_impersonal": _vote(no=_follows_cue(before, _NON_PII_CUES)),
        "context_following": _vote(
            is_name & after.rlike(r"^,? (?:said|says|wrote|was born|lives)\b"),
            is_name
            & after.rlike(r"^,? (?:Inc|Ltd|GmbH|Corp|University|Street|Award)\b"),
        ),
    }


def _vote(yes: Column | bool = False, no: Column | bool = False) -> Column:
    return F.when(F.lit(yes), 1).when(F.lit(no), -1).otherwise(0)


def _follows_cue(preceding_text: Column, cues: str) -> Column:
    """Return whether the preceding text ends with a cue followed by at most two filler words."""
    filler_words = "is|on|at|to|me|us|no|nr|number|address|am"
    return preceding_text.rlike(
        rf"(?i)\b(?:{cues})(?:\W+(?:{filler_words})){{0,2}}\W*$"
    )


def _build_candidate(
    match: Column, kind: Column, possible_kinds: Iterable[str]
) -> Column:
    kinds_to_validate = [name for name in possible_kinds if name in _VALIDATORS]
    checks = [
        F.when(kind == name, _VALIDATORS[name](match["value"]))
        for name in kinds_to_validate
    ]
    return match.withField("kind", kind).withField("passes_check", F.coalesce(*checks))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        doubled = F.translate(digits, "0123456789", "0246813579")

        def add_digit(acc: Column, position: Column) -> Column:
            source = F.when(position % 2 == 0, doubled).otherwise(digits)
            return acc + source.substr(-position, F.lit(1)).cast("int")

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    rotated = F.regexp_replace(value, "^(....)(.*)$", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_mod97
        )
        == 1
    )


_VALIDATORS = {
    "email": lambda _: F.lit(True),
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: F.length(_extract_digits(value)).between(10, 15),
    "national_id": lambda value: value.rlike(r"^(?!000|666|9)...-(?!00)..-(?!0000)"),
    "iban": _is_iban,
}
