"""PII candidate patterns and labeling functions, implemented entirely as Spark expressions.

A vote is +1 (PII), -1 (not PII) or 0 (abstain). Patterns avoid backtracking into repetitions and never restart
inside a run that failed to match, so they use linear time and constant stack space on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
    when,
)

# Common given names and family names in English, German, French and Spanish.
GIVEN_NAMES = (
    "alice andreas anna antonio barbara carlos carmen charles claire daniel david elena elizabeth emily emma "
    "françois hans isabel james jane javier jean jennifer john josé joseph juan julia karl klaus laura linda "
    "louis luis manuel maria maría marie mary michael michel monika nathalie patricia paul peter pierre richard "
    "robert sarah sophie stefan susan thomas ursula william wolfgang"
).split()
FAMILY_NAMES = (
    "becker bernard brown davis dubois dupont durand fernández fischer garcia garcía gonzález hoffmann johnson "
    "jones lefebvre lópez martin martínez meyer miller moreau müller pérez petit rodríguez sánchez schmidt "
    "schneider smith taylor wagner weber williams wilson"
).split()
# Words indicating that a capitalized phrase names an organization, a work or a place.
NON_PERSON_WORDS = (
    "agency airport association bank city college commons company corporation county foundation gmbh hospital inc "
    "institute licence license ltd museum policy project reserved school society software university version"
).split()
# Words indicating that the number after them is a reference or a quantity.
REFERENCE_CUES = "build commit doi invoice isbn model order part release section serial sku total version".split()

_STREET_WORDS = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way".split()
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono telephone téléphone"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Return whether `value` has 16 to 19 digits and passes the Luhn check."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    checksum = aggregate(
        transform(reversed_digits, compute_luhn_term),
        lit(0),
        lambda acc, term: acc + term,
    )
    return length(_extract_digits(value)).between(16, 19) & (checksum % 10 == 0)


def _full_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    pattern: regex that extracts leftmost, non-overlapping candidates.
    trace: cheap prefilter regex that matches any text containing a candidate.
    cues: context keywords that typically precede this kind of PII.
    valid: validation that a candidate must pass to be reported.
    layout: regex for the usual format of a real value.
    certain: whether valid candidates are reported regardless of the labelers' votes.
    """

    name: str
    pattern: str
    trace: str
    cues: str
    valid: Callable[[Column], Column] | None = None
    layout: str | None = None
    certain: bool = False


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trace="@",
        cues="contact correo courriel email mail write",
        layout=r".*\.[A-Za-z]{2,}",
        certain=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        trace=r"\.[0-9]++\.",
        cues="client host ip login server",
        valid=_full_matcher(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        layout=r"[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}",
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        trace=r"[0-9][ -]?[0-9][ -]?[0-9]",
        cues="amex card carte credit karte mastercard tarjeta visa",
        valid=_is_card_number,
        layout=r"[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trace=r"\+[0-9]",
        cues=_PHONE_CUES,
        valid=lambda value: length(_extract_digits(value)).between(8, 15),
        layout=r"\+[1-9][0-9]{0,2} ?(?:\([0-9]{1,4}\))?(?:[ .-]?[0-9]{1,8}+){1,5}",
        certain=True,
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![0-9+].)[0-9]{1,4}\)?[ ./-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
        trace=r"[0-9][ .-][0-9]{3}",
        cues=_PHONE_CUES,
        layout=r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}",
    ),
    PiiKind(
        "social_security",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        trace=r"-[0-9]{2}-",
        cues="security social ssn taxpayer",
        valid=_full_matcher(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    ),
    PiiKind(
        "birth_date",
        r"[0-9](?<![0-9.].)(?:[0-9]{3}-[01][0-9]-[0-3][0-9]|[0-9]?([./])[0-3]?[0-9]\1(?:19|20)[0-9]{2})(?![0-9])",
        trace=r"[0-9][./-][0-9]{1,2}[./-][0-9]",
        cues="birth birthday born dob geboren nacida nacido né née",
    ),
    PiiKind(
        "address",
        rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{'|'.join(_STREET_WORDS)})\b",
        trace=r"[0-9] \p{Lu}",
        cues="address deliver home live lives resides ship",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)(?!(?:ear|err|rau|adame|onsieur|eñora?|rs?|s) )\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+",
        trace=r" \p{Lu}(?<=\p{Ll}..)",
        cues="author dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed",
    ),
)


def by_kind(build_expr: Callable[[PiiKind], Column | None]) -> Column:
    """Select the expression for each candidate's `kind` (an index into `PII_KINDS`), or null if it has none."""
    branches = (
        (kind_index, build_expr(kind)) for kind_index, kind in enumerate(PII_KINDS)
    )
    return coalesce(
        *(
            when(col("kind") == kind_index, value)
            for kind_index, value in branches
            if value is not None
        )
    )


def is_valid_candidate() -> Column:
    """Return whether a candidate's `value` is valid, or null for kinds with no validation rule."""
    return by_kind(lambda kind: kind.valid and kind.valid(col("value")))


def votes() -> dict[str, Column]:
    """Build each labeler's vote expression from a candidate's `value`, `valid`, `before` and `after` columns."""
    value, before = col("value"), col("before")
    matches_layout = by_kind(
        lambda kind: kind.layout and _full_matcher(kind.layout)(value)
    )
    gazetteers = {"name": GIVEN_NAMES + FAMILY_NAMES, "address": _STREET_WORDS}
    in_gazetteer = by_kind(
        lambda kind: (
            _has_word(value, gazetteers[kind.name]) if kind.name in gazetteers else None
        )
    )
    has_cue = by_kind(lambda kind: _has_word_near_end(before, kind.cues.split()))
    is_inside_token = before.rlike(r"[\p{L}_/=]\z") | col("after").rlike(
        r"\A[\p{L}_/%]"
    )
    return {
        "regex_valid": _vote(col("valid"), ~col("valid")),
        "regex_layout": _vote(in_favour=matches_layout),
        "regex_filler": _vote(
            against=_extract_digits(value).rlike(r"\A(?:(.)\1{6,}+|0?123456789.*)\z")
        ),
        "gazetteer_known": _vote(in_favour=in_gazetteer),
        "gazetteer_impersonal": _vote(against=_has_word(value, NON_PERSON_WORDS)),
        "context_cue": _vote(has_cue, _has_word_near_end(before, REFERENCE_CUES)),
        "context_glued": _vote(against=is_inside_token),
    }


def shape_features() -> dict[str, Column]:
    """Build binary candidate features that no labeler votes on. The final classifier learns their weights."""
    features = {
        "is_long": length("value") > 16,
        "starts_line": col("before").rlike(r"(?:\A|\n)\z"),
        "follows_colon": col("before").rlike(r": ?\z"),
        "ends_clause": col("after").rlike(r"\A(?:[.,;\n]|\z)"),
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _vote(in_favour: Column | None = None, against: Column | None = None) -> Column:
    cases = (
        when(condition, vote)
        for condition, vote in ((in_favour, 1), (against, -1))
        if condition is not None
    )
    return coalesce(*cases, lit(0))


def _has_word(text: Column, words: list[str]) -> Column:
    return text.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})")


def _has_word_near_end(text: Column, words: list[str]) -> Column:
    """Return whether any of `words` is among the last three words of `text`."""
    return text.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"
    )
