"""Generate candidate PII spans and extract their format and context features.

Generators favour recall and their matches may overlap. Patterns use possessive quantifiers and anchor at
valid match starts, so long runs of digits or letters match in linear time without overflowing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    transform,
    when,
)

from tradebook.llm.expressions import find_matches, let, record

PII_KINDS = ("email", "ip", "card", "phone", "ssn")

# Keywords preceding a match that indicate a PII kind, and negative keywords that indicate a non-PII number.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "reach"),
    "ip": ("ip", "ipv6", "host", "address", "client", "server"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
}
NEGATIVE_CONTEXT_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "sku",
    "serial",
    "tracking",
    "ticket",
    "version",
    "part",
    "ref",
    "total",
)
_CONTEXT_CHARS = 32
_MAX_FEATURE_VALUE = 63


def digit_count(value: Column) -> Column:
    """Count the ASCII digits in a string."""
    return regexp_count(value, lit("[0-9]"))


def luhn_checksum(value: Column) -> Column:
    """Return the Luhn checksum of a string's digits, which is a multiple of 10 for a valid card number."""
    digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0).cast("array<int>")
    terms = transform(
        digits,
        lambda digit, i: when(i % 2 == 0, digit)
        .when(digit < 5, 2 * digit)
        .otherwise(2 * digit - 9),
    )
    return aggregate(terms, lit(0), lambda total, term: total + term)


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one PII kind. With a ``check`` it is strict: it emits only valid matches, always treated as PII."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None


_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$"),
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: digit_count(value).between(12, 19)
        & (luhn_checksum(value) % 10 == 0),
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: digit_count(value).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}+(?: ?(?:@|[\[(]at[\])]) ?| at )[a-z0-9-]{1,63}+"
        r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[a-z0-9-]{1,63}+){1,6}+",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9a-fA-F]{0,4}+:){2,7}+[0-9a-fA-F]{1,4}+(?![\w:])"
    ),
    CandidateGenerator("card", r"(?<![0-9])[0-9]{13,19}+(?![0-9])"),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(0-9])(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})"
        r"[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator("phone", r"(?<![0-9])0[0-9](?:[ .-][0-9]{2}){4}(?![0-9])"),
    CandidateGenerator(
        "ssn", r"(?<![0-9-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9-])"
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """Return all generators' candidates: ``kind``, ``start``, ``end``, ``strict`` and small integer ``features``."""

    def run_generator(
        generator_id: int, generator: CandidateGenerator, prefilter: Column
    ) -> Column:
        matches = when(
            prefilter, find_matches(text, generator.pattern, _CONTEXT_CHARS)
        ).otherwise(array())
        if generator.check:
            matches = F.filter(matches, lambda match: generator.check(match["value"]))
        metadata = {
            "generator": lit(generator_id),
            "kind": lit(generator.kind),
            "strict": lit(bool(generator.check)),
        }
        return transform(matches, lambda match: record(match=match, **metadata))

    def run_all_generators(prefilters: Column) -> Column:
        indexed_generators = enumerate(CANDIDATE_GENERATORS)
        return concat(
            *(
                run_generator(
                    i, gen, prefilters["at" if gen.kind == "email" else "digit"]
                )
                for i, gen in indexed_generators
            )
        )

    def build_span(candidate: Column) -> Column:
        start = candidate["match"]["start"]
        end = candidate["match"]["end"]
        return record(
            kind=candidate["kind"],
            start=start,
            end=end,
            strict=candidate["strict"],
            features=_extract_features(candidate),
        )

    prefilters = record(
        digit=text.rlike("[0-9]"), at=text.rlike(r"@|[\[( ][aA][tT][\]) ]")
    )
    return transform(let(prefilters, run_all_generators), build_span)


def _extract_features(candidate: Column) -> Column:
    value, before, after = (
        candidate["match"][name] for name in ("value", "before", "after")
    )

    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\pL)(?:{'|'.join(keywords)})(?!\pL)[^0-9\n]{{0,16}}$"
        )

    has_keyword = coalesce(
        *(
            when(candidate["kind"] == kind, is_preceded_by(keywords))
            for kind, keywords in CONTEXT_KEYWORDS.items()
        )
    )
    format_features = [
        candidate["generator"],
        length(value),
        digit_count(value),
        *(
            regexp_count(value, lit(pattern))
            for pattern in ("[A-Za-z]", " ", r"\.", "-", ":", r"[\[(]", "@")
        ),
        value.startswith("+"),
        value.startswith("0"),
        value.rlike("^[3-6]"),
        value.rlike("[0-9a-fA-F]{3}:"),
        value.rlike("(?i)[^a-z](?:com|org|net|edu|gov|[a-z]{2})$"),
        luhn_checksum(value) % 10 == 0,
    ]
    context_features = [
        has_keyword,
        is_preceded_by(NEGATIVE_CONTEXT_KEYWORDS),
        before.rlike(r"\w[.,/-]?$"),
        after.rlike(r"^[.,/-]?\w"),
    ]
    return array(
        *(
            least(feature.cast("int"), lit(_MAX_FEATURE_VALUE))
            for feature in format_features + context_features
        )
    )
