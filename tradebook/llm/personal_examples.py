"""Synthetic training data for the PII span classifier, for teams without their own annotations.

Values are randomly generated from the templates below and are not real personal data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    pmod,
    replace,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from tradebook.llm.expressions import evaluate_once, let, record
from tradebook.llm.personal_candidates import (
    NEGATIVE_CONTEXT_KEYWORDS,
    CONTEXT_KEYWORDS,
    luhn_checksum,
)

# Character set for each template placeholder. A trailing "=" stands for a card number's Luhn check digit.
_PLACEHOLDER_CHARSETS = {
    "#": "0123456789",
    "%": "23456789",
    "~": "abcdefghiklmnoprstuw",
    "^": "0123456789abcdef",
}

# Templates that are PII unless preceded by a negative context keyword.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "~~~~~.~~~~@~~~~~.com",
        "~~~##@~~~~#.~~~~~~~.info",
        "~~~~ [at] ~~~~~ [dot] org",
        "~~~~~##(at)~~~~(dot)net",
        "~~~~~~ at ~~~~~ dot com",
        "~~~.~~~~ @ ~~~~~.de",
        "~~[at]~~~~~~~~.fr",
    ),
    "ip": (
        "1#.1##.%#.1##",
        "2001:^^^:^^^^:^^^^:^^^^:^^^^:^^^:^^^^",
        "2a0#:^^^^:^^^::^",
        "fe80::^^^^:^^^:^^^^",
    ),
    "card": (
        "4##############=",
        "5##############=",
        "5### #### #### ###=",
        "4###-####-####-###=",
        "4###.####.####.###=",
        "37## ###### ####=",
    ),
    "phone": (
        "+1 (%##) %##-####",
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "+%# ### ### ####",
        "+%###########",
        "0% ## ## ## ##",
        "0%# #### ####",
    ),
    "ssn": ("###-##-####",),
}
# Templates that are PII only when preceded by a context keyword.
AMBIGUOUS_TEMPLATES = {
    "email": ("~~~~~ at ~~~~~~.com",),
    "card": ("################", "#### #### #### ####"),
    "phone": ("%#########", "%## ### ####", "0##########"),
    "ssn": ("#########", "### ## ####"),
}
# Times, MAC addresses, dates, amounts, ISBNs, timestamps, code and plain text.
HARD_NEGATIVE_TEMPLATES = (
    "1#:%#:%#",
    "^^:^^:^^:^^:^^:^^",
    "20##-0%-1#",
    "19## 19## 20##",
    "#.##########",
    "%########.##",
    "978##########",
    "1############",
    "~~-####-####-####",
    "~~~~ @ #.##",
    "a::b",
    "look at ~~~ dot ~~~~~~",
    "~~~~ at #.##",
)


def generate_synthetic_annotations(
    spark: SparkSession, n_rows: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``text`` and ``spans`` (``kind``, ``start``, ``end``), with one PII value or hard negative per row."""
    cases = [
        *(
            (template, context, kind)
            for kind in UNAMBIGUOUS_TEMPLATES
            for template in UNAMBIGUOUS_TEMPLATES[kind]
            for context in (kind, "none", "none")
        ),
        *(
            (template, kind, kind)
            for kind in AMBIGUOUS_TEMPLATES
            for template in AMBIGUOUS_TEMPLATES[kind]
        ),
        *(
            (template, context, "")
            for kind in AMBIGUOUS_TEMPLATES
            for template in AMBIGUOUS_TEMPLATES[kind]
            for context in ("none", "none", "counter")
        ),
        *(
            (template, "counter", "")
            for template in (
                *UNAMBIGUOUS_TEMPLATES["phone"],
                *UNAMBIGUOUS_TEMPLATES["ssn"],
            )
            if template[0] not in "+("
        ),
        *(
            (template, context, "")
            for template in HARD_NEGATIVE_TEMPLATES
            for context in ("none", "counter")
        ),
    ]

    def hash_row(*salt: Column) -> Column:
        return xxhash64("id", lit(seed), *salt)

    def choose(options: Sequence, salt: str) -> Column:
        return lit(list(options))[pmod(hash_row(lit(salt)), lit(len(options)))]

    def fill_placeholder(char: Column, index: Column) -> Column:
        choices = coalesce(
            *(
                when(char == placeholder, charset)
                for placeholder, charset in _PLACEHOLDER_CHARSETS.items()
            ),
            char
        )
        return choices.substr(
            pmod(hash_row(index), length(choices)).cast("int") + 1, lit(1)
        )

    def fill_check_digit(value: Column) -> Column:
        digit = pmod(-luhn_checksum(translate(value, "=", "0")), lit(10))
        return replace(value, lit("="), digit.cast("string"))

    case = split(choose(["|".join(case) for case in cases], "case"), r"\|")
    keyword = coalesce(
        *(
            when(case[1] == name, choose(keywords, "cue"))
            for name, keywords in (
                CONTEXT_KEYWORDS | {"counter": NEGATIVE_CONTEXT_KEYWORDS}
            ).items()
        )
    )
    opening = choose(
        ("", "It was ", "Then we saw that the ", "Note:\n", "Please use my ", "See ("),
        "opening",
    )
    prefix = concat_ws(
        "",
        opening,
        concat(keyword, choose((" ", ": ", " is ", " no. ", " number "), "link")),
    )
    value = let(
        array_join(transform(split(case[0], ""), fill_placeholder), ""),
        fill_check_digit,
    )
    suffix = choose(("", ".", ", thanks.", " and more", ").", "\nNext line"), "closing")
    sentences_df = spark.range(n_rows).select(
        evaluate_once(
            record(kind=case[2], lead=prefix, value=value, closing=suffix)
        ).alias("made")
    )
    span = record(
        kind=col("kind"), start=length("lead"), end=length("lead") + length("value")
    )
    return sentences_df.select("made.*").select(
        concat("lead", "value", "closing").alias("text"),
        F.filter(array(span), lambda x: x["kind"] != "").alias("spans"),
    )
