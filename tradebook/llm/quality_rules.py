"""Line-level quality filtering: drop lines that fail a rule and reject documents that lose too much text.

All checks are row-level column expressions, so there is no shuffle and no key skew.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tradebook.llm.expressions import (
    WORD_PATTERN,
    evaluate_once,
    count_where,
    let,
    record,
    text_or_empty,
)

SYMBOL = r"[#*$%&|<>]"
NOISE_PATTERN = r"[#*$%&|<>!^~]"
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]{0,3}(?:\s|$)|[。！？؟।]"""
MENU_SEPARATOR_PATTERN = r"[|>»›•·]"
# Patterns for a line that consists of a single navigation link.
MENU_LINK_PATTERNS = (
    "home",
    "menu",
    "search",
    "(?:log|sign) ?(?:in|out|up)",
    "(?:about|contact) us",
    "(?:next|previous)(?: page)?",
    "(?:read|learn) more",
    "back to top",
    "skip to (?:main )?content",
)
# Phrases that mark a short line as a legal, cookie or sharing notice.
BOILERPLATE_PATTERNS = (
    "all rights reserved",
    "(?:licensed|released) under",
    "copyright (?:©|\\(c\\)|[0-9]{4})",
    "privacy policy",
    "terms of (?:use|service)",
    "(?:uses?|accept) cookies",
    "cookie policy",
    "enable javascript",
    "subscribe to our",
    "share this",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Word and character percentages are integers."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 50
    max_noise_percent: int = 10
    max_menu_entry_chars: int = 25
    max_notice_chars: int = 160

    def broken_by(self, line: Column) -> Column:
        """Return the name of the first rule that a non-blank line violates, or null if it passes.

        ``navigation`` matches a single menu link, or three or more short entries between separators.
        ``boilerplate`` matches a short line containing a notice. ``punctuation`` matches a line with no
        sentence-ending punctuation or with a high symbol ratio.
        """
        length = F.length(line)
        is_menu = let(
            regexp_count(line, lit(MENU_SEPARATOR_PATTERN)) + 1,
            lambda n_entries: (n_entries >= 3)
            & (length <= n_entries.cast("long") * self.max_menu_entry_chars),
        )
        is_noisy = let(
            regexp_count(line, lit(NOISE_PATTERN)),
            lambda n_symbols: (n_symbols >= 3)
            & (n_symbols > length * (self.max_noise_percent / 100)),
        )
        is_link = line.rlike(rf"(?i)^\W*+(?:{'|'.join(MENU_LINK_PATTERNS)})\W*+$")
        is_boilerplate = (length <= self.max_notice_chars) & line.rlike(
            rf"(?i)(?<![a-z])(?:{'|'.join(BOILERPLATE_PATTERNS)})"
        )
        return (
            when(is_link | is_menu, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        )


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Clean and evaluate every row of ``docs``, passing the ``keep`` columns through in the ``document`` struct.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are computed on the
    original text, and ``base_failed`` flags text that is too short or too repetitive. ``clean_text`` omits
    lines that violate a rule or duplicate an earlier line; ``removed`` counts them by rule. Blank lines
    are preserved, so text with no failing lines is unchanged. ``kept`` is true unless ``base_failed`` is
    set or ``lost_share``, the fraction of characters removed, exceeds the threshold.

    Null or empty text has zero counts and is rejected. Duplicate rows and rows with null ids are preserved.
    """
    metrics = docs.select(
        struct(*keep).alias("document"),
        evaluate_once(
            record(
                base=_compute_text_metrics(text_or_empty()),
                lines=_clean_text(text_or_empty(), rules),
            )
        ).alias("found"),
    ).select("document", "found.base.*", "found.lines.*")
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    return metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("lost_share") <= rules.max_lost_percent / 100),
        }
    )


def _compute_text_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: record(
            n_words=size(words).cast("long"),
            word_chars=F.length(array_join(words, "")).cast("long"),
            n_symbols=regexp_count(text, lit(SYMBOL)).cast("long"),
            n_dup_lines=let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ).cast("long"),
            n_repeat_words=when(size(words) > 3, _count_repeated_trigram_words(words))
            .otherwise(0)
            .cast("long"),
        ),
    )


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting makes equal trigrams adjacent. The first pass sorts integer keys, with the hash in the high bits
    and the start index in the low bits. Only trigrams that share a hash are then compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    sort_keys = transform(
        sequence(lit(0), size(words) - 3),
        lambda start: shiftleft(xxhash64(*get_trigram(start)), 32).bitwiseOR(start),
    )
    candidate_starts = transform(
        _find_duplicates(sort_keys, lambda key: shiftright(key, 32)),
        lambda key: key.bitwiseAND(2**31 - 1),
    )
    candidates = transform(
        candidate_starts,
        lambda start: record(phrase=concat_ws(" ", *get_trigram(start)), start=start),
    )
    starts = _find_duplicates(candidates, lambda trigram: trigram["phrase"])["start"]
    return size(
        array_distinct(
            flatten(transform(starts, lambda start: array(start, start + 1, start + 2)))
        )
    )


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all elements whose ``key`` occurs more than once. Elements must sort primarily by ``key``."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key(get(sorted_values, i - 1)))
            | (key(x) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), filter_adjacent_duplicates)


def _clean_text(text: Column, rules: QualityRules) -> Column:
    # Append a newline and the line index to each blank line so that it is never dropped as a duplicate.
    labelled_lines = transform(
        split(text, "\n"),
        lambda line, i: when(
            line.rlike(WORD_PATTERN), record(line=line, rule=rules.broken_by(line))
        ).otherwise(
            record(line=concat_ws("\n", line, i), rule=lit(None).cast("string"))
        ),
    )

    def build_result(lines: Column, retained_lines: Column) -> Column:
        def count_by_rule(rule: str | None) -> Column:
            return count_where(lines, lambda line: line["rule"].eqNullSafe(rule))

        return let(
            array_join(
                transform(retained_lines, lambda line: substring_index(line, "\n", 1)),
                "\n",
            ),
            lambda cleaned: record(
                clean_text=cleaned,
                lost_share=(F.length(text) - F.length(cleaned))
                / greatest(F.length(text), lit(1)),
                removed=record(
                    navigation=count_by_rule("navigation"),
                    boilerplate=count_by_rule("boilerplate"),
                    punctuation=count_by_rule("punctuation"),
                    repeated=count_by_rule(None) - size(retained_lines),
                ),
            ),
        )

    def filter_and_deduplicate(lines: Column) -> Column:
        valid_lines = F.filter(lines, lambda line: line["rule"].isNull())["line"]
        return let(
            array_distinct(valid_lines),
            lambda retained_lines: build_result(lines, retained_lines),
        )

    return let(labelled_lines, filter_and_deduplicate)
