"""Line-level quality filtering: check each line, drop those that fail, and reject documents that lose too much text.

All logic uses row-level built-in Spark expressions, so there is no shuffle and no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemalake.functions.literals import constant_array
from hemalake.llm.documents import text_or_empty, with_struct_fields
from hemalake.llm.expressions import let, prefix_scan, total, split_words

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
# Terminal punctuation with an optional closing quote or bracket. Full-width marks need no trailing space.
SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]?(?:\s|$)|[。！？]"""
# Separator between menu or breadcrumb entries.
MENU_SEPARATOR = r"[|•·›»>](?<!\S.)(?!\S)"
# Lines that consist only of a link, button or counter.
NAVIGATION_LINE = (
    r"(?i)^\W*+(?:home|menu|search|next|previous|back to top|skip to (?:main )?content|read more|share|print"
    r"|sign (?:in|up|out)|log ?(?:in|out)|contact us|about us|page \d+ of \d+"
    r"|\d+ (?:likes|comments|shares|views|replies))\W*+$"
)
# Phrases from legal footers, consent banners and placeholder text, in English, German, Spanish and French.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "use of cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "in your cart",
    "items in cart",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "nutzungsbedingungen",
    "datenschutzerklärung",
    "verwendet cookies",
    "todos los derechos reservados",
    "condiciones de uso",
    "política de privacidad",
    "utiliza cookies",
    "tous droits réservés",
    "mentions légales",
    "politique de confidentialité",
    "utilise des cookies",
)
# Language-independent boilerplate indicators: a copyright mark, or a line that is only a URL or email address.
BOILERPLATE_SIGN = r"©|\([Cc]\) ?[0-9]{4}"
URL_OR_EMAIL = r"^(?:https?://|www\.|[^@]++@[^@.]++\.)"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    max_words_per_menu_entry: int = 3
    max_boilerplate_words: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_symbol_percent: int = 10
    min_wrap_width: int = 30
    max_wrap_width: int = 132
    max_lost_percent: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned text, quality metrics for the original text, and pass/fail flags.

    - ``clean_text``: the text with failing lines removed. Blank lines are preserved.
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``: line counts by first failed rule.
    - ``lost_share``: the fraction of word characters removed with those lines; 0 if there are no words.
    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and the characters ``#*$%&|<>``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a trigram that occurs more than once.
    - ``base_failed``: the text has too few words or too many repeated words. Includes null and empty texts.
    - ``kept``: not ``base_failed``, and the loss is within the limit. A document exactly at a threshold is kept.

    Texts are never truncated. Duplicate rows are preserved, existing columns named like an output column are
    overwritten, and empty input produces empty output.
    """

    def compute_metrics(lines: Column, words: Column) -> Column:
        valid_lines = F.filter(lines, lambda line: line["failure"].isNull())
        non_blank_lines = F.filter(lines, lambda line: F.size(line["words"]) > 0)[
            "line"
        ]
        return F.struct(
            F.array_join(valid_lines["line"], "\n").alias("clean_text"),
            *(
                _count_occurrences(lines["failure"], rule).alias(f"n_{rule}_lines")
                for rule in _LINE_RULES
            ),
            total(
                lines,
                lambda line: F.when(line["failure"].isNull(), 0).otherwise(
                    line["chars"]
                ),
            ).alias("lost_chars"),
            F.size(words).cast("bigint").alias("n_words"),
            total(lines["chars"]).alias("word_chars"),
            total(lines["symbols"]).alias("n_symbols"),
            (F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines)))
            .cast("bigint")
            .alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    def apply_document_rules(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        lost_chars = metrics["lost_chars"]
        word_chars = metrics["word_chars"]
        failed = (n_words < rules.min_words) | (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        return (
            metrics.withField(
                "lost_share", lost_chars / F.greatest(word_chars, F.lit(1))
            )
            .withField("base_failed", failed)
            .withField(
                "kept",
                ~failed & (100 * lost_chars <= rules.max_lost_percent * word_chars),
            )
            .dropFields("lost_chars")
        )

    line_metrics = F.transform(F.split(text_or_empty(), "\n"), _measure_line)
    flagged = F.transform(
        let(line_metrics, lambda lines: _propagate_sentence_ends(lines, rules)),
        lambda line: _apply_line_rules(line, rules),
    )
    metrics = let(
        flagged,
        lambda lines: let(
            F.flatten(lines["words"]), lambda words: compute_metrics(lines, words)
        ),
    )
    return with_struct_fields(docs, let(metrics, apply_document_rules))


def _measure_line(line: Column) -> Column:
    def build_struct(words: Column) -> Column:
        symbols = F.regexp_count(line, F.lit(SYMBOL)).cast("bigint")
        chars = total(words, lambda word: F.length(word))
        fields = {
            "line": line,
            "words": words,
            "chars": chars,
            "symbols": symbols,
            "ends": line.rlike(SENTENCE_END),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return let(split_words(line), build_struct)


def _propagate_sentence_ends(lines: Column, rules: QualityRules) -> Column:
    """Propagate the ``ends`` flag backward from continuation lines to the hard-wrapped lines before them.

    A line counts as wrapped if its width is within the configured range and appending the first word of the next
    line would make it longer than that next line.
    """

    def rank_line(line: Column, index: Column) -> Column:
        next_line = F.get(lines, index + 1)
        width = F.length(line["line"])
        is_full = width + 1 + F.length(F.get(next_line["words"], 0)) > F.length(
            next_line["line"]
        )
        is_wrapped = (
            ~line["ends"]
            & width.between(rules.min_wrap_width, rules.max_wrap_width)
            & is_full
        )
        # Earlier lines rank higher, so the reverse scan picks the nearest unwrapped line. The low bit holds ``ends``.
        return F.when(is_wrapped, 0).otherwise(
            2 * (F.size(lines) - index) + line["ends"].cast("int")
        )

    nearest_ranks = F.reverse(
        prefix_scan(F.reverse(F.transform(lines, rank_line)), F.greatest)
    )
    return F.zip_with(
        lines, nearest_ranks, lambda line, rank: line.withField("ends", rank % 2 == 1)
    )


def _is_navigation(line: Column, rules: QualityRules) -> Column:
    """Check whether the line is a standalone link or a menu of three or more short, delimited entries."""
    n_words = F.size(line["words"])

    def is_menu(n_separators: Column) -> Column:
        return (n_separators >= 2) & (
            n_words - n_separators
            <= rules.max_words_per_menu_entry * (n_separators + 1)
        )

    return line["line"].rlike(NAVIGATION_LINE) | let(
        F.regexp_count(line["line"], F.lit(MENU_SEPARATOR)), is_menu
    )


def _is_boilerplate(line: Column, rules: QualityRules) -> Column:
    """Check for a standalone URL or email address, or a short line with a boilerplate phrase or copyright mark.

    Long lines are exempt because they are more likely to be real content that discusses the topic.
    """
    phrases = constant_array(map(str.lower, rules.boilerplate_phrases), "string")
    has_phrase = let(
        F.lower(line["line"]),
        lambda text: F.exists(phrases, lambda phrase: text.contains(phrase)),
    )
    is_short = F.size(line["words"]) <= rules.max_boilerplate_words
    is_single_word = F.size(line["words"]) == 1
    is_address = is_single_word & F.get(line["words"], 0).rlike(URL_OR_EMAIL)
    return is_address | (is_short & (has_phrase | line["line"].rlike(BOILERPLATE_SIGN)))


def _is_badly_punctuated(line: Column, rules: QualityRules) -> Column:
    """Check whether the line has no sentence end, even in its continuation lines, or has too many symbols."""
    return ~line["ends"] | (
        100 * line["symbols"] > rules.max_symbol_percent * line["chars"]
    )


_LINE_RULES = {
    "navigation": _is_navigation,
    "boilerplate": _is_boilerplate,
    "punctuation": _is_badly_punctuated,
}


def _apply_line_rules(line: Column, rules: QualityRules) -> Column:
    failure = F.coalesce(
        *(
            F.when(predicate(line, rules), name)
            for name, predicate in _LINE_RULES.items()
        )
    )
    return line.withField("failure", F.when(F.size(line["words"]) > 0, failure))


def _count_occurrences(values: Column, target: str) -> Column:
    return F.size(F.filter(values, lambda value: value == target)).cast("bigint")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting makes equal trigrams adjacent. Each repeated trigram contributes the words up to the start of the next
    one, at most three, so overlaps are counted once.
    """

    def build_ngram(_: Column, index: Column) -> Column:
        phrase = F.concat_ws(
            " ", *(words[index + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(phrase.alias("phrase"), index.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram["phrase"] == prev_ngram["phrase"]) | (
                ngram["phrase"] == next_ngram["phrase"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: F.get(starts, index + 1) - start
        )
        return total(gaps, lambda gap: F.least(gap, F.lit(REPEAT_WINDOW)))

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    return let(
        let(F.sort_array(F.transform(first_words, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
