"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and nearby
context words raise or lower each span's score. Each text is processed within its own row, with no
shuffle and in near-linear time.

    python -m tallyspark.llm.pii find DOCUMENTS OUTPUT
    python -m tallyspark.llm.pii redact DOCUMENTS OUTPUT --min-score 60
"""

import argparse
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Scores range from 0 to 100.
MIN_SCORE = 50
CONTEXT_BONUS = 30
CONTEXT_PENALTY = 20
CONTEXT_CHARS = 40
# Context words that suggest a number is a non-personal identifier.
NEGATIVE_CONTEXT_PATTERN = "build|invoice|isbn|order|serial|sku|tracking|version"


def extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def weighted_digit_sum(
    digits: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``term_fn(digit, index)`` over a digit string, with index 0 at the rightmost digit."""
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: term_fn(digit.cast("int"), index),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term)


def is_card_number(match: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = extract_digits(match)
    return F.when(
        F.length(digits).between(12, 19),
        weighted_digit_sum(digits, luhn_term) % 10 == 0,
    )


def is_routing_number(match: Column) -> Column:
    """Validate the check digit of a US ABA routing number."""
    weights = F.lit([1, 7, 3])
    return (
        weighted_digit_sum(match, lambda digit, index: digit * weights[index % 3]) % 10
        == 0
    )


def is_iban(match: Column) -> Column:
    """Validate the length and mod-97 checksum of an IBAN."""

    def update_remainder(acc: Column, char: Column) -> Column:
        as_digit = acc * 10 + F.ascii(char) - ord("0")
        as_letter = acc * 100 + F.ascii(char) - ord("A") + 10
        return F.when(char <= "9", as_digit).otherwise(as_letter) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    remainder = F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.length(rotated).between(15, 34) & (remainder == 1)


def is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def is_ipv6_address(match: Column) -> Column:
    """Check for eight hex groups, or three to seven groups with a single ``::``."""
    n_groups = F.regexp_count(match, F.lit("[0-9A-Fa-f]+"))
    n_gaps = F.regexp_count(match, F.lit(":(?=:)"))
    return F.when(n_gaps == 0, n_groups == 8).when(n_gaps == 1, n_groups.between(3, 7))


def is_phone_number(match: Column) -> Column:
    return F.length(extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Reject SSNs with an area, group or serial number that is never issued."""
    return ~match.rlike("^(000|666|9)|-00-|0000$")


def looks_random(match: Column) -> Column:
    """Check for at least eight distinct characters and at least two letter-to-digit transitions."""
    n_transitions = F.regexp_count(match, F.lit("[A-Za-z][0-9]"))
    return (n_transitions >= 2) & (F.size(F.array_distinct(F.split(match, ""))) >= 8)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``context`` is a regex for nearby words that boost the score. ``needs`` is a prefilter regex for
    a character present in every valid span; texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    validator: Callable[[Column], Column] | None
    score: int
    context: str
    needs: str = "[0-9]"


# The patterns match only from the start of a character run and avoid backtracking.
# Otherwise a long run would take quadratic time or overflow the stack of Java's regex engine.
# These four recognizers meet the default score threshold in any context.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        None,
        90,
        "e-?mail|contact|correo|courriel|kontakt",
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        is_ip_address,
        70,
        "ip|address|client|host|server",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        is_card_number,
        70,
        "card|credit|debit|visa|mastercard|amex|carte|kreditkarte|tarjeta",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_phone_number,
        70,
        "phone|call|fax|mobile|tel|telefon|teléfono|téléphone",
    ),
)
# Recognizers with a base score below MIN_SCORE only report matches near a context word.
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}"
        r"(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7} (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4})\b",
        is_iban,
        80,
        "iban|account|bank|compte|cuenta|konto",
    ),
    Recognizer(
        "ipv6",
        r"[0-9A-Fa-f](?<![\w:].)[0-9A-Fa-f]{0,3}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?!:?\w)",
        is_ipv6_address,
        60,
        "ip|ipv6|address|client|host|server",
        needs=":",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_social_security_number,
        50,
        "ssn|social security",
    ),
    Recognizer(
        "national_phone",
        r"(?=[(2-9])(?<![\w+-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        None,
        30,
        "phone|call|fax|mobile|tel",
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<![\w-].)[0-9]{8}(?![\w-])",
        is_routing_number,
        30,
        "routing|aba|wire",
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,512}+(?![\w+/-])",
        looks_random,
        30,
        "key|apikey|bearer|credentials?|passwd|password|secret|token",
    ),
)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of an array of non-negative integers.

    Uses a Hillis-Steele scan, which doubles the stride on each pass. Building the result by
    appending would copy the array once per element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda value, i: combine(value, F.zeroifnull(F.get(acc, i - stride)))
        )

    levels = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))))
    return F.aggregate(levels, values, scan_step)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even inside a higher-order function."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]


def find_scored_spans(text: Column, recognizer: Recognizer, priority: int) -> Column:
    """Return the recognizer's validated spans with their scores."""

    def has_keyword(snippet: Column, keywords: str) -> Column:
        return snippet.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")

    def locate(matches: Column, gaps: Column) -> Column:
        """Compute span offsets from the cumulative lengths of the matches and preceding gaps."""

        def build_span(end: Column, i: Column) -> Column:
            left_context = F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS)
            context = F.concat_ws(
                " ", left_context, F.substring(gaps[i + 1], 1, CONTEXT_CHARS)
            )
            score = (
                recognizer.score
                + CONTEXT_BONUS * has_keyword(context, recognizer.context)
                - CONTEXT_PENALTY * has_keyword(left_context, NEGATIVE_CONTEXT_PATTERN)
            )
            return F.when(
                (
                    recognizer.validator(matches[i])
                    if recognizer.validator
                    else F.lit(True)
                ),
                F.struct(
                    (end - F.length(matches[i])).alias("start"),
                    F.lit(priority).alias("priority"),
                    end.alias("end"),
                    F.lit(recognizer.kind).alias("kind"),
                    F.least(score, F.lit(100)).alias("score"),
                ),
            )

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.array_compact(
            F.transform(prefix_scan(lengths, lambda a, b: a + b), build_span)
        )

    def to_spans(matches: Column) -> Column:
        spans = evaluate_once(
            F.split(text, recognizer.pattern), lambda gaps: locate(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), to_spans
    )


def find_personal_data(
    docs: DataFrame,
    min_score: int = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a ``pii_spans`` column listing the PII detected in each row's full ``text``.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` and a ``score`` of at
    least ``min_score``. Spans of the same kind never overlap, but spans of different kinds may.
    They are sorted by start offset, with ties broken by recognizer order.

    Null and empty texts have no spans. Duplicate rows are processed independently. Other columns
    pass through, but an existing ``pii_spans`` column is overwritten.
    """
    text = F.coalesce("text", F.lit(""))
    spans_by_prefilter = defaultdict(list)
    for priority, recognizer in enumerate(recognizers):
        spans_by_prefilter[recognizer.needs].append(
            find_scored_spans(text, recognizer, priority)
        )
    spans = F.concat(
        *[
            F.when(text.rlike(prefilter), F.concat(*span_arrays)).otherwise(F.array())
            for prefilter, span_arrays in spans_by_prefilter.items()
        ]
    )
    accepted = F.sort_array(F.filter(spans, lambda span: span["score"] >= min_score))
    return docs.withColumn(
        "pii_spans", F.transform(accepted, lambda span: span.dropFields("priority"))
    )


def redact_personal_data(
    docs: DataFrame,
    min_score: int = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace the PII in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. ``pii_spans`` is added as in
    ``find_personal_data``, with offsets into the original text. Texts without PII, including null
    and empty ones, are unchanged.
    """
    spans = F.col("pii_spans")

    def redact(utf32_text: Column, max_ends: Column) -> Column:
        """Build the redacted text; ``max_ends`` is the running maximum of the span end offsets."""

        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte order mark so decoding does not strip one at the start of the slice.
            encoded = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), encoded), "UTF-32"
            )

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(
            F.array_max(max_ends), F.shiftright(F.length(utf32_text), 2)
        )
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    # UTF-32 is fixed-width, so a code point can be indexed without scanning the preceding text.
    redacted = evaluate_once(
        F.encode(F.make_valid_utf8("text"), "UTF-32"),
        lambda utf32: evaluate_once(
            prefix_scan(spans["end"], F.greatest), lambda ends: redact(utf32, ends)
        ),
    )
    return find_personal_data(docs, min_score, recognizers).withColumn(
        "text", F.when(F.size(spans) > 0, redacted).otherwise(F.col("text"))
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans as ``kind:start:end``, with counts of the four base kinds.

    ``base_sha256`` is a digest of the list of base spans, for comparing runs.
    """
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_personal_data(docs).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Find or redact personal data.")
    parser.add_argument("job", choices=["find", "redact"])
    parser.add_argument("documents", help="Parquet table with text")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--min-score", type=int, default=MIN_SCORE, help="from 0 to 100"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"{args.job} personal data").getOrCreate()
    docs = spark.read.parquet(args.documents)
    if args.job == "find":
        result = find_personal_data(docs, args.min_score).drop("text")
    else:
        result = redact_personal_data(docs, args.min_score)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
