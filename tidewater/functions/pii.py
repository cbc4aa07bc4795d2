"""Personal-data redaction with staged regular expressions.

Eight case-insensitive patterns run in order, each on the previous
pattern's output, so a later pattern never sees text an earlier one
replaced.  ``(?iU)`` makes ``\\d``, ``\\s`` and ``\\b`` Unicode-aware.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (label, pattern, replacement) in the order they are applied.  Beyond the common shapes, the SSN stage
# also takes any digit-bounded ddd-dd-dddd (9xx areas, 00 groups and 0000 serials included), the card stage
# four parted groups of four digits, and the bare number stage takes runs of any length from 9 digits, so no dashed SSN and no 9-digit run survives.
PII_PATTERNS = [
    ("ssn", r"\b(?!000|666|9\d{2})\d{3}[-\s]?(?!00)\d{2}[-\s]?(?!0000)\d{4}\b|(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)",
     "[SSN REDACTED]"),
    ("credit_card", r"\b(?:4[0-9]{12}(?:[0-9]{3})?|5[1-5][0-9]{14}|3[47][0-9]{13}|6(?:011|5[0-9]{2})[0-9]{12})\b"
     r"|(?<!\d)\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}(?!\d)", "[CARD REDACTED]"),
    ("bank_account", r"\b(?:routing|acct|account)[\s#:]*\d{4,17}\b", "[ACCOUNT REDACTED]"),
    ("bare_account_number", r"(?<!\d)\d{9,}(?!\d)", "[ACCOUNT REDACTED]"),
    ("dob", r"\b(?:dob|date of birth|born)[\s:]*\d{1,2}[\/\-]\d{1,2}[\/\-]\d{2,4}\b", "[DOB REDACTED]"),
    ("medicare_id", r"\b[1-9][A-Za-z][A-Za-z0-9]\d[A-Za-z][A-Za-z0-9]\d[A-Za-z]{2}\d{2}\b", "[MEDICARE ID REDACTED]"),
    ("passport", r"\b[A-Z]{1,2}\d{6,9}\b", "[PASSPORT REDACTED]"),
    ("drivers_license", r"\b(?:dl|drv\s?lic|driver'?s?\s?lic(?:ense)?)[:\s]*[A-Z0-9\-]{6,15}\b", "[DL REDACTED]"),
]
FLAGS = "(?iU)"


def redact(df: DataFrame, col: str, out: str = "redacted_text") -> DataFrame:
    """Add ``out`` (redacted text), ``redaction_count`` and ``labels`` (``label(n)`` for n > 0).

    One projection per pattern keeps the plan linear: each stage's text is
    computed once and feeds both its match count and the next stage.
    """
    cur = "_pii_0"
    df = df.withColumn(cur, F.col(col))
    counts = []
    for i, (label, pattern, replacement) in enumerate(PII_PATTERNS, start=1):
        rx = F.lit(FLAGS + pattern)
        nxt = f"_pii_{i}"
        df = df.withColumns({
            f"_pii_n{i}": F.regexp_count(F.col(cur), rx),
            nxt: F.regexp_replace(F.col(cur), rx, F.lit(replacement.replace("$", "\\$"))),
        }).drop(cur)
        counts.append((label, F.col(f"_pii_n{i}")))
        cur = nxt
    total = sum((c for _, c in counts[1:]), counts[0][1])
    labels = F.filter(
        F.array(*[F.when(c > 0, F.concat(F.lit(label + "("), c.cast("string"), F.lit(")"))) for label, c in counts]),
        lambda x: x.isNotNull(),
    )
    df = df.withColumns({out: F.col(cur), "redaction_count": total.cast("int"), "labels": labels})
    return df.drop(cur, *[f"_pii_n{i}" for i in range(1, len(PII_PATTERNS) + 1)])


def strip_ws(col: Column) -> Column:
    """Trim Unicode white space (tabs, carriage returns, no-break spaces) from both ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
