"""Delimited text (CSV) held in a column: one row per landed file.

Files arrive as rows of (file name, landing time, whole text). Parsing runs
on the executors with built-in string functions: each file's text is split
into numbered lines, each line into fields, and each field is typed. Records
that fail any rule are set aside with the reason instead of being dropped, so
good + bad always equals the data lines.

Rules, fixed by :class:`CsvFormat`:

- a leading byte-order mark is dropped; lines end in LF or CRLF;
- the first line is a header; blank lines are ignored;
- fields split on the delimiter; a field may be enclosed in double quotes,
  inside which delimiters are data and a doubled quote is one quote;
- unquoted null tokens become NULL (quoted text is always kept); fields are
  not trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CsvFormat:
    """How a landed file is written."""

    sep: str = ","
    header: bool = True
    quote: str = '"'
    null_if: tuple[str, ...] = ("NULL", "null", "")
    # Quoted fields may hold line breaks.
    multiline: bool = False


@dataclass(frozen=True)
class Field:
    """One declared column: name and target type (``string``, ``bigint``, ``date``, ``decimal(p,s)``)."""

    name: str
    type: str = "string"


@dataclass(frozen=True)
class RecordSpec:
    columns: Sequence[Field] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]


def _esc(ch: str) -> str:
    return "\\" + ch if ch in r"\^$.|?*+()[]{}" else ch


def file_lines(files: DataFrame, content: str, fmt: CsvFormat) -> DataFrame:
    """One row per non-blank data record: the file's other columns, ``line_no`` (1 = first line) and ``line``.

    With ``fmt.multiline``, a line that starts inside an open quote continues
    the record before it: the running count of quote characters over the
    file's lines (a window per file, whose text is one row already) numbers
    the records, and each record's lines are joined back with line breaks.
    """
    text = F.regexp_replace(F.col(content), "^\ufeff", "")
    keep = [c for c in files.columns if c != content]
    lines = files.select(*keep, F.posexplode(F.split(text, "\n", -1)).alias("_pos", "_raw"))
    lines = lines.select(
        *keep,
        (F.col("_pos") + 1).alias("line_no"),
        F.regexp_replace("_raw", r"\r\z", "").alias("line"),
    )
    if fmt.multiline:
        quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit(fmt.quote), F.lit("")))
        per_file = Window.partitionBy(*keep).orderBy("line_no")
        opened = F.coalesce(F.sum(quotes).over(per_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2 == 1
        starts = F.sum(F.when(opened, 0).otherwise(1)).over(per_file.rowsBetween(Window.unboundedPreceding, 0))
        numbered = lines.withColumn("_record", starts)
        lines = numbered.groupBy(*keep, "_record").agg(
            F.min("line_no").alias("line_no"),
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n"
            ).alias("line"),
        ).drop("_record")
    first = 1 if fmt.header else 0
    return lines.where((F.col("line_no") > first) & (F.col("line") != ""))


# Unicode keeps this character for a program's own use; it marks the delimiters outside quotes.
_MARK = "\ufdd0"


def split_fields(line: Column, fmt: CsvFormat) -> Column:
    """Split a line on delimiters that sit outside quotes.

    Cut at the quote character, every other piece lies outside quotes; there,
    delimiters become marks. Each step passes over the line once, so a field
    may be of any length.
    """
    pieces = F.transform(
        F.split(line, _esc(fmt.quote), -1),
        lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(fmt.sep), F.lit(_MARK))).otherwise(piece),
    )
    return F.split(F.array_join(pieces, fmt.quote), _MARK, -1)


def _well_formed(text: Column, fmt: CsvFormat) -> Column:
    """Whether a field has no quotes, or is enclosed in them with all inner ones doubled."""
    quote = F.lit(fmt.quote)
    inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit(fmt.quote * 2), F.lit(""))
    enclosed = text.startswith(quote) & text.endswith(quote) & (F.length(text) >= 2) & ~inner.contains(quote)
    return ~text.contains(quote) | enclosed


def parse_records(lines: DataFrame, spec: RecordSpec, fmt: CsvFormat) -> DataFrame:
    """Type every line against ``spec``.

    Returns the input columns (without ``line``), one column per declared
    field, and ``reject_reason`` (NULL for a good record). A record is good
    when it has exactly the declared number of fields, every field is either
    unquoted or properly enclosed in quotes, and every non-NULL field
    converts to its type.

    Each line is split once: the fields array is bound to a lambda variable
    and every field's text is taken from it inside the lambda. Were the split
    an ordinary column, a caller's filter on ``reject_reason`` would be pushed
    below the projection with the split written out at every use.
    """
    n = len(spec.columns)

    def field_text(fs: Column, i: int) -> Column:
        raw = F.get(fs, i)
        quoted = raw.startswith(fmt.quote) & raw.endswith(fmt.quote) & (F.length(raw) >= 2)
        inner = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit(fmt.quote * 2), F.lit(fmt.quote))
        return F.when(quoted, inner).when(raw.isin(*fmt.null_if), F.lit(None).cast("string")).otherwise(raw)

    def split_once(fs: Column) -> Column:
        return F.struct(
            F.size(fs).alias("n"),
            F.exists(fs, lambda f: ~_well_formed(f, fmt)).alias("bad_quote"),
            *[field_text(fs, i).alias(c.name) for i, c in enumerate(spec.columns)],
        )

    parsed = F.get(F.transform(F.array(split_fields(F.col("line"), fmt)), split_once), 0)
    df = lines.withColumn("_p", parsed)
    typed: list[Column] = []
    checks: list[tuple[Column, str]] = [
        (F.col("_p.n") != n, "wrong field count"),
        (F.col("_p.bad_quote"), "malformed quoting"),
    ]
    for col in spec.columns:
        text = F.col(f"_p.{col.name}")
        value, ok = _convert(text, col.type)
        typed.append(value.alias(col.name))
        checks.append((text.isNotNull() & ~ok, f"bad {col.name}"))
    reason = None
    for cond, label in checks:
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    keep = [c for c in lines.columns if c != "line"]
    return df.select(*keep, *typed, reason.alias("reject_reason"), "line")


# \z is the very end; $ would also match before a last line end.
_WHOLE = r"^[+-]?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONEY = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"


def _convert(text: Column, type_: str) -> tuple[Column, Column]:
    """(typed value, converts) for one field's text. Values are NULL where the text does not convert."""
    t = type_.lower()
    if t == "string":
        return text, F.lit(True)
    if t in ("bigint", "long", "int", "integer"):
        v = F.when(text.rlike(_WHOLE), text.try_cast("bigint"))
        return v.cast(t), v.isNotNull()
    if t == "date":
        v = F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))
        return v, v.isNotNull()
    if t.startswith("timestamp"):
        v = text.try_cast(t)
        return v, v.isNotNull()
    if t.startswith("decimal"):
        v = F.when(text.rlike(_MONEY), text.try_cast(t))
        return v, v.isNotNull()
    raise ValueError(f"unsupported type {type_}")
