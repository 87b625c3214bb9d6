"""Column expressions for the text formats the jobs read and write.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation on the executors
and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The record marker line of the tagged feed format.
MARKER = "|R||L|"

# One attribute line, in full: a name of ASCII letters, digits, '_' or '-',
# then '||', then a non-empty value, then '|L|' at the very end. The value is
# greedy, so it may itself hold '|', '||' or end in '|R|'. (?s) lets a stray
# CR inside a value belong to the value instead of failing the match.
ATTRIBUTE_LINE = r"(?s)\A([A-Za-z0-9_-]+)\|\|(.+)\|L\|\z"

# An attribute line whose value is empty, such as 'note|||L|'.
EMPTY_VALUE_LINE = r"\A[A-Za-z0-9_-]+\|\|\|L\|\z"

# A like event, in full: '<actor> likes <owner> s <item>' with single spaces,
# each handle and the item one or more ASCII letters, digits or '_'.
LIKE_LINE = r"\A([A-Za-z0-9_]+) likes ([A-Za-z0-9_]+) s ([A-Za-z0-9_]+)\z"

# A signed decimal integer with no spaces, as accepted in numeric fields.
SIGNED_DIGITS = r"\A-?[0-9]+\z"

# A count in a frequency file: optional sign, then ASCII digits.
COUNT_DIGITS = r"\A[+-]?[0-9]+\z"

# A decimal number as a query reads a text cell: digits with an optional
# fraction and sign, no exponent and no spaces.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Characters that end a line for a line-oriented reader: LF, CR, NEL and the
# Unicode line and paragraph separators. A feed value holding one cannot be
# written back as a single attribute line.
LINE_TERMINATORS = "[\n\r\u0085\u2028\u2029]"
# CR and LF only: what a positional export line can never hold.
CR_OR_LF = "[\n\r]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: str | Column) -> Column:
    """Drop one trailing carriage return, as left by CRLF files."""
    c = col_of(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def is_marker(text: str | Column) -> Column:
    return col_of(text) == F.lit(MARKER)


def is_attribute_line(text: str | Column) -> Column:
    return col_of(text).rlike(ATTRIBUTE_LINE)


def attribute_name(text: str | Column) -> Column:
    return F.regexp_extract(col_of(text), ATTRIBUTE_LINE, 1)


def attribute_value(text: str | Column) -> Column:
    return F.regexp_extract(col_of(text), ATTRIBUTE_LINE, 2)


def attribute_line(name: str | Column, value: str | Column) -> Column:
    """Format one feed attribute line, 'name||value|L|'."""
    return F.concat(col_of(name), F.lit("||"), col_of(value), F.lit("|L|"))


def fail_on_line_terminator(value: str | Column, what: str, terminators: str = LINE_TERMINATORS) -> Column:
    """Return ``value`` unchanged, or fail the job if it holds one of ``terminators``."""
    v = col_of(value)
    return F.when(
        v.rlike(terminators),
        F.raise_error(F.concat(F.lit(f"{what}: a value holds a line terminator: "), v.substr(1, 80))),
    ).otherwise(v)


def decimal_int(field: str | Column, type_name: str = "int") -> Column:
    """Integer of a text field, or NULL unless it is digits with an optional '-'.

    'NA', '', '1,234' and out-of-range values give NULL, never an error.
    """
    f = col_of(field)
    return F.when(f.rlike(SIGNED_DIGITS), f.try_cast(type_name))


def decimal_number(field: str | Column) -> Column:
    """A text cell read as a decimal number (double), NULL when unparsable."""
    f = col_of(field)
    return F.when(f.rlike(DECIMAL_NUMBER), f.try_cast("double"))


def last_tab_field(line: str | Column) -> Column:
    """Text after the last TAB, or the whole line when it has no TAB."""
    return F.substring_index(col_of(line), "\t", -1)


def quote_cell(cell: str | Column, sep: str = "|") -> Column:
    """Quote a delimited-text cell only where needed.

    A cell holding the separator, a double quote, CR or LF is wrapped in double
    quotes with inner quotes doubled; every other cell is written verbatim.
    """
    c = col_of(cell)
    needs = c.contains(sep) | c.contains('"') | c.contains("\r") | c.contains("\n")
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def strip_blanks(c: str | Column) -> Column:
    """Remove spaces and tabs from both ends."""
    return F.regexp_replace(col_of(c), r"\A[ \t]+|[ \t]+\z", "")


def cumulative_prefixes(text: str | Column) -> Column:
    """Word prefixes of a text split at every single space.

    'a b c' gives ['a', 'a b', 'a b c']; two spaces give an empty token.
    """
    tokens = F.split(col_of(text), " ", -1)
    return F.transform(tokens, lambda _t, i: F.array_join(F.slice(tokens, 1, i + 1), " "))


def name_shape(c: str | Column) -> Column:
    """How a name is written: runs of capitals become 'A', of other letters 'a', of digits '9'.

    Accents and the width of gaps don't matter: 'Ada  McRay' gives 'Aa AaAa'.
    """
    shape = F.regexp_replace(col_of(c), r"\p{M}+", "")
    for run, sign in ((r"\p{Lu}+", "A"), (r"[\p{L}&&[^\p{Lu}]]+", "a"), (r"\p{Nd}+", "9"), (r"(?U)\s+", " ")):
        shape = F.regexp_replace(shape, run, sign)
    return F.trim(shape)
