"""Text expressions used by the panels, the store master and the alerts.

All of them are built-in Spark functions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_name(full_name: Column) -> Column:
    """Panel display name: the first word, a space and the upper-cased next character.

    ``'Ana maria'`` gives ``'Ana M'``, ``' ANA'`` gives ``' A'``; a name without a
    space is kept as it is, NULL stays NULL.
    """
    pos = F.instr(full_name, " ")
    return F.when(
        pos > 0,
        F.concat(
            F.substring_index(full_name, " ", 1),
            F.lit(" "),
            F.upper(full_name.substr(pos + 1, F.lit(1))),
        ),
    ).otherwise(full_name)


def first_name(full_name: Column) -> Column:
    """First word with its first character upper-cased and the rest lower-cased."""
    word = F.substring_index(full_name, " ", 1)
    return F.concat(F.upper(word.substr(1, 1)), F.lower(word.substr(F.lit(2), F.length(word))))


def count_phrase(n: Column, singular: str = "cliente", plural: str = "clientes") -> Column:
    """``'1 cliente'`` for one, otherwise ``'<n> clientes'`` (zero included)."""
    return F.when(n == 1, F.lit(f"1 {singular}")).otherwise(
        F.concat(n.cast("long").cast("string"), F.lit(f" {plural}"))
    )


def fill_template(template: str, value: Column, slot: str = "{}") -> Column:
    """Put ``value`` into the single ``slot`` of ``template``; NULL value gives NULL."""
    if template.count(slot) != 1:
        raise ValueError(f"template must have exactly one {slot!r} slot")
    head, tail = template.split(slot)
    return F.concat(F.lit(head), value, F.lit(tail))


def two_digit_tokens(text: Column) -> Column:
    """Runs of ASCII digits that are exactly two digits long, in order."""
    runs = F.regexp_extract_all(text, F.lit("([0-9]+)"), 1)
    return F.filter(runs, lambda t: F.length(t) == 2)


def hours_bounds(text: Column) -> tuple[Column, Column]:
    """Opening and closing ``HH:MM`` read from free-text store hours.

    The first two two-digit tokens form the opening time and the next two the
    closing time; with fewer than four tokens both are NULL.
    """
    tokens = two_digit_tokens(text)
    enough = F.size(tokens) >= 4
    opens = F.when(enough, F.concat(F.get(tokens, 0), F.lit(":"), F.get(tokens, 1)))
    closes = F.when(enough, F.concat(F.get(tokens, 2), F.lit(":"), F.get(tokens, 3)))
    return opens, closes


# Characters the input guard escapes with a backslash: ( ) [ ] { } ? * + - | ^ $ \ . & ~ #
# space, tab, newline, carriage return, vertical tab and form feed.
_ESCAPED_CLASS = r"([()\[\]{}?*+\-|^$\\.&~# \t\n\r\x0B\f])"


def clean_search_term(text: Column) -> Column:
    """Escape pattern characters, drop tab/LF/CR/``%``/``,``, then trim white space.

    Mirrors the order of the guard, so an escaped trailing space leaves its
    backslash: ``'ANA '`` gives ``'ANA\\'``.
    """
    escaped = F.regexp_replace(text, _ESCAPED_CLASS, r"\\$1")
    dropped = F.translate(escaped, "\t\n\r%,", "")
    return F.regexp_replace(dropped, r"^\s+|\s+$", "")


def normalize_person(text: Column) -> Column:
    """Customer identity: edge white space removed, inner runs made one space, upper case.

    Empty results become NULL.
    """
    collapsed = F.regexp_replace(F.regexp_replace(text, r"^\s+|\s+$", ""), r"\s+", " ")
    upper = F.upper(collapsed)
    return F.when(upper != "", upper)


def login_text(employee_id: Column, offset: int) -> Column:
    """Messaging login of an employee: the decimal text of ``employee_id + offset``."""
    return (employee_id.cast("long") + F.lit(offset).cast("long")).cast("string")
