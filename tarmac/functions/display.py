"""Status defaults, colours, labels and popups for the map and the status list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac import schemas


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def default_status(col: Column | str, unknown: str = schemas.UNKNOWN_STATUS) -> Column:
    """A missing, null or empty status becomes 'Unknown'."""
    return F.coalesce(F.nullif(_c(col), F.lit("")), F.lit(unknown))


def status_color(col: Column | str, mapping: dict[str, str], default: str) -> Column:
    """Colour by exact status value; anything else, null included, is ``default``."""
    c = _c(col)
    expr = None
    for status, color in mapping.items():
        expr = (F.when(c == status, color) if expr is None else expr.when(c == status, color))
    return expr.otherwise(default) if expr is not None else F.lit(default)


def marker_color(col: Column | str) -> Column:
    """Map marker colour: Delayed orange, Cancelled red, On Time green, else blue."""
    return status_color(col, schemas.MARKER_COLORS, schemas.MARKER_DEFAULT_COLOR)


def list_color(col: Column | str) -> Column:
    """Status list colour: Delayed red, Cancelled orange, else green."""
    return status_color(col, schemas.LIST_COLORS, schemas.LIST_DEFAULT_COLOR)


def _shown(col: Column | str) -> Column:
    # A null value prints as the word 'null'.
    return F.coalesce(_c(col), F.lit("null"))


def html_escape(col: Column | str) -> Column:
    """Escape '&', '<' and '>' for insertion into HTML ('&' first)."""
    c = _c(col)
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def list_label(pid: Column | str, first: Column | str, last: Column | str, status: Column | str) -> Column:
    """'Passenger ID: {id}, Name: {first} {last}, Flight Status: {status}'."""
    return F.concat(
        F.lit("Passenger ID: "), _shown(pid),
        F.lit(", Name: "), _shown(first), F.lit(" "), _shown(last),
        F.lit(", Flight Status: "), _shown(status),
    )


def marker_popup(pid: Column | str, first: Column | str, last: Column | str, status: Column | str) -> Column:
    """'<b>{first} {last}</b><br>Passenger ID: {id}<br>Flight Status: {status}', escaped."""
    def esc(c):
        return html_escape(_shown(c))

    return F.concat(
        F.lit("<b>"), esc(first), F.lit(" "), esc(last),
        F.lit("</b><br>Passenger ID: "), esc(pid),
        F.lit("<br>Flight Status: "), esc(status),
    )
